"""The nightly run: from landed files to clean tables and the results of all requests.

Every night adds its landed lines and requests to those of earlier nights, then
writes a snapshot of each table under ``home``: the sales with their gaps filled,
the stores, the records and lines set aside, and the results.  Earlier requests are
served anew, as new files may change them.  The results are written last, and only
they make a night count: one that stops before is run again with the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import deliveries
from tillroll.plans.repair import repair_sales_gaps
from tillroll.plans.requests import serve_all
from tillroll.schemas import SALES_COLUMNS
from tillroll.sources.store_text import bad_store_lines, classify_store_lines, typed_stores
from tillroll.streaming.snapshots import latest_version, read_latest, write_snapshot

LANDED, STORE_LINES, REQUESTS = "landed", "store_lines", "requests"
SALES, STORES, RESULTS = "sales", "stores", "results"
BAD_RECORDS, BAD_STORES = "bad_sales_records", "bad_store_lines"
STORE_LINE = ["file_name", "line_number"]


def _add(spark: SparkSession, new: DataFrame, table: str, night: int, key: list[str]) -> DataFrame:
    """Add the rows of ``new`` whose key ``table`` doesn't have yet."""
    known = read_latest(spark, table, new.schema, below=night)
    write_snapshot(known.unionByName(new.dropDuplicates(key).join(known, key, "left_anti")),
                   table, night)
    return read_latest(spark, table)


def _has_new(spark: SparkSession, new: DataFrame, table: str, key: list[str]) -> bool:
    known = read_latest(spark, table, new.schema)
    return not new.join(known, key, "left_anti").isEmpty()


def run_nightly_sales(spark: SparkSession, sales_lines: DataFrame, store_lines: DataFrame,
                      requests: DataFrame, home: str) -> DataFrame:
    """Take in landed lines and requests and return the results of all requests so far.

    A file delivered again counts once, with its latest delivery, and input that an
    earlier night had changes nothing.  Records and store lines that cannot be read
    are set aside.  Results have the columns of ``run_report_requests``.
    """
    landed = f"{home}/{LANDED}"
    done, loads = latest_version(spark, f"{home}/{RESULTS}"), deliveries.loads(spark, landed)
    # A night has the number of its load, so a load without results is one that stopped.
    if done is not None and done == loads and not (
            deliveries.has_new_lines(spark, sales_lines, landed)
            or _has_new(spark, store_lines, f"{home}/{STORE_LINES}", STORE_LINE)
            or _has_new(spark, requests, f"{home}/{REQUESTS}", ["request_id"])):
        return read_table(spark, home, RESULTS)
    night = loads + 1
    clean = repair_sales_gaps(deliveries.load_latest_sales_files(
        spark, sales_lines, landed).select(*[name for name, _ in SALES_COLUMNS]))
    write_snapshot(clean, f"{home}/{SALES}", night)
    write_snapshot(deliveries.read_latest_quarantine(spark, landed), f"{home}/{BAD_RECORDS}",
                   night)
    stores = classify_store_lines(
        _add(spark, store_lines, f"{home}/{STORE_LINES}", night, STORE_LINE))
    write_snapshot(typed_stores(stores), f"{home}/{STORES}", night)
    write_snapshot(bad_store_lines(stores), f"{home}/{BAD_STORES}", night)
    asked = _add(spark, requests, f"{home}/{REQUESTS}", night, ["request_id"])
    write_snapshot(serve_all(asked, read_latest(spark, f"{home}/{SALES}"),
                             read_latest(spark, f"{home}/{STORES}")), f"{home}/{RESULTS}", night)
    return read_table(spark, home, RESULTS)


def read_table(spark: SparkSession, home: str, name: str) -> DataFrame:
    """A table of the last whole night: sales, stores, results or what was set aside."""
    night = latest_version(spark, f"{home}/{RESULTS}")
    if night is None:
        raise FileNotFoundError(f"no night has been finished in {home}")
    return read_latest(spark, f"{home}/{name}", below=night + 1)
