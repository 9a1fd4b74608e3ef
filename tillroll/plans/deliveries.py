"""Sales files that are delivered again: the latest delivery of each file counts.

A delivery is all lines of one file that arrived at one time.  The stored table
grows by one folder per load, holding the records of that load's lines.  A log
lists every delivery loaded so far and whether a later one replaces it; readers
leave out replaced deliveries.  Writing the log is the commit: a load that stops
before it changes nothing, and the next one overwrites its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.session import cut_lineage
from tillroll.sources.sales_text import (bad_sales_records, classify_sales_records, sales_records,
                                          typed_sales)
from tillroll.streaming.snapshots import (latest_version, read_latest, version_path,
                                          write_snapshot)

LOG = "_deliveries"
LOG_SCHEMA = "file_name string, arrived_at timestamp_ntz, replaced boolean"
LINES_SCHEMA = "file_name string, line_number bigint, arrived_at timestamp_ntz, value string"
DELIVERY = ["file_name", "arrived_at"]


def _mark_replaced(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with ``replaced``: whether the same file has a later one."""
    latest = F.max("arrived_at").over(Window.partitionBy("file_name"))
    return deliveries.withColumn("replaced", F.col("arrived_at") < latest)


def load_latest_sales_files(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Load landed ``lines`` into ``table`` and return its typed sales.

    A newer delivery of a file replaces the older one whole, whichever is loaded
    first.  Lines that are listed twice or were loaded before count once, so the
    order of loads and their number make no difference.
    """
    version = loads(spark, table)
    loaded = read_latest(spark, f"{table}/{LOG}", LOG_SCHEMA)
    log = cut_lineage(_mark_replaced(lines.select(*DELIVERY).union(
        loaded.select(*DELIVERY)).distinct()))
    fresh = lines.join(log.where("replaced"), DELIVERY, "left_anti").dropDuplicates(
        ["file_name", "line_number"])
    # Only deliveries that an earlier load has begun can have lines in the table.
    begun = cut_lineage(fresh.select(*DELIVERY).distinct().join(loaded, DELIVERY, "left_semi"))
    if not begun.isEmpty():
        stored = _records(spark, table, version).join(begun, DELIVERY, "left_semi")
        fresh = fresh.join(stored.select("file_name", "line_number"), ["file_name", "line_number"],
                           "left_anti")
    write_snapshot(classify_sales_records(fresh.select(*lines.columns)), table, version + 1)
    write_snapshot(log, f"{table}/{LOG}", version + 1)
    return read_latest_sales(spark, table)


def loads(spark: SparkSession, table: str) -> int:
    """How many loads ``table`` has had."""
    return latest_version(spark, f"{table}/{LOG}") or 0


def has_new_lines(spark: SparkSession, lines: DataFrame, table: str) -> bool:
    """Whether loading ``lines`` would change ``table``."""
    log = read_latest(spark, f"{table}/{LOG}", LOG_SCHEMA)
    if not lines.join(log, DELIVERY, "left_anti").isEmpty():
        return True
    current = lines.join(log.where("replaced"), DELIVERY, "left_anti")
    stored = _records(spark, table, loads(spark, table)).select(*DELIVERY, "line_number")
    return not sales_records(current).join(stored, [*DELIVERY, "line_number"],
                                           "left_anti").isEmpty()


def _records(spark: SparkSession, table: str, version: int) -> DataFrame:
    """All records that loads up to ``version`` stored, those of replaced deliveries too."""
    schema = classify_sales_records(spark.createDataFrame([], LINES_SCHEMA)).schema
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(
        *[version_path(table, n) for n in range(1, version + 1)])


def _current_records(spark: SparkSession, table: str) -> DataFrame:
    version = loads(spark, table)
    replaced = read_latest(spark, f"{table}/{LOG}", LOG_SCHEMA).where("replaced")
    return _records(spark, table, version).join(replaced, DELIVERY, "left_anti")


def read_latest_sales(spark: SparkSession, table: str) -> DataFrame:
    """The typed sales of the latest delivery of every file in ``table``."""
    return typed_sales(_current_records(spark, table))


def read_latest_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The records of the latest deliveries that cannot be typed, with the reason."""
    return bad_sales_records(_current_records(spark, table))


def audit_sales_deliveries(lines: DataFrame) -> DataFrame:
    """What each delivery brought, and whether a later one replaces it.

    Returns file_name, arrived_at, lines, missing_lines (numbers that the
    delivery lacks up to its highest line number), good_records, bad_records,
    net_profit of the good records and replaced.  Lines listed twice count once.
    """
    once = lines.dropDuplicates([*DELIVERY, "line_number"])
    received = once.groupBy(*DELIVERY).agg(
        F.count("*").alias("lines"),
        (F.max("line_number") - F.count_if(F.col("line_number") > 0)).alias("missing_lines"))
    records = classify_sales_records(once).groupBy(*DELIVERY).agg(
        F.count_if(F.col("reason").isNull()).alias("good_records"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_records"),
        exact_sum(F.col("ss_net_profit")).alias("net_profit"))
    none = F.lit(0).cast("bigint")
    return _mark_replaced(received.join(records, DELIVERY, "left")).select(
        *DELIVERY, "lines", "missing_lines",
        F.coalesce("good_records", none).alias("good_records"),
        F.coalesce("bad_records", none).alias("bad_records"),
        F.coalesce("net_profit", F.lit(0).cast("decimal(28,2)")).alias("net_profit"), "replaced")


