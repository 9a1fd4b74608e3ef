"""A store-by-day net profit table maintained by merging newly landed files.

A landed file is known by its name and arrival time.  A run sums all files
not merged yet in one scan and adds them to the table, inserting new
(store, day) pairs and updating existing ones.  Any range's store or day
report can then be answered from the table.

A commit writes the merged table as a new snapshot and then, under
``table/_merged``, a snapshot of the files it holds; the second one is the
commit point.  A snapshot counts only once its write has finished, so a stop
at any moment leaves the files pending and a rerun starts the commit anew.
A record with a day whose store or profit is missing its position or is not a
number holds back its arrival day and later ones: earlier days are committed,
then the run fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.functions.text import cast_field, field, field_error, present
from tillroll.schemas import DAY, PROFIT, SCANNED_MONEY, STORE
from tillroll.session import cut_lineage
from tillroll.sources.sales_text import sales_records, scan_report_fields
from tillroll.streaming.snapshots import latest_version, read_latest, version_path, write_snapshot

TABLE_SCHEMA = "ss_store_sk bigint, ss_sold_date_sk int, net_profit decimal(28,2)"
LOG_SCHEMA = "file_name string, arrived_at timestamp_ntz"
LOG = "_merged"
ALL_DAYS = (-2**31, 2**31 - 1)


def day_sums(lines: DataFrame) -> DataFrame:
    """(ss_store_sk, ss_sold_date_sk, net_profit) summed over records with all three present."""
    records = scan_report_fields(lines, *ALL_DAYS, ["ss_store_sk", "ss_net_profit"])
    counted = records.where(F.col("ss_store_sk").isNotNull() & F.col("ss_net_profit").isNotNull())
    return counted.groupBy("ss_store_sk", "ss_sold_date_sk").agg(
        exact_sum(F.col("ss_net_profit")).alias("net_profit"))


def read_store_day_totals(spark: SparkSession, table: str) -> DataFrame:
    """The committed store-by-day table (empty before the first merge)."""
    version = latest_version(spark, f"{table}/{LOG}")
    if version is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(version_path(table, version))


def _arrival_day() -> Column:
    """The day a line's file arrived; files without a time come first."""
    return F.coalesce(F.to_date("arrived_at"), F.lit("0001-01-01").cast("date"))


def _sums_by_arrival(lines: DataFrame) -> DataFrame:
    """Sums of each arrival day, with an error where a record can't be read."""
    fields = F.col("fields")
    needed = [(DAY, "int", "ss_sold_date_sk"), (STORE, "bigint", "ss_store_sk"),
              (PROFIT, SCANNED_MONEY, "ss_net_profit")]
    records = sales_records(lines).where(present(field(fields, DAY))).select(
        _arrival_day().alias("arrival_day"), field_error(fields, needed).alias("error"),
        *(cast_field(F.get(fields, pos), dtype).alias(name) for pos, dtype, name in needed))
    return records.where("error is not null or (ss_store_sk is not null and "
                         "ss_net_profit is not null)").groupBy(
        "arrival_day", "ss_store_sk", "ss_sold_date_sk").agg(
        exact_sum(F.col("ss_net_profit")).alias("net_profit"), F.min("error").alias("error"))


def merge_store_day_totals(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge every landed file of ``lines`` not yet in ``table``; returns the table."""
    merged = read_latest(spark, f"{table}/{LOG}", LOG_SCHEMA)
    done = merged.select(F.col("file_name").alias("_file"), F.col("arrived_at").alias("_time"))
    pending = lines.join(done, F.col("file_name").eqNullSafe(F.col("_file"))
                         & F.col("arrived_at").eqNullSafe(F.col("_time")), "left_anti")
    sums = cut_lineage(_sums_by_arrival(pending))
    bad = sums.where("error is not null").orderBy("arrival_day", "error").first()
    files = pending.select("file_name", F.col("arrived_at").cast("timestamp_ntz").alias(
        "arrived_at")).distinct()
    if bad is not None:
        sums = sums.where(F.col("arrival_day") < F.lit(bad["arrival_day"]))
        files = files.where(_arrival_day() < F.lit(bad["arrival_day"]))
    files = cut_lineage(files)
    if not files.isEmpty():
        total = read_store_day_totals(spark, table).unionByName(
            sums.select("ss_store_sk", "ss_sold_date_sk", "net_profit")).groupBy(
            "ss_store_sk", "ss_sold_date_sk").agg(
            F.sum("net_profit").cast("decimal(28,2)").alias("net_profit"))
        version = (latest_version(spark, f"{table}/{LOG}") or 0) + 1
        write_snapshot(total, table, version)
        write_snapshot(merged.unionByName(files), f"{table}/{LOG}", version)
    if bad is not None:
        raise ValueError(f"files that arrived on {bad['arrival_day']}: {bad['error']}")
    return read_store_day_totals(spark, table)
