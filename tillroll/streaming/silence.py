"""Alerts for stores that stop appearing in the landed sales files.

A store is heard from whenever a file with a good record of it arrives.  Each
micro-batch reads when every store was last heard from out of the snapshot of
the micro-batch before, and writes first the silences that ended and then its
own snapshot, which is the commit.  A micro-batch that is replayed after a
restart starts from the same snapshot and replaces what it had written, so no
alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import cut_lineage
from tillroll.sources.sales_text import classify_sales_records
from tillroll.streaming.landing import spread_lines
from tillroll.streaming.snapshots import PREFIX, latest_version, read_latest, write_snapshot

ALERT_SCHEMA = "ss_store_sk bigint, last_heard timestamp_ntz, heard_again timestamp_ntz"
# One row per store, and one without a store for the latest arrival of any line.
HEARD_SCHEMA = "ss_store_sk bigint, last_heard timestamp_ntz"
HEARD, ENDED = "heard", "ended"


def _heard(lines: DataFrame) -> DataFrame:
    """When each store was heard from in ``lines``, and the latest arrival of all.

    There is one row per store and arrival time, however many sales arrived.  Bad
    records have no store; their rows stay, as a filter would parse every line again.
    """
    times = classify_sales_records(spread_lines(lines)).select(
        "ss_store_sk", F.col("arrived_at").alias("last_heard")).distinct()
    return times.unionByName(lines.agg(F.max("arrived_at").alias("last_heard")).select(
        F.lit(None).cast("bigint").alias("ss_store_sk"), "last_heard"))


def _longer(begin: Column, end: Column, days: int) -> Column:
    return end > begin + F.make_dt_interval(F.lit(int(days)))


def start_silent_stores(lines: DataFrame, days: int, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts under ``table`` current as files land, in order of arrival.

    A silence of more than ``days`` times 24 hours is an alert.  Read them with
    :func:`read_silent_stores`.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_latest(spark, f"{table}/{HEARD}", HEARD_SCHEMA, below=batch_id)
        times = cut_lineage(before.unionByName(_heard(batch)))
        following = F.lead("last_heard").over(
            Window.partitionBy("ss_store_sk").orderBy("last_heard"))
        ended = times.where("ss_store_sk is not null").withColumn("heard_again", following).where(
            _longer(F.col("last_heard"), F.col("heard_again"), days))
        write_snapshot(ended, f"{table}/{ENDED}", batch_id)
        write_snapshot(times.groupBy("ss_store_sk").agg(F.max("last_heard").alias("last_heard")),
                       f"{table}/{HEARD}", batch_id)
    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_silent_stores(spark: SparkSession, table: str, days: int) -> DataFrame:
    """All alerts so far: ss_store_sk, last_heard and heard_again.

    ``heard_again`` is null while the store is still silent.  ``days`` is the
    number the alerts are kept with.
    """
    version = latest_version(spark, f"{table}/{HEARD}")
    if version is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    heard = read_latest(spark, f"{table}/{HEARD}", HEARD_SCHEMA)
    latest = heard.where("ss_store_sk is null").first()["last_heard"]
    silent = heard.where("ss_store_sk is not null").where(
        _longer(F.col("last_heard"), F.lit(latest), days)).select(
        "ss_store_sk", "last_heard", F.lit(None).cast("timestamp_ntz").alias("heard_again"))
    # A stopped micro-batch may have written ended silences without committing them.
    ended = spark.read.schema(f"{ALERT_SCHEMA}, {PREFIX[:-1]} bigint").parquet(
        f"{table}/{ENDED}").where(F.col(PREFIX[:-1]) <= version)
    return ended.drop(PREFIX[:-1]).unionByName(silent)
