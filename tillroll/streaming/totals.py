"""Streaming group totals and top k, kept current as sales files land.

Records are split and checked as the report jobs do; an in-range record
whose needed field is present but not a number fails the query.  The sums
are Structured Streaming aggregation state, kept in the checkpoint with no
watermark, so records arriving hundreds of days late still count in full
and revise their day.  Each micro-batch publishes the complete result as a
new snapshot (see :mod:`tillroll.streaming.snapshots`): per-group totals, or
the top k of them.  The result has one row per group, bounded by the number
of stores, items or days, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.reports import RANKING_BY_KIND, Ranking
from tillroll.operators.topk import top_k_by_total
from tillroll.sources.sales_text import scan_report_fields
from tillroll.streaming.snapshots import read_latest, write_snapshot

SCHEMAS = {
    "store": "ss_store_sk bigint, net_profit decimal(28,2)",
    "item": "ss_item_sk bigint, quantity bigint",
    "day": "ss_sold_date_sk int, net_profit decimal(28,2)",
}


def running_totals(lines: DataFrame, kind: str, start: int, end: int) -> DataFrame:
    """Per-group totals of in-range records over a stream (or a batch) of lines."""
    spec: Ranking = RANKING_BY_KIND[kind]
    records = scan_report_fields(lines, start, end, list(spec.fields))
    return spec.totals(records, start, end)


def _start(totals: DataFrame, publish, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (totals.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(**trigger)
            .start())


def start_totals(lines: DataFrame, kind: str, start: int, end: int, table: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` holding every group's total; returns the running query.

    ``kind`` is store, item or day.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table, batch_id)
    return _start(running_totals(lines, kind, start, end), publish, checkpoint,
                  trigger or {"processingTime": "1 minute"})


def start_top_k(lines: DataFrame, kind: str, k: int, start: int, end: int, table: str,
                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` holding the top k groups by total (rank, key, total)."""
    spec = RANKING_BY_KIND[kind]

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k_by_total(batch, spec.key, spec.total, k)
        write_snapshot(ranked.select("rank", spec.key, spec.total), table, batch_id)
    return _start(running_totals(lines, kind, start, end), publish, checkpoint,
                  trigger or {"processingTime": "1 minute"})


def read_totals(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The latest published totals of a totals table."""
    return read_latest(spark, table, SCHEMAS[kind])


def read_top_k(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The latest published top k of a top-k table."""
    return read_latest(spark, table, "rank int, " + SCHEMAS[kind])
