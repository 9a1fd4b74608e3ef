"""Streaming ingest: landed sales lines typed into the sales table and quarantine.

Each micro-batch is classified once and written, both outcomes in one
write, to ``out/batch_id=N/outcome=typed|quarantine``.  A micro-batch
replayed after a restart overwrites its own folder, so the final contents
do not depend on where the job stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.ingest import LINES_SCHEMA
from tillroll.session import path_exists
from tillroll.sources.sales_text import bad_sales_records, classify_sales_records, typed_sales
from tillroll.streaming.landing import spread_lines


def start_ingest(lines: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append the typed and rejected records of each landed file under ``out``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = classify_sales_records(spread_lines(batch))
        outcome = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
        (classified.withColumn("outcome", outcome)
         .write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/batch_id={batch_id}"))
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def _outcome(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    if not path_exists(spark, out):  # nothing has landed yet
        return classify_sales_records(spark.createDataFrame([], LINES_SCHEMA))
    return spark.read.parquet(out).where(F.col("outcome") == outcome)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The typed sales table the stream has written so far."""
    return typed_sales(_outcome(spark, out, "typed"))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected records the stream has written so far."""
    return bad_sales_records(_outcome(spark, out, "quarantine"))
