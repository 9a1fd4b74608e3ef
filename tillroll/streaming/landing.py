"""Landed sales lines as a stream.

A landing folder receives files of lines with their lineage, in the layout
of the ``store_sales_text`` table: (file_name, line_number, arrived_at,
value) as Parquet.  Spark's file source takes files in modification-time
order, which is arrival order, ``max_files`` per micro-batch, and records
which files each micro-batch took in the checkpoint, so a restart replays
exactly the unfinished micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = ("file_name string, line_number bigint, arrived_at timestamp_ntz, "
                "value string")
LINES_AT_ONCE = 10_000


def landed_lines(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """A streaming DataFrame of the lines of files landing under ``landing``."""
    return (spark.readStream.schema(LINES_SCHEMA)
            .option("maxFilesPerTrigger", int(max_files))
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def spread_lines(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch, dealt out so that all cores share in parsing them.

    A landed file is often a single row group, which one task reads.  There is a
    part for every LINES_AT_ONCE lines, so a small file stays in one piece.
    """
    parts = -(-batch.count() // LINES_AT_ONCE)
    return batch.repartition(parts, "line_number", "value") if parts > 1 else batch
