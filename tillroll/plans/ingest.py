"""Ingest jobs: landed lines into typed tables, with malformed input set aside.

Each record is split, checked and typed once.  Both outcomes go out in one
write, partitioned by ``outcome``: ``out/outcome=typed`` is the typed table
and ``out/outcome=quarantine`` the rejected input with its reason.  The
write replaces whatever an earlier run left under ``out``, so rerunning over
the same lines gives the same tables instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sales_text import bad_sales_records, classify_sales_records, typed_sales
from tillroll.sources.store_text import bad_store_lines, classify_store_lines, typed_stores

TYPED = "typed"
QUARANTINE = "quarantine"
LINES_SCHEMA = "file_name string, line_number bigint, arrived_at timestamp_ntz, value string"


def _write_outcomes(classified: DataFrame, out: str) -> None:
    outcome = F.when(F.col("reason").isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE))
    (classified.withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(out))


def _read_outcome(spark: SparkSession, out: str, outcome: str, classify) -> DataFrame:
    # Reading the root and filtering prunes to one partition folder; the schema
    # holds even if that outcome, or the whole input, had no rows.
    lines = spark.createDataFrame([], LINES_SCHEMA)
    schema = classify(lines).schema.add("outcome", "string")
    return spark.read.schema(schema).parquet(out).where(F.col("outcome") == outcome)


def ingest_sales_text(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Type landed sales lines into ``out``; returns the typed sales table.

    Typed rows carry the 23 sales columns, the line's file_name, line_number
    and arrived_at, and the record's 1-based record_number in its line.
    """
    _write_outcomes(classify_sales_records(lines), out)
    return read_typed_sales(spark, out)


def read_typed_sales(spark: SparkSession, out: str) -> DataFrame:
    """The typed sales table an ingest run wrote under ``out``."""
    return typed_sales(_read_outcome(spark, out, TYPED, classify_sales_records))


def read_sales_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected sales records an ingest run wrote under ``out``."""
    return bad_sales_records(
        _read_outcome(spark, out, QUARANTINE, classify_sales_records))


def quarantine_sales_records(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write only the records that cannot be typed, with a reason, to ``path``.

    Returns (file_name, line_number, arrived_at, record_number, record, reason).
    """
    bad_sales_records(classify_sales_records(lines)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_store_text(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Type landed store lines into ``out``; returns the typed store table."""
    _write_outcomes(classify_store_lines(lines), out)
    return read_typed_stores(spark, out)


def read_typed_stores(spark: SparkSession, out: str) -> DataFrame:
    """The typed store table an ingest run wrote under ``out``."""
    return typed_stores(_read_outcome(spark, out, TYPED, classify_store_lines))


def read_store_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected store lines an ingest run wrote under ``out``: lineage, line, reason."""
    return bad_store_lines(_read_outcome(spark, out, QUARANTINE, classify_store_lines))
