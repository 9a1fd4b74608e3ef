"""Typed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` (``folder/name.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The typed sales fact."""
    return read_table(spark, folder, "store_sales_rows")


def store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The typed store dimension."""
    return read_table(spark, folder, "store_rows")


def store_sales_text(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales lines: (file_name, line_number, arrived_at, value)."""
    return read_table(spark, folder, "store_sales_text")


def store_text(spark: SparkSession, folder: str) -> DataFrame:
    """Landed store dimension lines: (file_name, line_number, value)."""
    return read_table(spark, folder, "store_text")


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested report runs."""
    return read_table(spark, folder, "report_requests")
