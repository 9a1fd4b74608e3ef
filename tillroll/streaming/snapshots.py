"""A table published as numbered snapshots, one per committed micro-batch.

``table/version=N`` holds the whole table as of micro-batch N.  Writing a
version overwrites only that folder, so a micro-batch replayed after a
restart rewrites the same snapshot instead of adding to it.  Readers take
the highest version whose write finished (Spark leaves ``_SUCCESS``).
Older versions are kept; removing those below the latest finished one is
safe once no reader still uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import list_folder, path_exists

PREFIX = "version="


def version_path(table: str, version: int) -> str:
    return f"{table}/{PREFIX}{version:020d}"


def write_snapshot(df: DataFrame, table: str, version: int) -> None:
    """Publish ``df`` as snapshot ``version`` of ``table``."""
    df.write.mode("overwrite").parquet(version_path(table, version))


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """The highest finished snapshot of ``table`` (of those below ``below``, if given), or None.

    One listing of ``table``, then versions newest first until one has
    finished, so the cost does not grow with the number of snapshots kept.
    """
    versions = sorted((int(name[len(PREFIX):]) for name in list_folder(spark, table)
                       if name.startswith(PREFIX)), reverse=True)
    for version in versions:
        if (below is None or version < below) and path_exists(spark, f"{version_path(table, version)}/_SUCCESS"):
            return version
    return None


def read_latest(spark: SparkSession, table: str, schema: str | None = None,
                below: int | None = None) -> DataFrame:
    """The latest finished snapshot of ``table``; empty with ``schema`` if none yet."""
    version = latest_version(spark, table, below)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no snapshot of {table} yet")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(table, version))
