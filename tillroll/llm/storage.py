"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import new_folder

TEXTS_AT_ONCE = 500
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the stored rows: a lost executor costs a re-read, and the
    planner knows the table's true size when it picks a join.  The write's shuffle
    files go as soon as it is done, so that the disk holds those of one step.
    """
    path, conf = new_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_texts(docs: DataFrame) -> DataFrame:
    """``docs``, to be handed to Python in batches small enough for long texts.

    Sets the session's Arrow batches to at most TEXTS_AT_ONCE rows, unless the
    session already has a smaller number.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_AT_ONCE:
        conf.set(name, TEXTS_AT_ONCE)
    return docs
