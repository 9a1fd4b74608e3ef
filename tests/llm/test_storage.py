"""Saved tables leave no shuffle files behind."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from tillroll.llm.storage import saved


def _shuffle_files():
    folder = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir())
    return set(glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def test_a_saved_table_frees_the_disk_of_its_shuffles(spark, scratch):
    counts = spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count()
    before = _shuffle_files()
    counts.write.parquet(f"{scratch}/plain")
    plain = _shuffle_files()
    assert plain - before
    table = saved(counts, "counts")
    for _ in range(50):
        if not (left := _shuffle_files() - plain):
            break
        time.sleep(0.2)
    assert not left
    assert table.count() == counts.count() == 7
