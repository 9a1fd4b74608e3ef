"""Top-k by total and first-k by key, with a 1-based rank.

``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each partition
keeps its best k rows and only those meet in one task, so the ranking never
sorts or gathers all groups.  The rank is numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first max(k, 0) rows in ``order``.  Adds ``rank``."""
    k = max(int(k), 0)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_by_total(df: DataFrame, key: str, total: str, k: int) -> DataFrame:
    """The first max(k, 0) rows by total descending, ties by the key as text ascending.

    ``'10'`` sorts before ``'9'``, as the key text does.  Adds ``rank``.
    """
    return first_k(df, [F.col(total).desc(), F.col(key).cast("string").asc()], k)


def first_k_by_key(df: DataFrame, key: str, k: int) -> DataFrame:
    """The first max(k, 0) rows by ascending numeric key.  Adds ``rank``."""
    return first_k(df, [F.col(key).asc()], k)
