"""Approximate top items by units sold from one bounded-memory pass.

Each partition keeps a Misra-Gries summary of at most ``capacity`` counters
while it streams its Arrow batches: batch sums are added in, and whenever
more than ``capacity`` items are held, every counter drops by the next
largest count and only the top ``capacity`` stay.  Only the summaries, at
most ``capacity`` rows per partition, are shuffled; they are summed per item
and pruned once more the same way.  With ``capacity >= 1/epsilon`` every
estimate is at most ``epsilon * N`` below the true total, N being the units
of all counting rows, and never above it (Agarwal et al., "Mergeable
summaries", PODS 2012).  Keeping the top ``capacity >= k`` counters, zero
ones included, leaves at least ``min(k, items)`` candidates.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.filters import drop_missing, filter_date_range

SUMMARY_SCHEMA = "ss_item_sk bigint, units bigint"


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Top ``capacity`` counters, each less the next largest count."""
    ordered = counts.sort_values(ascending=False, kind="stable")
    threshold = ordered.iloc[capacity]
    return ordered.iloc[:capacity] - threshold


def summarise_partition(capacity: int):
    """A ``mapInPandas`` function that folds a partition into one summary."""
    def run(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            sums = batch.groupby("ss_item_sk", sort=False)["units"].sum()
            counts = counts.add(sums, fill_value=0).astype("int64")
            if len(counts) > capacity:
                counts = _prune(counts, capacity)
        if len(counts):
            yield pd.DataFrame({"ss_item_sk": counts.index.astype("int64"),
                                "units": counts.values.astype("int64")})
    return run


def approx_top_items_by_quantity(sales: DataFrame, k: int, start: int, end: int,
                                 epsilon: float = 0.001) -> DataFrame:
    """(rank, ss_item_sk, quantity) of about the k best-selling items in ``start..end``.

    ``quantity`` is the estimate; rank follows it, ties by key text.
    """
    k = max(int(k), 0)
    capacity = max(math.ceil(1.0 / epsilon), k)
    rows = drop_missing(filter_date_range(sales, start, end).select(
        "ss_item_sk", F.col("ss_quantity").cast("bigint").alias("units")), ["ss_item_sk", "units"])
    summaries = rows.mapInPandas(summarise_partition(capacity), SUMMARY_SCHEMA)
    combined = summaries.groupBy("ss_item_sk").agg(F.sum("units").alias("units"))
    order = [F.col("units").desc(), F.col("ss_item_sk").cast("string")]
    top = combined.orderBy(*order).limit(capacity + 1)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    threshold = F.coalesce(F.max(F.when(F.col("pos") == capacity + 1, F.col("units")))
                           .over(Window.partitionBy()), F.lit(0))
    estimates = (numbered.withColumn("quantity", F.greatest(F.col("units") - threshold, F.lit(0)))
                 .where(F.col("pos") <= capacity))
    est_order = [F.col("quantity").desc(), F.col("ss_item_sk").cast("string")]
    best = estimates.orderBy(*est_order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*est_order)).cast("int").alias("rank"),
                       "ss_item_sk", F.col("quantity").cast("bigint").alias("quantity"))
