"""Exact top-k search by inner product with the threshold algorithm.

Every block of candidates keeps one list per dimension, sorted by component.
A query reads all lists in parallel from their better end and scores each
vector on first sight.  No unseen vector can score more than the query's
product with the components at the present depth, so reading stops once that
bound is below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 10_000
QUERIES_PER_BLOCK = 1_000


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, components) with each component x as the whole number floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, and rows
    without a vec_id are left out.  Rows that share a vec_id count once, with
    the smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("components"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables are (vec_id, components); a candidate with the query's own
    vec_id doesn't count.  Returns query_id, rank, vec_id, score; equal scores
    rank by vec_id, and a query with fewer than ``k`` candidates gets them all.
    Vectors of unequal length compare as if the shorter went on with zeros.
    """
    candidate_blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    found = dealt(queries, "q", query_blocks, "c", candidate_blocks).groupBy("q", "c").cogroup(
        dealt(candidates, "c", candidate_blocks, "q", query_blocks).groupBy("q", "c")
    ).applyInPandas(lambda a, b: _search_block(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(candidates):
        width = max(map(len, [*queries["components"], *candidates["components"]]))
        points, ids = _matrix(candidates["components"], width), candidates["vec_id"].to_numpy()
        order = np.argsort(points, axis=0, kind="stable")
        for query_id, weights in zip(queries["vec_id"], _matrix(queries["components"], width)):
            best = _threshold_search(points, ids, order, weights, query_id, k)
            found += [(query_id, ids[i], int(score)) for i, score in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole numbers as doubles: products stay exact while scores are below 2**53."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _threshold_search(points: np.ndarray, ids: np.ndarray, order: np.ndarray,
                      weights: np.ndarray, own_id: int, k: int) -> list[tuple[int, float]]:
    dims = np.flatnonzero(weights)
    unseen = ids != own_id
    best, scores = np.empty(0, np.int64), np.empty(0)
    depth, step, n = 0, 32, len(ids)
    while depth < n and unseen.any():
        to = min(n, depth + step)
        # Each list is read from the end where its products are largest.
        read = np.where(weights[dims] > 0, order[::-1][depth:to, dims], order[depth:to, dims])
        fresh = np.zeros(n, bool)
        fresh[read] = True
        if to == n:  # also reached when the query has no component to read by
            fresh[:] = True
        new = np.flatnonzero(fresh & unseen)
        unseen[new] = False
        best = np.concatenate([best, new])
        scores = np.concatenate([scores, points[new] @ weights])
        if len(best) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            best, scores = best[keep], scores[keep]
            first = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[first], scores[first]
        last = np.where(weights > 0, points[order[n - to], range(len(weights))],
                        points[order[to - 1], range(len(weights))])
        if len(best) == k and scores[-1] > last @ weights:
            break
        depth, step = to, step * 2
    ranked = np.lexsort((ids[best], -scores))
    return list(zip(best[ranked], scores[ranked]))
