"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b).

    A component is named by its smallest node.  Links with a null end or with
    equal ends are ignored, so a node that has no other link is left out.

    Each round hangs every node's larger neighbours under its smallest one,
    then does the same among the smaller neighbours.  The number of rounds
    grows with the logarithm of the longest chain, and no step gathers a
    node's neighbours in one row.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                        F.least("a", "b").alias("low")).distinct()
    ends, before = saved(ends, "links"), None
    while (now := _checksum(ends)) != before:
        both = ends.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            ends.select(F.col("low").alias("node"), F.col("high").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        hung = both.where("other > node").join(lowest, "node").select(
            F.col("other").alias("high"), F.least("node", "lowest").alias("low")).distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("lowest"))
        joined = hung.join(lowest, "high")
        ends = saved(joined.select("high", F.col("lowest").alias("low")).unionAll(
            joined.where("low <> lowest").select(F.col("low").alias("high"),
                                                 F.col("lowest").alias("low"))).distinct(),
            "links")
        before = now
    return ends.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        ends.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _checksum(ends: DataFrame) -> tuple:
    return tuple(ends.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
