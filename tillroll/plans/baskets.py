"""Which items are bought together, counted exactly over whole receipts.

A pair can't be on more receipts than either of its items.  So the pairs of the
most frequent items are counted first; items that are on fewer receipts than the
k-th of those pairs can't be in the result and are left out of the full count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.filters import drop_missing, filter_date_range
from tillroll.operators.topk import first_k
from tillroll.session import cut_lineage

# How many of the most frequent items are paired first, and the most items of a
# receipt that are paired in one place.
FREQUENT_ITEMS = 500
ITEMS_AT_ONCE = 200


def items_bought_together(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """The first k pairs of items by the number of receipts that hold both.

    Returns rank, item_a, item_b (the larger number), receipts, receipts_a and
    receipts_b.  Ties go by item_a, then item_b, as text.  An item counts once
    for a receipt, however many lines it is on.
    """
    bought = drop_missing(filter_date_range(sales, start, end).select(
        F.col("ss_ticket_number").alias("receipt"), F.col("ss_item_sk").alias("item"),
        "ss_sold_date_sk"), ["item"])
    baskets = cut_lineage(bought.select("receipt", "item").distinct())
    items = cut_lineage(baskets.groupBy("item").agg(F.count("*").alias("receipts")))
    k = max(int(k), 0)

    frequent = items.orderBy(F.desc("receipts"), "item").limit(FREQUENT_ITEMS)
    first = pair_counts(baskets.join(frequent, "item", "left_semi")).orderBy(
        F.desc("receipts")).limit(k).agg(F.count("*").alias("n"), F.min("receipts").alias("least"))
    n, least = first.first()
    if k and n == k:
        enough = items.where(F.col("receipts") >= least)
        baskets = baskets.join(enough, "item", "left_semi")

    text = [F.col(c).cast("string").asc() for c in ("item_a", "item_b")]
    top = first_k(pair_counts(baskets), [F.desc("receipts"), *text], k)
    for side in ("a", "b"):
        top = top.join(items.select(F.col("item").alias(f"item_{side}"),
                                    F.col("receipts").alias(f"receipts_{side}")), f"item_{side}")
    return top.select("rank", "item_a", "item_b", "receipts", "receipts_a", "receipts_b")


def pair_counts(baskets: DataFrame) -> DataFrame:
    """(item_a, item_b, receipts) for all pairs of distinct ``baskets`` (receipt, item).

    The items of a long receipt are dealt into parts, and every two parts meet in
    a place of their own, so no task has to hold or pair them all.
    """
    parts = baskets.groupBy("receipt").agg(F.count("*").alias("n")).where("n > 1").select(
        "receipt", F.ceil(F.col("n") / ITEMS_AT_ONCE).alias("parts"))
    dealt = baskets.join(parts, "receipt").withColumn("own", F.pmod(F.xxhash64("item"), "parts"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    left = dealt.select("receipt", F.col("item").alias("item_a"), F.col("own").alias("part_a"),
                        every.alias("part_b"))
    right = dealt.select("receipt", F.col("item").alias("item_b"), F.col("own").alias("part_b"),
                         every.alias("part_a"))
    return left.join(right, ["receipt", "part_a", "part_b"]).where("item_a < item_b").groupBy(
        "item_a", "item_b").agg(F.count("*").alias("receipts"))
