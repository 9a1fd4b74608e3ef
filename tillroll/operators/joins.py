"""Store profit beside employee counts, and the tagged union behind it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL_MONEY


def join_profit_employees(profit: DataFrame, employees: DataFrame,
                          how: str = "full") -> DataFrame:
    """Join per-store profit totals with per-store employee totals on the store key.

    ``profit`` is (store_sk, net_profit) and ``employees`` is (store_sk,
    employees), each already aggregated to one row per key, so duplicates
    never multiply.  A side missing for a key counts as 0.  The join
    strategy is left to Spark: both inputs are aggregates, and adaptive
    execution turns the shuffle join into a broadcast when the measured
    store side is small.
    """
    joined = profit.join(employees, "store_sk", how)
    return joined.select(
        "store_sk",
        F.coalesce(F.col("net_profit"), F.lit(Decimal("0.00")).cast(TOTAL_MONEY))
        .cast(TOTAL_MONEY).alias("net_profit"),
        F.coalesce(F.col("employees"), F.lit(0).cast("bigint")).alias("employees"),
    )


def union_tagged(left: DataFrame, right: DataFrame, key: str, value: str,
                 left_tag: str, right_tag: str) -> DataFrame:
    """Stack two (key, value) inputs, keeping duplicates and marking each row's source."""
    return (left.select(F.col(key).alias("key"), F.lit(left_tag).alias("source"),
                        F.col(value).cast("decimal(28,2)").alias("value"))
            .unionByName(right.select(F.col(key).alias("key"), F.lit(right_tag).alias("source"),
                                      F.col(value).cast("decimal(28,2)").alias("value"))))
