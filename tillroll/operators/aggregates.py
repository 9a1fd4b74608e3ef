"""Exact sums per group.

Each is a ``groupBy().agg(sum)``: Spark sums map-side first, so only one
partial row per key and partition crosses the shuffle, and a hot key never
gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum


def sum_by(df: DataFrame, key: str, measure: str, total: str, money: bool) -> DataFrame:
    """One row per key with the exact sum of the measure (rows with a null measure skipped)."""
    agg: Column = exact_sum(F.col(measure)) if money else F.sum(F.col(measure).cast("bigint"))
    return df.groupBy(key).agg(agg.alias(total))


def sum_profit_by_store(sales: DataFrame) -> DataFrame:
    """Net profit per store: (ss_store_sk, net_profit decimal(28,2))."""
    return sum_by(sales, "ss_store_sk", "ss_net_profit", "net_profit", money=True)


def sum_quantity_by_item(sales: DataFrame) -> DataFrame:
    """Units per item: (ss_item_sk, quantity bigint)."""
    return sum_by(sales, "ss_item_sk", "ss_quantity", "quantity", money=False)


def sum_profit_by_date(sales: DataFrame) -> DataFrame:
    """Net profit per day: (ss_sold_date_sk, net_profit decimal(28,2))."""
    return sum_by(sales, "ss_sold_date_sk", "ss_net_profit", "net_profit", money=True)


def sum_employees_by_store(store: DataFrame) -> DataFrame:
    """Employees per store key, repeated keys adding up: (s_store_sk, employees bigint)."""
    counted = store.where(F.col("s_store_sk").isNotNull() & F.col("s_number_employees").isNotNull())
    return counted.groupBy("s_store_sk").agg(
        F.sum(F.col("s_number_employees").cast("bigint")).alias("employees"))


def sum_profit_and_employees(sales: DataFrame, store: DataFrame) -> DataFrame:
    """(store_sk, net_profit, employees) per store on either side, from one aggregation.

    ``sales`` holds (ss_store_sk, ss_net_profit) rows, already limited to the
    rows to count; ``store`` is the dimension.  The raw rows of both are
    stacked and each side's column summed in one ``groupBy``: a reduce-side
    full outer join with a single exchange of map-side partial sums, no join
    and no broadcast whatever either side's size.  ``net_profit`` is null
    for a store without sales and ``employees`` for a store without a
    usable dimension row; repeated store keys add up.
    """
    profit = sales.select(F.col("ss_store_sk").alias("store_sk"),
                          F.col("ss_net_profit").alias("profit"),
                          F.lit(None).cast("bigint").alias("staff"))
    staff = store.where(F.col("s_store_sk").isNotNull()
                        & F.col("s_number_employees").isNotNull()).select(
        F.col("s_store_sk").alias("store_sk"), F.lit(None).cast("decimal(18,2)").alias("profit"),
        F.col("s_number_employees").cast("bigint").alias("staff"))
    return profit.unionByName(staff).groupBy("store_sk").agg(
        exact_sum(F.col("profit")).alias("net_profit"), F.sum("staff").alias("employees"))


def sum_by_source(tagged: DataFrame, key: str, source: str, value: str,
                  sums: dict[str, str]) -> DataFrame:
    """Conditional sums per key in one pass, one per source tag, each starting at 0.

    ``sums`` maps an output column to the tag whose values it adds up.  Fed
    with :func:`tillroll.operators.joins.union_tagged`, this is a
    reduce-side full outer join of two aggregated inputs.
    """
    aggs = []
    for out, tag in sums.items():
        v = F.when(F.col(source) == tag, F.col(value))
        aggs.append(F.coalesce(F.sum(v), F.lit(0)).alias(out))
    return tagged.groupBy(key).agg(*aggs)
