"""Range rankings answered from the store-by-day summary instead of the sales.

The summary (store, day, net profit) is far smaller than the sales it came
from: at most one row per store and day.  Summing its days in a range gives
each store's total for that range, so repeated range reports cost a scan of
the summary, with the day filter pushed into its Parquet scan.  Day
rankings also need the profit of sales with no store, kept beside it as one
row per day; item rankings read the item-by-day summary the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import sum_employees_by_store
from tillroll.operators.filters import filter_date_range, filter_nonzero_total
from tillroll.operators.joins import join_profit_employees
from tillroll.operators.topk import first_k_by_key, top_k_by_total


def _store_totals(summary: DataFrame, start: int, end: int) -> DataFrame:
    return (filter_date_range(summary, start, end).groupBy("ss_store_sk")
            .agg(F.sum("net_profit").cast("decimal(28,2)").alias("net_profit")))


def top_stores_from_summary(summary: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """(rank, ss_store_sk, net_profit) of the best k stores in ``start..end``.

    Equals :func:`tillroll.plans.rankings.top_stores_by_profit` over the
    sales the summary was built from.
    """
    return top_k_by_total(_store_totals(summary, start, end), "ss_store_sk", "net_profit",
                          k).select("rank", "ss_store_sk", "net_profit")


def store_profit_employees_from_summary(summary: DataFrame, store: DataFrame, k: int,
                                        start: int, end: int) -> DataFrame:
    """(rank, store_sk, net_profit, employees): first k stores by key with nonzero profit.

    Both sides are one row per store before they meet, so the join is of
    two small aggregates.  Equals
    :func:`tillroll.plans.rankings.store_profit_and_employees` over the sales
    the summary was built from.
    """
    profit = filter_nonzero_total(
        _store_totals(summary, start, end).withColumnRenamed("ss_store_sk", "store_sk"),
        "net_profit")
    staff = sum_employees_by_store(store).withColumnRenamed("s_store_sk", "store_sk")
    joined = join_profit_employees(profit, staff, how="left")
    return first_k_by_key(joined, "store_sk", k).select("rank", "store_sk", "net_profit",
                                                        "employees")


def top_days_from_summary(summary: DataFrame, storeless: DataFrame, k: int, start: int,
                          end: int) -> DataFrame:
    """(rank, ss_sold_date_sk, net_profit) of the best k days in ``start..end``.

    ``summary`` is (ss_store_sk, ss_sold_date_sk, net_profit) and
    ``storeless`` is (ss_sold_date_sk, net_profit) of sales with no store.
    Both are filtered on the day before they meet, and the per-day sum is
    partial before its one exchange.  Equals
    :func:`tillroll.plans.rankings.top_days_by_profit` over the sales the
    two tables came from.
    """
    days = (filter_date_range(summary, start, end).select("ss_sold_date_sk", "net_profit")
            .unionByName(filter_date_range(storeless, start, end)
                         .select("ss_sold_date_sk", "net_profit")))
    totals = days.groupBy("ss_sold_date_sk").agg(
        F.sum("net_profit").cast("decimal(28,2)").alias("net_profit"))
    return top_k_by_total(totals, "ss_sold_date_sk", "net_profit", k).select(
        "rank", "ss_sold_date_sk", "net_profit")


def top_items_from_summary(summary: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """(rank, ss_item_sk, quantity) of the best-selling k items in ``start..end``.

    ``summary`` is (ss_item_sk, ss_sold_date_sk, quantity).  Equals
    :func:`tillroll.plans.rankings.top_items_by_quantity` over the sales the
    summary was built from.
    """
    totals = (filter_date_range(summary, start, end).groupBy("ss_item_sk")
              .agg(F.sum("quantity").alias("quantity")))
    return top_k_by_total(totals, "ss_item_sk", "quantity", k).select(
        "rank", "ss_item_sk", "quantity")
