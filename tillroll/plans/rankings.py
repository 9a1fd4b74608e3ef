"""The four reports over typed sales and store tables, as typed DataFrames.

* :func:`top_stores_by_profit` - top k stores by net profit in a day range
* :func:`top_items_by_quantity` - top k items by units sold in a day range
* :func:`top_days_by_profit` - top k days by net profit in a day range
* :func:`store_profit_and_employees` - first k stores by key with nonzero
  profit in a day range, beside their employee count
* :func:`store_profit_employees_full` - every store on either side, no limit

Plans: scan with the day filter pushed into Parquet, partial and final sum
around one hash exchange, then ``TakeOrderedAndProject``.  The store reports
stack the in-range sales rows with the store rows and sum both in that one
aggregation, so they need no join and no second exchange.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import sum_profit_and_employees
from tillroll.operators.filters import (drop_missing, filter_date_range, filter_nonzero_total,
                                        project_key_measure)
from tillroll.operators.topk import first_k_by_key, top_k_by_total
from tillroll.plans.totals import daily_profit_totals, item_quantity_totals, store_profit_totals
from tillroll.schemas import TOTAL_MONEY


def top_stores_by_profit(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """(rank, ss_store_sk, net_profit): best stores first, ties by key text."""
    ranked = top_k_by_total(store_profit_totals(sales, start, end), "ss_store_sk", "net_profit", k)
    return ranked.select("rank", "ss_store_sk", "net_profit")


def top_items_by_quantity(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """(rank, ss_item_sk, quantity): best-selling items first, ties by key text."""
    ranked = top_k_by_total(item_quantity_totals(sales, start, end), "ss_item_sk", "quantity", k)
    return ranked.select("rank", "ss_item_sk", "quantity")


def top_days_by_profit(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """(rank, ss_sold_date_sk, net_profit): best days first, ties by key text."""
    ranked = top_k_by_total(daily_profit_totals(sales, start, end), "ss_sold_date_sk",
                            "net_profit", k)
    return ranked.select("rank", "ss_sold_date_sk", "net_profit")


def _profit_and_employees(sales: DataFrame, store: DataFrame, start: int,
                          end: int) -> DataFrame:
    """(store_sk, net_profit, employees) per store, either side null where absent."""
    rows = filter_date_range(sales, start, end)
    rows = drop_missing(project_key_measure(rows, "ss_store_sk", "ss_net_profit"),
                        ["ss_store_sk", "ss_net_profit"])
    return sum_profit_and_employees(rows, store)


def _zero_if_absent(df: DataFrame) -> DataFrame:
    return df.select(
        "store_sk",
        F.coalesce(F.col("net_profit"), F.lit(Decimal("0.00")).cast(TOTAL_MONEY))
        .cast(TOTAL_MONEY).alias("net_profit"),
        F.coalesce(F.col("employees"), F.lit(0).cast("bigint")).alias("employees"))


def store_profit_and_employees(sales: DataFrame, store: DataFrame, k: int, start: int,
                               end: int) -> DataFrame:
    """(rank, store_sk, net_profit, employees): first k stores by key with nonzero profit.

    Stores without sales in range never appear; stores missing from the
    dimension show 0 employees.
    """
    with_sales = filter_nonzero_total(_profit_and_employees(sales, store, start, end),
                                      "net_profit")
    return first_k_by_key(_zero_if_absent(with_sales), "store_sk", k).select(
        "rank", "store_sk", "net_profit", "employees")


def store_profit_employees_full(sales: DataFrame, store: DataFrame, start: int,
                                end: int) -> DataFrame:
    """(store_sk, net_profit, employees) for every store with sales or employees.

    Both sides come from one stacked aggregation; a missing side is 0.
    """
    return _zero_if_absent(_profit_and_employees(sales, store, start, end))


__all__ = ["top_stores_by_profit", "top_items_by_quantity", "top_days_by_profit",
           "store_profit_and_employees", "store_profit_employees_full"]
