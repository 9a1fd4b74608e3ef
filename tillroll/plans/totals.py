"""Group totals over a range of day keys: what a report's totals folder holds.

Each works on any DataFrame with the typed sales columns, such as the
``store_sales_rows`` table or the output of the text scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.operators.aggregates import (sum_employees_by_store, sum_profit_by_date,
                                           sum_profit_by_store, sum_quantity_by_item)
from tillroll.operators.filters import drop_missing, filter_date_range, project_key_measure


def store_profit_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Net profit of every store with a sale in range: (ss_store_sk, net_profit)."""
    rows = filter_date_range(sales, start, end)
    rows = drop_missing(project_key_measure(rows, "ss_store_sk", "ss_net_profit"),
                        ["ss_store_sk", "ss_net_profit"])
    return sum_profit_by_store(rows)


def item_quantity_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Units sold of every item with a sale in range: (ss_item_sk, quantity)."""
    rows = filter_date_range(sales, start, end)
    rows = drop_missing(project_key_measure(rows, "ss_item_sk", "ss_quantity"),
                        ["ss_item_sk", "ss_quantity"])
    return sum_quantity_by_item(rows)


def daily_profit_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Net profit of every day in range with a sale: (ss_sold_date_sk, net_profit)."""
    rows = filter_date_range(sales, start, end)
    rows = drop_missing(project_key_measure(rows, "ss_sold_date_sk", "ss_net_profit"),
                        ["ss_sold_date_sk", "ss_net_profit"])
    return sum_profit_by_date(rows)


def store_employee_totals(store: DataFrame) -> DataFrame:
    """Employees per store key from the store dimension: (s_store_sk, employees)."""
    return sum_employees_by_store(store.select("s_store_sk", "s_number_employees"))


def store_day_profit_totals(sales: DataFrame) -> DataFrame:
    """Net profit per (store, day) over all days: (ss_store_sk, ss_sold_date_sk, net_profit).

    Any range's store or day ranking follows from this summary by summing
    its days, without rescanning the sales.
    """
    rows = drop_missing(sales.select("ss_store_sk", "ss_sold_date_sk", "ss_net_profit"),
                        ["ss_store_sk", "ss_sold_date_sk", "ss_net_profit"])
    return (rows.groupBy("ss_store_sk", "ss_sold_date_sk")
            .agg(exact_sum(F.col("ss_net_profit")).alias("net_profit")))


def item_day_quantity_totals(sales: DataFrame) -> DataFrame:
    """Units sold per (item, day) over all days: (ss_item_sk, ss_sold_date_sk, quantity).

    At most one row per item and day with a sale; any range's item ranking
    follows from it by summing its days, without rescanning the sales.
    """
    rows = drop_missing(sales.select("ss_item_sk", "ss_sold_date_sk", "ss_quantity"),
                        ["ss_item_sk", "ss_sold_date_sk", "ss_quantity"])
    return (rows.groupBy("ss_item_sk", "ss_sold_date_sk")
            .agg(F.sum(F.col("ss_quantity").cast("bigint")).alias("quantity")))


def storeless_day_profit_totals(sales: DataFrame) -> DataFrame:
    """Net profit per day of the sales with no store: (ss_sold_date_sk, net_profit).

    The store-by-day summary cannot hold these rows, yet a day's total counts
    them; together the two tables give every day's total.  One row per day.
    """
    rows = drop_missing(sales.where(F.col("ss_store_sk").isNull())
                        .select("ss_sold_date_sk", "ss_net_profit"),
                        ["ss_sold_date_sk", "ss_net_profit"])
    return sum_profit_by_date(rows)


__all__ = ["store_profit_totals", "item_quantity_totals", "daily_profit_totals",
           "store_employee_totals", "store_day_profit_totals", "item_day_quantity_totals",
           "storeless_day_profit_totals"]
