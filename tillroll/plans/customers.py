"""Reports on how customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.operators.filters import filter_date_range
from tillroll.plans.store_reports import date_of_day


def customer_cohort_retention(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Customers by the month of their first purchase in the range, and when they came back.

    Returns cohort (such as 199801), months_later, customers (how many of the
    cohort bought in that month) and their net_profit.  Sales without a customer
    don't count; purchases before ``start`` are not looked at.

    Sales are summed per customer and month first, so a customer is at most one
    row for each month of the range from there on, however much they buy.
    """
    date = date_of_day(F.col("ss_sold_date_sk"))
    monthly = filter_date_range(sales, start, end).where("ss_customer_sk is not null").groupBy(
        "ss_customer_sk", (F.year(date) * 12 + F.month(date) - 1).alias("month")).agg(
        exact_sum(F.col("ss_net_profit")).alias("net_profit"))
    first = F.min("month").over(Window.partitionBy("ss_customer_sk"))
    return monthly.withColumn("first", first).groupBy(
        "first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("net_profit").alias("net_profit")).select(
        (F.floor(F.col("first") / 12) * 100 + F.col("first") % 12 + 1).cast("int").alias("cohort"),
        "months_later", "customers",
        F.coalesce("net_profit", F.lit(0)).cast("decimal(28,2)").alias("net_profit"))
