"""Filling gaps in the typed sales from what the same receipt and line still tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT = "ss_ticket_number"
# The lines of one receipt share these.
SHARED = ["ss_sold_date_sk", "ss_sold_time_sk", "ss_customer_sk", "ss_store_sk"]


def repair_sales_gaps(sales: DataFrame) -> DataFrame:
    """``sales`` with the gaps filled that have only one possible value.

    A missing day, time, customer or store is taken from the other lines of the
    receipt, unless those disagree or have none either.  A missing net profit is
    what was paid less the wholesale cost, where that fits the column.  Values
    that are present never change, so a second repair changes nothing.

    Only lines with a gap are joined with their receipts, and only receipts with
    such a line are joined; all other lines stay where they are.
    """
    columns = sales.columns
    computed = (F.col("ss_net_paid") - F.col("ss_ext_wholesale_cost")).try_cast(
        sales.schema["ss_net_profit"].dataType)
    sales = sales.withColumn("ss_net_profit", F.coalesce("ss_net_profit", computed))
    gap = F.greatest(*[F.col(c).isNull() for c in SHARED])
    known = sales.groupBy(F.col(RECEIPT).alias("_receipt")).agg(
        F.bool_or(gap).alias("_gap"),
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in SHARED]).where("_gap")
    filled = sales.where(gap).join(known, F.col(RECEIPT) == F.col("_receipt"), "left").select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in SHARED else F.col(c) for c in columns])
    return sales.where(~gap).unionByName(filled)
