"""Reports that sales landed since have outdated.

A report was served from the sales that had arrived by then.  The landed lines are
read once and summed per group, day and whether they arrived later.  The earlier
sums give the old results, all sums give the new ones, and both are compared.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.requests import block_sums, clean_requests, daily_sums, ranked_totals, request_span
from tillroll.session import cut_lineage
from tillroll.sources.sales_text import classify_sales_records, typed_sales

SCHEMA = ("request_id bigint, report string, key bigint, old_rank int, new_rank int, "
          "old_total decimal(28,2), new_total decimal(28,2)")


def find_outdated_reports(spark: SparkSession, requests: DataFrame, lines: DataFrame,
                          as_of: datetime.datetime) -> DataFrame:
    """What changed in each requested report after ``as_of``.

    Returns one row for each request and key whose rank or total differs, or that
    only one of the results has; the missing side is null.  Totals are net profit,
    or units sold for items.  Malformed landed records count in neither result.
    """
    pending = cut_lineage(clean_requests(requests))
    if pending.isEmpty():
        return spark.createDataFrame([], SCHEMA)
    kinds, days, levels = request_span(pending)
    sales = typed_sales(classify_sales_records(lines)).withColumn(
        "late", F.col("arrived_at") > F.lit(as_of).cast("timestamp_ntz"))
    sums = cut_lineage(daily_sums(sales, kinds, days, by=("late",)))

    def results(daily: DataFrame, name: str) -> DataFrame:
        by_key = daily.groupBy("kind", "key", "day").agg(
            F.sum("net_profit").alias("net_profit"), F.sum("quantity").alias("quantity"))
        blocks = cut_lineage(block_sums(by_key.repartition("kind", "key"), levels))
        total = F.when(F.col("report") == "top_items_by_quantity", F.col("quantity").cast(
            "decimal(28,2)")).otherwise(F.col("net_profit"))
        return ranked_totals(pending, blocks, levels).select(
            "request_id", "report", "key", F.col("rank").alias(f"{name}_rank"),
            total.alias(f"{name}_total"))

    both = results(sums.where("not late"), "old").join(
        results(sums, "new"), ["request_id", "report", "key"], "full")
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_total").eqNullSafe(
        F.col("new_total"))
    return both.where(~same).select("request_id", "report", "key", "old_rank", "new_rank",
                                    "old_total", "new_total")
