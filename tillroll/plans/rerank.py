"""Second-stage jobs that start from an already written totals folder.

A report rerun with another k, or the store report for a range whose store
totals exist, reads the small totals folder instead of rescanning sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import round_half_up_cents
from tillroll.plans.reports import (RANKING_BY_KIND, employees_from_store_lines, rank_totals,
                                    store_report_rows)
from tillroll.session import path_exists
from tillroll.sources.totals_text import scan_exact_totals, scan_totals, write_report


def rerank_saved_totals(spark: SparkSession, totals_path: str, kind: str, k: int,
                        report_path: str | None = None) -> DataFrame:
    """(rank, key, total, line) of the first k groups of a saved totals folder.

    ``kind`` is store, item or day and picks the line layout; items print
    whole units.  Totals are rounded to cents with halves upward on reading.
    With ``report_path`` the lines are written there, refusing an existing
    folder.
    """
    spec = RANKING_BY_KIND[kind]
    if report_path is not None and path_exists(spark, report_path):
        raise FileExistsError(f"report folder exists: {report_path}")
    saved = scan_totals(spark, totals_path)
    total = F.col("total") if spec.money else F.col("total").cast("bigint")
    groups = saved.select(F.col("key").alias(spec.key), total.alias(spec.total))
    ranked = rank_totals(spec, groups, k).select(
        "rank", F.col(spec.key).alias("key"),
        F.col(spec.total).cast("decimal(28,2)").alias("total"), "line")
    if report_path is not None:
        write_report(ranked, "rank", report_path)
    return ranked


def join_saved_totals_with_employees(spark: SparkSession, totals_path: str,
                                     store_lines: DataFrame, k: int,
                                     report_path: str | None = None) -> DataFrame:
    """(rank, store_sk, net_profit, employees, line) from saved store totals and store lines.

    Stores with a zero rounded total are dropped, so only stores of the
    totals folder can appear; those missing from the store lines show 0
    employees.  With ``report_path`` the lines are written there, refusing an
    existing folder.
    """
    if report_path is not None and path_exists(spark, report_path):
        raise FileExistsError(f"report folder exists: {report_path}")
    profit = scan_totals(spark, totals_path).select(F.col("key").alias("store_sk"),
                                                    F.col("total").alias("net_profit"))
    rows = store_report_rows(profit, employees_from_store_lines(store_lines), k)
    if report_path is not None:
        write_report(rows, "rank", report_path)
    return rows


def compare_saved_totals(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """(key, old_total, new_total, difference) for every key on which two totals folders differ.

    Lines of one folder whose keys are the same number add up before they are
    rounded to cents.  A folder without the key has a null total, which counts as
    0 in the difference, new less old.  Both folders are summed in one shuffle.
    """
    stacked = scan_exact_totals(spark, old_path).withColumnRenamed("total", "old").unionByName(
        scan_exact_totals(spark, new_path).withColumnRenamed("total", "new"),
        allowMissingColumns=True)
    sums = stacked.groupBy("key").agg(*[
        round_half_up_cents(F.sum(side)).alias(f"{side}_total") for side in ("old", "new")])
    zero = F.lit(0).cast("decimal(28,2)")
    difference = F.coalesce("new_total", zero) - F.coalesce("old_total", zero)
    return sums.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).select(
        "key", "old_total", "new_total", difference.cast("decimal(28,2)").alias("difference"))
