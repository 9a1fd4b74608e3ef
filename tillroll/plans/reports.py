"""Report jobs: from landed sales (and store) lines to a totals folder and a report folder.

Each job takes k, an inclusive range of day keys, the landed lines and an
output folder.  It refuses to start if the output folder exists, reads and
checks every in-range record before writing anything, then writes
``out/out1`` (every group's ``key TAB total``, ordered by key text) and
``out/out2`` (the report lines in report order).  The typed report rows are
returned.

The group totals are checkpointed once to the shared folder: the totals
folder, the ranking and the returned rows all read those saved totals, so
the sales are scanned once.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, total_text
from tillroll.functions.render import ranking_line, store_line
from tillroll.operators.aggregates import sum_employees_by_store
from tillroll.operators.filters import filter_nonzero_total
from tillroll.operators.joins import join_profit_employees
from tillroll.operators.topk import first_k_by_key, top_k_by_total
from tillroll.plans.totals import daily_profit_totals, item_quantity_totals, store_profit_totals
from tillroll.session import cut_lineage, path_exists
from tillroll.sources.sales_text import read_landed_lines, scan_report_fields
from tillroll.sources.store_text import scan_store_text
from tillroll.sources.totals_text import write_report, write_totals

TOTALS = "out1"
REPORT = "out2"


@dataclass(frozen=True)
class Ranking:
    """How one ranking report groups, measures and prints."""
    kind: str                      # store, item or day
    key: str                       # grouping column
    total: str                     # total column
    fields: tuple[str, ...]        # sales fields it reads besides the day
    totals: Callable[[DataFrame, int, int], DataFrame]
    money: bool

    def total_text(self, total: Column) -> Column:
        return total_text(total) if self.money else total.cast("string")


RANKINGS = {
    "top_stores_by_profit": Ranking("store", "ss_store_sk", "net_profit",
                                    ("ss_store_sk", "ss_net_profit"), store_profit_totals, True),
    "top_items_by_quantity": Ranking("item", "ss_item_sk", "quantity",
                                     ("ss_item_sk", "ss_quantity"), item_quantity_totals, False),
    "top_days_by_profit": Ranking("day", "ss_sold_date_sk", "net_profit",
                                  ("ss_net_profit",), daily_profit_totals, True),
}
RANKING_BY_KIND = {r.kind: r for r in RANKINGS.values()}


def _refuse_existing(spark: SparkSession, out: str) -> None:
    if path_exists(spark, out):
        raise FileExistsError(f"output folder exists: {out}")


def rank_totals(spec: Ranking, totals: DataFrame, k: int) -> DataFrame:
    """(rank, key, total, line) of the first k groups of a totals table."""
    ranked = top_k_by_total(totals, spec.key, spec.total, k)
    line = ranking_line(spec.kind, F.col(spec.key), spec.total_text(F.col(spec.total)))
    return ranked.select("rank", spec.key, spec.total, line.alias("line"))


def store_report_rows(profit: DataFrame, employees: DataFrame, k: int) -> DataFrame:
    """(rank, store_sk, net_profit, employees, line) of the store profit and employees report.

    ``profit`` is (store_sk, net_profit) per store with sales; ``employees``
    is (store_sk, employees).  Zero totals are dropped; a store missing from
    the dimension shows 0 employees.
    """
    joined = join_profit_employees(filter_nonzero_total(profit, "net_profit"), employees, "left")
    first = first_k_by_key(joined, "store_sk", k)
    line = store_line(F.col("store_sk"), F.col("net_profit"), F.col("employees"))
    return first.select("rank", "store_sk", "net_profit", "employees", line.alias("line"))


def employees_from_store_lines(store_lines: DataFrame) -> DataFrame:
    """(store_sk, employees) summed over landed store lines."""
    return (sum_employees_by_store(scan_store_text(store_lines))
            .withColumnRenamed("s_store_sk", "store_sk"))


def run_ranking_report(spark: SparkSession, report: str, sales_lines: DataFrame, k: int,
                       start: int, end: int, out: str) -> DataFrame:
    """Rank stores, items or days (``report`` names which) and write totals and report."""
    spec = RANKINGS[report]
    _refuse_existing(spark, out)
    records = scan_report_fields(sales_lines, start, end, list(spec.fields))
    totals = cut_lineage(spec.totals(records, start, end))
    write_totals(totals, spec.key, spec.total_text(F.col(spec.total)), f"{out}/{TOTALS}")
    ranked = rank_totals(spec, totals, k)
    write_report(ranked, "rank", f"{out}/{REPORT}")
    return ranked


def run_store_report(spark: SparkSession, sales_lines: DataFrame, store_lines: DataFrame,
                     k: int, start: int, end: int, out: str) -> DataFrame:
    """First k stores by key with nonzero profit and their employees; write totals and report."""
    _refuse_existing(spark, out)
    records = scan_report_fields(sales_lines, start, end, ["ss_store_sk", "ss_net_profit"])
    profit = cut_lineage(store_profit_totals(records, start, end))
    employees = cut_lineage(employees_from_store_lines(store_lines))
    write_totals(profit, "ss_store_sk", total_text(F.col("net_profit")), f"{out}/{TOTALS}")
    rows = store_report_rows(profit.withColumnRenamed("ss_store_sk", "store_sk"), employees, k)
    write_report(rows, "rank", f"{out}/{REPORT}")
    return rows


def report_top_stores_by_profit(spark, sales_lines, k, start, end, out) -> DataFrame:
    """(rank, ss_store_sk, net_profit, line) from landed lines, written to ``out``."""
    return run_ranking_report(spark, "top_stores_by_profit", sales_lines, k, start, end, out)


def report_top_items_by_quantity(spark, sales_lines, k, start, end, out) -> DataFrame:
    """(rank, ss_item_sk, quantity, line) from landed lines, written to ``out``."""
    return run_ranking_report(spark, "top_items_by_quantity", sales_lines, k, start, end, out)


def report_top_days_by_profit(spark, sales_lines, k, start, end, out) -> DataFrame:
    """(rank, ss_sold_date_sk, net_profit, line) from landed lines, written to ``out``."""
    return run_ranking_report(spark, "top_days_by_profit", sales_lines, k, start, end, out)


def report_store_profit_employees(spark, sales_lines, store_lines, k, start, end,
                                  out) -> DataFrame:
    """(rank, store_sk, net_profit, employees, line) from landed lines, written to ``out``."""
    return run_store_report(spark, sales_lines, store_lines, k, start, end, out)


BUNDLE_REPORTS = ("top_stores_by_profit", "top_items_by_quantity", "top_days_by_profit",
                  "store_profit_employees")


def report_bundle(spark: SparkSession, sales_lines: DataFrame, store_lines: DataFrame, k: int,
                  start: int, end: int, out: str) -> DataFrame:
    """All four reports from one scan of the sales lines and one of the store lines.

    Store, item and day totals come from a single aggregation: each in-range
    record is expanded into its three (kind, key, measure) rows and summed
    per (kind, key), so the sales are read once and shuffled once, after a
    map-side partial sum.  Everything is read and checked before anything is
    written; then ``out/<report>/out1`` and ``out/<report>/out2`` are written
    for each report.  Returns (report, rank, key, net_profit, quantity,
    employees, line).
    """
    _refuse_existing(spark, out)
    records = scan_report_fields(sales_lines, start, end,
                                 ["ss_item_sk", "ss_store_sk", "ss_quantity", "ss_net_profit"])
    no_money = F.lit(None).cast("decimal(18,2)")
    no_units = F.lit(None).cast("bigint")
    rows = F.array(
        F.struct(F.lit("store").alias("kind"), F.col("ss_store_sk").alias("key"),
                 F.col("ss_net_profit").alias("profit"), no_units.alias("units")),
        F.struct(F.lit("item").alias("kind"), F.col("ss_item_sk").alias("key"),
                 no_money.alias("profit"), F.col("ss_quantity").cast("bigint").alias("units")),
        F.struct(F.lit("day").alias("kind"), F.col("ss_sold_date_sk").cast("bigint").alias("key"),
                 F.col("ss_net_profit").alias("profit"), no_units.alias("units")),
    )
    stacked = records.select(F.explode(rows).alias("g")).select("g.*")
    counted = stacked.where(F.col("key").isNotNull()
                            & (F.col("profit").isNotNull() | F.col("units").isNotNull()))
    totals = cut_lineage(counted.groupBy("kind", "key").agg(
        exact_sum(F.col("profit")).alias("net_profit"), F.sum("units").alias("quantity")))
    employees = cut_lineage(employees_from_store_lines(store_lines))

    results = []
    for report in BUNDLE_REPORTS[:3]:
        spec = RANKINGS[report]
        group = (totals.where(F.col("kind") == spec.kind)
                 .select(F.col("key").cast("int" if spec.kind == "day" else "bigint")
                         .alias(spec.key), F.col(spec.total)))
        write_totals(group, spec.key, spec.total_text(F.col(spec.total)), f"{out}/{report}/{TOTALS}")
        ranked = rank_totals(spec, group, k)
        write_report(ranked, "rank", f"{out}/{report}/{REPORT}")
        results.append(ranked.select(
            F.lit(report).alias("report"), "rank", F.col(spec.key).cast("bigint").alias("key"),
            (F.col("net_profit") if spec.money else F.lit(None).cast("decimal(28,2)"))
            .alias("net_profit"),
            (F.lit(None).cast("bigint") if spec.money else F.col("quantity")).alias("quantity"),
            F.lit(None).cast("bigint").alias("employees"), "line"))
    profit = (totals.where(F.col("kind") == "store")
              .select(F.col("key").alias("store_sk"), "net_profit"))
    write_totals(profit, "store_sk", total_text(F.col("net_profit")),
                 f"{out}/store_profit_employees/{TOTALS}")
    store_rows = store_report_rows(profit, employees, k)
    write_report(store_rows, "rank", f"{out}/store_profit_employees/{REPORT}")
    results.append(store_rows.select(
        F.lit("store_profit_employees").alias("report"), "rank", F.col("store_sk").alias("key"),
        "net_profit", F.lit(None).cast("bigint").alias("quantity"), "employees", "line"))
    bundle = results[0]
    for r in results[1:]:
        bundle = bundle.unionByName(r)
    return bundle


def main(argv: list[str] | None = None) -> None:
    """Command line: ``REPORT K START END SALES_PATH... OUT [--store PATH...]``.

    Reads raw landed text files.  REPORT is one of top_stores_by_profit,
    top_items_by_quantity, top_days_by_profit, store_profit_employees or
    bundle.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("report", choices=list(RANKINGS) + ["store_profit_employees", "bundle"])
    parser.add_argument("k", type=int)
    parser.add_argument("start", type=int)
    parser.add_argument("end", type=int)
    parser.add_argument("paths", nargs="+", help="sales files or folders, then the output folder")
    parser.add_argument("--store", nargs="*", default=[], help="store dimension files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"report {args.report}").getOrCreate()
    sales_paths, out = args.paths[:-1], args.paths[-1]
    sales = read_landed_lines(spark, sales_paths)
    if args.report in RANKINGS:
        run_ranking_report(spark, args.report, sales, args.k, args.start, args.end, out)
        return
    if not args.store:
        parser.error("--store is required for this report")
    store = read_landed_lines(spark, args.store)
    if args.report == "bundle":
        report_bundle(spark, sales, store, args.k, args.start, args.end, out)
    else:
        run_store_report(spark, sales, store, args.k, args.start, args.end, out)


if __name__ == "__main__":
    main()
