"""Jobs over a warehouse folder that holds the tables as Parquet.

Each function takes a session and the folder, reads the tables it needs
(``store_sales_rows``, ``store_rows``, ``store_sales_text``, ``store_text``,
``report_requests``), and runs one query with the default report parameters:
the top 20 groups over the whole sales span, day keys 2450815..2452640
(1998-01-01 to 2002-12-31).  Jobs that write folders write them under a new
folder in the shared checkpoint location and return what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import deliveries, ingest, rankings, reports, store_reports, totals
from tillroll.plans.approx import approx_top_items_by_quantity as _approx_items
from tillroll.plans.baskets import items_bought_together as _bought_together
from tillroll.plans.customers import customer_cohort_retention as _cohort_retention
from tillroll.plans.forecast import forecast_store_units as _forecast_units
from tillroll.plans.nightly import run_nightly_sales as _run_night
from tillroll.plans.outdated import find_outdated_reports as _outdated_reports
from tillroll.plans.repair import repair_sales_gaps as _repair_gaps
from tillroll.plans.requests import request_lines as _request_lines
from tillroll.plans.requests import run_report_requests as _run_requests
from tillroll.session import new_folder, path_exists
from tillroll.sources import tables
from tillroll.sources.sales_text import scan_store_sales_text as _scan_sales_text
from tillroll.sources.store_text import scan_store_text as _scan_store_text

# Default report parameters: k, and the inclusive day-key range.
DEFAULT_K = 20
DEFAULT_START = 2450815   # 1998-01-01
DEFAULT_END = 2452640     # 2002-12-31
# Reports count as served from the sales that had arrived by then.
DEFAULT_AS_OF = datetime.datetime(2002, 1, 1)
# Forecasts learn from the sales up to the cut and cover the days after it.
DEFAULT_CUT = 2452548     # 2002-09-30
DEFAULT_HORIZON = 91


def top_stores_by_profit(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                         start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Top k stores by net profit over the typed sales table."""
    return rankings.top_stores_by_profit(tables.store_sales_rows(spark, folder), k, start, end)


def top_items_by_quantity(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                          start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Top k items by units sold over the typed sales table."""
    return rankings.top_items_by_quantity(tables.store_sales_rows(spark, folder), k, start, end)


def top_days_by_profit(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                       start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Top k days by net profit over the typed sales table."""
    return rankings.top_days_by_profit(tables.store_sales_rows(spark, folder), k, start, end)


def store_profit_and_employees(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                               start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """First k stores by key with nonzero profit, beside their employees."""
    return rankings.store_profit_and_employees(tables.store_sales_rows(spark, folder),
                                               tables.store_rows(spark, folder), k, start, end)


def store_profit_employees_full(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                                end: int = DEFAULT_END) -> DataFrame:
    """Every store's profit beside its employees, stores missing on either side kept."""
    return rankings.store_profit_employees_full(tables.store_sales_rows(spark, folder),
                                                tables.store_rows(spark, folder), start, end)


def store_profit_totals(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                        end: int = DEFAULT_END) -> DataFrame:
    """Net profit of every store over the range."""
    return totals.store_profit_totals(tables.store_sales_rows(spark, folder), start, end)


def item_quantity_totals(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                         end: int = DEFAULT_END) -> DataFrame:
    """Units sold of every item over the range."""
    return totals.item_quantity_totals(tables.store_sales_rows(spark, folder), start, end)


def daily_profit_totals(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                        end: int = DEFAULT_END) -> DataFrame:
    """Net profit of every day in the range."""
    return totals.daily_profit_totals(tables.store_sales_rows(spark, folder), start, end)


def store_employee_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Employees per store key."""
    return totals.store_employee_totals(tables.store_rows(spark, folder))


def _summary(spark: SparkSession, folder: str, out: str, build) -> DataFrame:
    """The summary table at ``out``, built from the sales if no finished one is there."""
    if not path_exists(spark, f"{out}/_SUCCESS"):
        build(tables.store_sales_rows(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def store_day_profit_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Net profit per store and day: the table at ``out``, written there if it is missing."""
    out = out or new_folder(spark, "store_day_profit_totals")
    return _summary(spark, folder, out, totals.store_day_profit_totals)


def item_day_quantity_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Units sold per item and day: the table at ``out``, written there if it is missing."""
    out = out or new_folder(spark, "item_day_quantity_totals")
    return _summary(spark, folder, out, totals.item_day_quantity_totals)


def approx_top_items_by_quantity(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                 start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Approximate top k items by units sold, from one bounded-memory pass."""
    return _approx_items(tables.store_sales_rows(spark, folder), k, start, end)


def scan_store_sales_text(spark: SparkSession, folder: str) -> DataFrame:
    """The five report fields of every landed sales record with a day."""
    return _scan_sales_text(tables.store_sales_text(spark, folder))


def scan_store_text(spark: SparkSession, folder: str) -> DataFrame:
    """Store keys and employee counts of every landed store line."""
    return _scan_store_text(tables.store_text(spark, folder))


def quarantine_bad_sales_records(spark: SparkSession, folder: str,
                                 out: str | None = None) -> DataFrame:
    """Landed sales records that cannot be typed, with the reason, written to a table."""
    out = out or new_folder(spark, "sales_quarantine")
    return ingest.quarantine_sales_records(spark, tables.store_sales_text(spark, folder), out)


def ingest_store_sales_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed sales table with lineage from the landed lines; rejects quarantined."""
    out = out or new_folder(spark, "sales_ingest")
    return ingest.ingest_sales_text(spark, tables.store_sales_text(spark, folder), out)


def ingest_store_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed store table from the landed store lines; rejects quarantined."""
    out = out or new_folder(spark, "store_ingest")
    return ingest.ingest_store_text(spark, tables.store_text(spark, folder), out)


def report_top_stores_by_profit(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                start: int = DEFAULT_START, end: int = DEFAULT_END,
                                out: str | None = None) -> DataFrame:
    """Store ranking report job over the landed sales lines."""
    out = out or new_folder(spark, "report_top_stores_by_profit")
    return reports.report_top_stores_by_profit(spark, tables.store_sales_text(spark, folder),
                                               k, start, end, out)


def report_top_items_by_quantity(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                 start: int = DEFAULT_START, end: int = DEFAULT_END,
                                 out: str | None = None) -> DataFrame:
    """Item ranking report job over the landed sales lines."""
    out = out or new_folder(spark, "report_top_items_by_quantity")
    return reports.report_top_items_by_quantity(spark, tables.store_sales_text(spark, folder),
                                                k, start, end, out)


def report_top_days_by_profit(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                              start: int = DEFAULT_START, end: int = DEFAULT_END,
                              out: str | None = None) -> DataFrame:
    """Day ranking report job over the landed sales lines."""
    out = out or new_folder(spark, "report_top_days_by_profit")
    return reports.report_top_days_by_profit(spark, tables.store_sales_text(spark, folder),
                                             k, start, end, out)


def report_store_profit_employees(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                  start: int = DEFAULT_START, end: int = DEFAULT_END,
                                  out: str | None = None) -> DataFrame:
    """Store profit and employees report job over the landed sales and store lines."""
    out = out or new_folder(spark, "report_store_profit_employees")
    return reports.report_store_profit_employees(
        spark, tables.store_sales_text(spark, folder), tables.store_text(spark, folder),
        k, start, end, out)


def report_bundle_one_scan(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                           start: int = DEFAULT_START, end: int = DEFAULT_END,
                           out: str | None = None) -> DataFrame:
    """All four reports from one scan of the landed lines."""
    out = out or new_folder(spark, "report_bundle")
    return reports.report_bundle(spark, tables.store_sales_text(spark, folder),
                                 tables.store_text(spark, folder), k, start, end, out)


def run_report_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every distinct valid request of ``report_requests``, served from the typed tables."""
    out = out or new_folder(spark, "report_requests")
    return _run_requests(spark, tables.report_requests(spark, folder),
                         tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder),
                         out)


def report_request_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The report lines of every served request of ``report_requests``."""
    return _request_lines(run_report_requests(spark, folder, out))


def merge_store_day_totals(spark: SparkSession, folder: str,
                           table: str | None = None) -> DataFrame:
    """Store-by-day net profit table with every landed file merged into it once."""
    from tillroll.streaming.merge import merge_store_day_totals as merge
    table = table or new_folder(spark, "store_day_totals")
    return merge(spark, tables.store_sales_text(spark, folder), table)


def top_stores_from_store_day_summary(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                      start: int = DEFAULT_START, end: int = DEFAULT_END,
                                      summary: str | None = None) -> DataFrame:
    """Top k stores for a range, read from a written store-by-day summary table."""
    from tillroll.plans.summary import top_stores_from_summary
    table = store_day_profit_totals(spark, folder, summary)
    return top_stores_from_summary(table, k, start, end)


def storeless_day_profit_totals(spark: SparkSession, folder: str,
                                out: str | None = None) -> DataFrame:
    """Net profit per day of sales with no store: the table at ``out``, written if missing."""
    out = out or new_folder(spark, "storeless_day_profit_totals")
    return _summary(spark, folder, out, totals.storeless_day_profit_totals)


def top_days_from_store_day_summary(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                    start: int = DEFAULT_START, end: int = DEFAULT_END,
                                    summary: str | None = None,
                                    storeless: str | None = None) -> DataFrame:
    """Top k days for a range, read from the written store-by-day and storeless-day tables."""
    from tillroll.plans.summary import top_days_from_summary
    return top_days_from_summary(store_day_profit_totals(spark, folder, summary),
                                 storeless_day_profit_totals(spark, folder, storeless),
                                 k, start, end)


def store_profit_employees_from_store_day_summary(
        spark: SparkSession, folder: str, k: int = DEFAULT_K, start: int = DEFAULT_START,
        end: int = DEFAULT_END, summary: str | None = None) -> DataFrame:
    """First k stores by key with nonzero profit and their employees, from the written summary."""
    from tillroll.plans.summary import store_profit_employees_from_summary
    return store_profit_employees_from_summary(store_day_profit_totals(spark, folder, summary),
                                               tables.store_rows(spark, folder), k, start, end)


def top_items_from_item_day_summary(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                    start: int = DEFAULT_START, end: int = DEFAULT_END,
                                    summary: str | None = None) -> DataFrame:
    """Top k items for a range, read from a written item-by-day summary table."""
    from tillroll.plans.summary import top_items_from_summary
    return top_items_from_summary(item_day_quantity_totals(spark, folder, summary), k, start, end)


def items_bought_together(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                          start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Top k pairs of items by the number of receipts that hold both."""
    return _bought_together(tables.store_sales_rows(spark, folder), k, start, end)


def find_outdated_reports(spark: SparkSession, folder: str,
                          as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What sales that arrived after ``as_of`` changed in the requested reports."""
    return _outdated_reports(spark, tables.report_requests(spark, folder),
                             tables.store_sales_text(spark, folder), as_of)


def load_latest_sales_files(spark: SparkSession, folder: str,
                            table: str | None = None) -> DataFrame:
    """Typed sales table in which a file's latest delivery replaces earlier ones."""
    table = table or new_folder(spark, "latest_sales")
    return deliveries.load_latest_sales_files(spark, tables.store_sales_text(spark, folder), table)


def audit_sales_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """What every delivery of a landed sales file brought, and whether it was replaced."""
    return deliveries.audit_sales_deliveries(tables.store_sales_text(spark, folder))


def best_profit_run_per_store(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                              end: int = DEFAULT_END) -> DataFrame:
    """Each store's span of consecutive days with the highest net profit."""
    return store_reports.best_profit_run_per_store(tables.store_sales_rows(spark, folder),
                                                   start, end)


def profit_by_store_version(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                            end: int = DEFAULT_END) -> DataFrame:
    """Net profit per store version in force on the day of sale, beside its employees."""
    return store_reports.profit_by_store_version(tables.store_sales_rows(spark, folder),
                                                 tables.store_rows(spark, folder), start, end)


def profit_subtotals_by_market(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                               end: int = DEFAULT_END) -> DataFrame:
    """Net profit by company, division, market, store and month, with all subtotals."""
    return store_reports.profit_subtotals_by_market(tables.store_sales_rows(spark, folder),
                                                    tables.store_rows(spark, folder), start, end)


def store_scorecard_any_range(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                              end: int = DEFAULT_END, summary: str | None = None) -> DataFrame:
    """Every store's receipts, profit and customers in a range, from a written daily summary."""
    summary = summary or new_folder(spark, "store_day_scorecards")
    return store_reports.store_scorecard(
        _summary(spark, folder, summary, store_reports.store_day_scorecards), start, end)


def customer_cohort_retention(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                              end: int = DEFAULT_END) -> DataFrame:
    """How many customers of each first month came back in each later one."""
    return _cohort_retention(tables.store_sales_rows(spark, folder), start, end)


def repair_sales_gaps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed sales with their gaps filled, written as a table."""
    out = out or new_folder(spark, "repaired_sales")
    _repair_gaps(tables.store_sales_rows(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def forecast_store_units(spark: SparkSession, folder: str, cut: int = DEFAULT_CUT,
                         horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Units that every store is expected to sell on each day after ``cut``."""
    return _forecast_units(tables.store_sales_rows(spark, folder), cut, horizon)


def nightly_sales_run(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """The results of every request after the landed files went into the tables at ``home``."""
    home = home or new_folder(spark, "nightly_sales")
    return _run_night(spark, tables.store_sales_text(spark, folder),
                      tables.store_text(spark, folder), tables.report_requests(spark, folder),
                      home)
