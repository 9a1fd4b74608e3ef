"""Rankings from the written summaries equal rankings from the sales; request lines render."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from tests import golden as g
from tests.conftest import data_dir
from tillroll import warehouse
from tillroll.plans import rankings
from tillroll.plans.requests import request_lines, run_report_requests
from tillroll.plans.summary import (store_profit_employees_from_summary, top_days_from_summary,
                                   top_items_from_summary, top_stores_from_summary)
from tillroll.plans.totals import (item_day_quantity_totals, store_day_profit_totals,
                                  storeless_day_profit_totals)
from tillroll.sources import tables

REQUEST_SCHEMA = ("request_id bigint, report string, k int, start_date_sk int, end_date_sk int, "
                  "requested_at timestamp")


def ordered(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_storeless_days_hold_only_sales_without_a_store(spark):
    got = sorted(tuple(r) for r in storeless_day_profit_totals(g.sales_rows(spark)).collect())
    assert got == [(2451001, Decimal("11.11"))]


def test_top_days_from_summary_counts_storeless_sales(spark):
    sales = g.sales_rows(spark)
    df = top_days_from_summary(store_day_profit_totals(sales), storeless_day_profit_totals(sales),
                               g.K, g.START, g.END)
    assert ordered(df, "ss_sold_date_sk", "net_profit") == g.TOP_DAYS


def test_summary_rankings_equal_sales_rankings(spark, scratch):
    folder = data_dir("sf0.01")
    sales = tables.store_sales_rows(spark, folder)
    for k, start, end in [(20, 2450815, 2452640), (5, 2451100, 2451130), (3, 2451000, 2451000),
                          (4, 2451179, 2450815)]:
        days = warehouse.top_days_from_store_day_summary(
            spark, folder, k, start, end, summary=os.path.join(scratch, f"s{k}{start}"),
            storeless=os.path.join(scratch, f"n{k}{start}"))
        want = rankings.top_days_by_profit(sales, k, start, end)
        assert [tuple(r) for r in days.orderBy("rank").collect()] == \
            [tuple(r) for r in want.orderBy("rank").collect()]
        stores = top_stores_from_summary(store_day_profit_totals(sales), k, start, end)
        want = rankings.top_stores_by_profit(sales, k, start, end)
        assert [tuple(r) for r in stores.orderBy("rank").collect()] == \
            [tuple(r) for r in want.orderBy("rank").collect()]
        items = top_items_from_summary(item_day_quantity_totals(sales), k, start, end)
        want = rankings.top_items_by_quantity(sales, k, start, end)
        assert [tuple(r) for r in items.orderBy("rank").collect()] == \
            [tuple(r) for r in want.orderBy("rank").collect()]
        store = tables.store_rows(spark, folder)
        listed = store_profit_employees_from_summary(store_day_profit_totals(sales), store, k,
                                                     start, end)
        want = rankings.store_profit_and_employees(sales, store, k, start, end)
        assert [tuple(r) for r in listed.orderBy("rank").collect()] == \
            [tuple(r) for r in want.orderBy("rank").collect()]


def test_top_items_from_summary_on_the_fixture(spark):
    df = top_items_from_summary(item_day_quantity_totals(g.sales_rows(spark)), g.K, g.START,
                                g.END)
    assert ordered(df, "ss_item_sk", "quantity") == g.TOP_ITEMS


def test_store_report_from_summary_on_the_fixture(spark):
    sales = g.sales_rows(spark)
    df = store_profit_employees_from_summary(store_day_profit_totals(sales), g.store_rows(spark),
                                             g.K, g.START, g.END)
    assert ordered(df, "store_sk", "net_profit", "employees") == g.STORE_REPORT


def test_request_lines_render_as_the_report_jobs(spark, scratch):
    at = datetime(2003, 1, 1)
    # Made-up requests, one per report, over the fixture's range.
    names = ["top_stores_by_profit", "top_items_by_quantity", "top_days_by_profit",
             "store_profit_employees"]
    requests = spark.createDataFrame(
        [(i, name, g.K, g.START, g.END, at) for i, name in enumerate(names)], REQUEST_SCHEMA)
    rows = run_report_requests(spark, requests, g.sales_rows(spark), g.store_rows(spark),
                               os.path.join(scratch, "out"))
    lines = {(r["report"], r["rank"]): r["line"] for r in request_lines(rows).collect()}
    for name, first in g.FIRST_LINES.items():
        assert lines[(name, 1)] == first
    assert lines[("top_days_by_profit", 3)] == "ss_sold_date_sk_2451002    |  \t-125.35"
    assert lines[("store_profit_employees", 2)] == "7\t|    -75.10           |  0"
    assert len(lines) == len(g.TOP_STORES) + len(g.TOP_ITEMS) + len(g.TOP_DAYS) + len(
        g.STORE_REPORT)
