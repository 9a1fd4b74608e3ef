"""The hand-worked fixture: typed queries, text scans and report lines."""

from __future__ import annotations

import os

from tests import golden as g
from tillroll.plans import rankings, reports


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_top_stores(spark):
    df = rankings.top_stores_by_profit(g.sales_rows(spark), g.K, g.START, g.END)
    assert rows(df, "ss_store_sk", "net_profit") == g.TOP_STORES
    assert [r["rank"] for r in df.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_top_items_tie_breaks_on_key_text(spark):
    df = rankings.top_items_by_quantity(g.sales_rows(spark), g.K, g.START, g.END)
    assert rows(df, "ss_item_sk", "quantity") == g.TOP_ITEMS


def test_top_days(spark):
    df = rankings.top_days_by_profit(g.sales_rows(spark), g.K, g.START, g.END)
    assert rows(df, "ss_sold_date_sk", "net_profit") == g.TOP_DAYS


def test_full_join_keeps_both_sides(spark):
    df = rankings.store_profit_employees_full(g.sales_rows(spark), g.store_rows(spark),
                                              g.START, g.END)
    got = [tuple(r) for r in df.orderBy("store_sk").collect()]
    assert got == g.FULL


def test_store_profit_and_employees(spark):
    df = rankings.store_profit_and_employees(g.sales_rows(spark), g.store_rows(spark), g.K,
                                             g.START, g.END)
    assert rows(df, "store_sk", "net_profit", "employees") == g.STORE_REPORT


def test_k_two(spark):
    sales, store = g.sales_rows(spark), g.store_rows(spark)
    top = rankings.top_stores_by_profit(sales, 2, g.START, g.END)
    assert [r[0] for r in rows(top, "ss_store_sk")] == [1, 10]
    first = rankings.store_profit_and_employees(sales, store, 2, g.START, g.END)
    assert [r[0] for r in rows(first, "store_sk")] == [1, 7]


def test_report_jobs_from_text(spark, scratch):
    sales, store = g.sales_lines(spark), g.store_lines(spark)
    expected = {"top_stores_by_profit": g.TOP_STORES, "top_items_by_quantity": g.TOP_ITEMS,
                "top_days_by_profit": g.TOP_DAYS}
    for name, want in expected.items():
        out = os.path.join(scratch, name)
        df = reports.run_ranking_report(spark, name, sales, g.K, g.START, g.END, out)
        key, total = reports.RANKINGS[name].key, reports.RANKINGS[name].total
        assert rows(df, key, total) == want
        lines = spark.read.text(f"{out}/out2").collect()
        assert lines[0]["value"] == g.FIRST_LINES[name]
        assert len(lines) == len(want)
    out = os.path.join(scratch, "store")
    df = reports.run_store_report(spark, sales, store, g.K, g.START, g.END, out)
    assert rows(df, "store_sk", "net_profit", "employees") == g.STORE_REPORT
    assert spark.read.text(f"{out}/out2").first()["value"] == g.FIRST_LINES["store_profit_employees"]


def test_report_lines_in_order(spark, scratch):
    out = os.path.join(scratch, "stores")
    reports.run_ranking_report(spark, "top_stores_by_profit", g.sales_lines(spark), g.K,
                               g.START, g.END, out)
    lines = [r["value"] for r in spark.read.text(f"{out}/out2").collect()]
    assert lines == [
        "ss_store_sk_1          |        \t80.25",
        "ss_store_sk_10         |       \t50.0",
        "ss_store_sk_9          |        \t50.0",
        "ss_store_sk_4          |        \t0.0",
        "ss_store_sk_7          |        \t-75.1",
    ]
    totals = [r["value"] for r in spark.read.text(f"{out}/out1").collect()]
    assert totals == ["1\t80.25", "10\t50.0", "4\t0.0", "7\t-75.1", "9\t50.0"]


def test_bundle_equals_the_four_reports(spark, scratch):
    sales, store = g.sales_lines(spark), g.store_lines(spark)
    bundle = reports.report_bundle(spark, sales, store, g.K, g.START, g.END,
                                   os.path.join(scratch, "bundle"))
    got = {}
    for r in bundle.collect():
        got.setdefault(r["report"], []).append((r["rank"], r["key"], r["net_profit"],
                                                r["quantity"], r["employees"], r["line"]))
    assert [(k, t) for _, k, t, _, _, _ in sorted(got["top_stores_by_profit"])] == g.TOP_STORES
    assert [(k, q) for _, k, _, q, _, _ in sorted(got["top_items_by_quantity"])] == g.TOP_ITEMS
    assert [(k, t) for _, k, t, _, _, _ in sorted(got["top_days_by_profit"])] == g.TOP_DAYS
    assert [(k, t, e) for _, k, t, _, e, _ in sorted(got["store_profit_employees"])] == \
        g.STORE_REPORT
    for name in reports.BUNDLE_REPORTS:
        first = spark.read.text(os.path.join(scratch, "bundle", name, "out2")).first()["value"]
        assert first == g.FIRST_LINES[name]
