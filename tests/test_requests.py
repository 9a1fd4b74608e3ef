"""Serving report requests: each request equals its own query; reruns resume."""

from __future__ import annotations

import os
from datetime import datetime

from tests.conftest import data_dir
from tillroll.plans import rankings
from tillroll.plans.requests import clean_requests, read_served, run_report_requests
from tillroll.sources import tables
from tillroll.streaming.snapshots import version_path

SCHEMA = ("request_id bigint, report string, k int, start_date_sk int, end_date_sk int, "
          "requested_at timestamp")


def requests_df(spark, rows):
    at = datetime(2003, 1, 1)
    return spark.createDataFrame([r + (at,) for r in rows], SCHEMA)


# Made-up requests covering every report, dirty names, copies and invalid ones.
REQUESTS = [
    (1, "top_stores_by_profit", 5, 2450815, 2451179),
    (2, " TOP_ITEMS_BY_QUANTITY ", 7, 2451000, 2451100),
    (3, "top_days_by_profit", 4, 2450815, 2452640),
    (4, "store_profit_employees", 6, 2451200, 2451600),
    (4, "store_profit_employees", 6, 2451200, 2451600),
    (5, "top_customers_by_profit", 5, 2450815, 2451179),
    (6, "top_stores_by_profit", 0, 2450815, 2451179),
    (7, "top_stores_by_profit", None, 2450815, 2451179),
    (8, "top_stores_by_profit", 5, 2451179, 2450815),
    (9, "top_items_by_quantity", 1_000_000, 2451001, 2451001),
    (10, "top_stores_by_profit", 3, 2000000, 2000100),
    (11, "top_days_by_profit", 10, 2400000, 2500000),
]


def expected(spark, sales, store, rows):
    want = []
    seen = set()
    for rid, report, k, s, e in rows:
        name = report.strip().lower()
        if rid in seen or k is None or k <= 0 or s > e:
            continue
        seen.add(rid)
        if name == "top_stores_by_profit":
            df = rankings.top_stores_by_profit(sales, k, s, e)
            want += [(rid, name, r[0], r[1], r[2], None, None) for r in df.collect()]
        elif name == "top_items_by_quantity":
            df = rankings.top_items_by_quantity(sales, k, s, e)
            want += [(rid, name, r[0], r[1], None, r[2], None) for r in df.collect()]
        elif name == "top_days_by_profit":
            df = rankings.top_days_by_profit(sales, k, s, e)
            want += [(rid, name, r[0], r[1], r[2], None, None) for r in df.collect()]
        elif name == "store_profit_employees":
            df = rankings.store_profit_and_employees(sales, store, k, s, e)
            want += [(rid, name, r[0], r[1], r[2], None, r[3]) for r in df.collect()]
    return sorted(want, key=repr)


def test_requests_equal_their_queries(spark, scratch):
    folder = data_dir("sf0.01")
    sales, store = tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder)
    got = run_report_requests(spark, requests_df(spark, REQUESTS), sales, store,
                              os.path.join(scratch, "out"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(spark, sales, store,
                                                                          REQUESTS)


def test_later_run_adds_only_new_requests(spark, scratch):
    folder = data_dir("sf0.001")
    sales, store = tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder)
    out = os.path.join(scratch, "out")
    run_report_requests(spark, requests_df(spark, REQUESTS[:3]), sales, store, out)
    got = run_report_requests(spark, requests_df(spark, REQUESTS), sales, store, out)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(spark, sales, store,
                                                                          REQUESTS)


def test_rerun_replaces_what_a_stopped_run_left(spark, scratch):
    folder = data_dir("sf0.001")
    sales, store = tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder)
    out = os.path.join(scratch, "out")
    run_report_requests(spark, requests_df(spark, REQUESTS[:3]), sales, store, out)
    run_report_requests(spark, requests_df(spark, REQUESTS), sales, store, out)
    # As if the second run had been stopped after its rows were written, but before the end.
    second = version_path(out, 2)
    os.remove(os.path.join(second, "_SUCCESS"))
    os.makedirs(os.path.join(second, "_temporary", "0"))
    assert {r["request_id"] for r in read_served(spark, out).collect()} == {1, 2, 3}
    got = run_report_requests(spark, requests_df(spark, REQUESTS), sales, store, out)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(spark, sales, store,
                                                                          REQUESTS)


def test_rerun_after_a_first_write_that_never_finished(spark, scratch):
    folder = data_dir("sf0.001")
    sales, store = tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder)
    out = os.path.join(scratch, "out")
    os.makedirs(os.path.join(version_path(out, 1), "_temporary", "0"))
    got = run_report_requests(spark, requests_df(spark, REQUESTS[:4]), sales, store, out)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(spark, sales, store,
                                                                          REQUESTS[:4])


def test_only_invalid_requests_give_no_rows(spark, scratch):
    folder = data_dir("sf0.001")
    sales, store = tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder)
    got = run_report_requests(spark, requests_df(spark, REQUESTS[5:9]), sales, store,
                              os.path.join(scratch, "out"))
    assert got.columns == ["request_id", "report", "rank", "key", "net_profit", "quantity",
                           "employees"]
    assert got.count() == 0


def test_clean_requests(spark):
    ids = sorted(r["request_id"] for r in clean_requests(requests_df(spark, REQUESTS)).collect())
    assert ids == [1, 2, 3, 4, 9, 10, 11]


def test_requests_of_some_kinds_over_a_narrow_span(spark, scratch):
    folder = data_dir("sf0.01")
    sales, store = tables.store_sales_rows(spark, folder), tables.store_rows(spark, folder)
    # Made-up requests: no item report, ranges inside one season, odd block boundaries.
    rows = [(21, "top_days_by_profit", 5, 2451003, 2451077),
            (22, "store_profit_employees", 4, 2451010, 2451011),
            (23, "top_stores_by_profit", 3, 2451077, 2451077)]
    got = run_report_requests(spark, requests_df(spark, rows), sales, store,
                              os.path.join(scratch, "out"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(spark, sales, store,
                                                                          rows)
