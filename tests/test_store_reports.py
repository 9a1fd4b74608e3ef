"""Item pairs, outdated reports, compared totals and scorecards against plain Python."""

from __future__ import annotations

import datetime
import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import warehouse
from tillroll.plans import baskets
from tillroll.plans.ingest import ingest_sales_text
from tillroll.plans.outdated import find_outdated_reports
from tillroll.plans.requests import run_report_requests
from tillroll.plans.rerank import compare_saved_totals
from tillroll.plans.store_reports import store_day_scorecards, store_scorecard
from tillroll.sources import tables

START, END = warehouse.DEFAULT_START, warehouse.DEFAULT_END


@pytest.mark.parametrize("k", [0, 1, 3, 50])
def test_item_pairs_match_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(baskets, "FREQUENT_ITEMS", 4)
    monkeypatch.setattr(baskets, "ITEMS_AT_ONCE", 3)
    receipts = {1: range(1, 13), 2: [1, 2, 10], 3: [1, 2, 9], 4: [10, 9], 5: [9], 6: [2, 2, 10]}
    rows = [(t, i, START) for t, items in receipts.items() for i in items] * 2
    rows += [(7, None, START), (7, 1, START), (2, 5, None), (2, 6, END + 1)]
    sales = spark.createDataFrame(
        rows, "ss_ticket_number bigint, ss_item_sk bigint, ss_sold_date_sk int")
    pairs = Counter(p for items in receipts.values() for p in combinations(sorted(set(items)), 2))
    items = Counter(i for t in receipts.values() for i in set(t)) + Counter([1])
    ranked = sorted(pairs, key=lambda p: (-pairs[p], str(p[0]), str(p[1])))[:k]
    got = baskets.items_bought_together(sales, k, START, END).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(n, *p, pairs[p], items[p[0]], items[p[1]])
                                       for n, p in enumerate(ranked, 1)]
    assert baskets.items_bought_together(sales, k, END, START).count() == 0


def test_outdated_reports_are_the_difference_of_two_runs(spark, scratch):
    folder = data_dir("sf0.01")
    lines = tables.store_sales_text(spark, folder)
    requests, store = tables.report_requests(spark, folder), tables.store_rows(spark, folder)
    first, last = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    sales = ingest_sales_text(spark, lines, os.path.join(scratch, "sales"))

    def served(arrived, name):
        rows = run_report_requests(spark, requests, arrived, store, os.path.join(scratch, name))
        return {(r.request_id, r.report, r.key): (r.rank, r.net_profit if r.quantity is None
                                                  else Decimal(r.quantity)) for r in rows.collect()}

    def found(as_of):
        return {tuple(r)[:3]: tuple(r)[3:] for r in find_outdated_reports(
            spark, requests, lines, as_of).collect()}

    as_of, none = datetime.datetime(2001, 1, 1), (None, None)
    old = served(sales.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp_ntz")), "old")
    new = served(sales, "new")
    want = {key: (old.get(key, none), new.get(key, none)) for key in old.keys() | new.keys()}
    assert found(as_of) == {key: (a[0], b[0], a[1], b[1]) for key, (a, b) in want.items() if a != b}
    assert found(last) == {}
    assert found(first - datetime.timedelta(days=1)) == {
        key: (None, rank, None, total) for key, (rank, total) in new.items()}


def test_compared_totals_list_every_difference(spark, scratch):
    folders = []
    for name, lines in (("old", ["07\t1.004", "7\t0.004", "8\t0.00", "9\t1.2E3", "10 -0.125"]),
                        ("new", ["10\t-0.12", "9\t1200", "7\t1.01", "11\t5"])):
        folders.append(os.path.join(scratch, name))
        spark.createDataFrame([(v,) for v in lines], "value string").write.text(folders[-1])
    old, new = folders
    want = {8: ("0.00", None, "0.00"), 11: (None, "5.00", "5.00")}
    got = {r.key: tuple(None if v is None else str(v) for v in tuple(r)[1:])
           for r in compare_saved_totals(spark, old, new).collect()}
    assert got == want
    swapped = {r.key: (r.new_total, r.old_total, -r.difference)
               for r in compare_saved_totals(spark, new, old).collect()}
    assert swapped == {k: tuple(None if v is None else Decimal(v) for v in w)
                       for k, w in want.items()}
    assert compare_saved_totals(spark, old, old).count() == 0


def test_scorecards_are_within_their_bounds(spark, scratch):
    sales = tables.store_sales_rows(spark, data_dir("sf0.1"))
    path = os.path.join(scratch, "summary")
    store_day_scorecards(sales).write.parquet(path)
    start, end = START + 100, END - 400
    receipts, customers = defaultdict(Decimal), defaultdict(set)
    for r in sales.select("ss_store_sk", "ss_sold_date_sk", "ss_ticket_number", "ss_customer_sk",
                          "ss_net_profit").collect():
        if r[0] is not None and r[1] is not None and start <= r[1] <= end:
            receipts[r[:3]] += r[4] or 0
            customers[r[0]].add(r[3])
    profits = defaultdict(list)
    for (store, *_), profit in receipts.items():
        profits[store].append(profit)
    got = {r.ss_store_sk: r for r in store_scorecard(spark.read.parquet(path), start, end).collect()}
    assert got.keys() == profits.keys()
    for store, own in profits.items():
        r, n = got[store], len(customers[store] - {None})
        assert (r.receipts, r.net_profit) == (len(own), sum(own))
        assert abs(r.customers - n) <= max(1, 0.05 * n)
        for q, value in ((0.25, r.profit_q25), (0.5, r.profit_q50), (0.75, r.profit_q75)):
            assert sum(p < value for p in own) <= (q + 0.01) * len(own)
            assert sum(p > value for p in own) <= (1 - q + 0.01) * len(own)
