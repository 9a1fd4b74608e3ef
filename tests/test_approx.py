"""The approximate top items stay within their error bound of the exact answer."""

from __future__ import annotations

import random

import pytest

from tests.conftest import data_dir
from tillroll.plans.approx import approx_top_items_by_quantity
from tillroll.plans.totals import item_quantity_totals
from tillroll.sources import tables


def check_bounds(approx_rows, exact: dict[int, int], k: int, epsilon: float):
    n = sum(exact.values())
    assert len(approx_rows) == min(k, len(exact))
    returned = {r["ss_item_sk"] for r in approx_rows}
    assert len(returned) == len(approx_rows)
    for r in approx_rows:
        assert abs(r["quantity"] - exact[r["ss_item_sk"]]) <= epsilon * n
    worst_returned = min(exact[i] for i in returned) if returned else None
    for item, total in exact.items():
        if item not in returned:
            assert total <= worst_returned + 2 * epsilon * n
    assert [r["rank"] for r in approx_rows] == list(range(1, len(approx_rows) + 1))


@pytest.mark.parametrize("k,epsilon", [(10, 0.001), (50, 0.01), (5, 0.05)])
def test_bounds_on_sales(spark, k, epsilon):
    sales = tables.store_sales_rows(spark, data_dir("sf0.01")).repartition(7)
    start, end = 2450815, 2452640
    exact = {r[0]: r[1] for r in item_quantity_totals(sales, start, end).collect()}
    rows = approx_top_items_by_quantity(sales, k, start, end, epsilon).orderBy("rank").collect()
    check_bounds(rows, exact, k, epsilon)


def test_many_ties_still_return_k_items(spark):
    # Made-up sales: 3000 items with one unit each, in 5 partitions.
    rows = [(2451000, i, 1) for i in range(3000)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "ss_sold_date_sk int, ss_item_sk bigint, ss_quantity int")
    got = approx_top_items_by_quantity(df.repartition(5), 40, 2451000, 2451000, 0.01).collect()
    check_bounds(got, {i: 1 for i in range(3000)}, 40, 0.01)


def test_heavy_hitter_in_every_partition(spark):
    # Made-up sales: one item with a third of the units, many light ones.
    rows = [(2451000, 0, 50)] * 400 + [(2451000, i, 1 + i % 7) for i in range(1, 6000)]
    df = spark.createDataFrame(rows, "ss_sold_date_sk int, ss_item_sk bigint, ss_quantity int")
    got = approx_top_items_by_quantity(df.repartition(8), 3, 2451000, 2451000, 0.001).collect()
    exact = {}
    for _, item, q in rows:
        exact[item] = exact.get(item, 0) + q
    check_bounds(got, exact, 3, 0.001)
    assert sorted(got, key=lambda r: r["rank"])[0]["ss_item_sk"] == 0


def test_no_rows(spark):
    sales = tables.store_sales_rows(spark, data_dir("sf0.001"))
    assert approx_top_items_by_quantity(sales, 0, 2450815, 2452640).count() == 0
    assert approx_top_items_by_quantity(sales, 5, 2452640, 2450815).count() == 0
