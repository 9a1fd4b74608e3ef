"""Laws the queries obey: prefixes, adjacent ranges, partitioning and the join identities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators.aggregates import sum_by_source
from tillroll.operators.joins import join_profit_employees, union_tagged
from tillroll.plans import rankings, totals
from tillroll.sources import tables

START, END = 2450815, 2452640


def sales(spark):
    return tables.store_sales_rows(spark, data_dir("sf0.01"))


def store(spark):
    return tables.store_rows(spark, data_dir("sf0.01"))


def test_top_k_is_a_prefix_of_top_k_plus_one(spark):
    for fn in (rankings.top_stores_by_profit, rankings.top_items_by_quantity,
               rankings.top_days_by_profit):
        small = [tuple(r) for r in fn(sales(spark), 12, START, END).orderBy("rank").collect()]
        large = [tuple(r) for r in fn(sales(spark), 13, START, END).orderBy("rank").collect()]
        assert large[:12] == small


def test_adjacent_ranges_add_up(spark):
    mid = 2451500
    for fn, key, total in ((totals.store_profit_totals, "ss_store_sk", "net_profit"),
                           (totals.item_quantity_totals, "ss_item_sk", "quantity"),
                           (totals.daily_profit_totals, "ss_sold_date_sk", "net_profit")):
        whole = {r[0]: r[1] for r in fn(sales(spark), START, END).collect()}
        parts = {}
        for s, e in ((START, mid), (mid + 1, END)):
            for r in fn(sales(spark), s, e).collect():
                parts[r[0]] = parts.get(r[0], 0) + r[1]
        assert whole == parts


def test_partitioning_does_not_matter(spark):
    base = [tuple(r) for r in rankings.top_stores_by_profit(sales(spark), 20, START, END).collect()]
    shuffled = sales(spark).repartition(13, "ss_item_sk").orderBy(F.rand(7))
    again = [tuple(r) for r in rankings.top_stores_by_profit(shuffled, 20, START, END).collect()]
    assert sorted(base) == sorted(again)


def test_join_equals_tagged_union_then_conditional_sums(spark):
    profit = totals.store_profit_totals(sales(spark), START, END).withColumnRenamed(
        "ss_store_sk", "store_sk")
    employees = totals.store_employee_totals(store(spark)).withColumnRenamed("s_store_sk",
                                                                            "store_sk")
    joined = {r[0]: (r[1], r[2]) for r in join_profit_employees(profit, employees).collect()}
    stacked = union_tagged(profit.withColumnRenamed("net_profit", "v"),
                           employees.withColumnRenamed("employees", "v"), "store_sk", "v",
                           "id", "emp")
    summed = sum_by_source(stacked, "key", "source", "value",
                           {"net_profit": "id", "employees": "emp"})
    by_source = {r["key"]: (r["net_profit"], int(r["employees"])) for r in summed.collect()}
    assert joined == by_source


def test_full_report_filtered_gives_first_k(spark):
    full = rankings.store_profit_employees_full(sales(spark), store(spark), START, END)
    with_sales = totals.store_profit_totals(sales(spark), START, END).select(
        F.col("ss_store_sk").alias("store_sk"))
    filtered = (full.join(with_sales, "store_sk").where(F.col("net_profit") != 0)
                .orderBy("store_sk").limit(15).collect())
    first = rankings.store_profit_and_employees(sales(spark), store(spark), 15, START, END)
    assert [tuple(r) for r in filtered] == [tuple(r)[1:] for r in first.orderBy("rank").collect()]


def test_store_day_summary_laws(spark):
    summary = totals.store_day_profit_totals(sales(spark))
    s, e = 2451000, 2451400
    by_store = {r[0]: r[1] for r in summary.where(F.col("ss_sold_date_sk").between(s, e))
                .groupBy("ss_store_sk").agg(F.sum("net_profit")).collect()}
    assert by_store == {r[0]: r[1] for r in totals.store_profit_totals(sales(spark), s, e)
                        .collect()}
    per_day = {r[0]: r[1] for r in summary.where(F.col("ss_sold_date_sk").between(s, e))
               .groupBy("ss_sold_date_sk").agg(F.sum("net_profit")).collect()}
    no_store = {r[0]: r[1] for r in sales(spark).where(
        F.col("ss_store_sk").isNull() & F.col("ss_net_profit").isNotNull()
        & F.col("ss_sold_date_sk").between(s, e))
        .groupBy("ss_sold_date_sk").agg(F.sum("ss_net_profit")).collect()}
    daily = {r[0]: r[1] for r in totals.daily_profit_totals(sales(spark), s, e).collect()}
    for day, total in daily.items():
        assert total - no_store.get(day, Decimal(0)) == per_day.get(day, Decimal(0))
