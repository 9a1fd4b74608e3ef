"""Random small tables, with nulls, repeated rows and a hot key, against plain-Python answers."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.plans import rankings
from tillroll.schemas import SALES_COLUMNS, STORE_COLUMNS

START, END = 2451001, 2451004


def maybe(values):
    """The values or null."""
    return st.one_of(st.none(), values)


money = st.integers(-20_000, 20_000).map(lambda c: Decimal(c).scaleb(-2))
# (day, item, store, quantity, profit); store 1 is drawn far more often than the rest.
sale = st.tuples(maybe(st.integers(START - 1, END + 1)), maybe(st.integers(1, 12)),
                 maybe(st.one_of(st.just(1), st.just(1), st.integers(1, 15))),
                 maybe(st.integers(-3, 40)), maybe(money))
sales_lists = st.lists(sale, max_size=60).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=10).map(lambda extra: rows + extra)
    if rows else st.just(rows))
staff = st.lists(st.tuples(maybe(st.integers(1, 18)), maybe(st.integers(0, 300))), max_size=20)
k_values = st.integers(0, 8)


def sales_df(spark, rows):
    schema = ", ".join(f"{n} {t}" for n, t in SALES_COLUMNS)
    full = []
    for day, item, store, qty, profit in rows:
        row = [None] * 23
        row[0], row[2], row[7], row[10], row[22] = day, item, store, qty, profit
        full.append(tuple(row))
    return spark.createDataFrame(full, schema)


def store_df(spark, rows):
    schema = ", ".join(f"{n} {t}" for n, t in STORE_COLUMNS)
    full = []
    for key, emp in rows:
        row = [None] * 29
        row[0], row[6] = key, emp
        full.append(tuple(row))
    return spark.createDataFrame(full, schema)


def sums(rows, key_pos, value_pos):
    out = defaultdict(int)
    for r in rows:
        if r[0] is not None and START <= r[0] <= END and r[key_pos] is not None \
                and r[value_pos] is not None:
            out[r[key_pos]] += r[value_pos]
    return out


def ranked(totals, k):
    best = sorted(totals.items(), key=lambda kv: (-kv[1], str(kv[0])))[:k]
    return [(i + 1, key, total) for i, (key, total) in enumerate(best)]


def employees(rows):
    out = defaultdict(int)
    for key, emp in rows:
        if key is not None and emp is not None:
            out[key] += emp
    return out


def collected(df):
    return [tuple(r) for r in df.orderBy(df.columns[0]).collect()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.function_scoped_fixture])
@given(rows=sales_lists, staff_rows=staff, k=k_values)
def test_rankings_equal_brute_force(spark, rows, staff_rows, k):
    sales, store = sales_df(spark, rows), store_df(spark, staff_rows)
    assert collected(rankings.top_stores_by_profit(sales, k, START, END)) == \
        ranked(sums(rows, 2, 4), k)
    assert collected(rankings.top_items_by_quantity(sales, k, START, END)) == \
        ranked(sums(rows, 1, 3), k)
    assert collected(rankings.top_days_by_profit(sales, k, START, END)) == \
        ranked(sums(rows, 0, 4), k)

    profit, emp = sums(rows, 2, 4), employees(staff_rows)
    first = sorted(key for key, total in profit.items() if total != 0)[:k]
    want = [(i + 1, key, profit[key], emp.get(key, 0)) for i, key in enumerate(first)]
    assert collected(rankings.store_profit_and_employees(sales, store, k, START, END)) == want

    everyone = sorted(set(profit) | set(emp))
    want = [(key, profit.get(key, Decimal("0.00")), emp.get(key, 0)) for key in everyone]
    assert collected(rankings.store_profit_employees_full(sales, store, START, END)) == want
