"""Files delivered again: the stored table, its restarts and the account of deliveries."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import brute
from tests.conftest import data_dir
from tillroll.plans import deliveries
from tillroll.plans.deliveries import (LINES_SCHEMA, audit_sales_deliveries,
                                       load_latest_sales_files, read_latest_quarantine,
                                       read_latest_sales)

FIELDS = 23


def _line(day, store, profit, fields=FIELDS):
    """One made-up record."""
    values = [""] * FIELDS
    values[0], values[7], values[22] = str(day), str(store), profit
    return "|".join(values[:fields])


def _rows(seed=1):
    """Made-up deliveries: files sent up to three times, with blank, bad and repeated lines."""
    draw, rows = random.Random(seed), []
    for name in ("a", "b", "B", "c"):
        for time in range(draw.randint(1, 3)):
            for number in draw.sample(range(1, 9), draw.randint(1, 6)):
                value = " ".join(_line(2450815 + number, draw.randint(1, 3), draw.choice(
                    ["1.50", "-2", "", "abc"]), draw.choice([FIELDS, FIELDS, 5]))
                    for _ in range(draw.randint(0, 3)))
                row = (name, number, datetime.datetime(2001, 1, 1 + time), value)
                rows += [row] * draw.randint(1, 2)
    return rows


def _as_dicts(rows):
    return [dict(zip(("file_name", "line_number", "arrived_at", "value"), r)) for r in rows]


def _latest(rows):
    """The rows of each file's latest delivery, each line once."""
    last = defaultdict(lambda: datetime.datetime.min)
    for r in rows:
        last[r["file_name"]] = max(last[r["file_name"]], r["arrived_at"])
    return list({(r["file_name"], r["line_number"]): r for r in rows
                 if r["arrived_at"] == last[r["file_name"]]}.values())


def _same(df, want):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_split_of_loads_gives_the_same_table(spark, scratch, seed):
    rows = _rows(seed)
    good, bad = brute.classify(_latest(_as_dicts(rows)))
    random.Random(seed).shuffle(rows)
    parts = [rows] if seed == 1 else [rows[::2], rows[1::2], rows[:5]]
    for part in parts:
        table = load_latest_sales_files(spark, spark.createDataFrame(part, LINES_SCHEMA), scratch)
    _same(table, good)
    _same(read_latest_quarantine(spark, scratch), bad)


def test_a_stopped_load_changes_nothing(spark, scratch, monkeypatch):
    first, second = ([("a", 1, datetime.datetime(2001, 1, day), _line(2450815, 1, profit))]
                     for day, profit in ((1, "1.00"), (2, "2.00")))
    before = load_latest_sales_files(spark, spark.createDataFrame(first, LINES_SCHEMA), scratch)
    before = before.collect()
    write = deliveries.write_snapshot

    def stop_at(place):
        def stopping(df, path, version):
            if path.endswith(deliveries.LOG) == (place == "log"):
                raise InterruptedError
            write(df, path, version)
        return stopping

    lines = spark.createDataFrame(second, LINES_SCHEMA)
    for place in ("records", "log"):
        monkeypatch.setattr(deliveries, "write_snapshot", stop_at(place))
        with pytest.raises(InterruptedError):
            load_latest_sales_files(spark, lines, scratch)
        assert read_latest_sales(spark, scratch).collect() == before
    monkeypatch.setattr(deliveries, "write_snapshot", write)
    after = load_latest_sales_files(spark, lines, scratch).collect()
    assert [r.ss_net_profit for r in after] == [Decimal("2.00")]


def _account(rows):
    found = defaultdict(dict)
    for r in rows:
        found[r["file_name"], r["arrived_at"]][r["line_number"]] = r
    for (name, time), lines in found.items():
        good, bad = brute.classify(lines.values())
        yield (name, time, len(lines), max(lines) - len(lines), len(good), len(bad),
               sum((g[22] or 0 for g in good), Decimal("0.00")),
               any(n == name and t > time for n, t in found))


def test_deliveries_are_accounted_for(spark):
    rows = _rows(4)
    _same(audit_sales_deliveries(spark.createDataFrame(rows, LINES_SCHEMA)),
          list(_account(_as_dicts(rows))))


def test_landed_table_matches_brute_force(spark, scratch):
    path = os.path.join(data_dir("sf0.01"), "store_sales_text.parquet")
    rows = brute.table_rows(path)
    lines = spark.read.parquet(path)
    _same(load_latest_sales_files(spark, lines, scratch), brute.classify(_latest(rows))[0])
    _same(audit_sales_deliveries(lines), list(_account(rows)))
