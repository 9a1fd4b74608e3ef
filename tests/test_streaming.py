"""Streaming totals, top k and ingest over a landing folder; restarts; the daily merge."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import golden as g
from tillroll.plans import rankings
from tillroll.plans.ingest import ingest_sales_text
from tillroll.plans.totals import store_profit_totals, daily_profit_totals
from tillroll.sources.sales_text import scan_store_sales_text
from tillroll.streaming import ingest, landing as landed, totals
from tillroll.streaming.landing import landed_lines
from tillroll.streaming.merge import day_sums, merge_store_day_totals, read_store_day_totals
from tillroll.streaming.snapshots import write_snapshot

DRAIN = {"availableNow": True}
SCHEMA = "file_name string, line_number bigint, arrived_at timestamp_ntz, value string"


def file_lines(name, arrived, records):
    return [(name, i + 1, arrived, r) for i, r in enumerate(records)]


def made_up_files():
    """Three landed files of golden records; the last holds a late record and a repeat."""
    recs = [g.sales_record(*r[:5]) for r in g.SALES]
    return [
        file_lines("landing/d1/a.dat", datetime(2001, 1, 1, 8), recs[:4]),
        file_lines("landing/d2/b.dat", datetime(2001, 1, 2, 9), [" ".join(recs[4:7]), "", recs[7]]),
        file_lines("landing/d3/c.dat", datetime(2001, 3, 9, 7), recs[8:] + [recs[0]]),
    ]


def land(spark, landing, files, first_index=0):
    """Write each file of lines as one Parquet file, stamping arrival order in mtimes."""
    for i, rows in enumerate(files, start=first_index):
        path = os.path.join(landing, f"file{i:04d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i, 1_000_000 + i))


def all_lines(spark, files):
    return spark.createDataFrame([r for f in files for r in f], SCHEMA)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_totals_and_top_k_after_every_file(spark, scratch):
    files = made_up_files()
    landing = os.path.join(scratch, "landing")
    land(spark, landing, files)
    batch = scan_store_sales_text(all_lines(spark, files))
    for kind, want in (("store", store_profit_totals(batch, g.START, g.END)),
                       ("day", daily_profit_totals(batch, g.START, g.END))):
        table = os.path.join(scratch, f"{kind}_totals")
        q = totals.start_totals(landed_lines(spark, landing, 1), kind, g.START, g.END, table,
                                os.path.join(scratch, f"{kind}_ckpt"), DRAIN)
        q.awaitTermination()
        assert as_set(totals.read_totals(spark, table, kind)) == as_set(want)
        assert len([d for d in os.listdir(table) if d.startswith("version=")]) == 3
    table = os.path.join(scratch, "top")
    q = totals.start_top_k(landed_lines(spark, landing, 1), "store", 2, g.START, g.END, table,
                           os.path.join(scratch, "top_ckpt"), DRAIN)
    q.awaitTermination()
    want = rankings.top_stores_by_profit(batch, 2, g.START, g.END)
    assert as_set(totals.read_top_k(spark, table, "store")) == as_set(want)


def test_restart_neither_loses_nor_double_counts(spark, scratch):
    files = made_up_files()
    landing = os.path.join(scratch, "landing")
    ckpt, table = os.path.join(scratch, "ckpt"), os.path.join(scratch, "totals")
    land(spark, landing, files[:2])
    totals.start_totals(landed_lines(spark, landing, 1), "store", g.START, g.END, table, ckpt,
                        DRAIN).awaitTermination()
    # The same file delivered twice under a later arrival counts twice.
    land(spark, landing, files[2:] + files[:1], first_index=2)
    totals.start_totals(landed_lines(spark, landing, 1), "store", g.START, g.END, table, ckpt,
                        DRAIN).awaitTermination()
    batch = scan_store_sales_text(all_lines(spark, files + files[:1]))
    want = store_profit_totals(batch, g.START, g.END)
    assert as_set(totals.read_totals(spark, table, "store")) == as_set(want)


def test_bad_record_in_range_stops_the_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, [file_lines("x.dat", datetime(2001, 1, 1),
                                     [g.sales_record(2451001, 1, 1, 1, "abc")])])
    q = totals.start_totals(landed_lines(spark, landing, 1), "store", g.START, g.END,
                            os.path.join(scratch, "t"), os.path.join(scratch, "c"), DRAIN)
    with pytest.raises(Exception):
        q.awaitTermination()


def test_stream_ingest_equals_batch_ingest_across_a_restart(spark, scratch):
    files = made_up_files()
    files[1].append(("landing/d2/b.dat", 4, datetime(2001, 1, 2, 9), "1|2|3"))  # short record
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(spark, landing, files[:1])
    ingest.start_ingest(landed_lines(spark, landing, 1), out, ckpt, DRAIN).awaitTermination()
    land(spark, landing, files[1:], first_index=1)
    ingest.start_ingest(landed_lines(spark, landing, 1), out, ckpt, DRAIN).awaitTermination()
    batch_out = os.path.join(scratch, "batch")
    want = ingest_sales_text(spark, all_lines(spark, files), batch_out)
    assert as_set(ingest.read_ingested(spark, out)) == as_set(want)
    assert ingest.read_quarantine(spark, out).count() == 1


def test_merge_store_day_totals_resumes_and_is_idempotent(spark, scratch):
    files = made_up_files()
    lines = all_lines(spark, files)
    want = as_set(day_sums(lines))
    table = os.path.join(scratch, "table")
    first_day = lines.where(F.to_date("arrived_at") == "2001-01-01")
    merge_store_day_totals(spark, first_day, table)
    # A commit stopped after its snapshot but before its log entry.
    write_snapshot(day_sums(lines), table, 2)
    got = merge_store_day_totals(spark, lines, table)
    assert as_set(got) == want
    again = merge_store_day_totals(spark, lines, table)
    assert as_set(again) == want


def test_merge_stops_before_a_bad_batch_changes_anything(spark, scratch):
    files = made_up_files()
    files[2].append(("landing/d3/c.dat", 9, datetime(2001, 3, 9, 7),
                     g.sales_record(2451001, 1, "x1", 1, "1.00")))
    lines = all_lines(spark, files)
    table = os.path.join(scratch, "table")
    with pytest.raises(ValueError, match="not an integer in ss_store_sk: x1"):
        merge_store_day_totals(spark, lines, table)
    good = lines.where(F.to_date("arrived_at") < "2001-03-01")
    assert as_set(read_store_day_totals(spark, table)) == as_set(day_sums(good))


def test_file_landing_later_on_a_merged_day_is_counted(spark, scratch):
    record = g.sales_record(2451001, 1, 7, 1, "1.00")
    morning = file_lines("landing/d1/a.dat", datetime(2001, 1, 1, 8), [record])
    evening = file_lines("landing/d1/b.dat", datetime(2001, 1, 1, 20), [record, record])
    table = os.path.join(scratch, "table")
    merge_store_day_totals(spark, all_lines(spark, [morning]), table)
    # A first write of the next commit that was killed half way.
    os.makedirs(os.path.join(table, "_merged", f"version={2:020d}", "_temporary", "0"))
    got = merge_store_day_totals(spark, all_lines(spark, [morning, evening]), table)
    assert [float(r.net_profit) for r in got.collect()] == [3.0]


def test_ingested_tables_are_empty_before_anything_lands(spark, scratch):
    nothing = os.path.join(scratch, "none")
    assert ingest.read_ingested(spark, nothing).count() == 0
    assert ingest.read_quarantine(spark, nothing).count() == 0


def test_one_landed_file_is_typed_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(landed, "LINES_AT_ONCE", 3, raising=False)
    lines = file_lines("x.dat", datetime(2001, 1, 1),
                       [g.sales_record(2451001, item, 1, 1, "1.00") for item in range(30)])
    folder, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land(spark, folder, [lines])
    ingest.start_ingest(landed_lines(spark, folder, 1), out, os.path.join(scratch, "ckpt"),
                        DRAIN).awaitTermination()
    typed = ingest.read_ingested(spark, out)
    assert sorted(r.ss_item_sk for r in typed.collect()) == list(range(30))
    assert len(typed.inputFiles()) > 1
