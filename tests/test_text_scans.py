"""Text scans, quarantine and ingest against plain-Python versions over the tables."""

from __future__ import annotations

import os

import pytest

from tests import brute
from tests.conftest import data_dir
from tillroll.plans import ingest
from tillroll.sources import tables
from tillroll.sources.sales_text import scan_store_sales_text
from tillroll.sources.store_text import scan_store_text

SCALES = ["sf0.001", "sf0.01"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_scan_store_sales_text(spark, scale):
    folder = data_dir(scale)
    want = brute.scan_five(brute.table_rows(f"{folder}/store_sales_text.parquet"))
    got = scan_store_sales_text(tables.store_sales_text(spark, folder))
    assert rows_of(got) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_scan_store_text(spark, scale):
    folder = data_dir(scale)
    want = brute.scan_store(brute.table_rows(f"{folder}/store_text.parquet"))
    got = scan_store_text(tables.store_text(spark, folder))
    assert rows_of(got) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_and_quarantine_split_every_record_once(spark, scale, scratch):
    folder = data_dir(scale)
    good, bad = brute.classify(brute.table_rows(f"{folder}/store_sales_text.parquet"))
    out = os.path.join(scratch, "ingest")
    typed = ingest.ingest_sales_text(spark, tables.store_sales_text(spark, folder), out)
    assert rows_of(typed) == sorted(good, key=repr)
    quarantined = ingest.read_sales_quarantine(spark, out)
    assert rows_of(quarantined) == sorted(bad, key=repr)
    alone = ingest.quarantine_sales_records(spark, tables.store_sales_text(spark, folder),
                                            os.path.join(scratch, "q"))
    assert rows_of(alone) == sorted(bad, key=repr)


def test_ingest_rerun_replaces(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "ingest")
    lines = tables.store_sales_text(spark, folder)
    first = ingest.ingest_sales_text(spark, lines, out).count()
    assert ingest.ingest_sales_text(spark, lines, out).count() == first


def test_quarantine_reasons(spark):
    from tests import golden as g
    lines = g.lines_df(spark, [
        "1|2|3",  # short
        g.sales_record(2451001, 1, "1x", 1, "1.00"),  # store key with a letter
        g.sales_record("", 1, 1, 1, "12.345"),  # three decimals
        g.sales_record("", 1, 1, 1, "100000.00"),  # beyond decimal(7,2)
        g.sales_record("", 1, 1, 1, "-0.5") + "extra|",  # good, extra field ignored
    ])
    from tillroll.sources.sales_text import classify_sales_records
    got = [(r["record_number"], r["reason"]) for r in
           classify_sales_records(lines).orderBy("line_number").collect()]
    assert [reason for _, reason in got] == ["short", "bad_value", "bad_value", "bad_value", None]


def test_ingest_store_text(spark, scratch):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch, "stores")
    typed = ingest.ingest_store_text(spark, tables.store_text(spark, folder), out)
    bad = ingest.read_store_quarantine(spark, out)
    lines = [r for r in brute.table_rows(f"{folder}/store_text.parquet")
             if r["value"].rstrip("\r") != ""]
    assert typed.count() + bad.count() == len(lines)
    typed_rows = {(r["file_name"], r["line_number"]): r for r in typed.collect()}
    for row in lines:
        key = (row["file_name"], row["line_number"])
        if key in typed_rows:
            fields = row["value"].rstrip("\r").split("|")
            t = typed_rows[key]
            assert t["s_store_id"] == (fields[1] or None)
            assert t["s_store_name"] == (fields[5] or None)
            assert t["s_store_sk"] == (int(fields[0].strip()) if fields[0].strip() else None)
