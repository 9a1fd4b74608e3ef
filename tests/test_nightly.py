"""The nightly run: equal to its steps, however the input is spread, and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans import nightly
from tillroll.plans.deliveries import load_latest_sales_files
from tillroll.plans.ingest import ingest_store_text
from tillroll.plans.repair import repair_sales_gaps
from tillroll.plans.requests import run_report_requests
from tillroll.sources import tables


@pytest.fixture(scope="module")
def landed(spark):
    folder = data_dir("sf0.001")
    return (tables.store_sales_text(spark, folder), tables.store_text(spark, folder),
            tables.report_requests(spark, folder))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def expected(spark, landed, tmp_path_factory):
    home = str(tmp_path_factory.mktemp("steps"))
    sales = repair_sales_gaps(load_latest_sales_files(spark, landed[0], f"{home}/landed"))
    store = ingest_store_text(spark, landed[1], f"{home}/store")
    return _rows(run_report_requests(spark, landed[2], sales, store, f"{home}/results"))


def _part(df, key, n):
    return df.where(F.pmod(F.xxhash64(*key), F.lit(2)) == n)


def _night(spark, landed, home, n):
    lines, stores, requests = landed
    return nightly.run_nightly_sales(
        spark, _part(lines, ["file_name", "line_number"], n),
        _part(stores, ["line_number"], n), _part(requests, ["request_id"], n), home)


def test_two_nights_give_what_one_does(spark, landed, expected, scratch):
    _night(spark, landed, scratch, 1)
    assert _rows(_night(spark, landed, scratch, 0)) == expected
    before = nightly.latest_version(spark, f"{scratch}/results")
    assert _rows(nightly.run_nightly_sales(spark, *landed, scratch)) == expected
    assert nightly.latest_version(spark, f"{scratch}/results") == before
    assert nightly.read_table(spark, scratch, nightly.BAD_RECORDS).count() > 0
    assert nightly.read_table(spark, scratch, nightly.BAD_STORES).count() == 0


@pytest.mark.parametrize("stop", [1, 4, 7])
def test_a_stopped_night_is_made_up_for(spark, landed, expected, scratch, monkeypatch, stop):
    write, calls = nightly.write_snapshot, []

    def stop_once(df, table, version):
        calls.append(table)
        if len(calls) == stop:
            raise RuntimeError("stopped")
        write(df, table, version)
    monkeypatch.setattr(nightly, "write_snapshot", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.run_nightly_sales(spark, *landed, scratch)
    with pytest.raises(FileNotFoundError):
        nightly.read_table(spark, scratch, nightly.RESULTS)
    assert _rows(nightly.run_nightly_sales(spark, *landed, scratch)) == expected
