"""Malformed records stop a job even where another field of the record is missing."""

from __future__ import annotations

import pytest

from tests import golden as g
from tillroll import warehouse
from tillroll.plans.ingest import ingest_sales_text, ingest_store_text, read_sales_quarantine
from tillroll.plans.totals import item_quantity_totals, store_profit_totals
from tillroll.sources.sales_text import scan_report_fields, scan_store_sales_text
from tillroll.sources.store_text import scan_store_text
from tillroll.operators.aggregates import sum_employees_by_store
from tests.conftest import data_dir


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.mark.parametrize("record, error", [
    (g.sales_record(2451001, 1, None, 1, "abc"), "not a finite number in ss_net_profit: abc"),
    ("2451001|1|2", "record has no field 7"),
])
def test_sales_without_a_store_are_checked(spark, record, error):
    rows = scan_report_fields(lines(spark, record), 2451000, 2451009,
                              ["ss_store_sk", "ss_net_profit"])
    with pytest.raises(Exception, match=error):
        store_profit_totals(rows, 2451000, 2451009).collect()
    with pytest.raises(Exception, match=error):
        rows.count()
    outside = scan_report_fields(lines(spark, record), 1, 2, ["ss_store_sk", "ss_net_profit"])
    assert outside.count() == 0


def test_sales_without_an_item_are_checked(spark):
    record = g.sales_record(2451001, None, 3, "1.5", "1.00")
    rows = scan_report_fields(lines(spark, record), 1, 2**30, ["ss_item_sk", "ss_quantity"])
    with pytest.raises(Exception, match="not an integer in ss_quantity: 1.5"):
        item_quantity_totals(rows, 1, 2**30).collect()
    with pytest.raises(Exception, match="not an integer in ss_quantity: 1.5"):
        scan_store_sales_text(lines(spark, record)).count()


@pytest.mark.parametrize("line, error", [
    ("|a|b|c|d|e|abc|", "not an integer in s_number_employees: abc"),
    ("|x", "record has no field 6"),
])
def test_store_lines_without_a_key_are_checked(spark, line, error):
    with pytest.raises(Exception, match=error):
        sum_employees_by_store(scan_store_text(lines(spark, line))).collect()


def test_extra_fields_are_ignored_and_stray_returns_are_not(spark, scratch):
    good = g.sales_record(2451001, 1, 7, 1, "1.00").rstrip("|")
    typed = ingest_sales_text(spark, lines(spark, good + "|x\u2028y\u0085z\rq|", good + "\r|"),
                              f"{scratch}/out")
    assert typed.count() == 1
    assert [r.reason for r in read_sales_quarantine(spark, f"{scratch}/out").collect()] == [
        "bad_value"]


def test_empty_input_gives_empty_tables(spark, scratch):
    assert ingest_sales_text(spark, lines(spark, "a").limit(0), f"{scratch}/a").count() == 0
    assert ingest_store_text(spark, lines(spark, "a").limit(0), f"{scratch}/b").count() == 0


def test_existing_summary_is_read_and_not_built_again(spark, scratch):
    folder, summary = data_dir("sf0.001"), f"{scratch}/summary"
    first = warehouse.top_stores_from_store_day_summary(spark, folder, summary=summary).collect()
    again = warehouse.top_stores_from_store_day_summary(spark, f"{scratch}/none", summary=summary)
    assert again.collect() == first
