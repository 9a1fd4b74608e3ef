"""Edge cases: empty ranges, malformed records, exact sums, rounding and layouts."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import golden as g
from tillroll.functions.money import round_half_up_cents
from tillroll.plans import rankings, reports
from tillroll.sources.sales_text import scan_report_fields, scan_store_sales_text
from tillroll.sources.store_text import scan_store_text
from tillroll.sources.totals_text import scan_totals


@pytest.mark.parametrize("k,start,end", [(0, g.START, g.END), (-1, g.START, g.END),
                                         (g.K, g.END, g.START)])
def test_no_rows(spark, k, start, end):
    sales = g.sales_rows(spark)
    for df in (rankings.top_stores_by_profit(sales, k, start, end),
               rankings.top_items_by_quantity(sales, k, start, end),
               rankings.top_days_by_profit(sales, k, start, end),
               rankings.store_profit_and_employees(sales, g.store_rows(spark), k, start, end)):
        assert df.count() == 0
        assert df.columns[0] == "rank"


def test_messy_lines_give_the_same_results(spark):
    records = [g.sales_record(*r[:5]) for r in g.SALES]
    values = ["", "   ", records[0] + "\r", records[1].rstrip("|"),
              records[2] + "|extra|fields", records[3] + " \t" + records[4], "\t" + records[5],
              *records[6:]]
    messy = rankings.top_stores_by_profit(scan_store_sales_text(g.lines_df(spark, values)),
                                          g.K, g.START, g.END)
    assert [(r[1], r[2]) for r in messy.orderBy("rank").collect()] == g.TOP_STORES


def test_records_packed_on_one_line_all_count(spark):
    line = " ".join(g.sales_record(*r[:5]) for r in g.SALES[:2])
    scanned = scan_store_sales_text(g.lines_df(spark, [line]))
    assert scanned.count() == 2


def test_short_record_in_range(spark):
    short = "|".join(["2451001", "", "55", "", "", "", "", "3", "", "", "6"])  # 11 fields
    lines = g.lines_df(spark, [short])
    items = scan_report_fields(lines, g.START, g.END, ["ss_item_sk", "ss_quantity"])
    assert [(r["ss_item_sk"], r["ss_quantity"]) for r in items.collect()] == [(55, 6)]
    with pytest.raises(Exception):
        scan_report_fields(lines, g.START, g.END, ["ss_store_sk", "ss_net_profit"]).collect()
    # Out of range, the same record is ignored.
    assert scan_report_fields(lines, 1, 2, ["ss_net_profit"]).count() == 0


@pytest.mark.parametrize("profit,quantity,fails", [("abc", "1", ["ss_net_profit"]),
                                                   ("NaN", "1", ["ss_net_profit"]),
                                                   ("Infinity", "1", ["ss_net_profit"]),
                                                   ("1.00", "1.5", ["ss_quantity"])])
def test_bad_values_fail_the_queries_that_use_them(spark, profit, quantity, fails):
    lines = g.lines_df(spark, [g.sales_record(2451001, 5, 3, quantity, profit)])
    for name in ("ss_net_profit", "ss_quantity"):
        df = scan_report_fields(lines, g.START, g.END, [name])
        if name in fails:
            with pytest.raises(Exception):
                df.collect()
        else:
            assert df.count() == 1


def test_short_store_line_fails(spark):
    with pytest.raises(Exception):
        scan_store_text(g.lines_df(spark, ["1|2|3"])).collect()


def test_store_keys_with_spaces_and_zeros(spark):
    lines = g.lines_df(spark, [" 07 |a|||||250 |", "7||||||5|", "\r", ""])
    got = [(r["s_store_sk"], r["s_number_employees"]) for r in scan_store_text(lines).collect()]
    assert sorted(got) == [(7, 5), (7, 250)]


def test_exact_large_item_totals(spark):
    values = [g.sales_record(2451001, 1, 1, 671089, "1.00")]
    values += [g.sales_record(2451001, 2, 1, 100_000_000, "1.00")] * 30
    df = rankings.top_items_by_quantity(scan_store_sales_text(g.lines_df(spark, values)),
                                        10, g.START, g.END)
    assert [(r[1], r[2]) for r in df.orderBy("rank").collect()] == [(2, 3_000_000_000),
                                                                    (1, 671089)]


def test_leading_zero_keys_group_together(spark):
    values = [g.sales_record(2451001, 1, "07", 1, "1.00"), g.sales_record(2451001, 1, "7", 1, "2.00")]
    df = rankings.top_stores_by_profit(scan_store_sales_text(g.lines_df(spark, values)),
                                       10, g.START, g.END)
    assert [(r[1], r[2]) for r in df.collect()] == [(7, Decimal("3.00"))]


def test_twelve_digit_key_printed_whole(spark, scratch):
    lines = g.lines_df(spark, [g.sales_record(2451001, 1, 282902006557, 1, "5.00")])
    out = os.path.join(scratch, "r")
    df = reports.run_ranking_report(spark, "top_stores_by_profit", lines, 5, g.START, g.END, out)
    assert df.first()["line"] == "ss_store_sk_282902006557|\t5.0"


def test_round_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),), (Decimal("0.004"),)],
                               "x decimal(10,3)")
    got = [r[0] for r in df.select(round_half_up_cents(F.col("x"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.12"), Decimal("0.00")]


def test_scan_totals_reads_exponents(spark, scratch):
    path = os.path.join(scratch, "totals")
    spark.createDataFrame([("1\t1.2E7",), ("2\t80.25000000000001",), ("",), ("03  -0.125",)],
                          "value string").coalesce(1).write.text(path)
    got = sorted(tuple(r) for r in scan_totals(spark, path).collect())
    assert got == [(1, Decimal("12000000.00")), (2, Decimal("80.25")), (3, Decimal("-0.12"))]


def test_scan_totals_rejects_bad_lines(spark, scratch):
    for i, bad in enumerate(["1", "1\tabc", "x\t1.0"]):
        path = os.path.join(scratch, f"bad{i}")
        spark.createDataFrame([(bad,)], "value string").write.text(path)
        with pytest.raises(Exception):
            scan_totals(spark, path).collect()


def test_existing_output_folder_is_refused(spark, scratch):
    out = os.path.join(scratch, "exists")
    os.makedirs(out)
    marker = os.path.join(out, "keep.txt")
    with open(marker, "w") as f:
        f.write("keep")
    with pytest.raises(FileExistsError):
        reports.run_ranking_report(spark, "top_stores_by_profit", g.sales_lines(spark), g.K,
                                   g.START, g.END, out)
    assert os.listdir(out) == ["keep.txt"]


def test_bad_record_stops_before_any_report(spark, scratch):
    values = [g.sales_record(*r[:5]) for r in g.SALES] + [g.sales_record(2451001, 1, 1, 1, "abc")]
    out = os.path.join(scratch, "failed")
    with pytest.raises(Exception):
        reports.run_ranking_report(spark, "top_stores_by_profit", g.lines_df(spark, values),
                                   g.K, g.START, g.END, out)
    assert not os.path.exists(os.path.join(out, "out2"))
