"""Second-stage jobs from a written totals folder equal the full report jobs."""

from __future__ import annotations

import os

import pytest

from tests import golden as g
from tillroll.plans import reports
from tillroll.plans.rerank import join_saved_totals_with_employees, rerank_saved_totals


@pytest.mark.parametrize("report", list(reports.RANKINGS))
def test_rerank_equals_the_report(spark, scratch, report):
    out = os.path.join(scratch, "first")
    first = reports.run_ranking_report(spark, report, g.sales_lines(spark), g.K, g.START, g.END,
                                       out)
    spec = reports.RANKINGS[report]
    again = rerank_saved_totals(spark, f"{out}/out1", spec.kind, 3,
                                os.path.join(scratch, "again"))
    want = [(r["rank"], r[spec.key], r[spec.total], r["line"])
            for r in first.orderBy("rank").collect()][:3]
    assert [tuple(r) for r in again.orderBy("rank").collect()] == want
    lines = [r["value"] for r in spark.read.text(os.path.join(scratch, "again")).collect()]
    assert lines == [w[3] for w in want]


def test_rerank_refuses_an_existing_report_folder(spark, scratch):
    out = os.path.join(scratch, "first")
    reports.run_ranking_report(spark, "top_days_by_profit", g.sales_lines(spark), g.K, g.START,
                               g.END, out)
    with pytest.raises(FileExistsError):
        rerank_saved_totals(spark, f"{out}/out1", "day", 3, f"{out}/out2")


def test_join_saved_totals_equals_the_store_report(spark, scratch):
    out = os.path.join(scratch, "first")
    sales, store = g.sales_lines(spark), g.store_lines(spark)
    first = reports.run_store_report(spark, sales, store, g.K, g.START, g.END, out)
    again = join_saved_totals_with_employees(spark, f"{out}/out1", store, g.K,
                                             os.path.join(scratch, "again"))
    assert [tuple(r) for r in again.orderBy("rank").collect()] == \
        [tuple(r) for r in first.orderBy("rank").collect()]
