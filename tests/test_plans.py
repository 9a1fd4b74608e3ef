"""Physical plans: pushed-down filters, partial sums, top-k without a full sort, no Python."""

from __future__ import annotations

from tests.conftest import data_dir
from tillroll import warehouse


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rankings_push_down_and_sum_partially(spark):
    folder = data_dir("sf0.01")
    for fn in (warehouse.top_stores_by_profit, warehouse.top_items_by_quantity,
               warehouse.top_days_by_profit):
        plan = plan_of(fn(spark, folder))
        assert "partial_sum" in plan
        assert "TakeOrderedAndProject" in plan
        pushed = plan[plan.index("PushedFilters: ["):]
        pushed = pushed[:pushed.index("]")]
        assert "GreaterThanOrEqual(ss_sold_date_sk,2450815)" in pushed
        assert "LessThanOrEqual(ss_sold_date_sk,2452640)" in pushed
        assert "Python" not in plan
        assert "ReadSchema: struct<ss_sold_date_sk:int," in plan


def test_store_reports_sum_both_sides_in_one_exchange(spark):
    for fn in (warehouse.store_profit_and_employees, warehouse.store_profit_employees_full):
        df = fn(spark, data_dir("sf0.01"))
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("partial_sum") == 2
        assert final.count("Exchange hashpartitioning") == 1
        assert "Join" not in final
        assert "Python" not in final


def test_text_scan_splits_each_line_once(spark):
    plan = plan_of(warehouse.scan_store_sales_text(spark, data_dir("sf0.001")))
    assert plan.count("split(") == 2  # once into records, once into fields
    assert "Python" not in plan
