"""Store forecasts against the sales that followed."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans.forecast import YEAR, forecast_store_units
from tillroll.sources import tables

SCHEMA = "ss_store_sk bigint, ss_sold_date_sk int, ss_quantity int"


@pytest.mark.parametrize("cut, horizon", [(2451726, 28), (2452091, 182), (2452183, 91),
                                          (2452275, 364), (2452548, 91)])
def test_forecast_beats_repeating_the_year_before(spark, cut, horizon):
    sales = tables.store_sales_rows(spark, data_dir("sf0.1"))
    sold = defaultdict(int)
    for store, day, units in sales.where(F.col("ss_sold_date_sk").between(
            cut - YEAR + 1, cut + horizon)).where("ss_store_sk is not null and ss_quantity is not null").groupBy(
            "ss_store_sk", "ss_sold_date_sk").agg(F.sum("ss_quantity")).collect():
        sold[store, day] = units or 0
    got = forecast_store_units(sales, cut, horizon).collect()
    stores = {store for store, day in sold if day <= cut}
    assert {(r[0], r[1]) for r in got} == {(s, cut + n) for s in stores
                                           for n in range(1, horizon + 1)}
    assert len(got) == len(stores) * horizon
    ours = sum((q - sold[s, d]) ** 2 for s, d, q in got)
    repeated = sum((sold[s, d - YEAR] - sold[s, d]) ** 2 for s, d, _ in got)
    assert ours < 0.8 * repeated
    assert sum(q for *_, q in got) == pytest.approx(sum(sold[s, d] for s, d, _ in got), rel=0.2)


def test_later_sales_and_gaps_change_nothing(spark):
    rows = [(1, 1000 - n, 7) for n in range(YEAR)] + [(2, 1000, 0), (3, 1000 - YEAR, 5)]
    odd = [(1, 1001, 99), (None, 999, 9), (1, None, 9), (1, 999, None), (4, 999, None)]
    got = forecast_store_units(spark.createDataFrame(rows + odd, SCHEMA), 1000, 2).collect()
    assert {tuple(r)[:2]: round(r[2], 6) for r in got} == {
        (1, 1001): 7, (1, 1002): 7, (2, 1001): 0, (2, 1002): 0}
    none = spark.createDataFrame([(2, 1000, 0)], SCHEMA)
    assert [r[2] for r in forecast_store_units(none, 1000, 1).collect()] == [0]
    assert forecast_store_units(none.where("false"), 1000, 1).count() == 0
    with pytest.raises(ValueError, match="horizon"):
        forecast_store_units(none, 1000, 0)
