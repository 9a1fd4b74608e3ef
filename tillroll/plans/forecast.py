"""Forecasts of units sold per store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# Whole weeks, so that a day is compared with the same weekday of the year before.
YEAR = 364
# The season of a day is averaged over this many days on either side: three weeks in all.
NEARBY = 10
# Growth counts if the year before has at least this share of the last year's days with sales.
COVERED = 0.9


def forecast_store_units(sales: DataFrame, cut: int, horizon: int) -> DataFrame:
    """Units each store will sell on each of the ``horizon`` days (1 to 364) after ``cut``.

    A forecast is the store's mean per day over the last 364 days, times the season,
    the weekday and the growth over the year before.  These three are those of all
    stores together, as a single store's days are mostly chance.  Returns
    ss_store_sk, ss_sold_date_sk and quantity for every store with a sale in the
    last 364 days.
    """
    if not 1 <= horizon <= YEAR:
        raise ValueError(f"horizon must be 1 to {YEAR} days, not {horizon}")
    # ``ahead`` counts from the cut to the day that is 364 days after the sale.
    both_years = cut_lineage(sales.where(
        F.col("ss_sold_date_sk").between(cut - 2 * YEAR + 1, cut)).where(
        "ss_store_sk is not null and ss_quantity is not null").groupBy(
        "ss_store_sk", (F.col("ss_sold_date_sk") - cut + YEAR).alias("ahead")).agg(
        F.sum("ss_quantity").alias("units")))
    units = both_years.where("ahead > 0")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(int(horizon))))
    days = units.groupBy("ss_store_sk").agg((F.sum("units") / YEAR).alias("level")).select(
        "ss_store_sk", "level", ahead.alias("ahead"))
    season, weekday = _shares(units)
    expected = F.col("level") * F.coalesce("season", F.lit(0.0)) * F.coalesce(
        "weekday_factor", F.lit(0.0)) * _growth(both_years)
    # The broadcast tables have at most 364 and 7 rows, whatever the sales.
    return days.join(F.broadcast(season), "ahead", "left").join(
        F.broadcast(weekday), F.col("ahead") % 7 == F.col("weekday"), "left").select(
        "ss_store_sk", (F.col("ahead") + cut).cast("int").alias("ss_sold_date_sk"),
        F.greatest(expected, F.lit(0.0)).alias("quantity"))


def _growth(both_years: DataFrame) -> float:
    """All units of the last year over those of the year before, or 1 if that has gaps."""
    years = {last: (units, days) for last, units, days in both_years.groupBy(
        F.col("ahead") > 0).agg(F.sum("units"), F.count_distinct("ahead")).collect()}
    (now, days), (before, earlier) = years.get(True, (0, 0)), years.get(False, (0, 0))
    return now / before if before > 0 and earlier >= COVERED * days else 1.0


def _shares(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What all stores sell around each day, and on each weekday, over the year's mean."""
    totals = units.groupBy("ahead").agg(F.sum("units").alias("total"))
    mean = (totals.agg(F.sum("total")).first()[0] or 0) / YEAR
    shift = F.explode(F.sequence(F.lit(-NEARBY), F.lit(NEARBY)))
    season = totals.select("total", "ahead", shift.alias("shift")).groupBy(
        (F.pmod(F.col("ahead") + F.col("shift") - 1, F.lit(YEAR)) + 1).alias("ahead")).agg(
        F.try_divide(F.sum("total"), F.lit(mean * (2 * NEARBY + 1))).alias("season"))
    weekday = totals.groupBy((F.col("ahead") % 7).alias("weekday")).agg(
        F.try_divide(F.sum("total"), F.lit(mean * YEAR / 7)).alias("weekday_factor"))
    return season, weekday
