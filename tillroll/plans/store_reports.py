"""Reports on stores that start from their profit per day.

The sales are summed per store and day first, so later steps move at most one row
for each store and day of the range, however many sales a store has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.filters import filter_date_range
from tillroll.plans.totals import store_day_profit_totals

# Sketch sizes: a standard error of 0.8% for customers, a rank error of 0.4% for quantiles.
CUSTOMER_SKETCH = 14
PROFIT_SKETCH = 800
QUANTILES = {"profit_q25": 0.25, "profit_q50": 0.5, "profit_q75": 0.75}


def _days(sales: DataFrame, start: int, end: int) -> DataFrame:
    return store_day_profit_totals(filter_date_range(sales, start, end))


def date_of_day(day: Column) -> Column:
    """The calendar date of a day key (2440588 is 1970-01-01)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - 2440588).cast("int"))


def best_profit_run_per_store(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Each store's span of days with the highest net profit.

    Returns ss_store_sk, first_day, last_day and net_profit.  A run begins and
    ends on days with sales; ties go to the earliest first day, then last day.
    """
    order = Window.partitionBy("ss_store_sk").orderBy("ss_sold_date_sk")
    # The best run that ends on a day begins where the running total before it was lowest.
    total = _days(sales, start, end).withColumn("until", F.sum("net_profit").over(order))
    begin = F.min(F.struct((F.col("until") - F.col("net_profit")).alias("before"),
                           F.col("ss_sold_date_sk").alias("day"))).over(order)
    runs = total.withColumn("begin", begin).select("ss_store_sk", F.struct(
        (F.col("begin.before") - F.col("until")).alias("loss"), F.col("begin.day").alias("first"),
        F.col("ss_sold_date_sk").alias("last")).alias("run"))
    return runs.groupBy("ss_store_sk").agg(F.min("run").alias("run")).select(
        "ss_store_sk", F.col("run.first").alias("first_day"), F.col("run.last").alias("last_day"),
        (-F.col("run.loss")).cast("decimal(28,2)").alias("net_profit"))


def profit_by_store_version(sales: DataFrame, store: DataFrame, start: int, end: int) -> DataFrame:
    """Net profit per version of a store that was in force on the day of sale.

    Versions of a store share its s_store_id; a sale may name any of their keys.
    If several are in force, the one with the sale's own key counts, else the one
    that began last.  Returns s_store_id, s_store_sk, s_rec_start_date,
    s_rec_end_date, net_profit and employees; sales without a version in force
    keep their store key, with nulls beside it.
    """
    version = ["s_store_id", "s_store_sk", "s_rec_start_date", "s_rec_end_date"]
    versions = store.where("s_store_sk is not null").groupBy(*version).agg(
        F.coalesce(F.sum(F.col("s_number_employees").cast("bigint")), F.lit(0).cast("bigint"))
        .alias("employees"))
    named = versions.select(F.col("s_store_sk").alias("ss_store_sk"), "s_store_id").distinct()
    candidates = named.join(versions, "s_store_id")
    day = date_of_day(F.col("ss_sold_date_sk"))
    in_force = (F.coalesce(F.col("s_rec_start_date") <= day, F.lit(True))
                & F.coalesce(F.col("s_rec_end_date") >= day, F.lit(True)))
    # Structs compare field by field, a null being lowest.
    choice = F.struct((F.col("s_store_sk") == F.col("ss_store_sk")).alias("own"),
                      "s_rec_start_date", F.col("s_rec_end_date").isNull().alias("open"),
                      "s_rec_end_date", "s_store_sk", "s_store_id", "employees")
    chosen = _days(sales, start, end).join(candidates, "ss_store_sk", "left").groupBy(
        "ss_store_sk", "ss_sold_date_sk", "net_profit").agg(F.max(F.when(
            F.col("s_store_id").isNotNull() & in_force, choice)).alias("version"))
    return chosen.select(
        "version.s_store_id", F.coalesce("version.s_store_sk", "ss_store_sk").alias("s_store_sk"),
        "version.s_rec_start_date", "version.s_rec_end_date", "version.employees",
        "net_profit").groupBy(*version, "employees").agg(
        F.sum("net_profit").cast("decimal(28,2)").alias("net_profit")).select(
        *version, "net_profit", "employees")


def profit_subtotals_by_market(sales: DataFrame, store: DataFrame, start: int,
                               end: int) -> DataFrame:
    """Net profit by company, division, market, store and month, with all subtotals.

    ``level`` is the number of columns a row is grouped by; later ones are null.
    Of store rows that share a key, the one with the lowest ids counts.
    """
    ids = ["s_company_id", "s_division_id", "s_market_id"]
    place = F.struct(*[c for i in ids for c in (F.col(i).isNull().alias(f"no_{i}"), F.col(i))])
    stores = store.where("s_store_sk is not null").groupBy(
        F.col("s_store_sk").alias("ss_store_sk")).agg(F.min(place).alias("place"))
    date = date_of_day(F.col("ss_sold_date_sk"))
    monthly = _days(sales, start, end).groupBy(
        "ss_store_sk", (F.year(date) * 100 + F.month(date)).alias("month")).agg(
        F.sum("net_profit").alias("net_profit"))
    levels = [*ids, "ss_store_sk", "month"]
    # The grouping id has a one for each column that a row is not grouped by.
    return monthly.join(stores, "ss_store_sk", "left").select(
        *[F.col(f"place.{i}").alias(i) for i in ids], "ss_store_sk", "month", "net_profit").rollup(
        *levels).agg((len(levels) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
                     F.sum("net_profit").cast("decimal(28,2)").alias("net_profit")).select(
        "level", *levels, "net_profit")


def store_day_scorecards(sales: DataFrame) -> DataFrame:
    """A summary per store and day that answers :func:`store_scorecard` for any range.

    Receipts and net profit are exact; customers and the receipts' profits are
    sketches of bounded size that merge over days.
    """
    rows = sales.where("ss_store_sk is not null and ss_sold_date_sk is not null")
    key = ["ss_store_sk", "ss_sold_date_sk"]
    receipts = rows.groupBy(*key, "ss_ticket_number").agg(F.coalesce(
        F.sum(F.col("ss_net_profit").cast("decimal(18,2)")), F.lit(0).cast("decimal(28,2)")
    ).alias("profit")).groupBy(*key).agg(
        F.count("*").alias("receipts"), F.sum("profit").cast("decimal(28,2)").alias("net_profit"),
        F.kll_sketch_agg_double(F.col("profit").cast("double"), F.lit(PROFIT_SKETCH))
        .alias("profits"))
    customers = rows.groupBy(*key).agg(
        F.hll_sketch_agg("ss_customer_sk", F.lit(CUSTOMER_SKETCH)).alias("customers"))
    return receipts.join(customers, key)


def store_scorecard(summary: DataFrame, start: int, end: int) -> DataFrame:
    """Receipts, profit, customers and typical receipt profit of every store in a range.

    Reads only the rows of :func:`store_day_scorecards`.  ``customers`` has a
    standard error of 0.8%; the quantiles are off by 0.4% of the ranks.
    """
    merged = filter_date_range(summary, start, end).groupBy("ss_store_sk").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("net_profit").cast("decimal(28,2)").alias("net_profit"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.kll_merge_agg_double("profits", F.lit(PROFIT_SKETCH)).alias("profits"))
    return merged.select("ss_store_sk", "receipts", "net_profit", "customers", *[
        F.kll_sketch_get_quantile_double("profits", F.lit(q)).cast("decimal(28,2)").alias(name)
        for name, q in QUANTILES.items()])
