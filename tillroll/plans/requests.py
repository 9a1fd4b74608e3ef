"""Serving a table of requested report runs, each with its own k and day range.

Rescanning the sales once per request would cost requests x sales.  Instead
the sales are summed once per (kind, key, day) and then per dyadic block of
days: block b of level L covers days ``b * 2^L .. (b + 1) * 2^L - 1``.  Any
inclusive range is the union of at most two blocks per level, the blocks
inside it whose parent block is not, so each request is exploded into those
blocks and equi-joined with the block sums: no range join, no per-request
scan.  Summing the joined rows per (request, key) gives the request's group
totals, ranked with a window partitioned by request.

A run serves all requests that no earlier run has finished, in one write to a
folder of its own.  The folder holds the result rows and a mark for each
request, and counts only once its write has finished: a rerun after a stop
replaces it and serves the same requests anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, total_text
from tillroll.functions.render import ranking_line, store_line
from tillroll.operators.aggregates import sum_employees_by_store
from tillroll.session import cut_lineage
from tillroll.streaming.snapshots import latest_version, version_path, write_snapshot

# Request report names and the kind of group each ranks.
REPORT_KINDS = {
    "top_stores_by_profit": "store",
    "top_items_by_quantity": "item",
    "top_days_by_profit": "day",
    "store_profit_employees": "store",
}
# Day keys are 32-bit, so 32 levels of blocks cover any range.
LEVELS = 32
# Each request's groups are ranked in this many shares first, so no task sorts them all.
RANK_SHARES = 64
RESULT_SCHEMA = ("request_id bigint, report string, rank int, key bigint, "
                 "net_profit decimal(28,2), quantity bigint, employees bigint")


def clean_requests(requests: DataFrame) -> DataFrame:
    """Distinct valid requests: (request_id, report, k, start, end).

    Report names are matched after trimming spaces and ignoring case; other
    names, a null or non-positive k and a reversed range give no rows.
    """
    name = F.lower(F.trim(F.col("report")))
    return (requests.dropDuplicates()
            .select("request_id", name.alias("report"), "k",
                    F.col("start_date_sk").cast("bigint").alias("start"),
                    F.col("end_date_sk").cast("bigint").alias("end"))
            .where(F.col("report").isin(list(REPORT_KINDS)) & F.col("k").isNotNull()
                   & (F.col("k") > 0) & (F.col("start") <= F.col("end")))
            .dropDuplicates(["request_id"]))


def daily_sums(sales: DataFrame, kinds: list[str] | None = None,
               days: tuple[int, int] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """(kind, key, day, net_profit, quantity) summed per group and day, in one shuffle.

    ``kinds`` limits the groups to those requests use (default all three),
    and ``days`` to an inclusive day span, filtered at the scan.  Columns named
    in ``by`` split the groups further.
    """
    no_money = F.lit(None).cast("decimal(18,2)")
    no_units = F.lit(None).cast("bigint")
    profit = F.col("ss_net_profit").cast("decimal(18,2)")
    groups = {
        "store": F.struct(F.lit("store").alias("kind"), F.col("ss_store_sk").alias("key"),
                          profit.alias("profit"), no_units.alias("units")),
        "item": F.struct(F.lit("item").alias("kind"), F.col("ss_item_sk").alias("key"),
                         no_money.alias("profit"),
                         F.col("ss_quantity").cast("bigint").alias("units")),
        "day": F.struct(F.lit("day").alias("kind"),
                        F.col("ss_sold_date_sk").cast("bigint").alias("key"),
                        profit.alias("profit"), no_units.alias("units")),
    }
    rows = F.array(*[groups[k] for k in (kinds or list(groups))])
    dated = sales.where(F.col("ss_sold_date_sk").isNotNull())
    if days is not None:
        dated = dated.where(F.col("ss_sold_date_sk").between(days[0], days[1]))
    stacked = (dated.select(F.col("ss_sold_date_sk").cast("bigint").alias("day"), *by,
                            F.explode(rows).alias("g"))
               .select("g.kind", "g.key", "day", *by, "g.profit", "g.units"))
    counted = stacked.where(F.col("key").isNotNull()
                            & (F.col("profit").isNotNull() | F.col("units").isNotNull()))
    return counted.groupBy("kind", "key", "day", *by).agg(
        exact_sum(F.col("profit")).alias("net_profit"), F.sum("units").alias("quantity"))


def daily_sums_by_key(sales: DataFrame, kinds: list[str] | None = None,
                      days: tuple[int, int] | None = None) -> DataFrame:
    """:func:`daily_sums` hash-partitioned by (kind, key).

    One row per key and day is moved, after the sales were already summed
    map-side; a hot store is one row per day, not its sales.
    """
    return daily_sums(sales, kinds, days).repartition("kind", "key")


def _report_kind() -> Column:
    """The kind of group the request's report ranks: store, item or day."""
    return F.create_map(*[F.lit(x) for pair in REPORT_KINDS.items() for x in pair])[F.col("report")]


def request_span(requests: DataFrame) -> tuple[list[str], tuple[int, int], int]:
    """What the block sums must cover for ``requests`` (already cleaned).

    The kinds of group they rank (at most the three kinds, as cleaning keeps
    only known report names), the inclusive day span from the earliest start
    to the latest end, and the block levels: a range of n days uses blocks
    of at most n days.
    """
    row = requests.agg(F.collect_set(_report_kind()).alias("kinds"), F.min("start").alias("first"),
                       F.max("end").alias("last"),
                       F.max(F.col("end") - F.col("start") + 1).alias("n")).first()
    levels = min(LEVELS, int(row["n"]).bit_length()) if row["n"] else 1
    return sorted(row["kinds"]), (int(row["first"]), int(row["last"])), levels


def block_sums(daily: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(kind, level, block, key, net_profit, quantity) for levels ``0..levels-1``.

    ``daily`` should be hash-partitioned by (kind, key), as
    :func:`daily_sums_by_key` leaves it: all days of a key then sit in one
    task, every level folds them there, and no block row is shuffled.
    """
    per_level = daily.select("kind", "key", "day", "net_profit", "quantity",
                             F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
    per_level = per_level.withColumn("block", F.expr("shiftright(day, level)"))
    return per_level.groupBy("kind", "level", "block", "key").agg(
        F.sum("net_profit").cast("decimal(28,2)").alias("net_profit"),
        F.sum("quantity").alias("quantity"))


def _parent_inside() -> Column:
    """True where the parent of ``block`` at ``level`` lies inside ``start..end``."""
    return F.expr("shiftleft(shiftright(block, 1), level + 1) >= start "
                  "AND shiftleft(shiftright(block, 1) + 1, level + 1) - 1 <= end")


def request_blocks(requests: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The canonical dyadic cover of each request's range.

    Returns request_id, report, k, kind, level and block.
    """
    per_level = requests.select("request_id", "report", "k", _report_kind().alias("kind"),
                                "start", "end",
                                F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
    size = F.expr("shiftleft(CAST(1 AS BIGINT), level)")
    # Blocks inside the range at this level run from lo to hi.
    lo = F.ceil(F.col("start") / size).cast("bigint")
    hi = (F.floor((F.col("end") + 1) / size) - 1).cast("bigint")
    ends = per_level.where(lo <= hi).select(
        "request_id", "report", "k", "kind", "start", "end", "level",
        F.explode(F.array_distinct(F.array(lo, hi))).alias("block"))
    parent_inside = _parent_inside()
    top_level = F.col("level") == levels - 1
    return (ends.where(top_level | ~parent_inside)
            .select("request_id", "report", "k", "kind", "level", "block"))


def request_totals(requests: DataFrame, blocks: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(request_id, report, k, key, net_profit, quantity): each request's group totals."""
    joined = blocks.join(request_blocks(requests, levels), ["kind", "level", "block"])
    return joined.groupBy("request_id", "report", "k", "key").agg(
        F.sum("net_profit").cast("decimal(28,2)").alias("net_profit"),
        F.sum("quantity").alias("quantity"))


def ranked_totals(requests: DataFrame, blocks: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(request_id, report, k, key, net_profit, quantity, rank) of each request's first k groups.

    ``blocks`` must hold every level below ``levels``, and no request may be
    longer than ``2**levels - 1`` days.
    """
    totals = request_totals(requests, blocks, levels)
    is_items = F.col("report") == "top_items_by_quantity"
    is_store_list = F.col("report") == "store_profit_employees"
    candidates = totals.where(
        (is_items & F.col("quantity").isNotNull())
        | (~is_items & F.col("net_profit").isNotNull()
           & (~is_store_list | (F.col("net_profit") != 0))))
    measure_order = F.when(is_items, F.col("quantity").cast("decimal(28,2)")).otherwise(
        F.col("net_profit"))

    def first_k(rows: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy("request_id", *by).orderBy(
            F.when(is_store_list, F.col("key")).asc(), measure_order.desc(),
            F.col("key").cast("string").asc())
        return rows.withColumn("rank", F.row_number().over(order).cast("int")).where(
            F.col("rank") <= F.col("k"))

    shared = candidates.withColumn("share", F.pmod(F.xxhash64("key"), F.lit(RANK_SHARES)))
    return first_k(first_k(shared, "share")).drop("share")


def serve(requests: DataFrame, blocks: DataFrame, employees: DataFrame,
          levels: int = LEVELS) -> DataFrame:
    """The result rows of ``requests`` (already cleaned), as in :data:`RESULT_SCHEMA`."""
    ranked = ranked_totals(requests, blocks, levels)
    is_items = F.col("report") == "top_items_by_quantity"
    is_store_list = F.col("report") == "store_profit_employees"
    # Only store lists have rows to match, so other reports' keys aren't looked up.
    staff = employees.select(F.lit("store_profit_employees").alias("report"),
                             F.col("store_sk").alias("key"), "employees")
    return ranked.join(staff, ["report", "key"], "left").select(
        "request_id", "report", "rank", "key",
        F.when(~is_items, F.col("net_profit")).alias("net_profit"),
        F.when(is_items, F.col("quantity")).alias("quantity"),
        F.when(is_store_list, F.coalesce(F.col("employees"), F.lit(0).cast("bigint")))
        .alias("employees"))


def _finished(spark: SparkSession, out: str) -> DataFrame:
    """Result rows and marks of all finished runs under ``out``; marks have no rank."""
    # A stopped run's folder is replaced by the next run, so none below the latest is unfinished.
    runs = [version_path(out, n) for n in range(1, (latest_version(spark, out) or 0) + 1)]
    if not runs:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(*runs)


def read_served(spark: SparkSession, out: str) -> DataFrame:
    """Result rows of all requests served so far under ``out``."""
    return _finished(spark, out).where(F.col("rank").isNotNull())


def request_lines(rows: DataFrame) -> DataFrame:
    """(request_id, report, rank, line): served rows rendered as the report jobs print them.

    A row-wise projection of the result rows, so it runs where they are.
    """
    report = F.col("report")
    key, profit = F.col("key"), F.col("net_profit")
    line = (F.when(report == "top_stores_by_profit", ranking_line("store", key, total_text(profit)))
            .when(report == "top_items_by_quantity",
                  ranking_line("item", key, F.col("quantity").cast("string")))
            .when(report == "top_days_by_profit", ranking_line("day", key, total_text(profit)))
            .otherwise(store_line(key, profit, F.col("employees"))))
    return rows.select("request_id", "report", "rank", line.alias("line"))


def run_report_requests(spark: SparkSession, requests: DataFrame, sales: DataFrame,
                        store: DataFrame, out: str) -> DataFrame:
    """Serve every distinct valid request into ``out`` and return all result rows.

    Requests that an earlier run under ``out`` has finished are skipped.
    """
    served = _finished(spark, out).select("request_id").distinct()
    pending = cut_lineage(clean_requests(requests).join(served, "request_id", "left_anti"))
    if not pending.isEmpty():
        marks = pending.select("request_id")
        write_snapshot(_serve_from(pending, sales, store).unionByName(
            marks, allowMissingColumns=True), out, (latest_version(spark, out) or 0) + 1)
    return read_served(spark, out)


def _serve_from(requests: DataFrame, sales: DataFrame, store: DataFrame) -> DataFrame:
    """The result rows of ``requests`` (already cleaned, at least one)."""
    kinds, days, levels = request_span(requests)
    blocks = cut_lineage(block_sums(daily_sums_by_key(sales, kinds, days), levels))
    employees = sum_employees_by_store(store.select("s_store_sk", "s_number_employees")
                                       ).withColumnRenamed("s_store_sk", "store_sk")
    return serve(requests, blocks, employees, levels)


def serve_all(requests: DataFrame, sales: DataFrame, store: DataFrame) -> DataFrame:
    """The result rows of every distinct valid request, without keeping them."""
    valid = cut_lineage(clean_requests(requests))
    if valid.isEmpty():
        return requests.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return _serve_from(valid, sales, store)
