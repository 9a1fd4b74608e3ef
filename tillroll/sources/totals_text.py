"""The text folders of the report jobs: totals (``key TAB total``) and report lines.

A totals folder holds every group's total, one ``key TAB total`` line per
group, ordered by the key as text across its part files.  A report folder
holds the rendered report lines in report order, in one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import READ_TOTAL_TYPE, round_half_up_cents
from tillroll.functions.text import parse_integer


def write_totals(totals: DataFrame, key: str, total_text: Column, path: str) -> None:
    """Save every group as ``key TAB total`` text, ordered by the key as text.

    The sort is a range-partitioned ``orderBy``, so it spreads over tasks and
    the part files concatenate in key-text order.  Fails if ``path`` exists.
    """
    key_text = F.col(key).cast("string")
    (totals.select(key_text.alias("_key"), F.concat(key_text, F.lit("\t"), total_text)
                   .alias("value"))
     .orderBy("_key").select("value")
     .write.mode("errorifexists").text(path))


def write_report(lines: DataFrame, order: str, path: str) -> None:
    """Write the ``line`` column of a report, in ``order``, as one text file.

    A report is at most k rows, already gathered by the top-k step, so one
    file costs no extra shuffle.  Fails if ``path`` exists.
    """
    (lines.coalesce(1).sortWithinPartitions(order).select("line")
     .write.mode("errorifexists").text(path))


def scan_totals(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a totals folder back into (key bigint, total decimal(28,2)).

    Totals are rounded to cents with halves upward: '1.2E7' is 12000000.00,
    and -0.125 is -0.12.
    """
    return scan_exact_totals(spark, path).select(
        "key", round_half_up_cents(F.col("total")).alias("total"))


def scan_exact_totals(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a totals folder into (key bigint, total) with the totals as written.

    Each non-empty line splits on runs of whitespace: an integer key
    (leading zeros allowed) and a decimal or exponent total.  A line with
    fewer than two fields or non-numeric text fails the scan.
    """
    lines = spark.read.text(path).where(F.col("value") != "")
    parts = F.filter(F.split(F.col("value"), r"\s+"), lambda t: t != "")
    total_text = F.get(F.col("parts"), 1)
    exact = total_text.try_cast(READ_TOTAL_TYPE)
    checked = F.when(F.size("parts") < 2,
                     F.raise_error(F.concat(F.lit("totals line has fewer than two fields: "),
                                            F.col("value")))
                     ).when(exact.isNull(),
                            F.raise_error(F.concat(F.lit("not a number in totals: "), total_text))
                            ).otherwise(exact).cast(READ_TOTAL_TYPE)
    return (lines.select("value", parts.alias("parts"))
            .select(parse_integer(F.get(F.col("parts"), 0), "bigint", "totals key").alias("key"),
                    checked.alias("total")))
