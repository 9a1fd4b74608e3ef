"""Landed store dimension lines: one pipe-delimited store row per non-blank line.

Spaces and double quotes inside fields are data, not quoting.  Integers and
decimals may carry surrounding spaces and leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import (parse_integer, readable, required_field, split_fields, typed_field,
                                     valid_field, drop_final_cr, field)
from tillroll.schemas import EMPLOYEES, STORE_COLUMNS, STORE_FIELD_COUNT, STORE_KEY

LINEAGE = ("file_name", "line_number")


def _lineage(lines: DataFrame) -> list[str]:
    return [c for c in LINEAGE if c in lines.columns]


def store_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their fields: lineage, line (without a final CR), fields."""
    text = drop_final_cr(F.col("value"))
    return (lines.select(*_lineage(lines), text.alias("line"))
            .where(F.col("line") != "")
            .select(*_lineage(lines), "line", split_fields(F.col("line")).alias("fields")))


def scan_store_text(lines: DataFrame) -> DataFrame:
    """Typed store keys and employee counts, one row per non-blank line.

    A line with fewer than 7 fields, or other text than an integer in the
    key or employees field, fails the scan.  Repeated and null keys are
    kept.  Returns (lineage, s_store_sk, s_number_employees).
    """
    fields = F.col("fields")
    employees = required_field(fields, EMPLOYEES, "s_number_employees")
    checked = store_lines(lines).where(readable(fields, [
        (STORE_KEY, "bigint", "s_store_sk"), (EMPLOYEES, "int", "s_number_employees")], trim=True))
    return checked.select(
        *_lineage(lines),
        parse_integer(field(fields, STORE_KEY), "bigint", "s_store_sk", trim=True)
        .alias("s_store_sk"),
        parse_integer(employees, "int", "s_number_employees", trim=True)
        .alias("s_number_employees"))


def classify_store_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line, typed where it can be, with the reason it cannot otherwise.

    A line is good with at least 29 fields, each of the first 29 empty or
    valid for its column: integers and decimals after trimming spaces, dates
    as YYYY-MM-DD; text is kept exactly as written and empty text is null.
    Columns: the 29 typed store columns (null for bad lines), lineage, line
    and reason ('short' or 'bad_value'; null when good).
    """
    fields = F.col("fields")
    rows = store_lines(lines)
    all_valid: Column = F.lit(True)
    for pos, (_, dtype) in enumerate(STORE_COLUMNS):
        all_valid = all_valid & valid_field(field(fields, pos), dtype, trim=True)
    reason = (F.when(F.size(fields) < STORE_FIELD_COUNT, F.lit("short"))
              .when(~all_valid, F.lit("bad_value")))
    rows = rows.withColumn("reason", reason)
    good = F.col("reason").isNull()
    typed = [F.when(good, typed_field(field(fields, pos), dtype, trim=True)).cast(dtype).alias(name)
             for pos, (name, dtype) in enumerate(STORE_COLUMNS)]
    return rows.select(*typed, *_lineage(lines), "line", "reason")


def typed_stores(classified: DataFrame) -> DataFrame:
    """The good lines of :func:`classify_store_lines` as the typed store table."""
    cols = [c for c, _ in STORE_COLUMNS] + [c for c in LINEAGE if c in classified.columns]
    return classified.where(F.col("reason").isNull()).select(*cols)


def bad_store_lines(classified: DataFrame) -> DataFrame:
    """The quarantine of :func:`classify_store_lines`: lineage, line and reason."""
    cols = [c for c in LINEAGE if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*cols, "line", "reason")
