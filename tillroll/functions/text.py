"""Splitting raw lines into records and fields, and typing field text.

A raw sales line holds zero or more records separated by runs of spaces or
tabs; a record, like a store line, is pipe-delimited without quoting, and an
empty field means null.  The strict parsers raise a Spark error for text that
is present but not valid, so a job stops at a malformed record instead of
quietly dropping it.  Each takes an optional ``applies`` condition: the check
(and the parse) only happens where it holds, which keeps the error tied to the
records a job actually uses, whatever order Catalyst evaluates filters in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text accepted when validating records for the typed tables.
STRICT_INTEGER_PATTERN = r"^-?[0-9]+\z"
# Money text accepted when validating records for the typed tables.
STRICT_MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Date text in the store dimension.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def drop_final_cr(line: Column) -> Column:
    """The line without one final carriage return (files with CRLF endings)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_records(line: Column) -> Column:
    """Array of the non-empty records of a line, split on runs of spaces or tabs."""
    return F.filter(F.split(line, "[ \t]+"), lambda r: r != "")


def split_fields(record: Column) -> Column:
    """Array of the '|'-separated fields of a record, keeping empty and trailing ones."""
    return F.split(record, r"\|", -1)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based), or null when the record is shorter."""
    return F.get(fields, pos)


def present(text: Column) -> Column:
    """True where a field holds text (an empty field means null)."""
    return text.isNotNull() & (text != "")


def cast_field(text: Column, dtype: str) -> Column:
    """``text`` cast to ``dtype``; null when empty or not valid for the type.

    Empty text never reaches the cast: a failing cast costs a caught
    exception per value, and empty fields are common.
    """
    if dtype == "date":
        return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
    return F.when(text != "", text.try_cast(dtype))


def _when_applies(applies: Column | None, cond: Column) -> Column:
    return cond if applies is None else (applies & cond)


def _checked(parsed: Column, failures: list[tuple[Column, Column]], dtype: str) -> Column:
    """``parsed``, or the first failure's error where it is null and a failure holds.

    The parse is a ``try_cast`` evaluated once; the error branch only runs
    for rows where the value is null, so valid rows pay for nothing else.
    """
    error = None
    for cond, message in failures:
        error = (F.when(cond, F.raise_error(message)) if error is None
                 else error.when(cond, F.raise_error(message)))
    return F.coalesce(parsed, error.cast(dtype))


def parse_integer(text: Column, dtype: str, what: str, applies: Column | None = None,
                  trim: bool = False) -> Column:
    """Typed integer of a field; empty means null; other non-integer text raises.

    Leading zeros and a sign are allowed ('07' is 7); a decimal point,
    exponent or out-of-range value is an error.  With ``trim``, text of only
    spaces counts as empty.
    """
    body = F.trim(text) if trim else text
    bad = _when_applies(applies, body != "")
    return _checked(cast_field(body, dtype),
                    [(bad, F.concat(F.lit(f"not an integer in {what}: "), text))], dtype)


def parse_money(text: Column, what: str, applies: Column | None = None,
                dtype: str = "decimal(18,2)") -> Column:
    """Typed money of a field; empty means null; non-numeric or non-finite text raises.

    Sub-cent digits are rounded half away from zero to the type's scale.
    """
    bad = _when_applies(applies, text != "")
    return _checked(cast_field(text, dtype),
                    [(bad, F.concat(F.lit(f"not a finite number in {what}: "), text))], dtype)


def parse_field(fields: Column, pos: int, dtype: str, what: str,
                applies: Column | None = None) -> Column:
    """Field ``pos`` of a record, typed; a missing position or invalid text raises.

    Empty means null.  Integers follow :func:`parse_integer`, decimals
    :func:`parse_money`.
    """
    text = F.get(fields, pos)
    short = _when_applies(applies, F.size(fields) <= pos)
    bad = _when_applies(applies, text != "")
    kind = "a finite number" if dtype.startswith("decimal") else "an integer"
    return _checked(cast_field(text, dtype), [
        (short, F.lit(f"record has no field {pos} ({what})")),
        (bad, F.concat(F.lit(f"not {kind} in {what}: "), text)),
    ], dtype)


def field_error(fields: Column, needed: list[tuple[int, str, str]], trim: bool = False) -> Column:
    """What is wrong with the first unreadable field among ``needed``, or null.

    ``needed`` lists (position, type, name).  A field is unreadable if the
    record has no such position or its text isn't valid for the type.
    """
    error = F.lit(None).cast("string")
    for pos, dtype, what in reversed(needed):
        text = F.get(fields, pos)
        body = F.trim(text) if trim else text
        kind = "a finite number" if dtype.startswith("decimal") else "an integer"
        error = (F.when(F.size(fields) <= pos, F.lit(f"record has no field {pos} ({what})"))
                 .when((body != "") & cast_field(body, dtype).isNull(),
                       F.concat(F.lit(f"not {kind} in {what}: "), text)).otherwise(error))
    return error


def readable(fields: Column, needed: list[tuple[int, str, str]], trim: bool = False) -> Column:
    """True for records whose ``needed`` fields can all be read; raises for any other.

    As a filter it checks every record, whichever columns are used later.
    """
    error = field_error(fields, needed, trim)
    return F.when(error.isNotNull(), F.raise_error(error).cast("boolean")).otherwise(F.lit(True))


def required_field(fields: Column, pos: int, what: str, applies: Column | None = None) -> Column:
    """Field ``pos`` as text; raises if the record has no such position."""
    short = _when_applies(applies, F.size(fields) <= pos)
    return F.when(short, F.raise_error(F.lit(f"record has no field {pos} ({what})"))
                  ).otherwise(F.get(fields, pos))


def valid_field(text: Column, dtype: str, trim: bool = False,
                parsed: Column | None = None) -> Column:
    """True where a field is empty or holds text valid for a typed column.

    Integers: optional '-' and digits within the type.  Money: optional '-',
    digits and optionally '.' with one or two digits, within the decimal type.
    Dates: YYYY-MM-DD naming a real day.  Text is always valid.  With
    ``trim``, numbers may carry surrounding spaces.  ``parsed`` is
    the field already cast to ``dtype``, when the caller has it.
    """
    if dtype == "string":
        return F.lit(True)
    if trim and dtype != "date":
        text = F.trim(text)
    if parsed is None:
        parsed = cast_field(text, dtype)
    if dtype in ("int", "bigint"):
        pattern = STRICT_INTEGER_PATTERN
    elif dtype.startswith("decimal"):
        pattern = STRICT_MONEY_PATTERN
    else:
        pattern = DATE_PATTERN
    return text.isNull() | (text == "") | (parsed.isNotNull() & text.rlike(pattern))


def typed_field(text: Column, dtype: str, trim: bool = False) -> Column:
    """The typed value of a field already checked with :func:`valid_field`."""
    if trim and dtype not in ("string", "date"):
        text = F.trim(text)
    if dtype == "string":
        return F.when(text != "", text)
    if dtype == "date":
        return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
    return F.when(text != "", text.try_cast(dtype))
