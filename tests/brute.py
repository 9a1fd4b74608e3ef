"""Plain-Python versions of the text scans, for comparing with the Spark jobs.

They read a table's rows with pyarrow and follow the rules record by record.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from tillroll.schemas import SALES_COLUMNS

INT_RANGES = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


def table_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def records(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    return [t for t in re.split(r"[ \t]+", line) if t]


def valid(text: str, dtype: str) -> bool:
    if text == "":
        return True
    if dtype in INT_RANGES:
        if not re.fullmatch(r"-?[0-9]+", text):
            return False
        lo, hi = INT_RANGES[dtype]
        return lo <= int(text) <= hi
    if dtype.startswith("decimal"):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text):
            return False
        return abs(Decimal(text)) < Decimal("100000")
    return True


def classify(rows: list[dict]):
    """(good, bad): typed good records and quarantine rows, as tuples."""
    good, bad = [], []
    for row in rows:
        for n, rec in enumerate(records(row["value"]), start=1):
            fields = rec.split("|")
            lineage = (row["file_name"], row["line_number"], row["arrived_at"], n)
            if len(fields) < 23:
                bad.append(lineage + (rec, "short"))
            elif not all(valid(fields[i], t) for i, (_, t) in enumerate(SALES_COLUMNS)):
                bad.append(lineage + (rec, "bad_value"))
            else:
                typed = []
                for i, (_, t) in enumerate(SALES_COLUMNS):
                    f = fields[i]
                    if f == "":
                        typed.append(None)
                    elif t in INT_RANGES:
                        typed.append(int(f))
                    else:
                        typed.append(Decimal(f).quantize(Decimal("0.01")))
                good.append(tuple(typed) + lineage)
    return good, bad


def _number(text: str | None, integer: bool):
    if text is None or text == "":
        return None
    if integer:
        if not re.fullmatch(r"[+-]?[0-9]+", text.strip()):
            raise ValueError(text)
        return int(text)
    try:
        value = Decimal(text)
    except InvalidOperation:
        raise ValueError(text)
    if not value.is_finite():
        raise ValueError(text)
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def scan_five(rows: list[dict]) -> list[tuple]:
    """The five report fields of every record with a day."""
    out = []
    for row in rows:
        for rec in records(row["value"]):
            f = rec.split("|")
            if f[0] == "":
                continue
            if len(f) < 23:
                raise ValueError(rec)
            out.append((_number(f[0], True), _number(f[2], True), _number(f[7], True),
                        _number(f[10], True), _number(f[22], False)))
    return out


def scan_store(rows: list[dict]) -> list[tuple]:
    out = []
    for row in rows:
        line = row["value"][:-1] if row["value"].endswith("\r") else row["value"]
        if line == "":
            continue
        f = line.split("|")
        if len(f) < 7:
            raise ValueError(line)
        out.append((row["file_name"], row["line_number"], _number(f[0].strip(), True),
                    _number(f[6].strip(), True)))
    return out
