"""Landed sales lines: splitting, typing and validating pipe-delimited records.

A line holds zero or more records separated by runs of spaces or tabs; a
record holds the 23 sales fields in file order, '|'-separated, without
quoting, an empty field meaning null.  Lines come as a DataFrame with a
``value`` column and, where known, their ``file_name``, ``line_number`` and
``arrived_at``: the ``store_sales_text`` table, or :func:`read_landed_lines`
over raw files.  Each line is split once, inside the generator, so pushed-down
predicates never repeat the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import (cast_field, drop_final_cr, field, parse_field, parse_integer,
                                     present, readable, split_fields, split_records)
from tillroll.schemas import (DAY, ITEM, PROFIT, QUANTITY, SALES_COLUMNS, SALES_FIELD_COUNT,
                              SCANNED_MONEY, STORE)

LINEAGE = ("file_name", "line_number", "arrived_at")

# Field shapes a typed record allows, by column type: empty, or an optional
# '-' with digits, money with at most two decimals.
_SHAPES = {"int": r"(-?[0-9]+)?", "bigint": r"(-?[0-9]+)?",
           "decimal(7,2)": r"(-?[0-9]+(\.[0-9]{1,2})?)?"}
# A whole record: the 23 fields in their shapes, then any extra fields.
RECORD_PATTERN = "(?s)^" + r"\|".join(_SHAPES[t] for _, t in SALES_COLUMNS) + r"(\|.*)?\z"


def read_landed_lines(spark: SparkSession, paths: str | list[str],
                      line_numbers: bool = False) -> DataFrame:
    """Raw landed text files as lines: (file_name, line_number, arrived_at, value).

    ``arrived_at`` is the file's modification time.  Plain reading splits
    large files across tasks but cannot number lines, so ``line_number`` is
    null; with ``line_numbers`` each file is read whole and its lines are
    numbered from 1, which suits many modest landed files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not line_numbers:
        df = spark.read.text(paths)
        return df.select(F.col("_metadata.file_path").alias("file_name"),
                         F.lit(None).cast("bigint").alias("line_number"),
                         F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                         .alias("arrived_at"),
                         "value")
    df = spark.read.option("wholetext", True).text(paths)
    lines = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line; it does not start another one.
    lines = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                     .alias("arrived_at"),
                     F.posexplode(lines).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_number"), "arrived_at", "value")


def _lineage(lines: DataFrame) -> list[str]:
    return [c for c in LINEAGE if c in lines.columns]


def sales_records(lines: DataFrame) -> DataFrame:
    """One row per record: lineage, record_number (1-based in its line), record, fields."""
    records = split_records(drop_final_cr(F.col("value")))
    pairs = F.transform(records, lambda r: F.struct(r.alias("record"),
                                                    split_fields(r).alias("fields")))
    exploded = lines.select(*_lineage(lines), F.posexplode(pairs).alias("pos", "r"))
    return exploded.select(*_lineage(lines),
                           (F.col("pos") + 1).cast("int").alias("record_number"),
                           F.col("r.record").alias("record"), F.col("r.fields").alias("fields"))


def scan_store_sales_text(lines: DataFrame) -> DataFrame:
    """Typed records holding the five fields the reports use.

    Records with an empty day are dropped, as every report ignores them.
    For the rest, a missing profit position or a present field that is not
    valid for its type fails the scan.  Returns (ss_sold_date_sk,
    ss_item_sk, ss_store_sk, ss_quantity, ss_net_profit decimal(18,2)).
    """
    fields = F.col("fields")
    kept = present(field(fields, DAY))
    rec = sales_records(lines).where(kept).where(readable(fields, [
        (DAY, "int", "ss_sold_date_sk"), *((*REPORT_FIELDS[c], c) for c in REPORT_FIELDS)]))
    return rec.select(
        parse_integer(field(fields, DAY), "int", "ss_sold_date_sk", kept).alias("ss_sold_date_sk"),
        parse_field(fields, ITEM, "bigint", "ss_item_sk", kept).alias("ss_item_sk"),
        parse_field(fields, STORE, "bigint", "ss_store_sk", kept).alias("ss_store_sk"),
        parse_field(fields, QUANTITY, "int", "ss_quantity", kept).alias("ss_quantity"),
        parse_field(fields, PROFIT, SCANNED_MONEY, "ss_net_profit", kept).alias("ss_net_profit"),
    )


# The fields a report may read, beyond the day: position and type.
REPORT_FIELDS = {
    "ss_item_sk": (ITEM, "bigint"),
    "ss_store_sk": (STORE, "bigint"),
    "ss_quantity": (QUANTITY, "int"),
    "ss_net_profit": (PROFIT, SCANNED_MONEY),
}


def scan_report_fields(lines: DataFrame, start: int, end: int, columns: list[str]) -> DataFrame:
    """Records with a day in ``start..end``, typed in the day and ``columns`` only.

    Records without a day or outside the range are ignored whatever else
    they hold.  In range, a missing position among ``columns`` or text there
    that is not a valid number fails the job, as a report must not skip
    records it cannot read.
    """
    fields = F.col("fields")
    day = parse_integer(field(fields, DAY), "int", "ss_sold_date_sk")
    in_range = F.col("ss_sold_date_sk").between(F.lit(int(start)), F.lit(int(end)))
    rec = sales_records(lines).select(day.alias("ss_sold_date_sk"), "fields").where(in_range).where(
        readable(fields, [(*REPORT_FIELDS[name], name) for name in columns]))
    out: list[Column] = [F.col("ss_sold_date_sk")]
    for name in columns:
        pos, dtype = REPORT_FIELDS[name]
        out.append(parse_field(fields, pos, dtype, name, in_range).alias(name))
    return rec.select(*out)


def classify_sales_records(lines: DataFrame) -> DataFrame:
    """Every record, typed where it can be, with the reason it cannot otherwise.

    A record is good if it has at least 23 fields and each of the first 23 is
    empty or valid for its column: integers as an optional '-' and digits
    within the type, money as an optional '-', digits and optionally '.'
    with one or two digits within decimal(7,2).  Later fields are ignored.
    ``reason`` is null for good records, 'short' for fewer than 23 fields,
    else 'bad_value'.  Columns: the 23 typed sales columns (null for bad
    records), lineage, record_number, record and reason.

    Each field is cast once, in its own column; the checks and the output
    read those columns.
    """
    fields = F.col("fields")
    rec = sales_records(lines)
    keep = [*_lineage(lines), "record_number", "record"]
    casts = [cast_field(field(fields, pos), dtype).alias(f"_v{pos}")
             for pos, (_, dtype) in enumerate(SALES_COLUMNS)]
    cast = rec.select(*keep, "fields", *casts)
    # One match of the whole record checks every field's shape; the casts
    # then only have to catch values outside their type's range.
    all_valid: Column = F.col("record").rlike(RECORD_PATTERN)
    for pos in range(SALES_FIELD_COUNT):
        text = field(fields, pos)
        all_valid = all_valid & ((text == "") | F.col(f"_v{pos}").isNotNull())
    reason = (F.when(F.size(fields) < SALES_FIELD_COUNT, F.lit("short"))
              .when(~all_valid, F.lit("bad_value")))
    checked = cast.withColumn("reason", reason)
    good = F.col("reason").isNull()
    typed = [F.when(good, F.col(f"_v{pos}")).alias(name)
             for pos, (name, _) in enumerate(SALES_COLUMNS)]
    return checked.select(*typed, *keep, "reason")


def typed_sales(classified: DataFrame) -> DataFrame:
    """The good records of :func:`classify_sales_records` as the typed sales table."""
    cols = [c for c, _ in SALES_COLUMNS] + [c for c in LINEAGE if c in classified.columns]
    return classified.where(F.col("reason").isNull()).select(*cols, "record_number")


def bad_sales_records(classified: DataFrame) -> DataFrame:
    """The quarantine of :func:`classify_sales_records`: lineage, record_number, record, reason."""
    cols = [c for c in LINEAGE if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*cols, "record_number", "record",
                                                                "reason")
