"""Projections and filters: the day range, missing fields and zero totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_date_range(df: DataFrame, start: int, end: int,
                      day: str = "ss_sold_date_sk") -> DataFrame:
    """Rows with ``start <= day <= end``; a reversed range is empty.

    A plain comparison on the column, so Parquet scans push it down.
    """
    return df.where(F.col(day).between(F.lit(int(start)), F.lit(int(end))))


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is present."""
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def project_key_measure(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Only the grouping key and the measure, so nothing else is read or shuffled."""
    return df.select(key, measure)


def filter_nonzero_total(df: DataFrame, total: str) -> DataFrame:
    """Groups whose total is not zero; losses stay."""
    return df.where(F.col(total) != 0)
