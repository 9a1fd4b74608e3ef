"""A small hand-worked sales and store fixture with its expected results.

Parameters: days 2451000..2451002, k = 10.  Each row notes the case it covers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import SALES_COLUMNS, STORE_COLUMNS

START, END, K = 2451000, 2451002, 10

# (day, item, store, quantity, profit, case)
SALES = [
    (2451000, 101, 1, 10, "100.50", "on the lower bound"),
    (2451002, 102, 1, 5, "-20.25", "on the upper bound"),
    (2450999, 101, 1, 99, "999.00", "before the range"),
    (2451003, 101, 2, 99, "999.00", "after the range"),
    (None, 101, 2, 99, "999.00", "no date"),
    (2451001, 9, 9, 7, "50.00", "ties with the next row"),
    (2451001, 10, 10, 7, "50.00", "wins the tie as text"),
    (2451001, 103, None, 3, "11.11", "no store: counts for items and days"),
    (2451001, 101, 2, 4, None, "no profit: counts for items only"),
    (2451000, None, 4, 8, "30.00", "no item"),
    (2451002, 104, 4, None, "-30.00", "no quantity; store 4 nets to zero"),
    (2451002, 102, 7, 1, "-75.10", "a loss; store 7 is not in the dimension"),
]

# (store key, employees, case)
STORES = [
    (1, 245, "plain match"),
    (2, 236, "no usable sales"),
    (4, 218, "zero profit"),
    (9, None, "no employee count"),
    (10, 200, "repeated key"),
    (10, 50, "repeated key"),
    (None, 300, "no key"),
    (12, 294, "no sales at all"),
]

TOP_STORES = [(1, Decimal("80.25")), (10, Decimal("50.00")), (9, Decimal("50.00")),
              (4, Decimal("0.00")), (7, Decimal("-75.10"))]
TOP_ITEMS = [(101, 14), (10, 7), (9, 7), (102, 6), (103, 3)]
TOP_DAYS = [(2451000, Decimal("130.50")), (2451001, Decimal("111.11")),
            (2451002, Decimal("-125.35"))]
FULL = [(1, Decimal("80.25"), 245), (2, Decimal("0.00"), 236), (4, Decimal("0.00"), 218),
        (7, Decimal("-75.10"), 0), (9, Decimal("50.00"), 0), (10, Decimal("50.00"), 250),
        (12, Decimal("0.00"), 294)]
STORE_REPORT = [(1, Decimal("80.25"), 245), (7, Decimal("-75.10"), 0), (9, Decimal("50.00"), 0),
                (10, Decimal("50.00"), 250)]

FIRST_LINES = {
    "top_stores_by_profit": "ss_store_sk_1          |        \t80.25",
    "top_items_by_quantity": "ss_item_sk_101          |      \t14",
    "top_days_by_profit": "ss_sold_date_sk_2451000    |  \t130.5",
    "store_profit_employees": "1\t|    80.25            |  245",
}


def sales_record(day, item, store, quantity, profit, trailing_pipe=True) -> str:
    """A 23-field pipe-delimited sales record with the given report fields."""
    fields = [""] * 23
    for pos, value in ((0, day), (2, item), (7, store), (10, quantity), (22, profit)):
        fields[pos] = "" if value is None else str(value)
    return "|".join(fields) + ("|" if trailing_pipe else "")


def store_record(key, employees, name="North Mall") -> str:
    """A 29-field store line, with a quoted name holding a space as plain data."""
    fields = [""] * 29
    fields[0] = "" if key is None else str(key)
    fields[1] = f"AAAA{key}"
    fields[5] = f'"{name}'
    fields[6] = "" if employees is None else str(employees)
    return "|".join(fields) + "|"


def sales_rows(spark: SparkSession) -> DataFrame:
    """The fixture as a typed sales table (other columns null)."""
    schema = ", ".join(f"{n} {t}" for n, t in SALES_COLUMNS)
    rows = []
    for day, item, store, qty, profit, _ in SALES:
        row = [None] * 23
        row[0], row[2], row[7], row[10] = day, item, store, qty
        row[22] = None if profit is None else Decimal(profit)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


def store_rows(spark: SparkSession) -> DataFrame:
    """The store fixture as a typed store table (other columns null)."""
    schema = ", ".join(f"{n} {t}" for n, t in STORE_COLUMNS)
    rows = []
    for key, emp, _ in STORES:
        row = [None] * 29
        row[0], row[1], row[6] = key, f"AAAA{key}", emp
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


def lines_df(spark: SparkSession, values: list[str], file_name: str = "landing/f1.dat") -> DataFrame:
    """Landed lines with lineage, numbered from 1."""
    from datetime import datetime
    rows = [(file_name, i + 1, datetime(2000, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, "
                                       "arrived_at timestamp_ntz, value string")


def sales_lines(spark: SparkSession) -> DataFrame:
    """The fixture as landed text: one record per line."""
    return lines_df(spark, [sales_record(*r[:5]) for r in SALES])


def store_lines(spark: SparkSession) -> DataFrame:
    """The store fixture as landed text."""
    return lines_df(spark, [store_record(k, e) for k, e, _ in STORES], "landing/store.dat")
