"""Every query with reference SQL, compared with DuckDB over the same tables at sf0.01."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import warehouse
from tillroll.plans.sql import available, reference_sql
from tillroll.sources import tables
from tillroll.streaming import totals
from tillroll.streaming.landing import landed_lines

PARAMS = {"k": warehouse.DEFAULT_K, "start": warehouse.DEFAULT_START,
          "end": warehouse.DEFAULT_END}
# Jobs that write: the keyword naming where.
WRITES = {"store_day_profit_totals": "out", "run_report_requests": "out",
          "storeless_day_profit_totals": "out", "report_request_lines": "out",
          "item_day_quantity_totals": "out",
          "report_top_stores_by_profit": "out", "report_top_items_by_quantity": "out",
          "report_top_days_by_profit": "out", "report_store_profit_employees": "out",
          "repair_sales_gaps": "out", "merge_store_day_totals": "table"}
# Streams: (totals or top, kind of group).
STREAMS = {"stream_store_profit_totals": ("totals", "store"),
           "stream_item_quantity_totals": ("totals", "item"),
           "stream_daily_profit_totals": ("totals", "day"),
           "stream_top_stores_by_profit": ("top", "store"),
           "stream_top_items_by_quantity": ("top", "item"),
           "stream_top_days_by_profit": ("top", "day")}


def normalise(rows):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows),
                  key=repr)


@pytest.fixture(scope="module")
def duck():
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """store_sales_text landed as one file per arrival month, stamped in arrival order."""
    path = str(tmp_path_factory.mktemp("landing"))
    lines = tables.store_sales_text(spark, data_dir("sf0.01"))
    month = F.date_format("arrived_at", "yyyy-MM")
    (lines.withColumn("month", month).repartition("month").write.partitionBy("month")
     .mode("overwrite").parquet(path))
    for i, d in enumerate(sorted(x for x in os.listdir(path) if x.startswith("month="))):
        for f in os.listdir(os.path.join(path, d)):
            os.utime(os.path.join(path, d, f), (1_000_000 + i, 1_000_000 + i))
    return path


def run_stream(spark, landing, mode, kind, scratch):
    drain = {"availableNow": True}
    lines = landed_lines(spark, landing, 12)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    if mode == "top":
        totals.start_top_k(lines, kind, PARAMS["k"], PARAMS["start"], PARAMS["end"], table,
                           ckpt, drain).awaitTermination()
        return totals.read_top_k(spark, table, kind)
    totals.start_totals(lines, kind, PARAMS["start"], PARAMS["end"], table, ckpt,
                        drain).awaitTermination()
    return totals.read_totals(spark, table, kind)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, duck, landing, name, scratch):
    folder = data_dir("sf0.01")
    if name in STREAMS:
        df = run_stream(spark, landing, *STREAMS[name], scratch)
    elif name in WRITES:
        df = getattr(warehouse, name)(spark, folder, **{WRITES[name]: os.path.join(scratch, "o")})
    else:
        df = getattr(warehouse, name)(spark, folder)
    want = duck.execute(reference_sql(name, **PARAMS)).fetchall()
    assert normalise(df.collect()) == normalise(want)
