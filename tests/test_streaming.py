"""Streaming jobs over files the test lands itself: restarts, late rows, duplicates."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cpikit.operators import aggregates as agg
from cpikit.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime

PRICE_SCHEMA = pa.schema([("product_id", pa.string()), ("category_id", pa.string()), ("name", pa.string()),
                          ("price", pa.float64()), ("date", pa.date32()), ("batch_id", pa.int64()),
                          ("loaded_at", pa.timestamp("us"))])

# Stored price rows and feed rows below are made up for the test.
ARRIVALS = [
    [("1", "A", "a", 10.0, D(2025, 6, 1), 1, T(2025, 6, 2)), ("2", "B", "b", 20.0, D(2025, 6, 1), 1, T(2025, 6, 2))],
    [("1", "A", "a", 10.0, D(2025, 6, 1), 1, T(2025, 6, 2)),  # repeated row, same load
     ("3", None, "c", float("nan"), D(2025, 6, 2), 2, T(2025, 6, 3))],
    [("1", "A", "a", 30.0, D(2025, 5, 20), 3, T(2025, 8, 1)),  # late by two months
     ("2", "B", None, None, D(2025, 6, 3), 3, T(2025, 8, 1))],
    [("2", "B", "b", 40.0, D(2025, 5, 18), 4, T(2025, 9, 15))],
]


def _land(folder, i, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(PRICE_SCHEMA.names, r)) for r in rows], PRICE_SCHEMA)
    path = os.path.join(folder, f"arrival-{i:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _all_rows(spark):
    rows = [r for batch in ARRIVALS for r in batch]
    return spark.createDataFrame(rows, SCHEMAS["price_store"])


FEED = [
    # file_name, line_no, product_id, category_id, name, price, change_date, extra, loaded_at
    [("f1", 2, "1", "A", "a", "10", "2025-06-01", None, T(2025, 6, 2)),
     ("f1", 3, "2", "A", "b", "abc", "2025-06-01", None, T(2025, 6, 2))],
    [("f2", 2, "3", "B", "c", "5", "2025-06-02", None, T(2025, 6, 3))],
    # f1 delivered again later: every valid row of the first delivery is replaced, even with fewer rows
    [("f1", 2, "1", "A", "a", "0", "2025-06-01", None, T(2025, 6, 5))],
]


def test_replayed_batch_rewrites_instead_of_duplicating(spark, tmp_path):
    from cpikit.sources import sinks

    path = str(tmp_path / "t")
    batch = _all_rows(spark)
    sinks.write_batch_by_month(batch, path, 3)
    sinks.write_batch_by_month(batch.limit(2), path, 4)
    sinks.write_batch_by_month(batch, path, 3)  # the same batch again, as after a crash
    stored = spark.read.parquet(path)
    assert stored.where("batch = 3").count() == batch.count()
    assert stored.where("batch = 4").count() == 2
