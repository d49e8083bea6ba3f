"""The side effects jobs promise: written outputs and the failures on unusable input."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cpikit.plans import cpi, feeds
from tests.conftest import data_dir

T0 = dt.datetime(2026, 1, 1)


def _write_dims(folder):
    cats = pa.table({"category_id": ["A"], "hierarchy": ["3"], "parent_id": pa.array([None], pa.string()),
                     "name": ["a"], "weight": ["1"], "updated_at": pa.array([T0], pa.timestamp("us"))})
    pq.write_table(cats, os.path.join(folder, "category_tree.parquet"))
    prods = pa.table({"product_id": ["1"], "category_id": ["A"], "name": ["p"], "unit": pa.array([None], pa.string()),
                      "listed_on": pa.array([dt.date(2025, 1, 1)], pa.date32())})
    pq.write_table(prods, os.path.join(folder, "product_catalog.parquet"))


def test_no_usable_file_fails(spark, tmp_path):
    # Made-up deliveries that hold no data record at all.
    _write_dims(tmp_path)
    files = [{"file_id": 1, "path": "a.csv", "modified": T0, "length": 0, "content": b""},
             {"file_id": 2, "path": "b.csv", "modified": T0, "length": 10, "content": b"product_id\n"}]
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("modified", pa.timestamp("us")),
                        ("length", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.Table.from_pylist(files, schema), os.path.join(tmp_path, "feed_files.parquet"))
    with pytest.raises(ValueError):
        feeds.consolidate_feed_prices(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError):
        feeds.ingest_summary(spark, str(tmp_path))


def test_no_surviving_feed_row_fails(spark, tmp_path):
    # Made-up feed rows that cleaning rejects, every one.
    _write_dims(tmp_path)
    rows = [{"file_name": "f", "line_no": 2, "product_id": "1", "category_id": "A", "name": "p", "price": "abc",
             "change_date": "2025-06-01", "extra": None, "loaded_at": T0}]
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("product_id", pa.string()),
                        ("category_id", pa.string()), ("name", pa.string()), ("price", pa.string()),
                        ("change_date", pa.string()), ("extra", pa.string()), ("loaded_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(tmp_path, "feed_rows.parquet"))
    with pytest.raises(ValueError):
        feeds.feed_to_cpi_monthly(spark, str(tmp_path), str(tmp_path / "store"))


def test_report_is_one_ordered_csv_with_trend_data(spark, tmp_path):
    out = tmp_path / "report"
    report = cpi.combined_cpi_report(spark, data_dir("sf0.001"), str(out))
    parts = [p for p in os.listdir(out / "combined_cpi_results") if p.endswith(".csv")]
    assert len(parts) == 1
    with open(out / "combined_cpi_results" / parts[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["time_period_day", "cpi_x", "cpi_index_day", "time_period_month", "cpi_y", "cpi_index_month"]
    days = [r[0] for r in rows[1:]]
    assert days == sorted(days) and len(days) == report.count()
    trend = [p for p in os.listdir(out / "cpi_trend_series") if p.endswith(".csv")]
    assert len(trend) == 1


def test_cleaned_rows_written_with_iso_dates(spark, tmp_path):
    out = tmp_path / "clean"
    kept = feeds.clean_feed_rows(spark, data_dir("sf0.001"), str(out))
    written = spark.read.parquet(str(out))
    assert dict(written.dtypes)["date"] == "string" and written.count() == kept.count()
    dates = {r["date"] for r in written.select("date").distinct().collect()}
    assert dates == {d.isoformat() for d in (r["date"] for r in kept.select("date").collect())}
