"""Table sources, SQL pass-through and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cpikit.operators.weights import fill_nulls
from cpikit.sources import sinks
from cpikit.sources.tables import read_source, run_sql
from tests.conftest import assert_same_rows, data_dir

# Names made up for the test, chosen to break naive CSV handling.
NAMES = ['x "y", z', "two\nlines", " padded ", "逗号,名称", None]


def _frame(spark):
    rows = [(f"{i:03d}", n, float(i) + 0.25, dt.date(2025, 1, 1 + i)) for i, n in enumerate(NAMES)]
    return spark.createDataFrame(rows, "product_id string, name string, price double, date date")


def test_csv_round_trip(spark, tmp_path):
    df = _frame(spark)
    path = str(tmp_path / "out")
    sinks.write_csv(df, path, single_file=True, order_by=["product_id"])
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    back = sinks.read_csv_back(spark, path, "product_id string, name string, price double, date date")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()], "csv")


def test_refuses_to_overwrite_its_input(spark, tmp_path):
    path = str(tmp_path / "t")
    _frame(spark).write.parquet(path)
    with pytest.raises(ValueError):
        sinks.write_csv(spark.read.parquet(path), path)


def test_replace_when_complete_keeps_old_version(spark, tmp_path):
    target = str(tmp_path / "table")
    df = _frame(spark)
    sinks.replace_when_complete(df, target, lambda d, p: d.write.parquet(p))
    sinks.replace_when_complete(df.limit(2), target, lambda d, p: d.write.parquet(p))
    assert spark.read.parquet(target).count() == 2
    moved = [n for n in os.listdir(tmp_path) if n.startswith("table.previous-")]
    assert len(moved) == 1 and spark.read.parquet(str(tmp_path / moved[0])).count() == len(NAMES)


def test_run_sql_binds_named_parameters(spark):
    got = run_sql(spark, "SELECT :a + 1 AS x, :b AS s", {"a": 41, "b": "007"}).first()
    assert (got["x"], got["s"]) == (42, "007")


def test_read_source_from_folder_and_catalog(spark):
    folder = read_source(spark, data_dir("sf0.001"), "category_tree")
    folder.createOrReplaceTempView("cpikit_test_categories")
    catalog = read_source(spark, "catalog", "cpikit_test_categories")
    assert catalog.count() == folder.count() > 0
    assert dict(folder.dtypes)["category_id"] == "string"


def test_fill_nulls_keeps_codes_as_text(spark):
    df = spark.createDataFrame([("007", None, None)], "category_id string, parent_id string, weight string")
    assert tuple(fill_nulls(df).first()) == ("007", "-1", "-1")
