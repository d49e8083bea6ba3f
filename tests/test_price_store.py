"""The lasting price store: newer deliveries replace a file's rows in every month."""

from __future__ import annotations

import datetime as dt

import pytest

from cpikit.plans import cpi, price_store, store
from cpikit.sources import sinks
from cpikit.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, data_dir

T = dt.datetime


def _raw(spark, *rows):
    """Feed rows made up for the test: (file, product, price, date, loaded_at)."""
    full = [(f, i, p, "A", None, price, day, None, at) for i, (f, p, price, day, at) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["feed_rows"])


def _stored(spark, path):
    return sorted((r["file_name"], r["product_id"], r["price"]) for r in price_store.read(spark, path).collect())


def test_deliveries_replace_whole_files(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    price_store.load(spark, _raw(spark, ("f1", "1", "10", "2025-06-01", T(2025, 7, 2)),
                                 ("f1", "2", "20", "2025-07-01", T(2025, 7, 2))), path)
    price_store.load(spark, _raw(spark, ("f2", "3", "30", "2025-07-01", T(2025, 7, 3))), path)
    again = _raw(spark, ("f1", "2", "21", "2025-07-01", T(2025, 7, 4)))
    for _ in range(2):  # the second load changes nothing
        changed = price_store.load(spark, again, path).first()
        assert changed["action"] == "replaced" and changed["rows_added"] == 1
        assert _stored(spark, path) == [("f1", "2", 21.0), ("f2", "3", 30.0)]
    late = price_store.load(spark, _raw(spark, ("f1", "9", "9", "2025-06-01", T(2025, 7, 1))), path).first()
    assert (late["action"], late["rows_removed"], late["rows_added"]) == ("ignored", 0, 0)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(sinks, "write_then_rename", fail)
        with pytest.raises(OSError):
            price_store.load(spark, _raw(spark, ("f2", "4", "1", "2025-07-01", T(2025, 8, 1))), path)
    assert _stored(spark, path) == [("f1", "2", 21.0), ("f2", "3", 30.0)]
    gone = price_store.load(spark, _raw(spark, ("f2", "3", "bad", "2025-07-01", T(2025, 8, 2))), path).first()
    assert (gone["action"], gone["rows_removed"], gone["rows_added"]) == ("replaced", 1, 0)
    assert _stored(spark, path) == [("f1", "2", 21.0)]


def test_sql_values_are_only_values(spark):
    query = "SELECT count(*) AS n FROM category_tree WHERE category_id = :code"
    hostile = {"code": "x' OR '1' = '1"}
    assert store.run_sql(spark, data_dir("odd"), query, hostile).first()["n"] == 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        store.run_sql(spark, data_dir("odd"), query, {}).collect()


def test_repairing_twice_changes_no_category(spark, tmp_path):
    for table in ("product_catalog", "category_tree"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir('odd')}/{table}.parquet")
    once = store.repair_price_categories(spark, data_dir("odd"), str(tmp_path)).drop("source")
    twice = store.repair_price_categories(spark, str(tmp_path)).drop("source")
    first = [tuple(r) for r in once.collect()]
    assert_same_rows([tuple(r) for r in twice.collect()], first, "repaired")
    again = store.repair_price_categories(spark, data_dir("odd"), str(tmp_path)).drop("source")
    assert_same_rows([tuple(r) for r in again.collect()], first, "repaired into the same folder")


def test_no_row_loaded_on_time(spark, tmp_path):
    """Without rows known on time there is a final index and no first one."""
    (tmp_path / "category_tree.parquet").symlink_to(f"{data_dir('odd')}/category_tree.parquet")
    code = spark.read.parquet(f"{data_dir('odd')}/category_tree.parquet").where("hierarchy = '3'").first()["category_id"]
    row = ("1", code, None, 5.0, dt.date(2025, 6, 1), 1, T(2025, 9, 1))
    spark.createDataFrame([row], SCHEMAS["price_store"]).write.parquet(str(tmp_path / "price_store.parquet"))
    got = cpi.late_data_revisions(spark, str(tmp_path)).collect()
    assert [(r["cpi_first"], r["revision_pct"]) for r in got] == [(None, None)]


def test_compaction_leaves_one_copy(spark, tmp_path):
    raw, path = read_table(spark, data_dir("sf0.001"), "feed_rows"), str(tmp_path / "store")
    for _ in range(3):
        price_store.load(spark, raw, path)
    want = [tuple(r) for r in price_store.read(spark, path).collect()]
    assert spark.read.parquet(f"{path}/rows").count() == 3 * len(want)
    assert_same_rows([tuple(r) for r in price_store.compact(spark, path).collect()], want)
    assert spark.read.parquet(f"{path}/rows").count() == len(want)
    price_store.load(spark, raw, path)
    assert_same_rows([tuple(r) for r in price_store.read(spark, path).collect()], want)
