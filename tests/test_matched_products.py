"""The matched product index must not move with the mix or the price level of single products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cpikit.plans import cpi
from cpikit.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

HOT = "000000001"  # about a tenth of all price rows


def _index(spark, folder, prices, job=cpi.cpi_matched_products):
    """The index over ``prices`` and the stored category weights."""
    prices.write.parquet(f"{folder}/price_store.parquet")
    read_table(spark, data_dir("sf0.001"), "category_tree").write.parquet(f"{folder}/category_tree.parquet")
    return [tuple(r) for r in job(spark, str(folder)).collect()]


def test_a_product_sold_in_larger_packs_changes_nothing(spark, tmp_path):
    prices = read_table(spark, data_dir("sf0.001"), "price_store")
    dearer = prices.withColumn("price", F.when(F.col("product_id") == HOT, F.col("price") * 7).otherwise(F.col("price")))
    want = [tuple(r) for r in cpi.cpi_matched_products(spark, data_dir("sf0.001")).collect()]
    assert want
    assert_same_rows(_index(spark, tmp_path / "matched", dearer), want, "matched products")
    plain = [tuple(r) for r in cpi.cpi_monthly(spark, data_dir("sf0.001")).collect()]
    assert sorted(_index(spark, tmp_path / "plain", dearer, cpi.cpi_monthly)) != sorted(plain)


def test_a_new_product_without_base_price_changes_nothing(spark, tmp_path):
    prices = read_table(spark, data_dir("sf0.001"), "price_store")
    new = prices.where((F.col("product_id") == HOT) & (F.col("date") > dt.date(2026, 5, 17)))
    new = new.withColumn("product_id", F.lit("new")).withColumn("price", F.lit(9999.0))
    assert new.count()
    want = [tuple(r) for r in cpi.cpi_matched_products(spark, data_dir("sf0.001")).collect()]
    assert_same_rows(_index(spark, tmp_path, prices.unionByName(new)), want, "new product")
