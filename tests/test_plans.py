"""Physical plans: filters reach the scan, columns are pruned, no Python or pairwise joins in the index."""

from __future__ import annotations

from cpikit.plans import cpi, feeds, store
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_scan_is_pruned_and_filtered(spark):
    d = data_dir("sf0.001")
    prices = spark.read.parquet(f"{d}/price_store.parquet")
    sums = cpi.index_sums(prices, ("2025-05-17", "2026-05-17"), ("2025-05-17", "2028-05-15"))
    text = plan(sums)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-05-17), LessThanOrEqual(date,2028-05-15)]" in text
    assert "ReadSchema: struct<category_id:string,price:double,date:date>" in text
    assert "PartialHashAggregate" in text or "partial_sum" in text


def test_index_has_no_python_and_no_pairwise_join(spark):
    d = data_dir("sf0.001")
    for df in (cpi.cpi_monthly(spark, d), cpi.combined_cpi_report(spark, d), feeds.clean_feed_rows(spark, d),
               feeds.feed_vs_store_nearest(spark, d), store.product_price_changes(spark, d)):
        text = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in text, bad


def test_cleaning_shuffles_no_key(spark):
    # Cleaning is per row: at most a round-robin spread of a narrow scan, never a shuffle by key.
    text = plan(feeds.clean_feed_rows(spark, data_dir("sf0.001")))
    assert "hashpartitioning" not in text and "rangepartitioning" not in text
