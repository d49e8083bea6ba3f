"""A hand-computed index: base and report windows, renormalised weights, nearest-month pairing."""

from __future__ import annotations

import datetime as dt

import pytest

from cpikit.plans import cpi

D = dt.date.fromisoformat

# Categories, weights and prices made up for the test, small enough to compute by hand.
CATEGORIES = [("A", "3", "0.6"), ("B", "3", "0.4"), ("C", "3", "0.5"), ("P", "2", "1.0")]
PRICES = [
    ("2025-05-16", "A", 999.0),  # before both windows
    ("2025-05-17", "A", 10.0),
    ("2025-05-17", "B", 20.0),
    ("2025-05-17", "P", 7.0),  # level 2: no index weight
    ("2025-05-17", "X", 3.0),  # no weight row at all
    ("2025-06-16", "A", 20.0),
    ("2025-06-16", "B", 20.0),
    ("2025-06-17", "A", 30.0),
    ("2025-07-01", "A", 20.0),
    ("2025-07-01", "B", 80.0),
    ("2026-06-01", "A", 40.0),
    ("2026-06-01", "C", 5.0),  # C has no base-year price
    ("2028-05-16", "A", 999.0),  # after the report window
]


@pytest.fixture
def inputs(spark):
    cats = spark.createDataFrame(CATEGORIES, "category_id string, hierarchy string, weight string")
    prices = spark.createDataFrame(
        [(D(d), c, p) for d, c, p in PRICES], "date date, category_id string, price double"
    )
    return prices, cats


def test_monthly_series(inputs):
    prices, cats = inputs
    got = sorted(tuple(r) for r in cpi.index_series(prices, cats, "month").collect())
    want = [(D("2025-05-01"), 50.0, 100.0), (D("2025-06-01"), 95.0, 190.0),
            (D("2025-07-01"), 140.0, 280.0), (D("2026-06-01"), 200.0, 400.0)]
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])


def test_combined_report(inputs):
    prices, cats = inputs
    monthly = cpi.index_series(prices, cats, "month")
    daily = cpi.index_series(prices, cats, "day")
    got = sorted(tuple(r) for r in cpi.combine_series(monthly, daily).collect())
    want = [
        (D("2025-05-17"), 50, 100, D("2025-06-01"), 95, 190),  # June 1 is 15 days away, May 1 is 16
        (D("2025-06-16"), 80, 160, D("2025-06-01"), 95, 190),  # a 15-day tie goes to the earlier month
        (D("2025-06-17"), 150, 300, D("2025-07-01"), 140, 280),  # only A: weight renormalised to 1
        (D("2025-07-01"), 140, 280, D("2025-07-01"), 140, 280),
        (D("2026-06-01"), 200, 400, D("2026-06-01"), 200, 400),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[3] == w[3]
        assert g[1:3] == pytest.approx(w[1:3]) and g[4:] == pytest.approx(w[4:])


def test_scaling_weights_changes_nothing(inputs, spark):
    prices, cats = inputs
    scaled = spark.createDataFrame(
        [(c, h, str(float(w) * 7.5)) for c, h, w in CATEGORIES], "category_id string, hierarchy string, weight string"
    )
    a = sorted(tuple(r) for r in cpi.index_series(prices, cats, "month").collect())
    b = sorted(tuple(r) for r in cpi.index_series(prices, scaled, "month").collect())
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[1] == pytest.approx(y[1]) and x[2] == pytest.approx(y[2])


def test_first_period_is_100(inputs):
    prices, cats = inputs
    first = cpi.index_series(prices, cats, "day").orderBy("time_period_day").first()
    assert first["cpi_index_day"] == pytest.approx(100.0)


def test_empty_join_fails(spark, inputs):
    prices, _ = inputs
    cats = spark.createDataFrame([("Z", "3", "1")], "category_id string, hierarchy string, weight string")
    with pytest.raises(ValueError):
        cpi.index_series(prices, cats, "month")


def test_bad_granularity_and_window(spark, inputs):
    prices, cats = inputs
    with pytest.raises(ValueError):
        cpi.index_series(prices, cats, "week")
    with pytest.raises(ValueError):
        cpi.index_series(prices, cats, "month", base_window=("2026-01-02", "2026-01-01"))


def test_parameter_windows(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.Table.from_pylist([{"category_id": c, "hierarchy": h, "weight": w} for c, h, w in CATEGORIES]),
                   os.path.join(tmp_path, "category_tree.parquet"))
    rows = [{"product_id": "p", "category_id": c, "name": None, "price": p, "date": D(d), "batch_id": 1,
             "loaded_at": dt.datetime(2029, 1, 1)} for d, c, p in PRICES]
    pq.write_table(pa.Table.from_pylist(rows), os.path.join(tmp_path, "price_store.parquet"))
    d = str(tmp_path)
    # Base year moved to June 2025 only: A = 25, B = 20.
    got = {r[0]: r[1] for r in cpi.cpi_daily_windows(spark, d, "2025-06-01", "2025-06-30").collect()}
    assert got[D("2025-06-16")] == pytest.approx(0.6 * 80 + 0.4 * 100)
    with pytest.raises(ValueError):
        cpi.cpi_daily_windows(spark, d, report_start="2028-01-02", report_end="2028-01-01")


def test_scaling_one_categorys_prices_changes_nothing(inputs, spark):
    prices, cats = inputs
    from pyspark.sql import functions as F

    scaled = prices.withColumn("price", F.when(F.col("category_id") == "A", F.col("price") * 3.0).otherwise(F.col("price")))
    a = sorted(tuple(r) for r in cpi.index_series(prices, cats, "day").collect())
    b = sorted(tuple(r) for r in cpi.index_series(scaled, cats, "day").collect())
    assert [x[0] for x in a] == [y[0] for y in b]
    for x, y in zip(a, b):
        assert x[1] == pytest.approx(y[1]) and x[2] == pytest.approx(y[2])


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_result_does_not_depend_on_partitioning(spark, parts):
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    prices = spark.read.parquet(f"{d}/price_store.parquet")
    cats = spark.read.parquet(f"{d}/category_tree.parquet")
    want = sorted(tuple(r) for r in cpi.index_series(prices, cats, "month").collect())
    got = sorted(tuple(r) for r in cpi.index_series(prices.repartition(parts), cats.repartition(parts), "month").collect())
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1], rel=1e-12) and g[2] == pytest.approx(w[2], rel=1e-12)


def test_base_period_keeps_a_null_first_value(spark):
    from cpikit.operators.index import base_period

    series = spark.createDataFrame([(D("2025-02-01"), 5.0), (D("2025-01-01"), None)], "time_period date, cpi double")
    assert tuple(base_period(series).first()) == (D("2025-01-01"), None)
