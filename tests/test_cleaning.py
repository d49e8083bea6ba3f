"""Cleaning rules for raw text price rows, one edge case per row."""

from __future__ import annotations

import datetime as dt

from cpikit.functions.dates import parse_date
from cpikit.functions.numbers import parse_decimal
from cpikit.operators import cleaning
from cpikit.plans.feeds import load_dimensions
from cpikit.sources.tables import SCHEMAS

T = dt.datetime(2026, 1, 1)


def test_price_parsing(spark):
    cases = {
        "12.5": 12.5, " 12.5": 12.5, "12.5 ": 12.5, "+3": 3.0, "-1": -1.0, "1e2": 100.0, ".5": 0.5, "7.": 7.0,
        "0": 0.0, "10.020": 10.02, "1,234.50": None, "¥12.00": None, "abc": None, "NaN": None, "": None,
        "Infinity": None, "1.2.3": None, "12d": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_decimal("s").alias("v"))
    assert {r["s"]: r["v"] for r in df.collect()} == cases


def test_date_parsing(spark):
    d = dt.date
    cases = {
        "2025-05-17": d(2025, 5, 17), "2025-5-7": d(2025, 5, 7), "2025/5/18": d(2025, 5, 18),
        "2025/05/18": d(2025, 5, 18), "20250519": d(2025, 5, 19), "2025-05-17 10:11:12": d(2025, 5, 17),
        "2025/5/18 1:2:3": d(2025, 5, 18), "2026-02-30": None, "2027-13-01": None, "17/05/2026": None,
        "not-a-date": None, "": None, " 2025-05-17": None, "2025-05-17 25:00:00": None, "2025-05/17": None,
        "202505170": None, "2024-02-29": d(2024, 2, 29), "2025-02-29": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_date("s").alias("v"))
    assert {r["s"]: r["v"] for r in df.collect()} == cases


# Price rows made up for the test, one rule per row.
RAW = [
    # product_id, category_id, name, price, change_date -> kept?, reason
    ("001", "010101", "rice", "12.5", "2025-05-17", None),
    ("001", "010101", "rice", "12.5", "2025-05-17", None),  # exact duplicate stays
    ("002", "010101", None, "3", "2025/5/18", None),  # null name stays
    (" 003", "007", "NA", "1e1", "20250519", None),  # codes verbatim, 'NA' name -> null
    ("004", "010101", "x", "0", "2025-05-17", "bad_price"),
    ("005", "010101", "x", "-2", "2025-05-17", "bad_price"),
    ("006", "010101", "x", "NaN", "2025-05-17", "bad_price"),
    ("007", "010101", "x", "abc", "2025-05-17", "bad_price"),
    ("NA", "010101", "x", "1", "2025-05-17", "missing_product_id"),
    ("", "010101", "x", "1", "2025-05-17", "missing_product_id"),
    ("008", "None", "x", "1", "2025-05-17", "missing_category_id"),
    ("009", None, "x", "1", "2026-02-30", "bad_date"),
    (None, None, "x", None, None, "bad_date"),
    ("010", "010101", "x", "abc", "", "bad_date"),
]


def test_clean_and_rejects(spark):
    raw = spark.createDataFrame(
        [(f"f{i}", i, T, p, c, n, pr, d) for i, (p, c, n, pr, d, _) in enumerate(RAW)],
        "file_name string, line_no long, loaded_at timestamp, product_id string, category_id string, "
        "name string, price string, change_date string",
    )
    keys = ["file_name", "line_no", "loaded_at"]
    kept = {r["line_no"]: r for r in cleaning.clean(raw, keys).collect()}
    rejected = {r["line_no"]: r["reject_reason"] for r in cleaning.rejects(cleaning.annotate(raw)).collect()}
    for i, (_, _, _, _, _, reason) in enumerate(RAW):
        if reason is None:
            assert i in kept and i not in rejected
        else:
            assert rejected.get(i) == reason and i not in kept
    assert kept[3]["product_id"] == " 003" and kept[3]["category_id"] == "007" and kept[3]["name"] is None
    assert kept[3]["price"] == 10.0 and kept[3]["date"] == dt.date(2025, 5, 19)
    assert len(kept) + len(rejected) == len(RAW)


def test_union_prices_matches_by_name(spark):
    a = spark.createDataFrame([("1", 2.0)], "product_id string, price double")
    b = spark.createDataFrame([(3.0, "2", "note")], "price double, product_id string, extra string")
    got = sorted(tuple(r) for r in cleaning.union_prices([a, b, a]).collect())
    assert got == [("1", 2.0, None), ("1", 2.0, None), ("2", 3.0, "note")]


def test_a_price_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), (" 7 ",)], "price string")
    assert [r.p for r in rows.select(parse_decimal("price").alias("p")).collect()] == [12.5, None, 7.0]


def test_an_empty_dimension_has_a_row(spark, tmp_path):
    for table in ("product_catalog", "category_tree"):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = load_dimensions(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("category_tree", 0), ("product_catalog", 0)]
