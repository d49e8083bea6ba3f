"""The nearest as-of join against a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cpikit.operators.asof import asof_nearest

BASE = dt.date(2025, 1, 1)


def brute(left, right):
    out = []
    for g, d, lv in left:
        cands = [(abs((d - rd).days), rd, rv) for rg, rd, rv in right if rg == g]
        if not cands or d is None:
            out.append((g, d, lv, None, None))
            continue
        _, rd, rv = min(cands, key=lambda c: (c[0], c[1]))
        out.append((g, d, lv, rd, rv))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    left = [(rng.choice("ab"), BASE + dt.timedelta(days=rng.randrange(60)), i) for i in range(80)]
    left += left[:5]  # repeated left rows are kept
    right_keys = {(rng.choice("abc"), BASE + dt.timedelta(days=rng.randrange(60))) for _ in range(15)}
    right = [(g, d, None if rng.random() < 0.2 else rng.random()) for g, d in sorted(right_keys)]
    ldf = spark.createDataFrame(left, "g string, d date, lv long")
    rdf = spark.createDataFrame(right, "g string, rd date, rv double")
    got = sorted((tuple(r) for r in asof_nearest(ldf, rdf, "d", "rd", by=["g"]).collect()), key=repr)
    assert got == brute(left, right)


def test_exact_match_and_tie(spark):
    left = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 7),)], "d date")
    right = spark.createDataFrame([(dt.date(2025, 1, 3), 3.0), (dt.date(2025, 1, 7), 7.0)], "rd date, v double")
    got = sorted(tuple(r) for r in asof_nearest(left, right, "d", "rd").collect())
    assert got == [(dt.date(2025, 1, 5), dt.date(2025, 1, 3), 3.0), (dt.date(2025, 1, 7), dt.date(2025, 1, 7), 7.0)]


def test_null_payload_is_not_filled(spark):
    left = spark.createDataFrame([(dt.date(2025, 1, 2),)], "d date")
    right = spark.createDataFrame([(dt.date(2025, 1, 1), None), (dt.date(2025, 1, 9), 9.0)], "rd date, v double")
    assert [tuple(r) for r in asof_nearest(left, right, "d", "rd").collect()] == [
        (dt.date(2025, 1, 2), dt.date(2025, 1, 1), None)
    ]


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, 1), (dt.date(2025, 1, 2), 2)], "d date, id long")
    right = spark.createDataFrame([(None, 0.0), (dt.date(2025, 1, 5), 5.0)], "rd date, v double")
    got = sorted((tuple(r) for r in asof_nearest(left, right, "d", "rd").collect()), key=lambda r: r[1])
    assert got == [(None, 1, None, None), (dt.date(2025, 1, 2), 2, dt.date(2025, 1, 5), 5.0)]
    only_null = spark.createDataFrame([(None, 0.0)], "rd date, v double")
    assert [tuple(r) for r in asof_nearest(left.where("id = 2"), only_null, "d", "rd").collect()] == [
        (dt.date(2025, 1, 2), 2, None, None)
    ]
