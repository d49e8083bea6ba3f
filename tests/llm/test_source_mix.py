"""The weighted mix of sources against a plain water-filling loop."""

from __future__ import annotations

import re
from collections import defaultdict

from cpikit.llm import source_mix
from tests.conftest import data_dir


def plain_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(sizes)
    left = float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
        open_ -= full
    return target


def check(docs):
    rows = source_mix.mix(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.epochs <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.epochs
        largest[r.source] = max(largest[r.source], r.size)
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source] / 2 + 1e-6
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mix.mix(docs).collect()), key=str)
    return rows


def test_stored_documents(spark):
    for folder in ("sf0.001", "odd"):
        assert check(spark.read.parquet(data_dir(folder) + "/documents.parquet"))


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, size string"
    rows = [(i, "w " * (i % 7), [None, "", "b", "a"][i % 4], "x") for i in range(200)] + [(900, None, "void", None)]
    docs = spark.createDataFrame(rows, schema)
    check(docs)
    assert source_mix.mix(docs.limit(0)).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_documents_without_ids_meet_their_target(spark):
    # Invented texts of ten words each; most have no doc_id, some share one.
    rows = [(None if i % 3 else 7, f"a{i} b c d e f g h i j", "ab"[i % 4 == 0], "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    want = plain_targets({"a": 3000, "b": 1000})
    taken = {r.source: 10 * r["count"] for r in source_mix.mixed_documents(docs).groupBy("source").count().collect()}
    assert all(abs(taken[source] - want[source]) <= 5 for source in want)
