"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from cpikit.llm import near_duplicates
from tests.conftest import data_dir


def shingles(text, width=2):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)) if words)


def check(docs, width=2):
    sets = {r.doc_id: shingles(r.text, width) for r in docs.collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= 80 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.group(docs, width=width).collect()}
    assert got == {(i, len(sets[i]), find(i)) for i in ids}
    return got


def test_stored_documents(spark):
    for folder in ("sf0.001", "odd", "sf0.01"):
        check(spark.read.parquet(data_dir(folder) + "/documents.parquet"))
    check(spark.read.parquet(data_dir("odd") + "/documents.parquet"), width=5)


def test_chains_of_edits(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 40)
    random.seed(5)
    words = [f"w{i}" for i in range(120)]
    texts = [None, "", " \n", "One", "one", "ONE two", "é É", "x\x0by"]
    chain = list(words)
    for step in range(150):  # far ends of the chain share nothing, neighbours nearly all
        chain[random.randrange(120)] = f"new{step}"
        texts.append(" ".join(chain).upper() if step % 9 == 0 else "\t".join(chain))
    for _ in range(150):  # copies that differ from each other more than from their base
        texts.append(" ".join(w if random.random() > 0.07 else f"r{random.random()}" for w in words))
    docs = spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    check(docs)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and near_duplicates.group(docs.limit(0)).count() == 0


def test_pipeline_keeps_texts_alike_only_in_word_pairs(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"new{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    late = [*words[:-1], "end"]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, changed, late])], "doc_id long, text string")
    assert {c for *_, c in check(docs)} == {0} and {c for *_, c in check(docs, width=5)} == {0, 1}
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1]
    short = spark.createDataFrame([(0, "a b c"), (1, "A b  c"), (2, "a b"), (3, "a b c d e"), (4, "")], "doc_id long, text string")
    check(short, width=5)


def test_documents_without_an_id_of_their_own(spark):
    rows = [(None, "only here"), (None, "a b c"), (7, "a b c"), (None, "d e f"), (None, "D e f"), (5, "g h"), (5, "i j"), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id, (r.text or "").lower()) for r in near_duplicates.keep_one_of_each(docs).collect()), key=str)
    assert kept == sorted([(None, "only here"), (7, "a b c"), (None, "d e f"), (5, "g h"), (5, "i j"), (None, ""), (None, "")], key=str)
