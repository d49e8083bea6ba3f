"""Vector codes, shared passages and ranked search against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cpikit.llm import jobs, ranked_search, shared_passages, vector_codes
from tests.conftest import data_dir


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(code, error) by vec_id, and the codebooks, by looking at every entry."""
    kept = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    whole = [(i, [math.floor(4096 * x) for x in v]) for i, v in kept]
    cut = [[v[p * width : (p + 1) * width] for _, v in whole] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(entry, x)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for x in cut[p]:
                members[nearest(books[p], x)[1]].append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*members[n])] if members[n] else e for n, e in enumerate(books[p])]
    found = {}
    for n, (i, _) in enumerate(whole):
        best = [nearest(books[p], cut[p][n]) for p in range(parts)]
        found[i] = ("".join(f"{index:02x}" for _, index in best), sum(d for d, _ in best))
    return found, books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vector_codes_equal_plain_search(spark, folder):
    stored = spark.read.parquet(data_dir(folder) + "/embeddings.parquet").collect()
    found, books = plain_codes([(r.vec_id, r.embedding) for r in stored])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    per_label = Counter()
    for r in stored:
        if r.vec_id in found:
            per_label[r.label] += found[r.vec_id][1]
    rows = jobs.compress_embeddings(spark, data_dir(folder)).collect()
    assert {r.vec_id for r in rows} == set(found)
    for r in rows:
        assert (r.code, r.error, r.label_error, r.codebooks_sha256) == (*found[r.vec_id], per_label[r.label], digest)


def test_vector_codes_of_odd_vectors(spark):
    # Invented vectors: ties, repeats, missing and endless components, other lengths.
    odd = [[1.0, 1.0], [1.0, 1.0], [-1.0, 0.0], None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 0.0], [1.0], [1e30, -1e30]]
    df = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(odd)] + [(None, [0.5, 0.5], "clash")], "vec_id long, embedding array<double>, code string")
    codes, books = vector_codes.compress(df, parts=2, entries=3)
    rows = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert set(rows) == {0, 1, 2, 9, None} and rows[0] == rows[1] and books.shape == (2, 3, 1)
    empty, books = vector_codes.compress(df.limit(0))
    assert empty.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(df, parts=3)


def test_tree_finds_the_nearest_entry():
    random_numbers = np.random.default_rng(3)
    for entries in (1, 2, 5, 16, 200):
        book = random_numbers.integers(-9, 9, (entries, 3))
        vectors = random_numbers.integers(-12, 12, (500, 3))
        index, distance = vector_codes.SplitPointTree(book).nearest(vectors)
        every = ((vectors[:, None] - book) ** 2).sum(axis=2)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_cut(texts, window=35):
    """Words and words left of each text, by counting every window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    left = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if times[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        left.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return left


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_shared_passages_equal_plain_count(spark, folder):
    stored = spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for r, (n, gone, kept) in zip(stored, plain_cut([r.text for r in stored])))
    assert sorted(tuple(r) for r in jobs.remove_shared_passages(spark, data_dir(folder)).collect()) == want


def test_shared_passages_of_odd_texts(spark):
    random.seed(4)
    draw = lambda n: [f"w{random.randint(0, 10**9)}" for _ in range(n)]
    shared = draw(90)
    # Invented texts: passages just long enough and just too short, at all distances, also within one text.
    texts = [" ".join(draw(i) + shared[i : i + 34 + i % 3] + draw(i % 7)) for i in range(50)]
    texts += [None, "", " \n", "word", "a " * 300, "a b " * 20 + "end", " ".join(shared), "\t".join(shared), "é\x0b" * 40, " ".join(draw(200_000) + shared)]
    texts += [" ".join(shared[:50] + draw(i) + shared[:50]) for i in range(25)] + ["same text " * 3] * 3
    rows = [(i if i % 9 else None, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(7)
    cut = shared_passages.remove_shared(df)
    assert cut.columns == ["doc_id", "n_words", "n_words", "n_removed", "kept_text"]
    got = [(r[0], r[2], r[3], r[4]) for r in cut.collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(got, key=order) == sorted([(r[0], *left) for r, left in zip(rows, plain_cut(texts))], key=order)
    assert shared_passages.remove_shared(df.limit(0)).count() == 0


def test_cover_has_every_distance():
    cover, period = shared_passages.COVER, shared_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def plain_ranking(documents, items, k):
    """(item_id, rank, doc_id, score) by scoring every document."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t))) for i, t in documents]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    number, total = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    for item_id, text in items:
        asked = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if df[t]}
        scored = []
        for i, c, n in counted:
            m = 100 - 90 + (90 * n * number) // total
            score = sum(w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t, w in asked.items() if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        yield from ((item_id, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: (s[:2], s[2] or 0))[:k], 1))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ranking_equals_scoring_every_document(spark, folder):
    tables = [spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark")]
    want = [*plain_ranking([(r.doc_id, r.text) for r in tables[0].collect()], [(r.item_id, r.text) for r in tables[1].collect()], 10)]
    rows = jobs.search_benchmark_items(spark, data_dir(folder)).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in rows) == sorted(want)


def test_ranking_in_many_blocks_and_bundles(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 40)
    monkeypatch.setattr(ranked_search, "BUNDLE", 5)
    random.seed(5)
    # Invented texts: a word in every document, ties, repeated and missing ids, other characters.
    words = [f"t{i}" for i in range(60)] + ["漢字", "É", "x_y", "a-b"]
    texts = [" ".join(["all", *random.choices(words, k=random.randint(0, 12))]) for _ in range(600)] + [None, "", "...", "solo " * 5000]
    documents = [(None if i % 50 == 1 else i // 2, t) for i, t in enumerate(texts)]
    items = [(i // 2, " ".join(random.choices(words, k=i % 6)) + " ALL") for i in range(20)] + [(None, None), (77, "unknown"), (78, "Solo!")]
    found = ranked_search.search(
        spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, score string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), k=4,
    )
    order = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_ranking(documents, items, 4), key=order)
    empty = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert ranked_search.search(empty[0], empty[1]).count() == 0
    assert ranked_search.search(empty[0], spark.createDataFrame(items, "item_id long, text string")).count() == 0
