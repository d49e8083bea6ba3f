"""Repeated spans against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cpikit.llm import repeated_spans
from tests.conftest import data_dir


def plain_cut(texts):
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        drop = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                drop[i : i + 200] = b"\1" * 200
        spans = sum(1 for i, d in enumerate(drop) if d and (i == 0 or not drop[i - 1]))
        kept = bytes(b for b, d in zip(t, drop) if not d)
        yield len(t), sum(drop), spans, hashlib.sha256(kept).hexdigest()


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    want = sorted((r.doc_id, *w) for r, w in zip(rows, plain_cut([(r.text or "").encode() for r in rows])))
    cut = repeated_spans.remove_repeats(docs)
    got = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256)).collect()
    assert sorted(map(tuple, got)) == want
    return cut


def test_stored_documents(spark):
    for folder in ("sf0.001", "odd"):
        check(spark.read.parquet(data_dir(folder) + "/documents.parquet"))


@pytest.mark.parametrize("cores", [3, 8192])
def test_invented_texts(spark, monkeypatch, cores):
    monkeypatch.setattr(repeated_spans, "CHUNK", 5000)
    monkeypatch.setattr(repeated_spans, "CORES", cores)
    random.seed(3)
    word = lambda n: "".join(random.choices("abcé ", k=n))
    shared = [word(n) for n in (199, 200, 201, 350, 600)]
    texts = [None, "", "x" * 199, "x" * 200, "x" * 201, "ab" * 300, "ab" * 300, word(900)]
    texts += [word(random.randint(0, 90)) + random.choice(shared) + word(random.randint(0, 400)) for _ in range(60)]
    texts += [shared[4][:k] + "!" + shared[4][k:] for k in range(0, 600, 37)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash")], "doc_id long, text string, start string")
    cut = check(docs)
    assert cut.columns == ["doc_id", "start", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    assert repeated_spans.remove_repeats(docs.limit(0)).count() == 0


def test_chunks_do_not_matter():
    import numpy as np

    data = np.frombuffer(random.Random(4).randbytes(3000), dtype=np.uint8)
    starts = np.array([0, 0, 150, 1500, 3000])
    whole = [sum(w.sum() for _, _, w, *_ in repeated_spans.anchored_runs(repeated_spans.Hasher(4000), data, starts))]
    assert whole == [2 * 1301 - 150]


def test_parts_cover_every_window_once():
    import numpy as np

    random.seed(5)
    anchor = np.array([random.randint(0, 136) for _ in range(300)])
    windows = np.array([random.randint(1, a + 1) for a in anchor])
    run, core, before, size = repeated_spans.window_parts(windows, anchor)
    starts = sorted((r, c - b + i) for r, c, b, n in zip(run, core, before, size) for i in range(n))
    assert starts == [(r, i) for r, n in enumerate(windows) for i in range(n)]
    assert ((anchor[run] - core) % 8 == 0).all() and (before < 8).all() and (before - size >= -1).all()
