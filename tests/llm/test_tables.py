"""Packing, web archives and code search: round trips and brute-force versions."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cpikit.llm import hamming_search, jobs, packing, web_archive
from tests.conftest import data_dir


def check_packed(rows, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for doc_id, parts in by_doc.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert all(r.length == 2048 for r in parts[1:]) and parts[0].length <= 2048
        at = 0
        for r in parts:
            part = np.array(ids[at : at + r.length], dtype="<u4").tobytes()
            assert r.start == at and r.ids_crc32 == zlib.crc32(part)
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    return len(by_sequence), -(-sum(r.length for r in rows) // 2048)


def test_packed_documents(spark):
    for folder in ("sf0.001", "odd"):
        rows = jobs.pack_documents(spark, data_dir(folder)).collect()
        texts = {r.doc_id: r.text for r in spark.read.parquet(data_dir(folder) + "/documents.parquet").collect()}
        used, least = check_packed(rows, texts)
        assert used <= least * 1.02 + 1


def test_texts_that_are_hard_to_tokenise(spark):
    # Invented texts: endless blanks, the tokenizer's special text, very long words.
    blank = " " * 1_000_000
    texts = [blank, blank + "word", "word" + blank, "a\n" + "\n" * 1_000_000 + "\nb c", "x" + "\u3000 \t" * 9000 + " y", "one<|endoftext|>two <|endoftext|>", "<|endoftext|>" + blank + "<|endoftext|> end", "a" * 50_000, None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = packing.pack(packing.pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece"])
    check_packed(packed.collect(), dict(enumerate(texts)))


def test_plan_fills_sequences():
    random.seed(1)
    for lengths in ([2048] * 5, [1] * 5000, [1025] * 7, [700] * 10, [], [random.randint(1, 2048) for _ in range(4000)]):
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.Plan(counts)
        loads, placed = {}, dict.fromkeys(counts, 0)
        for length, rank, count, first in sorted(plan.slots):
            assert rank == placed[length]
            placed[length] += count
            for sequence in range(first, first + count):
                loads[sequence] = loads.get(sequence, 0) + length
        assert placed == counts and all(0 < load <= 2048 for load in loads.values())
        assert set(loads) == set(range(plan.sequences))


def test_pack_empty(spark):
    assert packing.pack(spark.createDataFrame([], "id long, length long"), ["id"]).count() == 0


def check_archive(spark, pages, folder):
    path = str(folder)
    web_archive.write_archives(pages, path)
    rows = web_archive.merge_index(web_archive.read_index(spark, path)).collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    last = {}
    for page_id, payload in payloads.items():
        last[payload] = max(last.get(payload, page_id), page_id)
    assert len(rows) == len(payloads)
    for r in rows:
        payload = payloads[r.page_id]
        revisit = len(payload) >= 1000 and last[payload] != r.page_id
        want = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last[payload] if revisit else None)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == want
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert order == sorted(order)
    for archive in {r.archive for r in rows}:
        with gzip.open(archive.removeprefix("file:")) as stream:
            assert stream.read().startswith(b"WARC/1.1\r\n")
    return rows


def test_archives_round_trip(spark, tmp_path):
    for folder in ("sf0.001", "odd"):
        pages = spark.read.parquet(data_dir(folder) + "/pages.parquet")
        rows = check_archive(spark, pages.repartition(5), tmp_path / folder)
        for r in rows[:20]:
            with open(r.archive.removeprefix("file:"), "rb") as stream:
                stream.seek(r.record_start)
                _, headers, _ = next(web_archive.parse_records(stream.read()))
                assert headers["warc-record-id"] == f"<urn:page:{r.page_id}>"


def test_archives_of_odd_pages(spark, tmp_path):
    # Invented pages: payloads that look like record ends or headers, repeats, nulls.
    html = ["", None, "\r\n\r\n" * 300, "WARC/1.1\r\n" * 200, "é" * 500, "é" * 500, "é" * 499, "x" * 1000, "x" * 1000, "y" * (1 << 24)]
    rows = [(i, [None, "http://a.b/c d\r\n", "HTTPS://U@B.example:80?q"][i % 3], h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    check_archive(spark, pages, tmp_path / "odd-pages")
    web_archive.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert web_archive.merge_index(web_archive.read_index(spark, str(tmp_path / "none"))).count() == 0


def test_loser_tree_merges():
    random.seed(2)
    for k in range(7):
        runs = [sorted(random.choices(range(50), k=random.randint(0, 30))) for _ in range(k)]
        assert list(web_archive.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_nearest_codes(spark):
    vectors = spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet")
    hot = spark.createDataFrame([(i, [1.0] * 64) for i in range(5000, 5300)] + [(6000, None), (6001, []), (6002, [float("nan"), -1.0])], "vec_id long, embedding array<float>")
    # Invented vectors that differ only behind the 64th dimension.
    wide = spark.createDataFrame([(7000 + i, [1.0] * 64 + [float((i >> b) & 1) for b in range(7)]) for i in range(90)], "vec_id long, embedding array<float>")
    codes = hamming_search.sign_codes(vectors.select("vec_id", "embedding").unionByName(hot).unionByName(wide))
    rows = {r.id: int.from_bytes(r.code) for r in codes.collect()}
    assert len({rows[7000 + i] for i in range(90)}) == 90
    got = {}
    for r in hamming_search.nearest(codes, codes.where("id % 100 = 0"), 7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.id))
    assert set(got) == {i for i in rows if i % 100 == 0}
    for query, found in got.items():
        exact = sorted(((rows[query] ^ code).bit_count(), i) for i, code in rows.items() if i != query)[:7]
        assert sorted(found) == [(n, d, i) for n, (d, i) in enumerate(exact, 1)]
