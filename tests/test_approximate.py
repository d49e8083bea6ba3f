"""Approximate reports against exact brute force, and the connection preview."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cpikit.plans import feeds, store
from tests.conftest import data_dir


def _groups(rows):
    out = {}
    for r in rows:
        if r["price"] is None or math.isnan(r["price"]):
            continue
        key = (r["category_id"], r["date"].replace(day=1))
        out.setdefault(key, []).append(r["price"])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_are_group_prices_near_the_exact_rank(spark, folder):
    d = data_dir(folder)
    raw = [r.asDict() for r in spark.read.parquet(f"{d}/price_store.parquet").select("category_id", "price", "date").collect()]
    groups = _groups(raw)
    got = {(r["category_id"], r["time_period_month"]): r for r in store.category_price_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        r = got[key]
        assert r["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = r[col]
            assert v in prices
            lo = sum(1 for p in prices if p < v) + 1  # ranks the value occupies, 1-based
            hi = sum(1 for p in prices if p <= v)
            exact = max(1, math.ceil(q * n))
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1, (key, q, v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_products_within_five_percent(spark, folder):
    d = data_dir(folder)
    rows = spark.read.parquet(f"{d}/price_store.parquet").select("category_id", "product_id", "date").collect()
    exact, counts = {}, {}
    for r in rows:
        key = (r["category_id"], r["date"].replace(day=1))
        exact.setdefault(key, set()).add(r["product_id"])
        counts[key] = counts.get(key, 0) + 1
    got = {(r["category_id"], r["time_period_month"]): r for r in store.distinct_products_per_category_month(spark, d).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len({i for i in ids if i is not None})
        assert abs(got[key]["products"] - n) <= math.ceil(0.05 * n)
        assert got[key]["rows"] == counts[key]


def test_preview_products(spark, tmp_path):
    rows = feeds.preview_products(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 3 and {r["status"] for r in rows} == {"has_data"}
    assert len({r["product_id"] for r in rows}) == 3
    empty = tmp_path / "empty"
    empty.mkdir()
    schema = pa.schema([("product_id", pa.string()), ("category_id", pa.string()), ("name", pa.string()),
                        ("unit", pa.string()), ("listed_on", pa.date32())])
    pq.write_table(pa.Table.from_pylist([], schema), os.path.join(empty, "product_catalog.parquet"))
    assert [tuple(r) for r in feeds.preview_products(spark, str(empty)).collect()] == [(None, None, None, "empty")]
    with pytest.raises(ValueError):
        feeds.preview_products(spark, str(tmp_path / "missing"))


def test_guess_by_prefix(spark, tmp_path):
    # Made-up files: clear UTF-8 Chinese text, GBK text, and an empty file.
    text = "product_id,name\n" + "".join(f"{i:03d},东北大米五公斤装特价促销\n" for i in range(40))
    files = [(1, "a.csv", text.encode("utf-8")), (2, "b.csv", text.encode("gbk")), (3, "c.csv", b"")]
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("modified", pa.timestamp("us")),
                        ("length", pa.int64()), ("content", pa.binary())])
    table = pa.Table.from_pylist(
        [{"file_id": i, "path": p, "modified": dt.datetime(2026, 1, 1), "length": len(c), "content": c} for i, p, c in files],
        schema,
    )
    pq.write_table(table, os.path.join(tmp_path, "feed_files.parquet"))
    got = {r["file_id"]: r for r in feeds.guess_encoding_by_prefix(spark, str(tmp_path)).collect()}
    assert got[1]["encoding"] == "utf-8"
    assert got[2]["encoding"] in ("gb18030", "gbk", "gb2312")
    assert got[3]["encoding"] == "gb18030" and got[3]["guess"] is None


def test_guess_survives_a_cut_character_and_doubts_noise():
    # Made-up text and bytes.
    from cpikit.sources.feed_codec import guess_encoding

    text = "东北大米五公斤装特价促销" * 5
    for encoding, name in (("utf-8", "utf-8"), ("gbk", "gb18030")):
        guess, confidence = guess_encoding(text.encode(encoding)[:-1])
        assert guess == name and confidence > 0.7
    assert guess_encoding(b"plain") == ("ascii", 1.0)
    assert guess_encoding(bytes(range(0x80, 0x100)) * 4)[1] < 0.7


@pytest.mark.parametrize(
    "encoding, text",
    [
        ("gb18030", "东北大米十公斤装，新鲜牛奶，价格上涨"),
        ("big5", "東北大米十公斤裝，新鮮牛奶，價格上漲"),
        ("euc_kr", "신선한 우유와 쌀 가격이 올랐습니다"),
        ("shift_jis", "新鮮な牛乳とお米の値段が上がりました"),
        ("euc_jp", "新鮮な牛乳とお米の値段が上がりました"),
    ],
)
def test_guess_tells_east_asian_encodings_apart(encoding, text):
    # Made-up price lines.
    from cpikit.sources.feed_codec import guess_encoding

    lines = "".join(f"{i:09d},{text},12.50\r\n" for i in range(3)).encode(encoding)
    for cut in (len(lines), len(lines) - 12, len(lines) // 2):
        guess, confidence = guess_encoding(lines[:cut])
        assert guess == encoding and confidence > 0.7
