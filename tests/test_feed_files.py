"""Delivered CSV files: encoding detection, parsing by header name, status, transcoding.

Every file below is made up for the test: short price lists in UTF-8, GBK and
GB18030, plus deliberately broken files (random bytes, stray bytes, missing
columns, empty files).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cpikit.plans import feeds
from cpikit.sources.feed_codec import decode

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)
HEADER = "product_id,category_id,name,price,change_date"


def _files():
    rng = random.Random(7)
    ascii_rows = "".join(f"00{i:04d},010101,rice {i},{1 + i % 9}.50,2026-01-0{1 + i % 9}\n" for i in range(60))
    files = [
        ("daily_price/a.csv", b"\xef\xbb\xbf" + (HEADER + "\r\n001,010101,\"x \"\"y\"\", z\",12.5,2026-01-02\r\n"
                                                  "002,010102,\"two\nlines\",3,2026/1/3\r\n").encode("utf-8")),
        ("daily_price/b.csv", ("change_date,price,name,category_id,product_id,store\n"
                               "2026-01-04,8.8,东北大米五公斤装,010103,003,门店A\n"
                               "2026-01-05,abc,东北大米,010103,004,门店B\n").encode("gbk")),
        ("daily_price/c.csv", (HEADER + "\n" + ascii_rows + "005,010104,花生油,9.9,2026-01-06\n").encode("gbk")),
        ("daily_price/d.csv", (HEADER + "\n006,010105,鱼").encode("gbk") + b"\xff" + ",4.4,2026-01-07\n".encode()),
        ("daily_price/e.csv", (HEADER + "\n007,010106,\U00020000稀有字,5.5,2026-01-08\n").encode("gb18030")),
        ("daily_price/empty.csv", b""),
        ("daily_price/header_only.csv", (HEADER + "\n").encode()),
        ("daily_price/random.csv", bytes(rng.randrange(256) for _ in range(300)) + b"\n" + bytes(rng.randrange(256) for _ in range(50))),
        ("daily_price/no_price.csv", b"product_id,category_id,name,change_date\n008,010101,x,2026-01-01\n"),
        ("daily_price/all_bad.csv", (HEADER + "\nNA,010101,x,0,2026-01-01\n009,,y,-1,not-a-date\n").encode()),
        ("daily_price/UPPER.CSV", (HEADER + "\n010,010101,z,1.25,20260109\n").encode()),
        ("daily_price/notes.txt", b"not a price file\n"),
        ("daily_price/a.csv", (HEADER + "\n011,010101,newer,2.5,2026-01-10\n").encode()),  # redelivered path
    ]
    return [
        {"file_id": i + 1, "path": p, "modified": T0 + dt.timedelta(hours=i), "length": len(c), "content": c}
        for i, (p, c) in enumerate(files)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("feeds")
    rows = _files()
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("modified", pa.timestamp("us")),
                        ("length", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(d, "feed_files.parquet"))
    cats = pa.table({"category_id": ["010101", "007"], "hierarchy": ["3", "3"], "parent_id": [None, "01"],
                     "name": ["rice", None], "weight": ["1.0", None],
                     "updated_at": pa.array([T0, T0], pa.timestamp("us"))})
    pq.write_table(cats, os.path.join(d, "category_tree.parquet"))
    prods = pa.table({"product_id": ["001"], "category_id": ["010101"], "name": ["rice"], "unit": pa.array([None], pa.string()),
                      "listed_on": pa.array([dt.date(2025, 1, 1)], pa.date32())})
    pq.write_table(prods, os.path.join(d, "product_catalog.parquet"))
    return str(d)


def by_path(rows, key="path"):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out


def test_detect_encodings(spark, folder):
    got = {r["file_id"]: r for r in feeds.detect_feed_encodings(spark, folder).collect()}
    files = {f["file_id"]: f for f in _files()}
    assert len(got) == len(files)
    for fid, f in files.items():
        enc, bom, lossy, _ = decode(f["content"])
        assert (got[fid]["encoding"], got[fid]["has_bom"], got[fid]["lossy"]) == (enc, bom, lossy)
    names = {f["path"]: got[fid] for fid, f in files.items() if fid != 13}
    assert names["daily_price/a.csv"]["has_bom"] and names["daily_price/a.csv"]["encoding"] == "utf-8"
    assert names["daily_price/c.csv"]["encoding"] == "gb18030"  # ASCII prefix does not decide
    assert names["daily_price/d.csv"]["lossy"]
    assert not names["daily_price/e.csv"]["lossy"]
    assert names["daily_price/empty.csv"]["encoding"] == "utf-8"


def test_parse_matches_python_csv(spark, folder):
    got = by_path([r.asDict() for r in feeds.parse_feed_files(spark, folder).collect()])
    for f in _files():
        text = decode(f["content"])[3]
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        required = HEADER.split(",")
        if len(rows) < 2 or not all(c in rows[0] for c in required):
            assert not [r for r in got.get(f["path"], []) if r["file_id"] == f["file_id"]]
            continue
        pos = {c: rows[0].index(c) for c in required}
        want = [{c: (r[pos[c]] if pos[c] < len(r) and r[pos[c]] else None) for c in required} for r in rows[1:]]
        mine = sorted((r for r in got[f["path"]] if r["file_id"] == f["file_id"]), key=lambda r: r["record_no"])
        assert [r["record_no"] for r in mine] == list(range(1, len(want) + 1))
        assert [{c: r[c] for c in required} for r in mine] == want


def test_quoted_fields_and_reordered_columns(spark, folder):
    got = by_path([r.asDict() for r in feeds.parse_feed_files(spark, folder).collect()])
    a = sorted((r for r in got["daily_price/a.csv"] if r["file_id"] == 1), key=lambda r: r["record_no"])
    assert a[0]["name"] == 'x "y", z' and a[1]["name"] == "two\nlines"
    b = got["daily_price/b.csv"]
    assert b[0]["product_id"] == "003" and b[0]["name"] == "东北大米五公斤装" and b[0]["price"] == "8.8"


def test_file_status(spark, folder):
    st = {r["file_id"]: r for r in feeds.feed_file_status(spark, folder).collect()}
    assert 12 not in st  # .txt is not a delivered CSV file
    assert st[11]["status"] == "processed" and st[11]["kept"] == 1  # upper-case suffix
    assert st[6]["status"] == "empty" and st[7]["status"] == "empty"
    assert st[9]["status"] == "missing_column" and st[8]["status"] == "missing_column"
    assert (st[10]["status"], st[10]["records"], st[10]["kept"]) == ("processed", 2, 0)
    assert (st[2]["records"], st[2]["kept"]) == (2, 1)
    summary = feeds.ingest_summary(spark, folder).first()
    assert summary["files"] == 12 and summary["processed"] == sum(1 for r in st.values() if r["status"] == "processed")


def test_consolidate(spark, folder):
    rows = feeds.consolidate_feed_prices(spark, folder).collect()
    ids = sorted(r["product_id"] for r in rows)
    assert ids == sorted(["001", "002", "003", "005", "006", "007", "010", "011"] + [f"00{i:04d}" for i in range(60)])
    assert {r["product_id"]: r["date"] for r in rows}["010"] == dt.date(2026, 1, 9)


def test_transcode(spark, folder, tmp_path):
    out = str(tmp_path / "utf")
    got = {r["file_id"]: r for r in feeds.transcode_feed_files(spark, folder, out).collect()}
    for f in _files():
        if not f["path"].lower().endswith(".csv"):
            assert f["file_id"] not in got
            continue
        enc, _, lossy, text = decode(f["content"])
        assert got[f["file_id"]]["text"] == text.replace("\r\n", "\n").replace("\r", "\n")
        assert got[f["file_id"]]["source_encoding"] == enc and got[f["file_id"]]["lossy"] == lossy
    written = sorted(os.listdir(out))
    assert "a.csv" in written and "UPPER.CSV" in written and not any(n.endswith(".tmp") for n in written)
    with open(os.path.join(out, "a.csv"), encoding="utf-8") as fh:
        assert "newer" in fh.read()  # the later delivery of a repeated path wins
    with open(os.path.join(out, "e.csv"), encoding="utf-8") as fh:
        assert "\U00020000" in fh.read()
    # Every written file reads back, as UTF-8, exactly as the reported text.
    latest = {}
    for f in _files():
        if f["path"].lower().endswith(".csv"):
            latest[os.path.basename(f["path"])] = f["file_id"]
    for name, fid in latest.items():
        with open(os.path.join(out, name), encoding="utf-8", newline="") as fh:
            assert fh.read() == got[fid]["text"]
    # A rerun finds every file written and converts nothing again.
    before = {n: os.path.getmtime(os.path.join(out, n)) for n in written}
    feeds.transcode_feed_files(spark, folder, out).collect()
    assert before == {n: os.path.getmtime(os.path.join(out, n)) for n in written}


def test_transcoding_follows_newer_deliveries(spark, tmp_path):
    # Delivered files made up for the test.
    schema = "file_id bigint, path string, modified timestamp_ntz, content binary"
    first = (1, "in/x.csv", dt.datetime(2026, 1, 1), b"old text")
    out = str(tmp_path / "utf")
    feeds.transcode(spark.createDataFrame([first], schema), out)
    feeds.transcode(spark.createDataFrame([first, (2, "in/x.csv", dt.datetime(2026, 1, 2), b"new text")], schema), out)
    with open(os.path.join(out, "x.csv"), encoding="utf-8") as fh:
        assert fh.read() == "new text"
    clash = spark.createDataFrame([first, (3, "other/x.csv", dt.datetime(2026, 1, 3), b"else")], schema)
    with pytest.raises(ValueError, match="in/x.csv and other/x.csv"):
        feeds.transcode(clash, out)


def test_written_deliveries_are_not_decoded_again(spark, tmp_path, monkeypatch):
    # Made-up deliveries; the third run is given only the older one again.
    schema, out = "file_id bigint, path string, modified timestamp_ntz, content binary", str(tmp_path / "utf")
    old, new = (1, "x.csv", dt.datetime(2026, 1, 1), b"old"), (2, "x.csv", dt.datetime(2026, 1, 2), b"new")
    decoded = []
    plain = feeds.ff.decoded
    monkeypatch.setattr(feeds.ff, "decoded", lambda files: decoded.append(sorted(r["file_id"] for r in files.collect())) or plain(files))
    for deliveries in ([old], [old, new], [old, new], [old]):
        feeds.transcode(spark.createDataFrame(deliveries, schema), out)
    assert decoded[::2] == [[1], [2], [], [1]]  # every other call is for the report
    assert open(os.path.join(out, "x.csv")).read() == "old"


def test_header_variants(spark, folder):
    got = {r["header"]: r for r in feeds.feed_header_variants(spark, folder).collect()}
    assert got[HEADER]["has_required"]
    assert got["change_date,price,name,category_id,product_id,store"]["has_required"]
    assert not got["product_id,category_id,name,change_date"]["has_required"]


def test_lone_carriage_return_stays_in_the_field():
    from cpikit.sources.feed_codec import parse

    status, recs = parse(HEADER + "\r\n001,010101,a\rb,3,2026-01-01\r\n002,010101,\"q\r\nx\",4,2026-01-02\n")
    assert status == "processed"
    assert [name for _, _, name, _, _ in recs] == ["a\rb", "q\r\nx"]
    status, recs = parse("product_id\rcategory_id\rname")
    assert (status, list(recs)) == ("empty", [])


def test_files_to_cpi_monthly_equals_index_over_newest_files(spark):
    from pyspark.sql import functions as F

    from cpikit.plans import cpi
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    got = sorted(tuple(r) for r in feeds.files_to_cpi_monthly(spark, d).collect())
    files = spark.read.parquet(f"{d}/feed_files.parquet")
    newest = files.groupBy("path").agg(F.max_by("file_id", F.struct("modified", "file_id")).alias("file_id"))
    prices = feeds.consolidate_feed_prices(spark, d).join(newest, ["file_id", "path"], "left_semi")
    cats = spark.read.parquet(f"{d}/category_tree.parquet")
    want = sorted(tuple(r) for r in cpi.index_series(prices, cats, "month").collect())
    assert [g[0] for g in got] == [w[0] for w in want] and len(got) > 0
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])


def test_folder_jobs(spark, folder, tmp_path):
    src = tmp_path / "daily_price"
    src.mkdir()
    for f in _files()[:12]:
        (src / os.path.basename(f["path"])).write_bytes(f["content"])
    cleaned = feeds.consolidate_feed_directory(spark, str(src), folder, str(tmp_path / "out"))
    assert sorted(r["product_id"] for r in cleaned.collect()) == sorted(
        ["001", "002", "003", "005", "006", "007", "010"] + [f"00{i:04d}" for i in range(60)]
    )
    report = feeds.transcode_feed_directory(spark, str(src), str(tmp_path / "utf"))
    assert report.count() == 11 and "empty.csv" in os.listdir(tmp_path / "utf")


def test_a_task_holds_few_texts_at_a_time():
    # Made-up files: twenty of 1 MB and one without content in a single batch.
    import pyarrow as pa
    from cpikit.sources import feed_codec

    contents = [b"x" * (1 << 20)] * 20 + [None]
    files = pa.RecordBatch.from_arrays([pa.array(range(21)), pa.array(["a.csv"] * 21), pa.array(contents, pa.binary())], ["file_id", "path", "content"])
    out = list(feed_codec.decode_batches([files]))
    assert [i for batch in out for i in batch.column("file_id").to_pylist()] == list(range(21))
    assert max(batch.num_rows for batch in out) <= 5
    assert [len(text) for batch in out for text in batch.column("text").to_pylist()] == [1 << 20] * 20 + [0]
