"""One CSV file read in many byte ranges gives the same records as read at once."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cpikit.plans import price_store
from cpikit.sources import csv_ranges, feed_codec
from cpikit.sources.large_csv import read_large_csv
from tests.conftest import data_dir

HEADER = "price,name,product_id,extra,category_id,change_date"


def in_ranges(content: bytes, cuts: list[int], encoding: str) -> list[tuple]:
    """The records, by the steps of the reader but without Spark: a line belongs to the range where it starts."""
    lines, at = [], 0
    for line in content.removesuffix(b"\n").split(b"\n"):
        lines.append((max(c for c in [0, *cuts] if c <= at), line))
        at += len(line) + 1
    batches = lambda: [pa.RecordBatch.from_arrays([pa.array([s for s, _ in lines]), pa.array([b for _, b in lines])], ["start", "line"])]
    (outcomes,) = csv_ranges.outcome_batches(batches())
    states = csv_ranges.range_states([tuple(r.values()) for r in outcomes.to_pylist()])
    header = next(line for _, line in lines if line.strip(b"\r")).decode(encoding).removesuffix("\r")
    found = [r for b in csv_ranges.record_batches(states, header, encoding)(batches()) for r in b.to_pylist()]
    pieces = {}
    for batch in csv_ranges.piece_batches(states)(batches()):
        for r in batch.to_pylist():
            pieces.setdefault(r["owner"], []).append(r)
    whole = [sorted(p, key=lambda r: r["place"]) for p in pieces.values()]
    if whole:
        found += [r for b in csv_ranges.joined_batches(header, encoding)([pa.RecordBatch.from_pydict({"pieces": whole})]) for r in b.to_pylist()]
    return sorted((tuple(r.values()) for r in found), key=str)


def test_delivered_files_cut_anywhere(spark):
    random.seed(6)
    checked = 0
    for folder in ("sf0.01", "odd"):
        for r in spark.read.parquet(data_dir(folder) + "/feed_files.parquet").select("content").collect():
            encoding, bom, lossy, text = feed_codec.decode(r.content)
            status, records = feed_codec.parse(text)
            if status != "processed" or lossy:
                continue
            content, want = bytes(r.content)[3 * bom :], sorted(records, key=str)
            for n in (1, 3, 40):
                assert in_ranges(content, sorted(random.sample(range(len(content)), n)), encoding) == want
            checked += 1
    assert checked > 100


def test_every_cut_of_an_awkward_file():
    # A made-up file: line breaks, commas and doubled quotes in quotes, stray quotes, blank lines, Chinese text.
    rows = ['1,"a\nb",p1,,c,2025-01-01', '2,"say ""hi"",\r\n\n\nbye",p2,x,c,2025-01-02', '', '3,5" pipe,p3,,c,d', '4,"中\n文",p4,"",c', '5,"x"y"z,p5,,c,"d\n"']
    for encoding in ("utf-8", "gb18030"):
        for end in ("\n", "\r\n"):
            text = end.join([HEADER, *rows]) + end
            want = sorted(feed_codec.parse(text)[1], key=str)
            content = text.encode(encoding)
            for cut in range(1, len(content)):
                assert in_ranges(content, [cut], encoding) == want
            assert in_ranges(content, [*range(1, len(content))], encoding) == want


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "gb18030"])
def test_spark_reads_small_ranges(spark, tmp_path, encoding):
    # Made-up prices with line breaks in every third name.
    rows = [f'{i}.5,"名\n,{i}",p{i},,c1,2025-06-0{i % 9 + 1}' if i % 3 == 0 else f"{i}.5,n{i},p{i},,c1,2025/6/{i % 9 + 1}" for i in range(1, 200)]
    path = str(tmp_path / "prices.csv")
    with open(path, "w", encoding=encoding, newline="") as file:
        file.write("\r\n".join([HEADER, *rows]))
    setting, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(setting, "311b")
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        got = price_store.load_price_csv(spark, path, str(tmp_path / "out"), encoding.removesuffix("-sig")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.product_id, r.name, r.price) for r in got) == sorted((f"p{i}", f"名\n,{i}" if i % 3 == 0 else f"n{i}", i + 0.5) for i in range(1, 200))


def test_missing_column_and_unknown_encoding_fail(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("product_id,name\n1,a\n")
    with pytest.raises(ValueError, match="lacks"):
        read_large_csv(spark, str(tmp_path / "bad.csv"))
    with pytest.raises(ValueError, match="encoding"):
        read_large_csv(spark, str(tmp_path / "bad.csv"), "utf-16")
