"""Web archives: write pages as WARC records, read them back, merge their indexes.

Writing.  Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes are
stored once, as the response of the page with the largest id; the others are
revisit records that refer to it.  Each task writes one archive file, with its
captures in order of URL key and time.  Spark writes and commits the files, so
they land in any store that it can reach and a lost executor leaves none half done.
Every record is compressed by itself, so readers can start at any of them.

Reading.  Each archive is parsed record by record into index rows.

Merging.  Index rows are written as sorted runs.  For each range of (URL key, time), a
loser tree merges the runs while they are read, which gives every URL's captures in
global order of time.  A task holds a few rows of each run, however long its range is.
The runs must lie where pyarrow can open them.

A null html is an empty payload; a null URL gives an empty key.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpikit.session import work_path
from cpikit.sources import feed_codec
from cpikit.sources.feed_codec import _filesystem

cloudpickle.register_pickle_by_value(feed_codec)

MIN_REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
#: Rows of each run that a merging task holds, and rows that it merges in all.
ROWS_HELD, ROWS_PER_RANGE = 500, 1_000_000
#: Pages carry no time of capture; unless a column gives one, ids count the seconds from here.
FIRST_CAPTURE = "2025-01-01T00:00:00Z"

INDEX_SCHEMA = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("record_start", pa.int64()),
])
INDEX_DDL = (
    "url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, record_start long"
)


def url_key(url):
    """Sort key of a URL: host parts from the top domain down, then the path, in lower case."""
    host = F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1)
    rest = F.regexp_replace(url, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*", "")
    return F.lower(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))


def _header(name: str, value):
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def records(pages: DataFrame) -> DataFrame:
    """The text of each page's WARC record, with its URL key and time."""
    facts = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumns({"bytes": F.octet_length("html"), "digest": F.sha1(F.col("html").cast("binary"))})
    large = facts.where(F.col("bytes") >= MIN_REVISIT_BYTES)
    stored = large.groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
    repeated = stored.where("n > 1").drop("n")
    joined = facts.join(repeated, (F.col("digest") == F.col("_digest")) & (F.col("bytes") >= MIN_REVISIT_BYTES), "left")
    revisit = F.coalesce(F.col("stored_id") != F.col("page_id"), F.lit(False))
    seconds = F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE), "yyyy-MM-dd'T'HH:mm:ssX") + F.coalesce("page_id", F.lit(0)))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n")
    )
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    refers = F.concat(
        _header("WARC-Refers-To", urn("stored_id")),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
    )
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", urn("page_id")),
        _header("WARC-Date", F.col("captured_at")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit("\r\n"),
        F.col("http"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    timed = joined.withColumns({"http": http, "captured_at": F.date_format(F.to_utc_timestamp(seconds, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")})
    return timed.select(url_key(F.col("url")).alias("url_key"), "captured_at", "page_id", head.alias("value"))


def _compressed_batches(batches):
    """Each record as a gzip member of its own, without its last byte.

    That byte belongs to the record's length and is zero; the writer adds it as its line
    end.  A record of 16 MB or more is followed by an empty member, so that this holds.
    """
    for batch in batches:
        made = []
        for record in batch.column(0):
            record = record.as_py().encode() + RECORD_END.encode()
            packer = zlib.compressobj(wbits=31)
            member = packer.compress(record) + packer.flush()
            if member[-1]:
                empty = zlib.compressobj(wbits=31)
                member += empty.flush()
            made.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages below ``path`` as compressed WARC files, each sorted by URL key and time."""
    ordered = records(pages).sortWithinPartitions("url_key", "captured_at", "page_id")
    members = ordered.select("value").mapInArrow(_compressed_batches, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def parse_records(archive: bytes):
    """Yield (start, headers, block) for each record of a WARC file; ``start`` is that of its gzip member."""
    start, view = 0, memoryview(archive)
    while start < len(view):
        unpacker, at, parts = zlib.decompressobj(wbits=31), start, []
        while not unpacker.eof:
            parts.append(unpacker.decompress(view[at : at + 65536]))
            at += 65536
        end = min(at, len(view)) - len(unpacker.unused_data)
        record = b"".join(parts)
        if record:
            head, _, rest = record.partition(b"\r\n\r\n")
            headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n"))}
            yield start, headers, rest[: int(headers["content-length"])]
        start = end


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _host_key(url: str) -> str:
    scheme, mark, rest = url.partition("//")
    if not mark or "/" in scheme:
        return ")" + url.lower()
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = rest[:cut].rpartition("@")[2].partition(":")[0]
    return (",".join(reversed(host.split("."))) + ")" + rest[cut:]).lower()


def _index_batches(batches):
    for batch in batches:
        for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = []
            for start, headers, block in parse_records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = headers["warc-type"] == "revisit"
                length = int(http.lower().rpartition(b"content-length:")[2]) if revisit else len(payload)
                digest = headers["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha1(payload).hexdigest()
                rows.append((
                    _host_key(headers["warc-target-uri"]), headers["warc-date"], _page_number(headers["warc-record-id"]),
                    headers["warc-type"], length, digest, _page_number(headers.get("warc-refers-to")), archive, start,
                ))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 9, INDEX_SCHEMA)], schema=INDEX_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One index row per record of the archives below ``path``, in the order of each archive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(_index_batches, INDEX_DDL)


class LoserTree:
    """Merge sorted iterables: each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: list) -> None:
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(run) for run in range(len(runs))]
        self.nodes = [-1] * len(runs)
        self.winner = self._play(1) if len(runs) > 1 else 0

    def _next(self, run: int) -> tuple:
        """The next entry of a run; an ended run loses every match."""
        return next(((0, entry) for entry in self.runs[run]), (1,))

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        if self.heads[b] < self.heads[a]:
            a, b = b, a
        self.nodes[node] = b
        return a

    def __iter__(self):
        while self.runs and self.heads[self.winner] != (1,):
            run = self.winner
            yield self.heads[run][1]
            self.heads[run] = self._next(run)
            node = (run + len(self.runs)) // 2
            while node:
                if self.heads[self.nodes[node]] < self.heads[run]:
                    run, self.nodes[node] = self.nodes[node], run
                node //= 2
            self.winner = run


def run_entries(file, low: tuple, high: tuple | None):
    """Yield (key, row) of a sorted run file with low <= key < high, holding one small batch at a time."""
    parquet = ParquetFile(file)
    # Statistics may be cut short, but the first key of a group is never above its least value.
    firsts = [parquet.metadata.row_group(g).column(0).statistics for g in range(parquet.num_row_groups)]
    starts = [s.min if s is not None and s.has_min_max else "" for s in firsts]
    begin = max([g for g, start in enumerate(starts) if start < low[0]], default=0)
    for batch in parquet.iter_batches(ROWS_HELD, row_groups=[*range(begin, parquet.num_row_groups)]):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            key = row[0], row[1], row[2] is not None, row[2] or 0
            if high is not None and key[:2] >= high:
                return
            if key[:2] >= low:
                yield key, row


def _merge_batches(folder: str, bounds: list[tuple]):
    """Merge one range of keys, whose number is the row, from all run files of the folder."""

    def run(batches):
        filesystem, root = _filesystem(folder)
        names = sorted(f.path for f in filesystem.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".parquet"))
        for batch in batches:
            for number in batch.column(0).to_pylist():
                high = bounds[number + 1] if number + 1 < len(bounds) else None
                files = [filesystem.open_input_file(name) for name in names]
                merged = iter(LoserTree([run_entries(file, bounds[number], high) for file in files]))
                while rows := [entry[1] for entry in islice(merged, 10_000)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX_SCHEMA)], schema=INDEX_SCHEMA)
                for file in files:
                    file.close()

    return run


def merge_index(index: DataFrame) -> DataFrame:
    """The captures of all archives, ordered by URL key and time across the whole result.

    Each task writes its index rows as one sorted run.  The keys are then cut into ranges
    by a sample, and each range is merged from all runs as they are read.
    """
    spark, folder = index.sparkSession, work_path(index.sparkSession, "index-runs")
    index.sortWithinPartitions("url_key", "captured_at", "page_id").write.parquet(folder)
    runs = spark.read.schema(index.schema).parquet(folder)
    rows = runs.count()
    ranges = max(1, min(rows // 1000, max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_RANGE)))
    sampled = runs.select("url_key", "captured_at").sample(min(1.0, 30 * ranges / max(rows, 1)), seed=1)
    keys = sorted({tuple(r) for r in sampled.collect()})  # some 30 keys per range
    bounds = [("", ""), *(keys[len(keys) * n // ranges] for n in range(1, ranges) if keys)]
    bounds = sorted(set(bounds))
    numbers = spark.range(0, len(bounds), 1, len(bounds))
    return numbers.mapInArrow(_merge_batches(folder, bounds), INDEX_DDL)
