"""Executor-side helpers for delivered CSV files: decode, parse, write.

This module runs inside Python workers (through ``mapInPandas``), one
delivered file at a time, so it imports only the standard library, pandas
and pyarrow, and is shipped to executors by value.  Everything else about the
files - which ones to read, grouping, cleaning, joins - stays in Spark.
"""

from __future__ import annotations

import codecs
import csv
import ctypes
import io
import math
import os
import re
import sys
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BOM = b"\xef\xbb\xbf"
REQUIRED = ("product_id", "category_id", "name", "price", "change_date")
#: Parsed rows handed to Spark at a time.
ROWS_AT_ONCE = 20_000
#: Bytes of delivered files that a task decodes at a time.
BYTES_AT_ONCE = 4 << 20
DECODED = pa.schema([
    ("file_id", pa.int64()), ("path", pa.string()), ("encoding", pa.string()), ("has_bom", pa.bool_()), ("lossy", pa.bool_()),
    ("header", pa.string()), ("text", pa.string()),
])
WRITTEN = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("target", pa.string()), ("written", pa.bool_())])
_LONE_CR = re.compile(r"\r(?!\n)")
#: How usual text spreads over the characters of each encoding: their bytes, share of the text, and number.
_SPREAD = {
    "gb18030": [
        (rb"[\xb0-\xd7][\xa1-\xfe]", 0.9, 3755),  # frequent Chinese characters
        (rb"[\xa1-\xa9][\xa1-\xfe]", 0.08, 700),  # punctuation and full-width forms
        (rb"[\x81-\xfe](?:[\x40-\xfe]|[0-9][\x81-\xfe][0-9])", 0.02, 20000),
    ],
    "big5": [
        (rb"[\xa4-\xc6][\x40-\x7e\xa1-\xfe]", 0.9, 5401),  # frequent Chinese characters
        (rb"[\xa1-\xa3][\x40-\x7e\xa1-\xfe]", 0.08, 408),  # punctuation and full-width forms
        (rb"[\xc9-\xf9][\x40-\x7e\xa1-\xfe]", 0.02, 7652),
    ],
    "euc_kr": [
        (rb"[\xb0-\xc8][\xa1-\xfe]", 0.9, 2350),  # Hangul syllables
        (rb"[\xa1-\xac][\xa1-\xfe]", 0.08, 986),  # punctuation and full-width forms
        (rb"[\xca-\xfd][\xa1-\xfe]", 0.02, 4888),
    ],
    "shift_jis": [
        (rb"\x82[\x9f-\xf1]|\x83[\x40-\x96]", 0.6, 169),  # Hiragana and Katakana
        (rb"[\x88-\x98][\x40-\x7e\x80-\xfc]", 0.3, 2965),  # frequent Kanji
        (rb"[\x81\x82][\x40-\x7e\x80-\xfc]", 0.08, 209),  # punctuation and full-width forms
        (rb"[\x99-\x9f\xe0-\xea][\x40-\x7e\x80-\xfc]", 0.02, 3390),
    ],
    "euc_jp": [
        (rb"[\xa4\xa5][\xa1-\xf6]", 0.6, 169),  # Hiragana and Katakana
        (rb"[\xb0-\xcf][\xa1-\xfe]", 0.3, 2965),  # frequent Kanji
        (rb"[\xa1-\xa3][\xa1-\xfe]", 0.08, 209),  # punctuation and full-width forms
        (rb"[\xd0-\xf4][\xa1-\xfe]", 0.02, 3390),
    ],
}
#: One group per kind of character, and a last one for a byte that belongs to none.
_KINDS = {
    name: re.compile(b"|".join(b"(%s)" % kind for kind, _, _ in [*spread, (rb"[\x80-\xff]", 0, 0)]))
    for name, spread in _SPREAD.items()
}
#: Chance of a stray byte, and how much likelier GB18030 is than another encoding before the text is seen.
_STRAY, _GB_FIRST = 1e-7, 100.0


def decode(content: bytes | None) -> tuple[str, bool, bool, str]:
    """``(encoding, has_bom, lossy, text)`` for one file.

    UTF-8 when the whole content (after a byte-order mark) decodes strictly,
    else GB18030, which covers GB2312 and GBK; bytes that decode under
    neither are dropped and the file is flagged lossy.  The whole content is
    checked, so a long ASCII prefix cannot hide later Chinese text.
    """
    data = bytes(content or b"")
    has_bom = data.startswith(BOM)
    body = data[len(BOM):] if has_bom else data
    try:
        return "utf-8", has_bom, False, body.decode("utf-8")
    except UnicodeDecodeError:
        pass
    try:
        return "gb18030", has_bom, False, body.decode("gb18030")
    except UnicodeDecodeError:
        return "gb18030", has_bom, True, body.decode("gb18030", errors="ignore")


def normalise_newlines(text: str) -> str:
    """CRLF and lone CR become LF; nothing else changes."""
    return text.replace("\r\n", "\n").replace("\r", "\n")


def header_line(text: str) -> str:
    """Text before the first LF, without a trailing CR."""
    first = text.split("\n", 1)[0]
    return first[:-1] if first.endswith("\r") else first


def parse(text: str) -> tuple[str, Iterator[tuple]]:
    """Parse headered CSV text into ``(status, records)``; a record holds the ``REQUIRED`` fields in order.

    Fields bind to header names, so column order and extra columns do not
    matter.  Quoted fields may hold commas, doubled quotes and line breaks,
    and may be of any length.  Empty fields become None.  ``status`` is
    ``empty`` without a data record, ``missing_column`` when a required column
    is absent and ``processed`` otherwise.
    """
    csv.field_size_limit(sys.maxsize)
    # Records end at LF or CRLF only: a lone CR is field text, so hide it from
    # the csv module (which would end a record there) behind a character the
    # text does not contain, and put it back in the fields.
    mark = None
    if _LONE_CR.search(text):
        mark = next(chr(c) for c in range(0xF0000, 0x10FFFF) if chr(c) not in text)
        text = _LONE_CR.sub(mark, text)
    rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    header, first = next(rows, None), next(rows, None)
    if first is None:
        return "empty", iter(())
    if not set(REQUIRED) <= set(header):
        return "missing_column", iter(())
    places = [header.index(name) for name in REQUIRED]

    def value(fields: list[str], place: int) -> str | None:
        field = fields[place] if place < len(fields) else ""
        return (field.replace(mark, "\r") if mark else field) or None

    return "processed", (tuple(value(fields, i) for i in places) for fields in chain([first], rows))


def parse_batches(batches):
    """``mapInArrow`` body: the records of each file, then its status row (record_no 0).

    Rows leave in batches of ``ROWS_AT_ONCE``, so a long file is never held as a
    whole list of records.
    """
    rows = []
    for batch in batches:
        for file_id, path, content in zip(*batch.columns):
            key = file_id.as_py(), path.as_py()
            status, records = parse(decode(content.as_py())[3])
            number = 0
            for number, record in enumerate(records, start=1):
                rows.append((*key, None, None, number, *record))
                if len(rows) == ROWS_AT_ONCE:
                    yield _parsed_batch(rows)
                    rows = []
            rows.append((*key, status, number, 0, *[None] * len(REQUIRED)))
    if rows:
        yield _parsed_batch(rows)


def _parsed_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * len(REQUIRED)
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, ["file_id", "path", "status", "records", "record_no", *REQUIRED])


def facts_batches(batches):
    """``mapInArrow`` body: decoding facts and the header line per file (no text)."""
    return decode_batches(batches, with_text=False)


def decode_batches(batches, with_text: bool = True):
    """``mapInArrow`` body: decoding facts and normalised text per file.

    Rows leave as soon as their files have ``BYTES_AT_ONCE`` together, so that a task
    holds few texts at a time, however many files it has.
    """
    schema = DECODED if with_text else DECODED.remove(len(DECODED) - 1)
    for batch in in_parts(batches):
        rows = []
        for file_id, path, content in zip(*batch.columns):
            data = content.as_py()
            encoding, bom, lossy, text = decode(data)
            facts = file_id.as_py(), path.as_py(), encoding, bom, lossy, header_line(text) if data else None
            rows.append((*facts, normalise_newlines(text)) if with_text else facts)
        yield _record_batch(rows, schema)


def in_parts(batches):
    """The same rows in batches of about ``BYTES_AT_ONCE``; a larger row is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > BYTES_AT_ONCE:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def returning_memory(run):
    """``run``, a body of ``mapInArrow``, giving free memory back to the system when a task ends.

    Python workers outlive their tasks, and by default each of them keeps what its largest task needed.
    """

    def body(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
        if trim:
            trim(0)

    return body


def _filesystem(location: str):
    """The file system of a path or URI, and the path on it."""
    from pyarrow import fs

    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location)


def _holds(filesystem, target: str, data: bytes) -> bool:
    info = filesystem.get_file_info(target)
    if info.type.name != "File" or info.size != len(data):
        return False
    with filesystem.open_input_stream(target) as stream:
        return stream.read() == data


def write_batches_to(output_dir: str, target_encoding: str = "utf-8"):
    """``mapInArrow`` body factory: write each text as a file in ``output_dir``.

    Text is encoded with ``target_encoding``; characters it cannot represent
    are dropped.

    A file that already holds the same bytes is skipped, so a restarted job
    converts only new and changed files.  Each file is written under a temporary name and
    then moved into place, so a task retried after a failure never leaves a
    partial file under the final name.
    """

    def run(batches):
        filesystem, root = _filesystem(output_dir)
        filesystem.create_dir(root, recursive=True)
        for batch in in_parts(batches):
            out = []
            for file_id, path, text in zip(*batch.columns):
                file_id, path, text = file_id.as_py(), path.as_py(), text.as_py()
                name = os.path.basename(path)
                target = f"{root.rstrip('/')}/{name}"
                data = (text or "").encode(target_encoding, errors="ignore")
                if _holds(filesystem, target, data):
                    out.append((file_id, path, target, False))
                    continue
                tmp = f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(data)
                filesystem.move(tmp, target)
                out.append((file_id, path, target, True))
            yield _record_batch(out, WRITTEN)

    return run


def _fit(prefix: bytes, encoding: str) -> tuple[float, float]:
    """``(log likelihood, share of usual characters)`` of the non-ASCII text when read in an encoding."""
    spread = _SPREAD[encoding]
    counts = Counter(found.lastindex for found in _KINDS[encoding].finditer(prefix))
    likelihood = counts[len(spread) + 1] * math.log(_STRAY)
    likelihood += sum(counts[i] * math.log(share / size) for i, (_, share, size) in enumerate(spread, 1))
    usual = sum(counts[i] for i, (_, share, _) in enumerate(spread, 1) if share > 0.05)
    return likelihood, usual / counts.total()


def guess_encoding(prefix: bytes) -> tuple[str | None, float]:
    """``(encoding, confidence)`` from the first bytes of a file; the last character may be cut.

    Text that decodes as UTF-8 is the surer the more multi-byte characters it
    has.  Otherwise the East Asian encoding wins under which the characters
    are most likely; the confidence is its probability among them all, times
    the share of characters that are usual in it, so noise convinces nobody.
    """
    if not prefix:
        return None, 0.0
    if prefix.isascii():
        return "ascii", 1.0
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(prefix)
        return "utf-8", 1.0 - 0.5 ** sum(not c.isascii() for c in text)
    except UnicodeDecodeError:
        fits = {name: _fit(prefix, name) for name in _SPREAD}
    scores = {name: fit + (math.log(_GB_FIRST) if name == "gb18030" else 0.0) for name, (fit, _) in fits.items()}
    best = max(scores, key=scores.get)
    probability = 1.0 / sum(math.exp(score - scores[best]) for score in scores.values())
    return best, probability * fits[best][1]


def guess_batches_with(sample_bytes: int, min_confidence: float, fallback: str):
    """``mapInPandas`` body factory: statistical guess from a prefix of each file."""

    def run(batches):
        for pdf in batches:
            out = []
            for file_id, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
                guess, confidence = guess_encoding(bytes(content or b"")[:sample_bytes])
                out.append((file_id, path, guess, confidence, guess if confidence > min_confidence else fallback))
            yield pd.DataFrame.from_records(
                out, columns=["file_id", "path", "guess", "confidence", "encoding"]
            )

    return run


def list_batches(batches):
    """``mapInArrow`` body: path, modification time and length of every ``*.csv`` file of each folder."""
    from pyarrow import fs

    for batch in batches:
        for folder in batch.column(0).to_pylist():
            filesystem, root = _filesystem(folder)
            found = filesystem.get_file_info(fs.FileSelector(root))
            found = [f for f in found if f.is_file and f.base_name.lower().endswith(".csv")]
            columns = [
                pa.array([f"{folder.rstrip('/')}/{f.base_name}" for f in found], pa.string()),
                pa.array([f.mtime_ns // 1000 for f in found], pa.int64()),
                pa.array([f.size for f in found], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["path", "micros", "length"])


def content_batches(batches):
    """``mapInArrow`` body: add the bytes of the file at ``path``, one file at a time."""
    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            filesystem, name = _filesystem(path)
            with filesystem.open_input_stream(name) as stream:
                content = pa.array([stream.read()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], [*batch.schema.names, "content"])
