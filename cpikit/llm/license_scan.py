"""Find licence statements in whole texts with ordered signature rules.

A text is reduced to lower-case words.  A cheap keyword test decides which rules
run at all.  The rules of ``license_rules.SIGNATURES`` are ordered by priority:
earlier entries, and earlier patterns within one, win.  Of two
detections whose intervals are nested the weaker one is dropped, so "CC BY-NC 4.0"
is not reported as CC BY as well.  Base phrases are counted
at every place and always keep their label.

A null text is empty.  An empty text has no words, labels or score.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.llm.license_rules import BASE_PHRASES, SIGNATURES

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, detections array<struct<label:string,first:int,last:int>>"
)

#: Words that a score treats as one full detection's worth of evidence.
FULL_EVIDENCE_WORDS = 12


def _word_table() -> bytes:
    """Bytes of UTF-8 text to lower-case word bytes; everything between words becomes a space."""
    table = bytearray(b" " * 256)
    for code in [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]:
        table[code] = code
    for code in range(ord("A"), ord("Z") + 1):
        table[code] = code + 32
    return bytes(table)


class Scanner:
    """The compiled rules; built once per task."""

    def __init__(self) -> None:
        self.table = _word_table()
        self.rules = []
        for label, keywords, patterns in SIGNATURES:
            gate = [f" {word} ".encode() for word in keywords.split("|")]
            self.rules.append((label, gate, [re.compile(rf"(?<= )(?:{p})(?= )".encode()) for p in patterns]))
        self.any_keyword = re.compile(
            b" (?:" + b"|".join(sorted({g.strip() for _, gate, _ in self.rules for g in gate})) + b") "
        )
        self.base = [(f" {phrase} ".encode(), label) for phrase, label in BASE_PHRASES]

    def scan(self, text: bytes):
        """Words, places of base phrases, their labels, and the detections that stand."""
        words = text.translate(self.table).split()
        joined = b" " + b" ".join(words) + b" "
        if not self.any_keyword.search(joined):
            return len(words), [], set(), []
        places, base_labels = [], set()
        for phrase, label in self.base:
            found = joined.find(phrase)
            while found >= 0:
                places.append(found + 1)
                base_labels.add(label)
                found = joined.find(phrase, found + 1)
        found = []
        for priority, (label, gate, patterns) in enumerate(self.rules):
            if any(word in joined for word in gate):
                for rank, pattern in enumerate(patterns):
                    found += [(priority, rank, m.start(), m.end(), label) for m in pattern.finditer(joined)]
        found = standing(found)
        number = word_numbers(joined, {*places, *(p for a, b, _ in found for p in (a, b))})
        return len(words), [number[p] for p in places], base_labels, [(label, number[a], number[b]) for a, b, label in found]


def word_numbers(joined: bytes, places: set[int]) -> dict[int, int]:
    """For each place in the joined words, the number of the word that starts or ends there."""
    numbers, at, count = {}, 0, -1
    for place in sorted(places):
        count += joined.count(b" ", at, place)
        numbers[place] = count
        at = place
    return numbers


def standing(found: list[tuple[int, int, int, int, str]]) -> list[tuple[int, int, str]]:
    """The detections left when each one drops the weaker ones that it contains or that contain it.

    Detections are taken in order of priority.  As no two that stay are nested,
    both their starts and their ends rise, and two look-ups test a new one.
    """
    starts, kept = [], []
    for _, _, start, end, label in sorted(found):
        inner, outer = bisect_left(starts, start), bisect_right(starts, start) - 1
        if (outer >= 0 and kept[outer][1] >= end) or (inner < len(kept) and kept[inner][1] <= end):
            continue
        starts.insert(inner, start)
        kept.insert(inner, (start, end, label))
    return kept


def _scan_batches(batches):
    scanner = Scanner()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            n_words, places, base, found = scanner.scan((text.as_py() or b"") if text.is_valid else b"")
            labels = sorted(base | {label for label, _, _ in found})
            evidence = max((last - first + 1 for _, first, last in found), default=0)
            rows.append({
                "doc_id": doc_id,
                "n_words": n_words,
                "n_base": len(places),
                "first_word": min(places, default=None),
                "last_word": max(places, default=None),
                "base_labels": ",".join(sorted(base)),
                "labels": ",".join(labels),
                "score": 1.0 if base else min(1.0, evidence / FULL_EVIDENCE_WORDS),
                "detections": [{"label": label, "first": first, "last": last} for label, first, last in found],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("detections", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))),
])


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its words, base phrases, labels, score and detections."""
    body = F.col(text).cast("string").cast("binary")
    return documents.select(F.col("doc_id").cast("long"), body.alias("text")).mapInArrow(_scan_batches, SCHEMA)
