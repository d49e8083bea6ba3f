"""Pack tokenised documents into few fixed-length sequences by linear grouping.

Only the number of pieces of each length matters for the plan, and there are at
most ``CAPACITY`` lengths, so the driver plans for a corpus of any size from one
small histogram:

1. Large pieces, longest first, are cut into groups of equal cardinality, and
   every piece counts as long as the longest of its group.  That leaves few sizes.
2. For these sizes, sequences are configured one pattern at a time: the largest
   size left plus a combination for the rest, used as often as the groups allow.
   Two ways to choose it are tried: the fullest combination, or the largest size
   that fits, again and again.  The plan with fewer sequences is used.
3. The actual pieces take the places of their groups.
4. Small pieces, longest first, go where the smallest sufficient gap is.

The plan is a list of slot runs: so many pieces of one length, from a certain
rank on, go to consecutive sequences.  Ranks come from distributed running
totals, so no length that many pieces share meets in one task.

Documents longer than a sequence are cut from the end, so only their first piece
may be short.  A null text is an empty one and packs as its end mark alone.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpikit.llm.common import returning_memory, running_total
from cpikit.session import cut_lineage

CAPACITY = 2048
#: Token id that ends every document.
END = 0
#: Pieces of at least this share of a sequence are large.
LARGE_SHARE = 1 / 8
GROUPS = 1024

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text that the vocabulary's tokenizer turns into one special token, and its id.
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256
#: Runs of white space too long for the splitting pattern, which looks back over all of them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_ids(encoding, text: str) -> list[int]:
    """Ids of the whole text.

    Long blank runs are merged by themselves: all but the last character if a word
    follows, as that one belongs to the word.
    """
    ids: list[int] = []
    for number, part in enumerate(text.split(SPECIAL_TEXT)):
        ids += [SPECIAL_ID] if number else []
        at = 0
        for run in LONG_BLANK.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids += encoding.encode_ordinary(part[at : run.start()]) + encoding._encode_single_piece(part[run.start() : end])
            at = end
        ids += encoding.encode_ordinary(part[at:] if at else part)
    return ids


def _piece_batches(ranks: dict[bytes, int], capacity: int):
    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            rows = {name: [] for name in PIECE_SCHEMA.names}
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), END], dtype="<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows["doc_id"].append(doc_id.as_py())
                    rows["piece"].append(piece)
                    rows["start"].append(start)
                    rows["length"].append(end - start)
                    rows["ids"].append(ids[start:end].tobytes())
            yield pa.RecordBatch.from_pydict(rows, schema=PIECE_SCHEMA)

    return run


PIECE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


def pieces(documents: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, text: str = "text") -> DataFrame:
    """Tokenised pieces of every document: doc_id, piece, start, length and ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.
    """
    whole = documents.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    return whole.mapInArrow(returning_memory(_piece_batches(ranks, capacity)), "doc_id long, piece int, start long, length long, ids binary")


class Plan:
    """Slot runs (length, first rank, count, first sequence) and the gaps left in the sequences."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, fullest: bool = True) -> None:
        self.fullest = fullest
        self.capacity, self.slots, self.sequences = capacity, [], 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        least = max(1, int(capacity * LARGE_SHARE))
        self._place_large({n: c for n, c in counts.items() if n >= least and c})
        self._place_small({n: c for n, c in counts.items() if n < least and c})

    def _place_large(self, counts: dict[int, int]) -> None:
        groups = linear_groups(counts, GROUPS)
        sizes = [runs[0][0] for runs in groups]
        left = [sum(count for _, _, count in runs) for runs in groups]
        for pattern, times in configurations(sizes, left, self.capacity, self.fullest):
            self._fill([take(groups[g], times) for g in pattern], times)

    def _fill(self, members: list[list[tuple[int, int, int]]], times: int) -> None:
        """Open ``times`` sequences; each member brings one piece to each of them."""
        first = self.sequences
        self.sequences += times
        steps = defaultdict(int)
        for runs in members:
            at, last = 0, 0
            for length, rank, count in runs:
                self.slots.append((length, rank, count, first + at))
                steps[at] += length - last
                at, last = at + count, length
        used, places = 0, sorted(steps) + [times]
        for at, end in zip(places, places[1:]):
            used += steps[at]
            self.gaps[self.capacity - used].append((first + at, end - at))

    def _place_small(self, counts: dict[int, int]) -> None:
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            gap = length
            while left:
                while gap <= self.capacity and not self.gaps.get(gap):
                    gap += 1
                if gap > self.capacity:
                    opened = -(-left // (self.capacity // length))
                    self.gaps[self.capacity].append((self.sequences, opened))
                    self.sequences += opened
                    gap = self.capacity
                first, count = self.gaps[gap].pop()
                used = min(count, left)
                if used < count:
                    self.gaps[gap].append((first + used, count - used))
                self.slots.append((length, rank, used, first))
                self.gaps[gap - length].append((first, used))
                rank, left = rank + used, left - used
                gap = gap - length if gap - length >= length else gap


def linear_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int, int]]]:
    """Runs (length, first rank, count) of the pieces, longest first, in groups of equal cardinality."""
    size = max(1, -(-sum(counts.values()) // groups))
    made, room = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            if not room:
                made.append([])
                room = size
            used = min(room, counts[length] - rank)
            made[-1].append((length, rank, used))
            rank, room = rank + used, room - used
    return made


def take(runs: list[tuple[int, int, int]], wanted: int) -> list[tuple[int, int, int]]:
    """Remove the first ``wanted`` pieces from a group's runs and return them."""
    taken = []
    while wanted:
        length, rank, count = runs.pop(0)
        used = min(count, wanted)
        taken.append((length, rank, used))
        if used < count:
            runs.insert(0, (length, rank + used, count - used))
        wanted -= used
    return taken


def best_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """The plan with fewer sequences of the two ways to configure them."""
    return min((Plan(counts, capacity, fullest) for fullest in (True, False)), key=lambda plan: plan.sequences)


def configurations(sizes: list[int], left: list[int], capacity: int, fullest: bool):
    """Yield (groups in the pattern, times used) until no piece is left.

    ``fill[c]`` is the most of a room of c that the sizes still left can fill, and
    ``last[c]`` a group in such a filling.
    """
    left, sizes = list(left), np.array(sizes, dtype=np.int64)
    while any(left):
        open_ = np.flatnonzero(np.array(left) > 0)
        largest = int(open_[0])
        room = capacity - int(sizes[largest])
        smallest = int(sizes[open_].min())
        pattern = [largest]
        if not fullest:
            for g in map(int, open_):
                free = left[g] - (g == largest)
                fit = min(room // int(sizes[g]), free)
                pattern += [g] * fit
                room -= fit * int(sizes[g])
        elif room >= smallest:
            lengths = sizes[open_][::-1]
            fill, last = np.zeros(room + 1, dtype=np.int64), np.full(room + 1, -1)
            for c in range(smallest, room + 1):
                fitting = lengths[: np.searchsorted(lengths, c, side="right")]
                totals = fitting + fill[c - fitting]
                best = len(totals) - 1 - int(np.argmax(totals[::-1]))
                fill[c], last[c] = totals[best], open_[len(open_) - 1 - best]
            while room >= smallest and last[room] >= 0:
                pattern.append(int(last[room]))
                room -= int(sizes[pattern[-1]])
        used = {g: pattern.count(g) for g in pattern}
        times = min(left[g] // n for g, n in used.items())
        if not times:  # the pattern wants more of a group than there is: take what is there, once
            pattern = [g for g, n in used.items() for _ in range(min(n, left[g]))]
            times = 1
        for g in pattern:
            left[g] -= times
        yield pattern, times


def pack(items: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items that have a ``length`` of 1 to ``capacity``.

    ``order`` names columns that identify an item.  Other columns are carried along.
    """
    marks = {"_row": F.monotonically_increasing_id(), "_draw": F.xxhash64(*order), "_one": F.lit(1)}
    staged = cut_lineage(items.withColumns(marks), "pack-items")
    counts = {r["length"]: r["count"] for r in staged.groupBy("length").count().collect()}  # at most one row per length
    slots = np.array(sorted(best_plan(counts, capacity).slots), dtype=np.int64).reshape(-1, 4)
    keys, firsts = (slots[:, 0] << 48) + slots[:, 1], slots[:, 3] - slots[:, 1]

    @F.pandas_udf("long")
    def sequence_of(length: pd.Series, rank: pd.Series) -> pd.Series:
        run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.Series(firsts[run] + rank.to_numpy())

    # Places are found on narrow rows; whatever else the items carry is shuffled once, at the end.
    narrow = staged.select(*dict.fromkeys([*order, "length", "_row", "_draw", "_one"]))
    ranked = running_total(narrow, "length", "_one", ["_draw", *order, "_row"], "_rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order, "_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence_of("length", "_rank")).select(
        F.col("_row").alias("_place"), "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )
    return staged.join(placed, F.col("_row") == F.col("_place")).drop("_row", "_draw", "_one", "_place")


def pack_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Training sequences: the tokenised pieces of all documents, each with its sequence and offset."""
    return pack(pieces(documents, ranks), ["doc_id", "piece"])
