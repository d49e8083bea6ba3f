"""Remove every byte that lies in a string of 200 bytes occurring twice or more.

All 200-byte windows of the corpus are told apart by a most-significant-digit
radix sort that stops at 200 bytes: each pass groups the windows by one more
digit, and those that are alone in their group drop out.  Groups left after the
last digit are exactly the repeated windows.  To keep the first passes small, a
window's digits are read outwards from its anchor, the place of the smallest hash
among its 64-byte grams.  Equal windows have equal anchors, and neighbouring
windows mostly share both, so that many windows are one row until the last pass:

1. 64 bytes, the gram at the anchor, for runs of windows with one anchor.  Most
   grams are unique, and their runs are done.  Runs that are equal as a whole are
   repeated, and of each such set one run goes on for the others to meet.
2. 193 bytes, the core that up to 8 neighbouring windows of a run have in common.
   Where all windows with one core agree in the rest too, they are repeated.
3. 200 bytes: the last 7 bytes of each window, before and behind its core.

Every pass counts its groups by a pre-aggregated shuffle and joins the counts
back, so no task has to hold a group, and a passage shared by a third of all
documents is spread over many tasks.  The digits of 64 and 193 bytes are 64-bit
hashes that are compared together, the last one is the bytes themselves.  Matches
never cross documents.  A null text is an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.llm.common import WORD, numbered, returning_memory
from cpikit.llm.hashing import Hasher, text_buffer
from cpikit.session import cut_lineage

WINDOW = 200
GRAM = 64
#: Neighbouring windows with one core; what a window adds to it must fit a 64-bit number.
STEP = 8
CORE = WINDOW - STEP + 1
#: Cores hashed at a time; bounds memory for texts with any number of runs.
CORES = 1 << 13
#: Window starts hashed at a time; bounds memory for texts of any length.
CHUNK = 1 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of fixed blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchored_runs(hasher: Hasher, data: np.ndarray, starts: np.ndarray):
    """Yield (text, start, windows, anchor, gram, whole): runs of windows with one anchor, by chunk.

    ``start`` counts from the start of the buffer, ``anchor`` from ``start``.
    """
    for low in range(0, max(0, len(data) - WINDOW + 1), CHUNK):
        part = data[low : low + CHUNK + WINDOW - 1]
        n = len(part) - WINDOW + 1
        sums = hasher.prefixes(part)
        grams = hasher.all_of(sums, GRAM)
        place = np.uint64(0xFFFFFFFF)
        anchor = sliding_minimum((grams & ~place) | np.arange(len(grams), dtype=np.uint64), WINDOW - GRAM + 1) & place
        edges = np.zeros(n + 1, dtype=np.int32)  # +1 where a text's windows start, -1 behind its last
        long_enough = np.diff(starts) >= WINDOW
        np.add.at(edges, np.clip(starts[:-1][long_enough] - low, 0, n), 1)
        np.add.at(edges, np.clip(starts[1:][long_enough] - WINDOW + 1 - low, 0, n), -1)
        inside = np.cumsum(edges[:-1]) > 0
        change = np.ones(n + 1, dtype=bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        borders = np.flatnonzero(change)
        first, end = borders[:-1], borders[1:]
        first, end = first[inside[first]], end[inside[first]]
        whole = hasher.between(sums, first, end + WINDOW - 1) + (end - first).astype(np.uint64)
        text = np.searchsorted(starts, first + low, side="right") - 1
        place = anchor[first].astype(np.int64)
        yield text, first + low, end - first, place - first, grams[place], whole


RUN_COLUMNS = "key long, start long, windows int, anchor int, gram long, whole long"


def _run_batches(batches):
    hasher = Hasher(CHUNK + WINDOW)
    for batch in batches:
        data, starts = text_buffer(batch.column(1))
        keys = batch.column(0).to_numpy()
        for text, start, windows, anchor, gram, whole in anchored_runs(hasher, data, starts):
            sizes = windows.astype(np.int32), anchor.astype(np.int32)
            columns = keys[text], start - starts[text], *sizes, gram.view(np.int64), whole.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "windows", "anchor", "gram", "whole"])


PART_COLUMNS = "gram long, core long, key long, start long, windows int, before int, left long, right long, single boolean"


def window_parts(windows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs into parts of up to ``STEP`` windows with one core: (run, core, before, windows).

    ``core`` is the core's place in the run, and the part's first window starts
    ``before`` bytes ahead of it.  Cuts lie at multiples of ``STEP`` from the anchor,
    so that equal windows have equal cores.
    """
    nearest = anchor - windows + 1  # from the last window's start to the anchor
    parts = anchor // STEP - nearest // STEP + 1
    run = np.repeat(np.arange(len(parts)), parts)
    low = (anchor[run] // STEP - np.arange(len(run)) + np.repeat(np.cumsum(parts) - parts, parts)) * STEP
    before = np.minimum(anchor[run] - low, STEP - 1)
    return run, anchor[run] - low, before, before - np.maximum(nearest[run] - low, 0) + 1


def _part_batches(batches):
    """The parts of the runs listed for each text, from rows of (key, ..., text, _key, runs)."""
    hasher = Hasher(CORE)
    weights = np.uint64(256) ** np.arange(STEP - 2, -1, -1, dtype=np.uint64)
    for batch in batches:
        data, starts = text_buffer(batch.column(batch.num_columns - 3))
        # Bytes beyond a text's ends are read below, but no window of the text uses them.
        data = np.pad(data, STEP)
        cores, edges = np.lib.stride_tricks.sliding_window_view(data, CORE), np.lib.stride_tricks.sliding_window_view(data, STEP - 1)
        listed = batch.column(batch.num_columns - 1)
        text = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
        runs = {name: listed.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("gram", "start", "windows", "anchor", "single")}
        keys = batch.column(0).to_numpy()[text]
        run, core, before, windows = window_parts(runs["windows"].astype(np.int64), runs["anchor"].astype(np.int64))
        for low in range(0, len(run), CORES):
            some = slice(low, low + CORES)
            r, c, b = run[some], core[some], before[some]
            at = starts[text[r]] + runs["start"][r] + c + STEP
            left, right = (edges[place].astype(np.uint64) @ weights for place in (at - STEP + 1, at + CORE))
            columns = {
                "gram": runs["gram"][r], "core": hasher.rows(cores[at]).view(np.int64), "key": keys[r],
                "start": runs["start"][r] + c - b, "windows": windows[some].astype(np.int32), "before": b.astype(np.int32),
                "left": left.view(np.int64), "right": right.view(np.int64), "single": runs["single"][r],
            }
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def single_windows(parts: DataFrame) -> DataFrame:
    """One row per window, with ``last``: its bytes outside the core, and how many of them lie before it."""
    n = STEP - 1
    each = parts.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))).withColumn("b", F.col("before") - F.col("i"))
    last = F.expr(f"shiftleft(left, 8 * ({n} - b)) & {(1 << 8 * n) - 1}L | shiftright(right, 8 * b) | shiftleft(bigint(b), {8 * n})")
    return each.select("gram", "core", last.alias("last"), "key", (F.col("start") + F.col("i")).alias("start"), "single")


def _cut_batches(batches, whole_characters: bool):
    """Remove the bytes that the listed windows cover, and if asked the characters that this cuts in two."""
    for batch in batches:
        rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_bytes": []}
        for text, runs in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
            data = np.frombuffer(text.as_py(), dtype=np.uint8)
            kept, spans = data, 0
            if runs.is_valid and len(runs):
                start = runs.values.field("start").to_numpy()
                end = start + runs.values.field("windows").to_numpy() + WINDOW - 1
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                opens = np.concatenate([[True], start[1:] > end[:-1]])
                first, last = start[opens], end[np.concatenate([opens[1:], [True]])]
                spans = len(first)
                keep = np.ones(len(data), dtype=bool)
                for a, b in zip(first, last):
                    keep[a:b] = False
                kept = data[keep]
            left = kept.tobytes()
            if whole_characters:
                left = left.decode("utf-8", "ignore").encode()
            for name, value in zip(rows, (len(data), len(data) - len(kept), spans, left)):
                rows[name].append(value)
        columns = [*batch.columns[:-2], *(pa.array(v, pa.binary() if n == "kept_bytes" else pa.int64()) for n, v in rows.items())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], *rows])


def repeated_runs(keyed: DataFrame) -> DataFrame:
    """Rows (key, start, windows): window runs of the texts that occur elsewhere too.

    ``keyed`` starts with the column key and ends with the column text.  The runs'
    bytes are fetched with all its columns, so that one shuffle of the texts serves
    this join and the caller's.
    """
    place = ["key", "start", "windows"]
    runs = keyed.select("key", "text").mapInArrow(returning_memory(_run_batches), RUN_COLUMNS)
    runs = cut_lineage(runs, "window-runs")
    grams = runs.groupBy(F.col("gram").alias("_gram")).agg(
        F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("differ")
    )
    # Stored first, so that both sides of the join are shuffled and a frequent gram can be split.
    grams = cut_lineage(grams.where("times > 1"), "repeated-grams")
    tied = runs.join(grams, F.col("gram") == F.col("_gram")).drop("_gram", "times")
    tied = cut_lineage(tied, "tied-runs")
    differing = tied.where("differ")
    wholes = differing.groupBy("gram", "whole").agg(F.count("*").alias("times"), F.min(F.struct(*place, "anchor")).alias("one"))
    wholes = cut_lineage(wholes, "distinct-runs")
    repeated = wholes.where("times > 1").select(F.col("gram").alias("_gram"), F.col("whole").alias("_whole"))
    equal = differing.join(repeated, (F.col("gram") == F.col("_gram")) & (F.col("whole") == F.col("_whole")))

    run = F.struct("gram", "one.start", "one.windows", "one.anchor", (F.col("times") == 1).alias("single"))
    listed = wholes.groupBy(F.col("one.key").alias("_key")).agg(F.collect_list(run).alias("runs"))
    parts = keyed.join(listed, F.col("key") == F.col("_key")).mapInArrow(returning_memory(_part_batches), PART_COLUMNS)
    parts = cut_lineage(parts, "run-parts")
    rest = F.xxhash64("left", "right", "before", "windows")
    cores = parts.groupBy(F.col("gram").alias("_gram"), F.col("core").alias("_core")).agg(
        F.count("*").alias("times"), (F.min(rest) != F.max(rest)).alias("differ")
    )
    cores = cut_lineage(cores.where("times > 1"), "repeated-cores")
    alike = parts.join(cores, (F.col("gram") == F.col("_gram")) & (F.col("core") == F.col("_core"))).drop("_gram", "_core", "times")
    alike = cut_lineage(alike, "tied-parts")
    same = alike.where("single and not differ")

    windows = single_windows(alike.where("differ"))
    digits = ["gram", "core", "last"]
    twice = windows.groupBy(*[F.col(d).alias(f"_{d}") for d in digits]).agg(F.count("*").alias("times"))
    twice = cut_lineage(twice.where("times > 1"), "repeated-windows")
    edges = windows.where("single").join(twice, [F.col(d) == F.col(f"_{d}") for d in digits])
    edges = edges.select("key", "start", F.lit(1).alias("windows"))
    return tied.where("not differ").select(place).union(equal.select(place)).union(same.select(place)).union(edges)


def remove_repeats(documents: DataFrame, text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Every row with its columns, n_bytes, n_removed, n_spans and ``kept_bytes`` in place of the text.

    With ``whole_characters``, characters cut in half at the end of a string go too.

    Rows are told apart by doc_id and text; rows equal in both are copies of
    each other, so all their windows are repeated.
    """
    plain, names = numbered(documents)
    body = F.coalesce(F.col(f"in_{names.index(text)}").cast("string"), F.lit("")).cast("binary")
    others = [f"in_{i}" for i, name in enumerate(names) if name != text]
    whole = plain.select(F.xxhash64(f"in_{names.index('doc_id')}", body).alias("key"), *others, body.alias("text"))
    spans = repeated_runs(whole).groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")
    )
    joined = whole.join(spans, F.col("key") == F.col("_key"), "left").select(*others, "text", "runs")
    made = joined.select(*others).schema.simpleString().removeprefix("struct<").removesuffix(">")
    body = returning_memory(lambda batches: _cut_batches(batches, whole_characters))
    cut = joined.mapInArrow(body, f"{made}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    return cut.toDF(*[name for name in names if name != text], "n_bytes", "n_removed", "n_spans", "kept_bytes")


def keep_first_hand_text(documents: DataFrame) -> DataFrame:
    """The documents without their repeated strings, with the input's columns.

    Documents of which no word is left are dropped.
    """
    plain, names = numbered(documents)
    place = {name: f"in_{i}" for i, name in enumerate(names)}
    cut = remove_repeats(plain.withColumnsRenamed({place["doc_id"]: "doc_id", place["text"]: "text"}), whole_characters=True)
    left = cut.withColumn("text", F.col("kept_bytes").cast("string")).where(F.col("text").rlike(WORD))
    made = {"text": F.col("text"), "doc_id": F.col("doc_id"), "n_chars": F.length("text").cast("long")}
    return left.select([made.get(name, F.col(place[name])).alias(name) for name in names])
