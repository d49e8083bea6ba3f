"""Remove every word that lies in a window of 35 words occurring twice or more.

Not every window is looked up.  Anchors stand only at the word positions whose
remainder modulo ``PERIOD`` is in ``COVER``, a difference cover: for every distance
between two equal windows there is one place in both, within their first
``PERIOD`` words, where both have an anchor.  So two equal windows always share an
aligned pair of anchors, and the ``GRAM`` words from there on are equal too.

1. Anchors are grouped by the hash of their gram.  Most are alone and done.
2. Anchors of one group are extended to both sides as far as any window over them
   reaches.  Where the whole surroundings are equal, all windows in them are repeated.
3. The others lie at the edges of shared passages.  Their windows are hashed one by
   one, and those that are found twice are repeated.

A task settles what repeats among its own texts and passes on at most
``SENT`` anchors of a gram, and one of a window.  So a passage that a third of all
documents share weighs no more than one row per task and batch.

Words are separated by ASCII white space and compared as they are.  Windows never
cross documents.  A null text has no words.  Rows equal in doc_id and text are copies
of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.llm.common import numbered
from cpikit.llm.hashing import Hasher, mix, word_hashes
from cpikit.session import cut_lineage

WINDOW = 35
PERIOD = 21
#: Each distance modulo 21 is the difference of two of these.
COVER = (0, 1, 4, 14, 16)
GRAM = WINDOW - PERIOD + 1
#: Anchors of one gram that a batch passes on; two are needed to show that they differ.
SENT = 4
#: Anchors collected before they are compared with each other and passed on.
AT_ONCE = 1 << 20

ANCHORS = "slot long, around long, key long, start int, windows int, found boolean, edge boolean"
RUNS = "key long, start int, windows int, found boolean, edge boolean"
WINDOWS = "slot long, key long, start int, found boolean"


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], [*columns])


def _sorted_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by ``keys``: the group of each row, and where each group starts."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.cumsum(new) - 1, np.flatnonzero(new)


def anchors(words: np.ndarray, bounds: np.ndarray, hasher: Hasher):
    """The text, first window, number of windows, gram and surroundings of every anchor."""
    length = np.diff(bounds)
    text = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(words)) - bounds[text]
    stands = np.isin(place % PERIOD, COVER) & (place + GRAM <= length[text]) & (length[text] >= WINDOW)
    at = np.flatnonzero(stands)
    text, place = text[at], place[at]
    left, right = np.minimum(place, PERIOD - 1), np.minimum(length[text] - place, WINDOW)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * hasher.powers[: len(words)], out=sums[1:])
    gram = hasher.between(sums, at, at + GRAM)
    around = mix(hasher.between(sums, at - left, at + right) + (left * WINDOW + right).astype(np.uint64))
    return text, place - left, left + right - WINDOW + 1, gram, around


def _settle_anchors(gram, around, key, start, windows) -> pa.RecordBatch:
    """Mark what repeats among these anchors, and choose those that stand for their gram elsewhere."""
    order = np.lexsort((around, gram))
    gram, around, key, start, windows = (c[order] for c in (gram, around, key, start, windows))
    kind, kind_at = _sorted_groups(gram, around)  # anchors with equal surroundings
    group, group_at = _sorted_groups(gram[kind_at])  # the kinds of each gram
    first = np.zeros(len(gram), dtype=bool)
    first[kind_at] = True
    found = np.bincount(kind)[kind] > 1
    edge = first & (np.bincount(group)[group][kind] > 1)
    sent = first & ((np.arange(len(group)) - group_at[group])[kind] < SENT)
    slot = np.where(sent, gram, mix(key.view(np.uint64) + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    useful = sent | found | edge
    columns = {"slot": slot, "around": around, "key": key, "start": start.astype(np.int32), "windows": windows.astype(np.int32), "found": found, "edge": edge}
    return _batch({name: column[useful] for name, column in columns.items()})


def _anchor_batches(batches):
    waiting, size, hasher = [], 0, None
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first, bounds, words in word_hashes(batch.column(1)):
            if hasher is None or len(hasher.powers) <= len(words):
                hasher = Hasher(max(1 << 18, len(words)))
            text, start, windows, gram, around = anchors(words, bounds, hasher)
            waiting.append((gram, around, keys[first + text], start, windows))
            size += len(text)
            if size >= AT_ONCE:
                yield _settle_anchors(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
    if size:
        yield _settle_anchors(*map(np.concatenate, zip(*waiting)))


def _whole_groups(batches):
    """Rows arrive sorted by slot; yield them as tables that cut no slot in two."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        slots = batch.column(0).to_numpy()
        complete = int(np.searchsorted(slots, slots[-1]))
        if waiting and (complete or waiting[-1].column(0)[-1].as_py() != slots[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, complete)])
            waiting = []
        elif complete:
            yield pa.Table.from_batches([batch.slice(0, complete)])
        waiting.append(batch.slice(complete))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _run_batches(batches):
    """Runs of windows that are repeated as a whole (found), or must be looked at singly (edge)."""
    for rows in _whole_groups(batches):
        slot, around, found, edge = (rows[c].to_numpy() for c in ("slot", "around", "found", "edge"))
        kind, kind_at = _sorted_groups(slot, around)
        group, _ = _sorted_groups(slot[kind_at])
        first = np.zeros(len(slot), dtype=bool)
        first[kind_at] = True
        found = found | (np.bincount(kind)[kind] > 1)
        edge = edge | (first & (np.bincount(group)[group][kind] > 1))
        kept = found | edge
        columns = {c: rows[c].to_numpy() for c in ("key", "start", "windows")} | {"found": found, "edge": edge}
        yield _batch({name: column[kept] for name, column in columns.items()})


def covered(start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in one of the intervals."""
    steps = np.bincount(start, minlength=length + 1) - np.bincount(np.minimum(end, length), minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def _intervals(runs, row: int) -> tuple[np.ndarray, np.ndarray]:
    """First window and end of the runs listed in a row."""
    low, high = runs.offsets[row].as_py(), runs.offsets[row + 1].as_py()
    start = runs.values.field("start").to_numpy()[low:high].astype(np.int64)
    return start, start + runs.values.field("windows").to_numpy()[low:high]


def _window_batches(batches):
    """The single windows in the runs listed for each text, from rows of (key, text, runs)."""
    hasher = None
    for batch in batches:
        keys, runs = batch.column(0).to_numpy(), batch.column(2)
        for first, bounds, words in word_hashes(batch.column(1)):
            if hasher is None or len(hasher.powers) <= len(words):
                hasher = Hasher(max(1 << 18, len(words)))
            sums = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(words * hasher.powers[: len(words)], out=sums[1:])
            starts = [np.flatnonzero(covered(*_intervals(runs, first + n), b - a)) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            start = np.concatenate(starts)
            text = np.repeat(np.arange(len(starts)), [*map(len, starts)])
            at = start + bounds[text]
            window = hasher.between(sums, at, at + WINDOW)
            order = np.argsort(window, kind="stable")
            window, start, key = window[order], start[order], keys[first + text[order]]
            group, group_at = _sorted_groups(window) if len(window) else (window.astype(np.int64), [])
            found = np.bincount(group)[group] > 1 if len(window) else np.zeros(0, bool)
            sent = np.zeros(len(window), dtype=bool)
            sent[group_at] = True
            slot = np.where(sent, window, mix(key.view(np.uint64) + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            yield _batch({"slot": slot, "key": key, "start": start.astype(np.int32), "found": found})


def _repeated_batches(batches):
    """Windows whose slot holds more than one, or that were found before."""
    for rows in _whole_groups(batches):
        group, _ = _sorted_groups(rows["slot"].to_numpy())
        kept = rows["found"].to_numpy() | (np.bincount(group)[group] > 1)
        start = rows["start"].to_numpy()[kept]
        yield _batch({"key": rows["key"].to_numpy()[kept], "start": start, "windows": np.ones(len(start), dtype=np.int32)})


def _cut_batches(batches):
    """Take the listed windows out of each text, the last column but one."""
    for batch in batches:
        made = {"n_words": [], "n_removed": [], "kept_text": []}
        runs = batch.column(batch.num_columns - 1)
        for row, text in enumerate(batch.column(batch.num_columns - 2)):
            words = text.as_py().split()
            kept = words
            if runs[row].is_valid:
                start, end = _intervals(runs, row)
                gone = covered(start, end + WINDOW - 1, len(words))
                kept = [word for word, out in zip(words, gone.tolist()) if not out]
            for name, value in zip(made, (len(words), len(words) - len(kept), b" ".join(kept))):
                made[name].append(value)
        columns = [*batch.columns[:-2], *(pa.array(v, pa.binary() if n == "kept_text" else pa.int64()) for n, v in made.items())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], *made])


def repeated_runs(keyed: DataFrame) -> DataFrame:
    """Rows (key, start, windows): runs of windows of the texts (key, ..., text) that occur elsewhere too."""
    found = keyed.select("key", "text").mapInArrow(_anchor_batches, ANCHORS)
    runs = found.repartition("slot").sortWithinPartitions("slot", "around").mapInArrow(_run_batches, RUNS)
    runs = cut_lineage(runs, "anchor-runs")
    edges = runs.where("edge").groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    texts = keyed.join(edges, F.col("key") == F.col("_key")).select("key", "text", "runs")
    windows = texts.mapInArrow(_window_batches, WINDOWS).repartition("slot").sortWithinPartitions("slot")
    return runs.where("found").select("key", "start", "windows").union(windows.mapInArrow(_repeated_batches, "key long, start int, windows int"))


def remove_shared(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its columns, n_words, n_removed and ``kept_text`` in place of the text.

    ``kept_text`` holds the words that stay, joined by single spaces.
    """
    plain, names = numbered(documents)
    body = F.coalesce(F.col(f"in_{names.index(text)}").cast("string"), F.lit("")).cast("binary")
    others = [f"in_{i}" for i, name in enumerate(names) if name != text]
    keyed = plain.select(F.xxhash64(f"in_{names.index('doc_id')}", body).alias("key"), *others, body.alias("text"))
    spans = repeated_runs(keyed).groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    joined = keyed.join(spans, F.col("key") == F.col("_key"), "left").select(*others, "text", "runs")
    made = joined.select(*others).schema.simpleString().removeprefix("struct<").removesuffix(">")
    cut = joined.mapInArrow(_cut_batches, f"{made}, n_words long, n_removed long, kept_text binary")
    return cut.withColumn("kept_text", F.col("kept_text").cast("string")).toDF(
        *[name for name in names if name != text], "n_words", "n_removed", "kept_text"
    )
