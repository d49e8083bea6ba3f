"""Groups of near-duplicate documents by SetSketch registers.

A document is the set of its shingles, runs of ``width`` words.  Its sketch holds, for each of
``REGISTERS`` hash functions, the smallest hash of the set, truncated to an
exponentially spaced level.  Sketches of parts merge by taking the larger levels,
and two sets agree in a register about as often as their Jaccard similarity says.

1. Documents with equal sets form one class, and only one of each goes on.
2. Bands of registers are hashed; sets that agree in a band are candidates.
3. A candidate pair is first judged by the joint likelihood of its registers,
   then confirmed on the full sets.
4. Links are joined to components, named after their smallest doc_id.

Buckets are never expanded into pairs of rows.  Every member first meets one pivot,
which settles large groups of copies in one pass.  Only buckets that still hold
several components are looked at again, in tiles of bounded size: there, members
outside the largest component are held against those of other components.  So every
pair that shares a bucket is compared or known to be connected.

A document without words has an empty set and stays alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cpikit.llm.common import returning_memory
from cpikit.llm.hashing import Hasher, mix, text_buffer
from cpikit.session import cut_lineage

THRESHOLD_PERCENT = 80
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Ratio of neighbouring register levels.
BASE = 1.001
#: A pair is given up when its registers make the threshold this much less likely (log) than the best similarity.
GIVE_UP = 14.0
#: Members of a bucket that one task compares at a time.
TILE = 4096
#: Bytes of text hashed at a time, cut between documents.
CHUNK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTORS = np.random.default_rng(11).integers(0, 1 << 62, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = 2) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has all of them together as its only shingle.
    """
    data, starts = text_buffer(texts)
    sets, first = [], 0
    hasher = None
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHUNK, side="right")) - 1)
        part = _LOWER[data[starts[first] : starts[last]]]
        if hasher is None or len(hasher.powers) <= len(part):
            hasher = Hasher(max(CHUNK, len(part)))
        own = starts[first : last + 1] - starts[first]
        word = ~_BLANK[part]
        opens, closes = word.copy(), word.copy()  # a word also ends where its text ends
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = own[(own > 0) & (own < len(part))]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        begin = np.flatnonzero(opens)
        words = hasher.between(hasher.prefixes(part), begin, np.flatnonzero(closes) + 1)
        runs = [words]  # hashes of the runs of 1, 2, ... words from each word on
        for more in range(1, width):
            runs.append(mix(runs[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[more:]))
        bounds = np.searchsorted(begin, own)
        for a, b in zip(bounds, bounds[1:]):
            length = min(width, b - a)
            sets.append(np.unique(runs[length - 1][a : b - length + 1]) if length else words[a:b])
        first = last
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Register levels of non-empty sets, one row each."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    joined, levels = np.concatenate(sets), np.empty((len(sets), REGISTERS), dtype=np.uint16)
    for j, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(joined * factor, starts)
        levels[:, j] = np.minimum(-np.log((least.astype(np.float64) + 1) / 2.0**64) / math.log(BASE), 65535)
    return levels


def _bands(levels: np.ndarray) -> np.ndarray:
    """One hash per band of each row; the band's number is part of it."""
    hashes = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(levels), 1))
    for row in range(ROWS):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + levels[:, row::ROWS])
    return hashes.view(np.int64)


SKETCH_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _sketch_batches(batches, width: int):
    for batch in batches:
        sets = shingle_sets(batch.column(1), width)
        full = [s for s in sets if len(s)]
        bands = iter(_bands(registers(full)) if full else ())
        columns = [
            batch.column(0),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
            pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=SKETCH_SCHEMA)


def _set_batches(batches, width: int):
    for batch in batches:
        sets = shingle_sets(batch.column(1), width)
        levels = registers(sets) if sets else np.empty((0, REGISTERS), np.uint16)
        columns = [
            batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([row.tobytes() for row in levels], pa.binary()),
            pa.array([row.tobytes() for row in _bands(levels)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "shingles", "levels", "bands"])


def may_reach_threshold(levels: np.ndarray, other: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """Joint likelihood test of one sketch against many: could the sets be similar enough?

    With shares u and v of the two sizes, a register is larger in one sketch with
    probability u - vJ, in the other with v - uJ, and equal with J.
    """
    more, less = (levels > other).sum(axis=1), (levels < other).sum(axis=1)
    equal, threshold = REGISTERS - more - less, THRESHOLD_PERCENT / 100
    u = sizes / (sizes + size)
    log = lambda x: np.log(np.maximum(x, 1e-9))
    at = np.append(np.linspace(0.02, 0.98, 49), threshold)[:, None]
    likelihood = more * log(u - (1 - u) * at) + less * log((1 - u) - u * at) + equal * log(at)
    return (equal >= REGISTERS * threshold) | (likelihood.max(axis=0) - likelihood[-1] <= GIVE_UP)


def similar_to(one: int, others: np.ndarray, sets: list[np.ndarray], levels: np.ndarray) -> np.ndarray:
    """Those of ``others`` whose full sets are similar enough to the set ``one``."""
    size, sizes = len(sets[one]), np.array([len(sets[i]) for i in others], dtype=np.int64)
    fits = np.minimum(size, sizes) * 100 >= np.maximum(size, sizes) * THRESHOLD_PERCENT
    others, sizes = others[fits], sizes[fits]
    likely = may_reach_threshold(levels[others], levels[one], sizes, size) if len(others) else np.empty(0, bool)
    others, sizes = others[likely], sizes[likely]
    if not len(others):
        return others
    joined = np.concatenate([sets[i] for i in others])
    place = np.minimum(np.searchsorted(sets[one], joined), size - 1)
    common = np.add.reduceat(sets[one][place] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
    return others[common * 100 >= (sizes + size - common) * THRESHOLD_PERCENT]


@F.pandas_udf(BooleanType())
def _similar(levels_a: pd.Series, set_a: pd.Series, levels_b: pd.Series, set_b: pd.Series) -> pd.Series:
    pairs = zip(levels_a, set_a, levels_b, set_b)
    read = lambda a, b, kind: [np.frombuffer(a, kind), np.frombuffer(b, kind)]
    return pd.Series([len(similar_to(0, np.array([1]), read(a, b, np.uint64), np.stack(read(la, lb, np.uint16)))) > 0 for la, a, lb, b in pairs], dtype=bool)


def _pivot_links(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the members of each bucket and its pivot."""
    pairs = entries.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    left = sets.select(F.col("id").alias("a"), F.col("levels").alias("levels_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("levels").alias("levels_b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b")
    return cut_lineage(both.where(_similar("levels_a", "set_a", "levels_b", "set_b")).select("a", "b"), "links")


LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _compare_tiles(rows: pa.Table) -> pa.Table:
    """Links between members of different components in one bucket, or two tiles of it."""
    band, low, high = (rows[c][0].as_py() for c in ("band", "low", "high"))
    ids, part, main, tile = (rows[c].to_numpy() for c in ("id", "part", "main", "tile"))
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    levels = np.stack([np.frombuffer(s, np.uint16) for s in rows["levels"].to_pylist()])
    bands = np.stack([np.frombuffer(s, np.int64) for s in rows["bands"].to_pylist()])
    number = int(np.flatnonzero(bands[0] == band)[0])
    found = []
    for one in np.flatnonzero(part != main):
        others = (part != part[one]) & ((part == main) | (ids > ids[one]))
        if low != high:
            others &= tile != tile[one]
        others = np.flatnonzero(others)
        earlier = (bands[others, :number] == bands[one, :number]).any(axis=1)  # compared in an earlier band's bucket
        found += [(ids[one], ids[i]) for i in similar_to(one, others[~earlier], sets, levels)]
    return pa.Table.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]}, schema=LINK_SCHEMA)


def _remaining_links(entries: DataFrame, named: DataFrame, sets: DataFrame) -> DataFrame:
    """Links across the components that still share a bucket."""
    parts = entries.join(named.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left").withColumn("part", F.coalesce("component", "id"))
    sizes = parts.groupBy("band", "part").agg(F.count("*").alias("members"))
    main = sizes.groupBy(F.col("band").alias("_band")).agg(
        F.max(F.struct("members", "part"))["part"].alias("main"), F.count("*").alias("parts"), F.sum("members").alias("members")
    )
    open_ = parts.join(main.where("parts > 1 and members > 2"), F.col("band") == F.col("_band"))
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    placed = open_.select("band", "id", "part", "main", tiles.alias("tiles")).withColumn("tile", tile)
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "band", "id", "part", "main", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    return cut_lineage(dealt.join(sets, "id").groupBy("band", "low", "high").applyInArrow(_compare_tiles, "a long, b long"), "more-links")


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every linked id but the smallest of its component.

    Alternates two steps: each id hands its larger neighbours, then its smaller
    ones, to the smallest neighbour, until only stars are left.
    """
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.union(both.where("b < a").join(least, F.col("a") == F.col("_a")).select("a", F.col("m").alias("b")))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("_a")).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(smaller.where("a != b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state


def group(documents: DataFrame, text: str = "text", width: int = 2) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, by shingles of ``width`` words."""
    whole = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    sketches = cut_lineage(whole.mapInArrow(returning_memory(lambda batches: _sketch_batches(batches, width)), "doc_id long, n_shingles long, print long, bands array<long>"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").alias("id"))
    classes = cut_lineage(classes, "classes")
    firsts = sketches.join(classes.select("id", "n_shingles"), (F.col("doc_id") == F.col("id")) & (sketches.n_shingles == classes.n_shingles))
    entries = firsts.select("id", classes.n_shingles.alias("n"), F.explode("bands").alias("band"))
    shared = entries.groupBy(F.col("band").alias("_band")).agg(F.count("*").alias("times"), F.min(F.struct(F.xxhash64("id"), "id"))["id"].alias("pivot"))
    entries = cut_lineage(entries.join(shared.where("times > 1"), F.col("band") == F.col("_band")).drop("_band", "times"), "band-entries")
    involved = entries.select(F.col("id").alias("_id")).distinct()
    members = whole.join(involved, F.col("doc_id") == F.col("_id")).select("doc_id", "text")
    sets = cut_lineage(members.mapInArrow(returning_memory(lambda batches: _set_batches(batches, width)), "id long, shingles binary, levels binary, bands binary"), "shingle-sets")
    links = _pivot_links(entries, sets)
    links = links.union(_remaining_links(entries, components(links), sets))
    named = components(links).withColumnsRenamed({"id": "_member"})
    labelled = classes.join(named, F.col("id") == F.col("_member"), "left").select(
        F.col("print").alias("_print"), F.col("n_shingles").alias("_n"), F.coalesce("component", "id").alias("component")
    )
    joined = sketches.join(labelled, (F.col("print") == F.col("_print")) & (F.col("n_shingles") == F.col("_n")), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 2) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id.

    Rows are grouped by a number of their own, so a doc_id may be null or repeated.
    A document without a doc_id comes after all that have one.
    """
    rows = cut_lineage(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    grouped = group(rows.select(F.col("_row").alias("doc_id"), "text"), width=width).withColumnRenamed("doc_id", "_member")
    members = rows.select("_row", "doc_id").join(grouped, F.col("_row") == F.col("_member"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first["_row"].alias("_kept"))
    return rows.join(kept, F.col("_row") == F.col("_kept"), "left_semi").drop("_row")
