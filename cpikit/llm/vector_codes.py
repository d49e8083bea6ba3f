"""Compress vectors to short codes, one codebook entry for each part of a vector.

A vector's components become integers, and its parts are replaced by the nearest
entries of small codebooks.  These start as the parts of the first vectors and then
move, round by round, to the mean of the parts assigned to them.  All arithmetic is
in integers, so the result does not depend on how the table is divided.

The nearest entry is found with a geometric near-neighbour access tree over each
codebook.  A node holds a few split points, and for each pair of split point and
child the range of distances between them.  By the triangle inequality, a vector's
distances to the split points rule out whole children.  A child is skipped only if all
of its entries are farther away than the best one so far, with room for rounding, so
ties are always seen and settled by the smaller index.

A round is one pass over the table that returns sums and counts per entry; the
codebooks are all that the driver ever holds.  Vectors that are null, empty, of
another length than the first one, or hold null or non-finite components have no
code and are left out.  Components beyond +-32768 count as that.  Repeated rows
each count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps per unit of a component.
SCALE = 4096
LIMIT = 32768
SPLIT_POINTS = 4


class SplitPointTree:
    """Nearest entries of a codebook, for many vectors at once."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None) -> None:
        """``members`` are the indexes of the entries below this node; by default all."""
        members = np.arange(len(entries)) if members is None else members
        chosen = [0]  # each further split point is the entry farthest from those before it
        nearest = squared(entries[members], entries[members[0]])
        while len(chosen) < min(SPLIT_POINTS, len(members)):
            rest = np.setdiff1d(np.arange(len(members)), chosen)
            chosen.append(int(rest[np.argmax(nearest[rest])]))
            nearest = np.minimum(nearest, squared(entries[members], entries[members[chosen[-1]]]))
        self.indexes = members[chosen]
        self.points = entries[self.indexes]
        others = np.delete(members, chosen)
        apart = np.sqrt(np.stack([squared(entries[others], point) for point in self.points]))
        owner = np.argmin(apart, axis=0)
        self.children = []
        for point in np.unique(owner):
            own = owner == point
            self.children.append((apart[:, own].min(axis=1), apart[:, own].max(axis=1), SplitPointTree(entries, others[own])))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each vector's nearest entry."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        index = np.full(len(vectors), np.iinfo(np.int64).max)
        self._search(vectors, np.arange(len(vectors)), index, best)
        return index, best

    def _search(self, vectors: np.ndarray, rows: np.ndarray, index: np.ndarray, best: np.ndarray) -> None:
        distances = np.stack([squared(vectors[rows], point) for point in self.points])
        for number, distance in zip(self.indexes, distances):
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < index[rows]))
            best[rows[nearer]], index[rows[nearer]] = distance[nearer], number
        distances = np.sqrt(distances)
        for least, most, child in self.children:
            reach = np.sqrt(best[rows])
            room = 1e-9 * (distances + most[:, None] + reach) + 1e-9
            outside = (distances - most[:, None] > reach + room) | (least[:, None] - distances > reach + room)
            left = rows[~outside.any(axis=0)]
            if len(left):
                child._search(vectors, left, index, best)


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def integers(vectors: pa.Array, length: int) -> np.ndarray:
    """Components as whole steps, rounded down; one row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(flat, -LIMIT, LIMIT) * SCALE).astype(np.int64).reshape(-1, length)


def _sum_batches(codebooks: np.ndarray):
    """Per part and entry, the sums of the assigned parts and their number, as (slot, total)."""
    parts, entries, width = codebooks.shape

    def run(batches):
        trees = [SplitPointTree(book) for book in codebooks]
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            whole = integers(batch.column(0), parts * width)
            for part, tree in enumerate(trees):
                own = whole[:, part * width : (part + 1) * width]
                index, _ = tree.nearest(own)
                np.add.at(totals[part, :, :width], index, own)
                totals[part, :, width] += np.bincount(index, minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])

    return run


def _code_batches(codebooks: np.ndarray):
    """Replace the vector, the last column, by its code and error."""
    parts, _, width = codebooks.shape

    def run(batches):
        trees = [SplitPointTree(book) for book in codebooks]
        for batch in batches:
            whole = integers(batch.column(batch.num_columns - 1), parts * width)
            found = [tree.nearest(whole[:, n * width : (n + 1) * width]) for n, tree in enumerate(trees)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            columns = [*batch.columns[:-1], pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "code", "error"])

    return run


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> tuple[DataFrame, np.ndarray]:
    """The vectors (key, ..., vector) as long as the first one, and codebooks of the parts of the first of them."""
    def first(df: DataFrame) -> list:
        return [r["_vector"] for r in df.orderBy(F.col("_key").asc_nulls_last(), "_vector").limit(entries).collect()]

    seeds = first(vectors)
    length = len(seeds[0]) if seeds else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("_vector") == length)
    if any(len(seed) != length for seed in seeds):
        seeds = first(vectors)
    whole = integers(pa.array(seeds, pa.list_(pa.float64())), length)
    return vectors, whole.reshape(len(seeds), parts, length // parts).transpose(1, 0, 2)


def compress(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", carry: tuple[str, ...] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Rows (key, carried columns, code, error) and the codebooks (part, entry, component).

    ``code`` has two hex digits per part, ``error`` is the squared distance in steps
    between a vector and its code.  There may be up to 256 entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    finite = F.forall("_vector", lambda x: F.abs(x) < float("inf"))
    others = [F.col(name).alias(f"_carried_{i}") for i, name in enumerate(carry)]
    usable = vectors.select(F.col(key).alias("_key"), *others, F.col(vector).alias("_vector")).where((F.size("_vector") > 0) & finite)
    usable, books = first_codebooks(usable, parts, entries)
    width = books.shape[2]
    for _ in range(rounds if books.shape[1] else 0):
        sums = usable.select("_vector").mapInArrow(_sum_batches(books), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        totals = np.zeros(books.size // width * (width + 1), dtype=np.int64)
        for row in sums.collect():  # one row per number in the codebooks
            totals[row["slot"]] = row["total"]
        totals = totals.reshape(*books.shape[:2], width + 1)
        count = totals[:, :, width:]
        books = np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), books)
    made = usable.drop("_vector").schema.simpleString().removeprefix("struct<").removesuffix(">")
    coded = usable.mapInArrow(_code_batches(books), f"{made}, code string, error long") if books.shape[1] else (
        usable.select(*usable.columns[:-1], F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    )
    return coded.toDF(key, *carry, "code", "error"), books
