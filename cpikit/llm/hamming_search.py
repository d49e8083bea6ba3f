"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code has one bit per dimension, set where the value is positive, and is
filled up to whole 64-bit words.  Vectors shorter than others have no further bits set.  A code is cut into segments of 16 bits, each with its own table.  If two codes
differ in fewer than (r + 1) bits per segment on average, some segment differs in
at most r.  So a query looks up all segment values within radius r = 0, 1, 2, ...
and stops once its k-th best distance, checked on whole codes, is below
segments * (r + 1): nothing that it has not seen can be as near.

Queries and rows are cut into blocks of bounded size, and each pair of blocks is
one task.  Of equal codes only the k + 1 smallest ids can appear in a result, so
a code that many rows share weighs no more than any other.  Ties go to the
smaller id.  Rows without a vector are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpikit.session import cut_lineage

WORD_BITS = 64
SEGMENT_BITS = 16
#: Codes in a block; a task holds one block of rows and one of queries.
BLOCK = 500_000
#: Blocks of rows to make at least, so that small tables use every core.
MIN_BLOCKS = 12
MAX_TASKS = 10_000


def sign_codes(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Rows (id, code): a bit of the binary code is set where the dimension is positive."""
    kept = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.size("vector") > 0)
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1

    def word(first: int):
        bit = lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
        total = F.aggregate(F.transform(F.slice("vector", first, WORD_BITS), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
        return F.unhex(F.lpad(F.hex(total), WORD_BITS // 4, "0"))

    return kept.select("id", F.concat(*[word(first) for first in range(1, longest + 1, WORD_BITS)]).alias("code"))


def _smallest_ids(codes: DataFrame, k: int) -> DataFrame:
    """The k smallest ids of every code, picked in two steps so that a common code is spread out."""
    first = Window.partitionBy("code", F.pmod(F.xxhash64("id"), F.lit(256))).orderBy("id")
    last = Window.partitionBy("code").orderBy("id")
    some = codes.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
    return some.withColumn("n", F.row_number().over(last)).where(F.col("n") <= k).drop("n")


class SegmentTables:
    """For each segment, the rows sorted by its value and where each value starts."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray) -> None:
        self.codes, self.ids, self.tables = codes, ids, []
        for segment in segments_of(codes):
            order = np.argsort(segment, kind="stable")
            self.tables.append((order, np.searchsorted(segment[order], np.arange((1 << SEGMENT_BITS) + 1))))

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k rows nearest to the code, ties by id."""
        seen, values = np.empty(0, dtype=np.int64), segments_of(code)
        for radius in range(SEGMENT_BITS + 1):
            found = [seen]
            for (order, starts), value in zip(self.tables, values):
                probes = value ^ MASKS[radius]
                low, count = starts[probes], starts[probes + 1] - starts[probes]
                hit = np.flatnonzero(count)
                found += [order[a : a + n] for a, n in zip(low[hit], count[hit])]
            seen = np.unique(np.concatenate(found))
            distances = np.bitwise_count(self.codes[seen] ^ code).sum(axis=1, dtype=np.int64)
            best = np.lexsort((self.ids[seen], distances))[:k]
            if len(best) == min(k, len(self.ids)) and (len(best) == 0 or distances[best[-1]] < len(values) * (radius + 1)):
                break
        return distances[best], self.ids[seen[best]]


def words_of(codes: pa.ChunkedArray) -> np.ndarray:
    """The codes as rows of 64-bit words."""
    joined = np.frombuffer(b"".join(codes.to_pylist()), dtype=">u8").astype(np.uint64)
    return joined.reshape(len(codes), -1)


def segments_of(codes: np.ndarray) -> list[np.ndarray]:
    """The values of each segment, for one code or for rows of them."""
    shifts = range(0, WORD_BITS, SEGMENT_BITS)
    return [((codes[..., word] >> np.uint64(s)) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64) for word in range(codes.shape[-1]) for s in shifts]


_VALUES = np.arange(1 << SEGMENT_BITS)
#: Segment values by number of set bits: the changes that lead to each radius.
MASKS = [_VALUES[np.bitwise_count(_VALUES) == radius] for radius in range(SEGMENT_BITS + 1)]
RESULT = "query_code binary, id long, distance int"


def _search_blocks(k: int):
    def run(rows: Iterator[pa.RecordBatch], queries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, asked = pa.Table.from_batches(rows), pa.Table.from_batches(queries)
        if index.num_rows and asked.num_rows:
            tables = SegmentTables(words_of(index["code"]), index["id"].to_numpy())
            for code, words in zip(asked["code"].to_pylist(), words_of(asked["code"])):
                distances, ids = tables.nearest(words, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([code] * len(ids), pa.binary()), pa.array(ids), pa.array(distances.astype(np.int32))], ["query_code", "id", "distance"]
                )

    return lambda rows, queries: pa.Table.from_batches([*run(rows.to_batches(), queries.to_batches())], EMPTY)


EMPTY = pa.schema([("query_code", pa.binary()), ("id", pa.int64()), ("distance", pa.int32())])


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query row its ``k`` nearest other rows: query_id, rank, id, distance.

    Both inputs have columns id and code.
    """
    index = cut_lineage(_smallest_ids(codes, k + 1), "codes")
    asked = cut_lineage(queries.select("code").distinct(), "query-codes")
    row_blocks = max(MIN_BLOCKS, -(-index.count() // BLOCK))
    query_blocks = max(1, -(-asked.count() // BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.select("id", "code", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int").alias("rows"), every(query_blocks).alias("asks"))
    right = asked.select("code", every(row_blocks).alias("rows"), F.pmod(F.xxhash64("code"), F.lit(query_blocks)).cast("int").alias("asks"))
    # A given number of partitions keeps the small blocks of small tables from ending up in one task.
    place, tasks = ["rows", "asks"], min(row_blocks * query_blocks, MAX_TASKS)
    left, right = (df.repartition(tasks, *place).groupBy(*place) for df in (left, right))
    found = left.cogroup(right).applyInArrow(_search_blocks(k + 1), RESULT)
    by_code = Window.partitionBy("query_code").orderBy("distance", "id")
    best = found.withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1).drop("n")
    others = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query_code")).join(best, "query_code").where("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
