"""Ranked search of many items over all documents, by pipelined term owners.

The index is divided by term.  Terms are dealt to ``OWNERS`` stages by how common they
are, and items travel from stage to stage in bundles.  With an item travel its
accumulators: a sparse list of documents and the score each has so far.  A stage adds
the contributions of its own terms and hands the bundle on, rarest terms first.

No document is scored in vain, and none is missed.  After each stage the k-th best
score of an item so far is a bound that its final results reach.  Documents that
cannot reach it with all terms still to come are dropped or never begun; those that
could tie stay.

Both sides are cut into blocks of ``BLOCK`` documents, each (bundle, block) pair is one
task's work, and no term, however common, meets in one place.  Scores are integers, so
the result does not depend on the order of additions.

1. Documents are reduced to term counts, of terms that a bitmap of the items' terms
   lets through.  The bitmap has a fixed size; the few false hits are harmless.
2. Each block of documents is turned into posting lists.
3. Bundles pass the stages, and the best documents of all blocks are ranked.

A null text has no terms.  A document without doc_id comes after all others at equal
scores.  Items without a known term have no results.  Each row of the items is searched
by itself, also when its item_id repeats.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpikit.llm.common import text_or_empty
from cpikit.session import cut_lineage

#: Characters between terms; a term is a run of ASCII letters and digits and all other characters.
TERM_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits of the bitmap of terms that items ask for.
FILTER_BITS = 1 << 22
#: A term belongs to the first stage whose share of all documents it does not exceed.
OWNERS = (1 / 512, 1 / 64, 1 / 8, 1.0)
BLOCK = 8192
BUNDLE = 256
#: A term adds less than this much per unit of its weight.
MOST_PER_WEIGHT = 1_000_000
#: Stands for a missing doc_id while documents are ranked.
NO_ID = (1 << 63) - 1
#: Tasks of a stage at most; a task may serve several blocks, one after the other.
MAX_TASKS = 10_000


def _term_table() -> bytes:
    """Bytes of UTF-8 text to those of its terms in lower case; everything between terms becomes a space."""
    kept = bytes(code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in range(256))
    return kept.lower()


COUNTS = "doc_id long, n long, terms array<binary>, times array<long>"
COUNTS_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.binary())), ("times", pa.list_(pa.int64()))])


def _count_batches(bitmap: np.ndarray):
    """For each document with terms: their number, and the count of each one that items ask for."""
    packed = np.packbits(bitmap).tobytes()

    def run(batches):
        asked, table, crc32 = np.unpackbits(np.frombuffer(packed, np.uint8)).tobytes(), _term_table(), zlib.crc32
        mask = len(asked) - 1
        for batch in batches:
            made = {name: [] for name in COUNTS_ARROW.names}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().translate(table).split()
                if words:
                    found = [(term, times) for term, times in Counter(words).items() if asked[crc32(term) & mask]]
                    made["doc_id"].append(NO_ID if doc_id is None else doc_id)
                    made["n"].append(len(words))
                    made["terms"].append([term for term, _ in found])
                    made["times"].append([times for _, times in found])
            yield pa.RecordBatch.from_pydict(made, schema=COUNTS_ARROW)

    return run


def asked_terms(items: DataFrame, text: str) -> DataFrame:
    """Rows (bundle, item, term): the distinct terms of every numbered item."""
    terms = F.array_remove(F.split(F.translate(text_or_empty(text), CAPITALS, SMALL), TERM_BREAK), "")
    return items.select("bundle", "item", F.explode(F.array_distinct(terms)).alias("term")).withColumn("term", F.col("term").cast("binary"))


def term_bitmap(terms: DataFrame) -> np.ndarray:
    """A bitmap with the place of every term set; at most ``FILTER_BITS`` bits reach the driver."""
    place = F.crc32("term").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    pages = terms.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(FILTER_BITS, dtype=bool)
    for row in pages.collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        first = (row["page"] - 1) * len(bits)
        bitmap[first : first + len(bits)] = bits
    return bitmap


POSTINGS = "block int, term binary, documents long, places binary, parts binary"
POSTINGS_ARROW = pa.schema([("block", pa.int32()), ("term", pa.binary()), ("documents", pa.int64()), ("places", pa.binary()), ("parts", pa.binary())])


def _invert(n_documents: int, n_terms: int):
    """Posting lists of one block of documents, whose places count in order of doc_id.

    ``parts`` holds what the term adds to each document's score per unit of weight.
    The list of the empty term holds the documents' ids instead.
    """

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("n", "ascending")]).combine_chunks()
        terms, times = rows["terms"].combine_chunks(), rows["times"].combine_chunks()
        place = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(terms.offsets.to_numpy()))
        coded = terms.flatten().dictionary_encode()
        times, n = times.flatten().to_numpy(), rows["n"].to_numpy()[place]
        length = 10 + (90 * n * n_documents) // n_terms
        parts = (1_000_000_000 * times) // (1000 * times + 8 * length)
        code = coded.indices.to_numpy()
        order = np.argsort(code, kind="stable")
        ends = np.cumsum(np.bincount(code, minlength=len(coded.dictionary)))
        place, parts = place[order], parts[order].astype(np.int32)
        cuts = [*zip([0, *ends[:-1].tolist()], ends.tolist())] if len(ends) else []
        columns = [
            [rows["block"][0].as_py()] * (len(cuts) + 1), [b"", *coded.dictionary.to_pylist()], [0, *(b - a for a, b in cuts)],
            [rows["doc_id"].to_numpy().tobytes(), *(place[a:b].tobytes() for a, b in cuts)], [b"", *(parts[a:b].tobytes() for a, b in cuts)],
        ]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, POSTINGS_ARROW)], schema=POSTINGS_ARROW)

    return run


BUNDLES = "bundle int, block int, item long, places binary, scores binary, best array<long>"
BUNDLES_ARROW = pa.schema([
    ("bundle", pa.int32()), ("block", pa.int32()), ("item", pa.int64()), ("places", pa.binary()), ("scores", pa.binary()), ("best", pa.list_(pa.int64())),
])


def _add_terms(k: int):
    """One stage for one bundle and block: add the owned terms to the items' accumulators."""

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        lists = {
            term: (np.frombuffer(places, np.int32), np.frombuffer(parts, np.int32).astype(np.int64))
            for term, places, parts in zip(*(postings[c].to_pylist() for c in ("term", "places", "parts")))
        }
        made = {name: [] for name in BUNDLES_ARROW.names}
        items = bundle.to_pylist()
        sparse = [np.frombuffer(row["places"] or b"", np.int32) for row in items]
        size = 1 + max((int(places[-1]) for places in [*sparse, *(p for p, _ in lists.values())] if len(places)), default=0)
        for row, held in zip(items, sparse):
            scores = np.zeros(size, dtype=np.int64)
            scores[held] = np.frombuffer(row["scores"] or b"", np.int64)
            own = [(term["weight"], *lists[term["term"]]) for term in row["owned"] or [] if term["term"] in lists]
            bound, later = row["bound"] or 1, row["later"] or 0
            begun = np.zeros(len(scores), dtype=bool)
            begun[held] = True
            to_come = later + MOST_PER_WEIGHT * sum(weight for weight, _, _ in own)
            for weight, places, parts in sorted(own, key=lambda term: -term[0]):
                if to_come < bound:  # a document that is not yet begun can't get there
                    among = begun[places]
                    places, parts = places[among], parts[among]
                scores[places] += weight * parts
                begun[places] = True
                to_come -= MOST_PER_WEIGHT * weight
            held = np.flatnonzero(scores)
            best = np.sort(np.partition(scores[held], -k)[-k:] if len(held) > k else scores[held])[::-1]
            if len(best) == k:
                bound = max(bound, int(best[-1]))
            held = held[scores[held] + later >= bound]
            if len(held):
                values = row["bundle"], row["block"], row["item"], held.astype(np.int32).tobytes(), scores[held].tobytes(), best.tolist()
                for name, value in zip(made, values):
                    made[name].append(value)
        return pa.Table.from_pydict(made, schema=BUNDLES_ARROW)

    return run


RANKED = "item long, doc_id long, score long"
RANKED_ARROW = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _best_of_block(k: int):
    """The k best documents of one block for each item, by their ids."""

    def run(bundle: pa.Table, ids: pa.Table) -> pa.Table:
        found = []
        for item, places, scores in zip(*(bundle[c].to_pylist() for c in ("item", "places", "scores"))):
            scores = np.frombuffer(scores, np.int64)
            best = np.argsort(-scores, kind="stable")[:k]  # places rise with the doc_id, so ties are in order
            named = np.frombuffer(ids["places"][0].as_py(), np.int64)[np.frombuffer(places, np.int32)[best]]
            found.append((np.full(len(best), item), named, scores[best]))
        columns = map(np.concatenate, zip(*found)) if found else [[]] * 3
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=RANKED_ARROW)

    return run


def build_index(documents: DataFrame, terms: DataFrame, text: str) -> tuple[DataFrame, int, int]:
    """Posting lists of the given terms by block of documents, the number of documents, and of blocks."""
    whole = documents.select(F.col("doc_id").cast("long"), text_or_empty(text).cast("binary").alias("text"))
    counts = cut_lineage(whole.mapInArrow(_count_batches(term_bitmap(terms)), COUNTS), "term-counts")
    n_documents, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = max(1, -(-n_documents // BLOCK))
    block = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int").alias("block")
    dealt = counts.select(block, *counts.columns).repartition(min(blocks, MAX_TASKS), "block")
    index = dealt.groupBy("block").applyInArrow(_invert(n_documents, n_terms), POSTINGS)
    return cut_lineage(index, "postings"), n_documents, blocks


def weighted_terms(asked: DataFrame, index: DataFrame, n_documents: int) -> DataFrame:
    """Add to every asked term its weight and the stage that owns it; unknown and weightless terms go."""
    known = index.where(F.length("term") > 0).groupBy(F.col("term").alias("_term")).agg(F.sum("documents").alias("df"))
    weight = F.floor(F.ln(F.lit(2.0 * n_documents + 2) / (F.col("df") * 2 + 1)) * 1000).cast("long")
    stage = F.lit(len(OWNERS) - 1)
    for number, share in reversed([*enumerate(OWNERS[:-1])]):
        stage = F.when(F.col("df") <= share * n_documents, number).otherwise(stage)
    joined = asked.join(known, F.col("term") == F.col("_term"))
    return joined.select("bundle", "item", "term", weight.alias("weight"), stage.alias("stage")).where("weight > 0")


def search(documents: DataFrame, items: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id and score."""
    items = items.select("item_id", F.col(text).alias("text"), F.monotonically_increasing_id().alias("item"))
    items = cut_lineage(items, "search-items")
    bundles = max(1, -(-items.count() // BUNDLE))
    asked = asked_terms(items.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int")), "text")
    index, n_documents, blocks = build_index(documents, asked, text)
    asked = cut_lineage(weighted_terms(asked, index, n_documents), "weighted-terms")

    stages = range(len(OWNERS))
    owned = [F.collect_list(F.when(F.col("stage") == s, F.struct("term", "weight"))).alias(f"owned_{s}") for s in stages]
    later = [(F.coalesce(F.sum(F.when(F.col("stage") > s, F.col("weight"))), F.lit(0)) * MOST_PER_WEIGHT).alias(f"later_{s}") for s in stages]
    plans = cut_lineage(asked.groupBy("bundle", "item").agg(*owned, *later), "search-plans")
    travelling = plans.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    place, tasks = ["bundle", "block"], min(bundles * blocks, MAX_TASKS)
    held = documents.sparkSession.createDataFrame([], BUNDLES)
    for s in stages:
        best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound")))
        bounds = held.select("item", F.explode("best").alias("bound")).withColumn("n", best).where(F.col("n") <= k).where(F.col("n") == k).drop("n")
        bundle = travelling.select(*place, "item", F.col(f"owned_{s}").alias("owned"), F.col(f"later_{s}").alias("later"))
        bundle = bundle.join(held.drop("best"), [*place, "item"], "left").join(bounds, "item", "left")
        owner = asked.where(F.col("stage") == s).select("bundle", F.col("term").alias("_term")).distinct()
        postings = index.join(owner, F.col("term") == F.col("_term")).select(*place, "term", "places", "parts")
        left, right = (df.repartition(tasks, *place).groupBy(*place) for df in (bundle, postings))
        held = cut_lineage(left.cogroup(right).applyInArrow(_add_terms(k), BUNDLES), f"search-stage-{s}")

    ids = index.where(F.length("term") == 0).select("block", "places")
    best = held.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(_best_of_block(k), RANKED)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", doc_id, "score")
