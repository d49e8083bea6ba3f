"""Mix sources of documents to target weights, in whole documents.

The sources share the corpus's total size by weight.  No source can give more
than ``MAX_EPOCHS`` times what it holds; what it cannot take up goes to the
others, by weight.  Each document gets a random key from a hash of its id.
Within a source, documents are read in key order: full epochs first, then the
documents up to the remaining budget, found by distributed running totals.  The
document at the cut is taken if that brings the source nearer to its target.
The hash makes reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpikit.llm.common import WORD, numbered, running_total
from cpikit.session import cut_lineage

#: Weights of the sources in code point order, repeating; the null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 20


def word_count(text: str = "text"):
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its size and target, from rows of (source, size).

    Sources are filled in order of the level (size times epochs over weight) at
    which they are full.  With the first k full, the others share the rest by
    weight.  The right k is the first whose next source does not get full; from there
    on the shares only fall, so it has the largest of those shares.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (
        per_source.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.col("left_weight"))
        .withColumn("common", F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(everything))
    )
    target = F.least("limit", F.col("weight") * F.coalesce("common", F.lit(0.0)))
    return levels.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, text: str = "text", seed: int = SEED) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and ``epochs``, the times it is taken."""
    sizes = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count(text).alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    )
    return _with_epochs(sizes)


def _with_epochs(sizes: DataFrame) -> DataFrame:
    """Replace ``draw``, the random key of rows (doc_id, source, size, draw), by target and epochs."""
    sizes = cut_lineage(sizes, "document-sizes")
    targets = source_targets(sizes)
    placed = running_total(sizes, "source", "size", ["draw", "doc_id"], "before")
    named = targets.withColumnRenamed("source", "_source")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - full * F.col("source_size")
    again = (F.col("before") + F.col("size") / 2 <= rest) & (rest > 0)
    return placed.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (full + again.cast("long")).cast("int").alias("epochs")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the input's columns.

    Documents are told apart by a hash of all their columns, so a doc_id may be missing or
    repeated.  Rows equal in every column are all taken as often as the most taken of them.
    """
    plain, names = numbered(documents)
    marked = plain.withColumn("_print", F.xxhash64(*plain.columns))
    sizes = marked.select(
        F.col("_print").alias("doc_id"),
        F.col(f"in_{names.index('source')}").cast("string").alias("source"),
        word_count(f"in_{names.index('text')}").alias("size"),
        F.xxhash64("_print", F.lit(SEED)).alias("draw"),
    )
    taken = _with_epochs(sizes).where("epochs > 0").groupBy("doc_id").agg(F.max("epochs").alias("epochs"))
    return (
        marked.join(taken, F.col("_print") == F.col("doc_id"))
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("epochs"))))
        .select([F.col(f"in_{i}").alias(c) for i, c in enumerate(names)])
    )
