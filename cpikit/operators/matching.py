"""Group names that share most of their words: a set-similarity join and its components."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cpikit.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(StringType()))
def name_words(names: pd.Series) -> pd.Series:
    """Distinct words of each name in compatibility form and lower case, in code point order.

    White space, commas, double quotes and round brackets separate words.
    """
    return names.map(lambda name: sorted(set(re.findall(r'[^\s,"()]+', unicodedata.normalize("NFKC", name or "").lower()))))


def _word_keys(needed: Column, together: int) -> Column:
    """Keys that a set shares with every set that has at least ``needed`` words in common with it.

    Of the common words, the ``together`` rarest ones lie among a set's first words: as many
    as could be missing from the other set, and ``together`` more.
    """
    first = F.slice("words", 1, F.size("words") - needed + together)
    if together == 1:
        return F.transform(first, lambda word: F.array(word))
    return F.flatten(F.transform(first, lambda word, i: F.transform(F.slice(first, i + 2, F.size("words")), lambda other: F.array(word, other))))


def candidate_pairs(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs of sets, as the rows ``a`` and ``b``, that may have ``share`` of their joint words in common.

    ``sets`` has a distinct ``id`` and ``words``.  Words are ordered from rare to
    frequent, and sets are joined on pairs of their first words, so that a word that many
    names hold brings no pairs of them together.  The smaller set of a pair must
    lie in the larger one almost whole, so fewer of its words are needed.  If one common word can
    be enough (a share of a third or less), single words are joined on.
    """
    part, whole = share
    together = 2 if 3 * part > whole else 1
    sets = sets.where(F.size("words") > 1)  # a single word matches only itself
    listed = sets.select("id", F.explode("words").alias("word"))
    times = listed.groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    ordered = listed.join(times, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("times", "word"))).alias("ranked"))
    ordered = cut_lineage(ordered.select("id", F.transform("ranked", lambda r: r["word"]).alias("words")), "ranked-words")

    def least_common(size: Column, other: Column) -> Column:
        return F.ceil((size + other) * part / (part + whole)).cast("int")

    size = F.size("words")
    # Different sets of one size have a word less in common than they hold; if that is too few, the other set is larger.
    with_larger = least_common(size, F.when(least_common(size, size) < size, size).otherwise(size + 1))
    with_smaller = F.greatest(F.ceil(size * part / whole).cast("int"), F.lit(together))
    a = ordered.select("id", "words", F.explode(_word_keys(with_larger, together)).alias("key")).alias("a")
    b = ordered.select("id", "words", F.explode(_word_keys(with_smaller, together)).alias("key")).alias("b")
    size_a, size_b = F.size("a.words"), F.size("b.words")
    fits = ((size_a < size_b) | ((size_a == size_b) & (F.col("a.id") < F.col("b.id")))) & (least_common(size_a, size_b) <= size_a)
    return a.join(b, (F.col("a.key") == F.col("b.key")) & fits)


def similar_sets(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) of different sets with at least ``share`` of their joint words in common."""
    part, whole = share
    common, both = F.size(F.array_intersect("a.words", "b.words")), F.size("a.words") + F.size("b.words")
    pairs = candidate_pairs(sets, share).where(common * whole >= (both - common) * part)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """Rows (id, component) for every linked id; a component is named after its least id.

    Each round takes over the least name among the neighbours and then that name's
    own name, so the distance covered doubles.
    """
    links = cut_lineage(pairs.union(pairs.select("b", "a")).toDF("a", "b"), "name-links")
    names = cut_lineage(links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "name-groups")
    while True:
        near = links.join(names, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = names.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        nearer = cut_lineage(nearer, "nearer-groups")
        further = nearer.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
        moved = nearer.join(further, F.col("component") == F.col("_id"))
        names = cut_lineage(moved.select("id", "before", F.least("component", "_component").alias("component")), "name-groups")
        if names.where("before <> component").isEmpty():
            return names.select("id", "component")


def name_groups(products: DataFrame, share: tuple[int, int] = (2, 3)) -> DataFrame:
    """Per ``product_id`` its group of like-named products and the group's size.

    Products with equal word sets are joined first and compared as one.
    """
    named = cut_lineage(products.select("product_id", name_words("name").alias("words")), "name-words")
    sets = cut_lineage(named.where(F.size("words") > 0).groupBy("words").agg(F.min("product_id").alias("id")), "word-sets")
    linked = components(similar_sets(sets, share)).withColumnRenamed("id", "_id")
    owner = sets.join(linked, F.col("id") == F.col("_id"), "left").select("words", F.coalesce("component", "id").alias("owner"))
    grouped = named.join(owner, "words", "left").select("product_id", F.coalesce("owner", "product_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("codes"))
    return grouped.join(sizes, "group_id").select("product_id", "group_id", "codes")
