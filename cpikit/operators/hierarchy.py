"""Category hierarchy: parent chains, roots, cycles and weight roll-ups.

Chains are resolved by doubling: in each round every unfinished chain is
extended by the whole chain that its last code has gathered so far.  A chain
of n parents is therefore complete after about log2(n) joins, and neither the
depth nor the number of codes is limited.  Rounds are written to the shared
checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.operators.weights import category_weights
from cpikit.session import cut_lineage


def parent_map(tree: DataFrame) -> DataFrame:
    """``category_id, parent``: the least non-null parent code of each distinct code."""
    return tree.groupBy("category_id").agg(F.min("parent_id").alias("parent"))


def _extended(chains: DataFrame) -> DataFrame:
    """Every unfinished chain with the chain of its next code appended."""
    further = chains.select(
        F.col("id").alias("_id"), F.col("next").alias("_next"), F.col("codes").alias("_codes"), F.col("status").alias("_status")
    )
    found = F.col("_id").isNotNull()
    # Coming back to a code already on the chain proves that both parts together hold every code of the cycle.
    meets_itself = F.arrays_overlap("codes", "_codes")
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(~found, F.lit("orphan"))
        .when(meets_itself, F.lit("cycle"))
        .otherwise(F.col("_status"))
    )
    return chains.join(further, F.col("next") == F.col("_id"), "left").select(
        "id",
        F.when(status.isNull(), F.col("_next")).alias("next"),
        F.when(found, F.array_union("codes", "_codes")).otherwise(F.col("codes")).alias("codes"),
        status.alias("status"),
    )


def chains(tree: DataFrame) -> DataFrame:
    """Per distinct code: ``id, codes, status``.

    ``codes`` lists the code itself, its parent, and so on upwards; on a cycle
    it holds every code that can be reached.  ``status`` is ``root`` when the
    chain ends at a code without parent, ``orphan`` when it ends at a parent
    code that is not in the table, and ``cycle`` when it comes back to a code
    already on it.
    """
    found = parent_map(tree).select(
        F.col("category_id").alias("id"),
        F.col("parent").alias("next"),
        F.array("category_id").alias("codes"),
        F.when(F.col("parent").isNull(), F.lit("root")).alias("status"),
    )
    while True:
        found = cut_lineage(_extended(found), "category_chains")
        if found.where(F.col("status").isNull()).isEmpty():
            return found.drop("next")


def ancestry(tree: DataFrame) -> DataFrame:
    """Per distinct code: ``category_id, root_id, depth, path, status``.

    ``status`` is that of :func:`chains`; for cycles the root, depth and path are null.
    """
    ends = F.col("status") != "cycle"
    return chains(tree).select(
        F.col("id").alias("category_id"),
        F.when(ends, F.element_at("codes", -1)).alias("root_id"),
        F.when(ends, F.size("codes") - 1).cast("bigint").alias("depth"),
        F.when(ends, F.array_join(F.reverse("codes"), ">")).alias("path"),
        "status",
    )


def weight_rollup(tree: DataFrame) -> DataFrame:
    """Total level-3 weight under every code: ``category_id, level3_rows, level3_weight``.

    A weight row counts for its own code and every code on its chain.
    """
    own = category_weights(tree).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("weight")
    )
    links = chains(tree)
    rolled = (
        own.join(links, own["category_id"] == links["id"])
        .select(F.explode("codes").alias("category_id"), "rows", "weight")
        .groupBy("category_id")
        .agg(F.sum("rows").alias("level3_rows"), F.sum("weight").alias("level3_weight"))
    )
    codes = tree.select("category_id").distinct()
    return codes.join(rolled, "category_id", "left").select(
        "category_id",
        F.coalesce(F.col("level3_rows"), F.lit(0)).cast("bigint").alias("level3_rows"),
        "level3_weight",
    )
