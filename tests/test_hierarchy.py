"""Parent chains with roots, orphans, cycles and repeated codes."""

from __future__ import annotations

from pyspark.sql import functions as F

from cpikit.operators import hierarchy

# A category tree made up for the test.
TREE = [
    # category_id, hierarchy, parent_id, weight
    ("01", "1", None, None),
    ("0101", "2", "01", "9"),
    ("010101", "3", "0101", "2.0"),
    ("010102", "3", "0101", "1.5"),
    ("010102", "3", "0100", "0.5"),  # repeated code: the least parent (0100) wins
    ("0100", "2", "01", None),
    ("020101", "3", "0299", "4"),  # parent not in the table: orphan
    ("p", "3", "q", "1"),  # p -> q -> p: cycle
    ("q", "2", "p", None),
    ("r", "3", "p", "NA"),  # leads into a cycle
    ("030101", "3 ", "03", "1"),  # label with a space is not level 3
    ("03", "1", None, None),
]


def _tree(spark):
    return spark.createDataFrame(TREE, "category_id string, hierarchy string, parent_id string, weight string")


def test_ancestry(spark):
    got = {r["category_id"]: tuple(r)[1:] for r in hierarchy.ancestry(_tree(spark)).collect()}
    assert got["01"] == ("01", 0, "01", "root")
    assert got["010101"] == ("01", 2, "01>0101>010101", "root")
    assert got["010102"] == ("01", 2, "01>0100>010102", "root")
    assert got["020101"] == ("020101", 0, "020101", "orphan")
    assert got["p"] == (None, None, None, "cycle")
    assert got["q"] == (None, None, None, "cycle")
    assert got["r"] == (None, None, None, "cycle")
    assert got["030101"] == ("03", 1, "03>030101", "root")
    assert len(got) == 11


def test_weight_rollup(spark):
    got = {r["category_id"]: (r["level3_rows"], r["level3_weight"]) for r in hierarchy.weight_rollup(_tree(spark)).collect()}
    assert got["01"] == (3, 4.0)  # 010101 and both 010102 rows
    assert got["0100"] == (2, 2.0)
    assert got["0101"] == (1, 2.0)
    assert got["010102"] == (2, 2.0)
    assert got["p"] == (2, 1.0)  # p itself and r (null weight), whose chain passes p
    assert got["q"] == (2, 1.0)
    assert got["030101"] == (0, None)
    assert got["03"] == (0, None)


def test_chains_of_any_depth(spark):
    """A chain of 150 parents, a cycle of 130 codes and a code that leads into it."""
    deep = [(f"d{i}", "3" if i == 149 else "2", f"d{i - 1}" if i else None, "1") for i in range(150)]
    ring = [(f"c{i}", "3", f"c{(i + 1) % 130}", "1") for i in range(130)] + [("tail", "2", "c5", None)]
    tree = spark.createDataFrame(deep + ring, "category_id string, hierarchy string, parent_id string, weight string")
    got = {r["category_id"]: r for r in hierarchy.ancestry(tree).collect()}
    assert len(got) == 281
    assert (got["d149"]["root_id"], got["d149"]["depth"], got["d149"]["status"]) == ("d0", 149, "root")
    assert got["d149"]["path"] == ">".join(f"d{i}" for i in range(150))
    assert {got[f"c{i}"]["status"] for i in range(130)} | {got["tail"]["status"]} == {"cycle"}
    rolled = {r["category_id"]: r["level3_rows"] for r in hierarchy.weight_rollup(tree).collect()}
    assert rolled["d0"] == 1 and rolled["c0"] == 130 and rolled["tail"] == 0


def test_wide_tree(spark):
    """More codes than a recursive query could return; all but one hang on one parent."""
    codes = spark.range(1_100_000).select(
        F.col("id").cast("string").alias("category_id"), F.when(F.col("id") > 0, F.lit("0")).alias("parent_id")
    )
    found = hierarchy.ancestry(codes)
    assert found.where("root_id = '0' AND status = 'root'").count() == 1_100_000
