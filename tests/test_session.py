"""Intermediate tables go when their block ends, and only they."""

from __future__ import annotations

from pathlib import Path

import pytest

from cpikit.__main__ import main
from cpikit.session import checkpoint_root, cut_lineage, temporary_tables
from tests.conftest import data_dir


def tables(spark) -> set[str]:
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "cpikit-work"
    return {p.name for p in folder.iterdir()} if folder.exists() else set()


def test_tables_of_a_block_are_deleted(spark):
    kept = cut_lineage(spark.range(3), "kept")
    before = tables(spark)
    with temporary_tables(spark):
        outer = cut_lineage(spark.range(4), "outer")
        with pytest.raises(ZeroDivisionError), temporary_tables(spark):
            cut_lineage(spark.range(5), "inner")
            1 / 0
        assert {name.split("-")[0] for name in tables(spark) - before} == {"outer"}
        assert outer.count() == 4
    assert tables(spark) == before
    assert kept.count() == 3


def test_a_finished_job_leaves_only_its_output(spark, tmp_path):
    before, out = tables(spark), str(tmp_path / "index")
    assert main(["cpi_monthly", data_dir("sf0.001"), "--output", out]) == 0
    assert tables(spark) == before
    assert spark.read.parquet(out).count() > 0
