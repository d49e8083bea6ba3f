"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

from cpikit.__main__ import jobs, main
from tests.conftest import data_dir


def test_jobs_are_discovered():
    names = set(jobs())
    assert {"cpi_monthly", "consolidate_feed_prices", "category_ancestry", "consolidate_feed_directory"} <= names
    assert "index_series" not in names  # building blocks take DataFrames, not a folder
    assert "consolidate" not in names


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "result")
    assert main(["category_weights", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_passes_keyword_options(spark, tmp_path):
    out, written = str(tmp_path / "result"), tmp_path / "filled"
    assert main(["fill_category_nulls", data_dir("sf0.001"), "--set", f"output_path={written}", "--output", out]) == 0
    assert any(p.suffix == ".csv" for p in written.iterdir())


def test_explain_prints_the_plan(spark, capsys):
    assert main(["base_prices", data_dir("sf0.001"), "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out
