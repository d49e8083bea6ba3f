"""SQL statements, in DuckDB's dialect, of what the jobs return where plain SQL can state it.

Each query lives in a ``.sql`` file beside the job that computes it, named
after the job; the tests run them on DuckDB over the same parquet tables
(registered as views under their table names) and compare with Spark.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every bundled ``.sql`` file."""
    folder = resources.files("cpikit.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
