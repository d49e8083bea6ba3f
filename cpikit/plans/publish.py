"""The index job on named tables of a catalog or database, published as catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpikit.operators import aggregates as agg
from cpikit.plans import cpi
from cpikit.session import cut_lineage
from cpikit.sources.tables import read_source


def _write_version(df: DataFrame, database: str, name: str) -> str:
    """Write a complete result to a new folder beside the database's tables; returns the folder."""
    root = df.sparkSession.catalog.getDatabase(database).locationUri.rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def _point_table(df: DataFrame, database: str, name: str, path: str) -> None:
    """Let the table read the folder: one change of the catalog, so it always has either its old rows or the new."""
    catalog, table = df.sparkSession.catalog, f"{database}.{name}"
    if catalog.tableExists(table):
        df.sparkSession.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        catalog.refreshTable(table)
    else:
        catalog.createTable(table, path=path, source="parquet", schema=df.schema)


def _summary(published: DataFrame, name: str, period: str, index: str) -> DataFrame:
    return published.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.max_by(index, period).alias("last_index"),
    )


def publish_cpi_tables(
    spark: SparkSession,
    database: str,
    price_table: str = "price_store",
    category_table: str = "category_tree",
    source: str = "catalog",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``cpi_monthly``, ``cpi_daily`` and ``combined_cpi_report`` to ``database``; one summary row each.

    The source tables are read by name from the session catalog, or with
    ``source="jdbc"`` and its ``options`` from a database.  A missing table or
    an index without any joined category row is an error, and nothing is
    published then.  All three results are complete before the first table
    changes.  Their earlier rows stay on disk, for queries that still read them.
    """
    prices = read_source(spark, source, price_table, options)
    categories = read_source(spark, source, category_table, options)
    sums = cut_lineage(cpi.index_sums(prices, agg.BASE_WINDOW, agg.REPORT_WINDOW), "index_sums")
    monthly = cpi.index_series(prices, categories, "month", sums=sums)
    daily = cpi.index_series(prices, categories, "day", sums=sums)
    results = {
        "cpi_monthly": (monthly, "time_period_month", "cpi_index_month"),
        "cpi_daily": (daily, "time_period_day", "cpi_index_day"),
        "combined_cpi_report": (cpi.combine_series(monthly, daily), "time_period_day", "cpi_index_day"),
    }
    folders = {name: _write_version(result, database, name) for name, (result, _, _) in results.items()}
    summaries = []
    for name, (result, period, index) in results.items():
        _point_table(result, database, name, folders[name])
        summaries.append(_summary(spark.table(f"{database}.{name}"), name, period, index))
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
