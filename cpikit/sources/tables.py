"""Stored tables: parquet folders, catalog tables and JDBC relations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Column types of the stored tables.  Codes are text so leading zeros survive;
# times carry no time zone (TIMESTAMP_NTZ), so dates derived from them do not
# depend on the session time zone.
SCHEMAS = {
    "category_tree": "category_id string, hierarchy string, parent_id string, name string, "
    "weight string, updated_at timestamp_ntz",
    "product_catalog": "product_id string, category_id string, name string, unit string, "
    "listed_on date",
    "feed_rows": "file_name string, line_no bigint, product_id string, category_id string, "
    "name string, price string, change_date string, extra string, loaded_at timestamp_ntz",
    "feed_updates": "file_name string, line_no bigint, product_id string, category_id string, "
    "name string, price string, change_date string, extra string, loaded_at timestamp_ntz",
    "price_store": "product_id string, category_id string, name string, price double, "
    "date date, batch_id bigint, loaded_at timestamp_ntz",
    "feed_files": "file_id bigint, path string, modified timestamp_ntz, length bigint, content binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of part files).

    The scan is lazy: later filters and projections are pushed into the
    parquet reader, so a job only reads the row groups and columns it needs.
    The known tables are read with their declared schema, so codes stay
    text and no job is spent inferring the schema from file footers.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_source(
    spark: SparkSession,
    source: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from a named source.

    ``source`` is ``"catalog"`` (a table of the session catalog), ``"jdbc"``
    (``options`` carry url, user, password and, for parallel reads,
    partitionColumn, lowerBound, upperBound and numPartitions) or a folder
    holding ``<name>.parquet``.
    """
    if source == "catalog":
        return spark.table(name)
    if source == "jdbc":
        opts = dict(options or {})
        opts.setdefault("dbtable", name)
        return spark.read.format("jdbc").options(**opts).load()
    return read_table(spark, source, name)


def run_sql(spark: SparkSession, query: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run Spark SQL with named ``:name`` parameters bound safely (no string pasting)."""
    return spark.sql(query, args=dict(params) if params else None)


def require_readable(df: DataFrame, name: str) -> DataFrame:
    """Fail with a clear error when a table cannot be read; return it otherwise.

    Resolving the schema and reading one row proves the files exist and
    decode, without scanning the table.
    """
    try:
        _ = df.schema
        df.limit(1).collect()
    except Exception as exc:  # the reader raises many different error types
        raise ValueError(f"table {name!r} cannot be read: {exc}") from exc
    return df


def readable_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """:func:`read_table`, failing with a clear error when the table is missing or unreadable."""
    try:
        df = read_table(spark, data_dir, name)
    except Exception as exc:  # a missing path fails as soon as the reader is created
        raise ValueError(f"table {name!r} cannot be read: {exc}") from exc
    return require_readable(df, name)


def preview(df: DataFrame, n: int = 3, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df`` for a connection check (limit reaches the scan)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
