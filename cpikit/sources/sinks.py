"""Writing results: single CSV reports, month-partitioned tables, staged replace."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that a table without files reads as empty."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def completed_parts(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix`` and were written completely."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(jpath)]
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [f.getName() for f in folders if f.getName().startswith(prefix) and fs.exists(new(f, "_SUCCESS"))]


def _input_roots(df: DataFrame) -> list[str]:
    """The folders and files that the plan reads, as they were named; no file is listed."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def _normalise(path: str) -> str:
    """Scheme-less, normalised form of a path or URI, for comparing locations."""
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else f"{parsed.netloc}{parsed.path}"
    return posixpath.normpath(local) if local else path


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``path`` and a folder that ``df`` reads are the same, or one lies in the other.

    Overwriting a folder that the same plan scans deletes the input before it
    is read; results must go to a new path instead.
    """
    target = _normalise(path)
    for source in map(_normalise, _input_roots(df)):
        if source == target or source.startswith(target + "/") or target.startswith(source + "/"):
            raise ValueError(f"refusing to overwrite {path!r}: the result reads from it")


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> str:
    """Write UTF-8 CSV with a header, replacing earlier output at ``path``.

    ``single_file`` gathers the rows into one part file; use it only for
    results with one row per period (reports), never for fact tables.
    Quotes are escaped by doubling so that names with commas, quotes and
    line breaks survive a round trip.
    """
    refuse_self_overwrite(df, path)
    out = df
    if single_file:
        out = out.repartition(1)  # coalesce(1) would compute all of the result in one task
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return path


def read_csv_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` with an explicit schema."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )


def write_by_month(df: DataFrame, path: str, date_col: str = "date", mode: str = "overwrite") -> str:
    """Write parquet partitioned by ``month`` (``yyyy-MM`` of ``date_col``).

    Rows are clustered by month with a rebalance hint before the write, so
    each task writes few files; adaptive execution splits a month that is
    too large for one task into several (a plain repartition by month would
    send a whole month to one task).  In overwrite mode only the months
    present in ``df`` are replaced (dynamic partition overwrite), which makes
    reruns idempotent.
    """
    refuse_self_overwrite(df, path)
    month = F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))
    (
        df.withColumn("month", month)
        .hint("rebalance", "month")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return path


def read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_by_month` with its known schema (``month`` dropped).

    With the schema given, a table that received no rows reads as an empty
    DataFrame instead of failing schema inference.
    """
    full = StructType([*schema.fields, StructField("month", StringType(), True)])
    return spark.read.schema(full).parquet(path).drop("month")


def write_batch_by_month(df: DataFrame, path: str, batch_id: int, date_col: str = "date") -> str:
    """Write one micro-batch under ``month=<yyyy-MM>/batch=<id>`` partitions.

    Dynamic partition overwrite replaces only this batch's partitions, so a
    batch that is re-run after a failure or restart rewrites its own files
    instead of appending them twice.
    """
    month = F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))
    (
        df.withColumn("month", month)
        .withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch")
        .parquet(path)
    )
    return path


def append_load_by_month(df: DataFrame, path: str, load: str, date_col: str = "date") -> None:
    """Append the rows of one load under ``month=<yyyy-MM>/load=<load>`` partitions."""
    (
        df.withColumn("month", F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none")))
        .withColumn("load", F.lit(load))
        .hint("rebalance", "month")
        .write.mode("append")
        .partitionBy("month", "load")
        .parquet(path)
    )


def write_then_rename(df: DataFrame, target: str) -> None:
    """Write a new parquet folder under a hidden name that readers skip, then rename it to ``target``."""
    parent, name = posixpath.split(target)
    staging = f"{parent}/.{name}"
    df.write.parquet(staging)
    fs, source = _fs(df.sparkSession, staging)
    if not fs.rename(source, _fs(df.sparkSession, target)[1]):
        raise OSError(f"could not move the written table to {target!r}")


def replace_when_complete(df: DataFrame, target: str, writer) -> str:
    """Write ``df`` to a staging folder, then swap it in for ``target``.

    ``writer(df, path)`` performs the write.  Readers of ``target`` see the
    old table until the new one is complete; the old version is moved aside
    to ``<target>.previous-<id>`` rather than deleted.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    staging = f"{target.rstrip('/')}.staging-{tag}"
    writer(df, staging)
    fs, jtarget = _fs(spark, target)
    _, jstaging = _fs(spark, staging)
    if fs.exists(jtarget):
        _, jprev = _fs(spark, f"{target.rstrip('/')}.previous-{tag}")
        if not fs.rename(jtarget, jprev):
            raise OSError(f"could not move {target!r} aside")
    if not fs.rename(jstaging, jtarget):
        raise OSError(f"could not move the new table into {target!r}")
    return target
