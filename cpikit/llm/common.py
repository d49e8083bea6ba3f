"""Shared pieces: table access and running totals that no hot key can overload."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpikit.sources import feed_codec
from cpikit.sources.feed_codec import returning_memory as returning_memory

cloudpickle.register_pickle_by_value(feed_codec)

#: ASCII white space; everything else belongs to a word.
WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The stored table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def numbered(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with columns named in_0, in_1, ..., safe from clashes, and the names to give back."""
    return df.toDF(*[f"in_{i}" for i in range(len(df.columns))]), df.columns


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Array of the maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def running_total(df: DataFrame, key: str, value: str, order: list[str], name: str, buckets: int = 512) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key that come earlier.

    ``order[0]`` must be a 64-bit hash, the rest breaks ties.  The hash range is
    cut into ``buckets``; their sums give each bucket its start, and a window
    runs within one bucket only.  So a key that holds a third of all rows is
    spread over ``buckets`` tasks.  A null key is a key like any other.
    """
    width = (1 << 64) // buckets
    cut = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(float(width))).cast("int"))
    before = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_b"))
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .select("_key", "_b", "_start")
    )
    joined = cut.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b")))
    within = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return joined.withColumn(name, total).drop("_key", "_b", "_bucket", "_start")
