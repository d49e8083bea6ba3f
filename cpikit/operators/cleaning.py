"""Cleaning raw text price rows into typed observations.

A row is kept when both codes are present, the price is a plain decimal
number above zero and the observation date parses.  The checks are plain
column expressions, so cleaning is one narrow projection and filter with no
shuffle, fused into the scan by whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.functions.dates import parse_date
from cpikit.functions.numbers import parse_decimal
from cpikit.functions.text import is_missing, null_if_missing

# Reasons a row is rejected, in the order they are checked.
REJECT_REASONS = ("bad_date", "bad_price", "missing_product_id", "missing_category_id")


def annotate(raw: DataFrame, date_col: str = "change_date") -> DataFrame:
    """Add ``_price`` (parsed), ``_date`` (parsed) and ``reject_reason`` (null when kept)."""
    price_text = F.when(~is_missing("price"), F.col("price"))
    date_text = F.when(~is_missing(date_col), F.col(date_col))
    out = raw.withColumn("_price", parse_decimal(price_text)).withColumn("_date", parse_date(date_text))
    reason = (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_price").isNull() | (F.col("_price") <= 0), F.lit("bad_price"))
        .when(is_missing("product_id"), F.lit("missing_product_id"))
        .when(is_missing("category_id"), F.lit("missing_category_id"))
    )
    return out.withColumn("reject_reason", reason)


def clean(raw: DataFrame, carry: list[str] | None = None, date_col: str = "change_date") -> DataFrame:
    """Typed observations: ``carry..., product_id, category_id, name, price, date``.

    Codes and names stay verbatim (untrimmed); a missing name becomes null;
    duplicate rows stay.
    """
    return kept(annotate(raw, date_col), carry)


def kept(annotated: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The rows of :func:`annotate` output that pass every rule, typed."""
    return annotated.where(F.col("reject_reason").isNull()).select(
        *(carry or []),
        "product_id",
        "category_id",
        null_if_missing("name").alias("name"),
        F.col("_price").alias("price"),
        F.col("_date").alias("date"),
    )


def rejects(annotated: DataFrame) -> DataFrame:
    """The dropped rows with every original field and the first rule they break."""
    return annotated.where(F.col("reject_reason").isNotNull()).drop("_price", "_date")


def union_prices(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of price frames matched by column name; duplicates stay.

    Columns missing from a frame are null, so feeds with and without an
    optional column (a store note, a unit) combine.
    """
    if not frames:
        raise ValueError("no price frames to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def latest_deliveries(raw: DataFrame, key: str = "file_name", version: str = "loaded_at") -> DataFrame:
    """``key, version`` of the newest delivery of every file, over all raw rows.

    A partial aggregate: however many rows one file has, the shuffle carries
    one row per file and task.
    """
    return raw.groupBy(key).agg(F.max(version).alias(version))


def keep_latest(cleaned: DataFrame, latest: DataFrame, key: str = "file_name", version: str = "loaded_at") -> DataFrame:
    """Cleaned rows that belong to the newest delivery of their file.

    An equi-join on (file, version): a newer delivery replaces every row of an
    older one even when it keeps fewer rows, and rerunning is idempotent.
    """
    return cleaned.join(latest, [key, version], "left_semi")
