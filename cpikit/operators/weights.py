"""Index weights from the category table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.functions.numbers import parse_decimal

INDEX_LEVEL = "3"


def category_weights(categories: DataFrame, level: str = INDEX_LEVEL) -> DataFrame:
    """``category_id, weight`` for rows whose hierarchy label is exactly ``level``.

    Repeated codes are kept (each row counts in the index), the weight text
    is read as a number and becomes null when it is not one; zero and
    negative weights stay.
    """
    return categories.where(F.col("hierarchy") == F.lit(level)).select(
        "category_id", parse_decimal("weight").alias("weight")
    )


def weight_rows(categories: DataFrame, level: str = INDEX_LEVEL) -> DataFrame:
    """Like :func:`category_weights` but keeping ``parent_id`` for sub-indices."""
    return categories.where(F.col("hierarchy") == F.lit(level)).select(
        "category_id", "parent_id", parse_decimal("weight").alias("weight")
    )


def weight_quality(categories: DataFrame, level: str = INDEX_LEVEL) -> DataFrame:
    """Per index category: weight rows, numeric ones, their total, sign flags."""
    w = parse_decimal("weight")
    return (
        categories.where(F.col("hierarchy") == F.lit(level))
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(w).alias("numeric"),
            F.sum(w).alias("total_weight"),
            F.coalesce(F.bool_or(w < 0), F.lit(False)).alias("has_negative"),
            F.coalesce(F.bool_or(w == 0), F.lit(False)).alias("has_zero"),
        )
    )


def fill_nulls(df: DataFrame, text_value: str = "-1", number_value: float = -1) -> DataFrame:
    """Replace nulls in every column: text columns get ``'-1'``, numbers ``-1``.

    Text stays text, so codes such as ``007`` keep their leading zeros.
    Columns of other types (timestamps) are left unchanged.
    """
    return df.fillna(number_value).fillna(text_value)
