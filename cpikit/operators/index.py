"""Index arithmetic: price relatives, the weighted mean and rebasing.

For category ``c`` and period ``t``::

    r[t,c]       = 100 * avg[t,c] / base[c]
    cpi[t]       = sum(w * r  over terms with both non-null) / sum(non-null w)
    cpi_index[t] = 100 * cpi[t] / cpi[earliest t]

Weights need not sum to one: they are renormalised in every period over the
categories that have a price there.  A term with a null relative keeps its
weight in the denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.functions.numbers import price_relative


def index_terms(periods: DataFrame, bases: DataFrame, weights: DataFrame) -> DataFrame:
    """Join period means with base prices and weights: one row per period, category and weight row.

    Only categories with a base-window row and at least one weight row enter.
    All three inputs are small after aggregation (one row per category or
    per period and category), so adaptive execution turns these joins into
    broadcast joins once their sizes are known.
    """
    return (
        periods.join(bases, "category_id", "inner")
        .join(weights, "category_id", "inner")
        .withColumn("price_index", price_relative("avg_price", "base_price"))
    )


def terms_with_weights(periods_and_bases: DataFrame, weights: DataFrame) -> DataFrame:
    """Index terms from period means that already carry their base price."""
    return periods_and_bases.join(weights, "category_id", "inner").withColumn(
        "price_index", price_relative("avg_price", "base_price")
    )


def weighted_index(
    terms: DataFrame, period_col: str = "time_period", keys: list[str] | None = None, with_counts: bool = False
) -> DataFrame:
    """``keys..., period, cpi`` from index terms (see the module docstring).

    ``with_counts`` adds ``terms`` (joined rows in the period) and
    ``null_base`` (those with a null base price), so input checks can run on
    the small per-period result instead of on the joined terms.
    """
    w, r = F.col("weight"), F.col("price_index")
    both = w.isNotNull() & r.isNotNull()
    aggs = [F.try_divide(F.coalesce(F.sum(F.when(both, w * r)), F.lit(0.0)), F.sum(w)).alias("cpi")]
    if with_counts:
        aggs += [
            F.count(F.lit(1)).alias("terms"),
            F.count_if(F.col("base_price").isNull()).alias("null_base"),
        ]
    return terms.groupBy(*(keys or []), period_col).agg(*aggs)


def base_period(series: DataFrame, period_col: str = "time_period") -> DataFrame:
    """One row: the earliest period and its ``cpi`` (null stays null)."""
    return series.agg(F.min(period_col).alias(period_col), F.min_by("cpi", period_col).alias("cpi"))


def rebase(series: DataFrame, period_col: str, out_col: str, keys: list[str] | None = None) -> DataFrame:
    """Add ``out_col = 100 * cpi / cpi of the earliest period`` (per ``keys``).

    The earliest value is taken even when it is null, which makes the whole
    rebased series null, as the definition requires.  Without keys the base
    value is a scalar subquery; with keys it is a small per-key aggregate
    joined back, so no window gathers the series into one task.
    """
    first_cpi = F.min_by("cpi", period_col)
    if not keys:
        base = series.agg(first_cpi).scalar()
        return series.withColumn(out_col, F.try_divide(F.col("cpi") * F.lit(100.0), base))
    bases = series.groupBy(*keys).agg(first_cpi.alias("_base_cpi"))
    return (
        series.join(bases, keys, "inner")
        .withColumn(out_col, F.try_divide(F.col("cpi") * F.lit(100.0), F.col("_base_cpi")))
        .drop("_base_cpi")
    )
