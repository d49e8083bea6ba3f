"""Price aggregates: daily sums and counts, base prices, period means.

Means are over observations.  A mean over any set of dates equals the sum of
the daily ``price_sum`` over the sum of the daily ``price_count``, so the
index jobs scan the price table once, reduce it to one row per date and
category (a few hundred thousand rows however large the table), and derive
base, monthly and daily means from that.  The reduction is a hash aggregate
with map-side partial aggregation, so a category holding a third of all rows
still only ships one partial row per task through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpikit.functions.dates import period_start
from cpikit.functions.numbers import nan_to_null

DateLike = str | dt.date

# Default windows, both ends inclusive.
BASE_WINDOW = ("2025-05-17", "2026-05-17")
REPORT_WINDOW = ("2025-05-17", "2028-05-15")


def as_date(value: DateLike) -> dt.date:
    """A ``date`` from a date or ISO ``yyyy-MM-dd`` text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def check_window(start: DateLike, end: DateLike, what: str = "window") -> tuple[dt.date, dt.date]:
    """``(start, end)`` as dates; a window that starts after it ends is an error."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"{what} starts after it ends: {s} > {e}")
    return s, e


def in_window(col: str, start: DateLike, end: DateLike):
    """``start <= col <= end``, a predicate the parquet reader can use to skip data."""
    s, e = check_window(start, end)
    return F.col(col).between(F.lit(s), F.lit(e))


def daily_sums(prices: DataFrame, date_col: str = "date", keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per date, category and further ``keys``: ``price_sum``, ``price_count``, ``row_count``.

    NaN prices count as null; null category_id is a group of its own.
    ``price_sum`` is null when the group has no usable price.
    """
    p = nan_to_null("price")
    return prices.groupBy(F.col(date_col).alias("date"), "category_id", *keys).agg(
        F.sum(p).alias("price_sum"),
        F.count(p).alias("price_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def mean_from_sums(keys: list, sums: DataFrame, name: str) -> DataFrame:
    """Group ``sums`` by ``keys`` and divide the summed sums by the summed counts."""
    return sums.groupBy(*keys).agg(
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(name)
    )


def base_prices_from_sums(sums: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """``category_id, base_price`` over the base window (categories with a row there)."""
    return mean_from_sums(["category_id"], sums.where(in_window("date", start, end)), "base_price")


def period_prices_from_sums(sums: DataFrame, start: DateLike, end: DateLike, granularity: str) -> DataFrame:
    """``time_period, category_id, avg_price`` per month or day within the window."""
    window = sums.where(in_window("date", start, end))
    return mean_from_sums(
        [period_start("date", granularity).alias("time_period"), "category_id"], window, "avg_price"
    )


def window_sums(
    prices: DataFrame,
    granularity: str,
    base_window: tuple[DateLike, DateLike] = BASE_WINDOW,
    report_window: tuple[DateLike, DateLike] = REPORT_WINDOW,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """One pass over the prices for both windows, keyed by period, category and further ``keys``.

    Per (period, category): sum, count of usable prices and row count inside
    the report window (``r_*``) and inside the base window (``b_*``).  Only
    the span of the two windows is scanned.  Base prices and period means
    both derive from this one aggregate, so the price table is read once.
    """
    lo = min(check_window(*base_window)[0], check_window(*report_window)[0])
    hi = max(check_window(*base_window)[1], check_window(*report_window)[1])
    p = nan_to_null("price")
    in_b, in_r = in_window("date", *base_window), in_window("date", *report_window)
    return (
        prices.where(in_window("date", lo, hi))
        .groupBy(period_start("date", granularity).alias("time_period"), "category_id", *keys)
        .agg(
            F.sum(F.when(in_r, p)).alias("r_sum"),
            F.count(F.when(in_r, p)).alias("r_count"),
            F.count_if(in_r).alias("r_rows"),
            F.sum(F.when(in_b, p)).alias("b_sum"),
            F.count(F.when(in_b, p)).alias("b_count"),
            F.count_if(in_b).alias("b_rows"),
        )
    )


def periods_with_base(ws: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., time_period, category_id, avg_price, base_price`` from :func:`window_sums` in one branch.

    The base price comes from a window over each category's periods (at most
    one row per period, however many price rows the category has), so the
    price table is scanned once; joining two aggregates of the same scan
    would read it twice.  Only categories with a base-window row are kept.
    """
    per_category = Window.partitionBy("category_id", *keys)
    return (
        ws.select(
            *keys,
            "time_period",
            "category_id",
            "r_rows",
            F.try_divide(F.col("r_sum"), F.col("r_count")).alias("avg_price"),
            F.sum("b_rows").over(per_category).alias("_base_rows"),
            F.try_divide(F.sum("b_sum").over(per_category), F.sum("b_count").over(per_category)).alias("base_price"),
        )
        .where((F.col("r_rows") > 0) & (F.col("_base_rows") > 0))
        .select(*keys, "time_period", "category_id", "avg_price", "base_price")
    )




def base_prices(prices: DataFrame, start: DateLike = BASE_WINDOW[0], end: DateLike = BASE_WINDOW[1]) -> DataFrame:
    """Mean price per category over the base window, directly from price rows."""
    return (
        prices.where(in_window("date", start, end))
        .groupBy("category_id")
        .agg(F.avg(nan_to_null("price")).alias("base_price"))
    )


def period_prices(
    prices: DataFrame,
    granularity: str,
    start: DateLike = REPORT_WINDOW[0],
    end: DateLike = REPORT_WINDOW[1],
) -> DataFrame:
    """Mean price per period and category within the window, directly from price rows."""
    return (
        prices.where(in_window("date", start, end))
        .groupBy(period_start("date", granularity).alias("time_period"), "category_id")
        .agg(F.avg(nan_to_null("price")).alias("avg_price"))
    )
