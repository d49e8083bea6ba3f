"""Category-weighted consumer price index jobs.

All index jobs share one physical shape:

1. scan ``price_store`` once, keeping only the dates of the base and report
   windows (the filter reaches the parquet reader) and only ``date``,
   ``category_id`` and ``price``;
2. reduce to one row per period and category with map-side partial
   aggregation, carrying sums and counts of both windows side by side (jobs
   that need several granularities reduce to one row per date and category
   instead and write that small table once);
3. attach each category's base price with a window over its few periods,
   join the weights (small, so adaptive execution broadcasts them), compute
   the per-period series, write it once, check it and rebase it.

Only step 2 touches the fact table; everything after it is proportional to
the number of periods times categories.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpikit.functions.dates import check_granularity
from cpikit.operators import aggregates as agg
from cpikit.operators import asof, hierarchy
from cpikit.operators import index as idx
from cpikit.operators import weights as wts
from cpikit.session import cut_lineage, work_path
from cpikit.sources import sinks
from cpikit.sources.tables import read_table

log = logging.getLogger(__name__)

# A date window (start, end), both ends inclusive.
DateSpan = tuple[agg.DateLike, agg.DateLike]


# ---------------------------------------------------------------- building blocks


def index_sums(prices: DataFrame, *windows: DateSpan) -> DataFrame:
    """Daily sums and counts per category over the span of the given windows."""
    lo = min(agg.check_window(*w)[0] for w in windows)
    hi = max(agg.check_window(*w)[1] for w in windows)
    return agg.daily_sums(prices.where(agg.in_window("date", lo, hi)))


def index_terms_from_sums(
    sums: DataFrame,
    categories: DataFrame,
    granularity: str,
    base_window: DateSpan = agg.BASE_WINDOW,
    report_window: DateSpan = agg.REPORT_WINDOW,
    with_parent: bool = False,
) -> DataFrame:
    """Index terms (period, category, avg_price, base_price, weight, price_index)."""
    check_granularity(granularity)
    bases = agg.base_prices_from_sums(sums, *base_window)
    periods = agg.period_prices_from_sums(sums, *report_window, granularity)
    weights = wts.weight_rows(categories) if with_parent else wts.category_weights(categories)
    return idx.index_terms(periods, bases, weights)


def single_pass_terms(
    prices: DataFrame,
    categories: DataFrame,
    granularity: str,
    base_window: DateSpan = agg.BASE_WINDOW,
    report_window: DateSpan = agg.REPORT_WINDOW,
    with_parent: bool = False,
) -> DataFrame:
    """Index terms from one scan and one aggregation of the price table."""
    ws = agg.window_sums(prices, granularity, base_window, report_window)
    weights = wts.weight_rows(categories) if with_parent else wts.category_weights(categories)
    return idx.terms_with_weights(agg.periods_with_base(ws), weights)


def check_series(series: DataFrame, granularity: str) -> None:
    """Fail when no category row joined; warn with the number of null base prices.

    Reads the per-period ``terms`` and ``null_base`` counts of a materialised
    series, so the check costs one scan of a table with one row per period.
    """
    row = series.agg(
        F.coalesce(F.sum("terms"), F.lit(0)).alias("n"), F.coalesce(F.sum("null_base"), F.lit(0)).alias("null_base")
    ).first()
    if not row or row["n"] == 0:
        raise ValueError(f"{granularity} index: no category rows after joining prices, bases and weights")
    if row["null_base"]:
        log.warning("%s index: %d joined rows have a null base price", granularity, row["null_base"])


def series_from_terms(terms: DataFrame, granularity: str) -> DataFrame:
    """``time_period_<g>, cpi, cpi_index_<g>`` from index terms."""
    return rebased_series(idx.weighted_index(terms, "time_period"), granularity)


def rebased_series(series: DataFrame, granularity: str) -> DataFrame:
    """Rebase a ``time_period, cpi`` series to its earliest period and label it."""
    rebased = idx.rebase(series.select("time_period", "cpi"), "time_period", "cpi_index")
    return label_granularity(rebased, granularity)


def label_granularity(series: DataFrame, granularity: str) -> DataFrame:
    """``time_period_<g>, cpi, cpi_index_<g>``; ``cpi`` keeps its name."""
    g = check_granularity(granularity)
    return series.select(
        F.col("time_period").alias(f"time_period_{g}"), "cpi", F.col("cpi_index").alias(f"cpi_index_{g}")
    )


def index_series(
    prices: DataFrame,
    categories: DataFrame,
    granularity: str,
    base_window: DateSpan = agg.BASE_WINDOW,
    report_window: DateSpan = agg.REPORT_WINDOW,
    sums: DataFrame | None = None,
) -> DataFrame:
    """The rebased index series of one granularity, with the input checks.

    The unscaled series (one row per period, with its term counts) is
    materialised once; the checks and the rebasing both read that table, so
    the price table is scanned a single time.
    """
    if sums is None:
        terms = single_pass_terms(prices, categories, granularity, base_window, report_window)
    else:
        terms = index_terms_from_sums(sums, categories, granularity, base_window, report_window)
    series = cut_lineage(idx.weighted_index(terms, "time_period", with_counts=True), f"cpi_{granularity}")
    check_series(series, granularity)
    return rebased_series(series, granularity)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_store"), read_table(spark, data_dir, "category_tree")


# ---------------------------------------------------------------- named jobs


def cpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index over the stored prices, rebased so the first month is 100."""
    prices, categories = _inputs(spark, data_dir)
    return index_series(prices, categories, "month")


def cpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index over the stored prices, rebased so the first day is 100."""
    prices, categories = _inputs(spark, data_dir)
    return index_series(prices, categories, "day")


def cpi_monthly_windows(
    spark: SparkSession,
    data_dir: str,
    base_start: agg.DateLike = agg.BASE_WINDOW[0],
    base_end: agg.DateLike = agg.BASE_WINDOW[1],
    report_start: agg.DateLike = agg.REPORT_WINDOW[0],
    report_end: agg.DateLike = agg.REPORT_WINDOW[1],
    granularity: str = "month",
) -> DataFrame:
    """The index with both windows as parameters; a reversed window is an error."""
    check_granularity(granularity)
    base_w = agg.check_window(base_start, base_end, "base window")
    report_w = agg.check_window(report_start, report_end, "report window")
    prices, categories = _inputs(spark, data_dir)
    return index_series(prices, categories, granularity, base_w, report_w)


def cpi_daily_windows(
    spark: SparkSession,
    data_dir: str,
    base_start: agg.DateLike = agg.BASE_WINDOW[0],
    base_end: agg.DateLike = agg.BASE_WINDOW[1],
    report_start: agg.DateLike = agg.REPORT_WINDOW[0],
    report_end: agg.DateLike = agg.REPORT_WINDOW[1],
) -> DataFrame:
    """The daily index with both windows as parameters; a reversed window is an error."""
    return cpi_monthly_windows(spark, data_dir, base_start, base_end, report_start, report_end, granularity="day")


def base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per category over the base year."""
    return agg.base_prices(read_table(spark, data_dir, "price_store"))


def monthly_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per month and category over the report window."""
    return agg.period_prices(read_table(spark, data_dir, "price_store"), "month")


def daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per date and category over the report window."""
    return agg.period_prices(read_table(spark, data_dir, "price_store"), "day")


def category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-3 rows of the category table with their weight as a number."""
    return wts.category_weights(read_table(spark, data_dir, "category_tree"))


def weight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index category: weight rows, usable ones, their total and sign flags."""
    return wts.weight_quality(read_table(spark, data_dir, "category_tree"))


def category_price_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and weighted category: the terms of the monthly index."""
    prices, categories = _inputs(spark, data_dir)
    return single_pass_terms(prices, categories, "month").select(
        "time_period", "category_id", "avg_price", "base_price", "weight", "price_index"
    )


def daily_category_sums(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per-date, per-category price sums and counts, persisted partitioned by month.

    Base, monthly and daily means all derive from this table by summing
    ``price_sum`` and ``price_count`` over the wanted dates.
    """
    sums = agg.daily_sums(read_table(spark, data_dir, "price_store"))
    path = output_path or work_path(spark, "daily_category_sums")
    sinks.replace_when_complete(sums, path, sinks.write_by_month)
    return sinks.read_by_month(spark, path, sums.schema)


def index_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and warnings of the index inputs, one row per granularity."""
    prices, categories = _inputs(spark, data_dir)
    sums = cut_lineage(index_sums(prices, agg.BASE_WINDOW, agg.REPORT_WINDOW), "index_sums")
    bases = agg.base_prices_from_sums(sums, *agg.BASE_WINDOW)
    weights = wts.category_weights(categories)
    rows = []
    for g in ("month", "day"):
        periods = agg.period_prices_from_sums(sums, *agg.REPORT_WINDOW, g)
        merged = idx.index_terms(periods, bases, weights)
        stats = merged.agg(
            F.count(F.lit(1)).alias("merged_rows"),
            F.count_if(F.col("base_price").isNull()).alias("null_base"),
            F.count_if(F.col("base_price") == 0).alias("zero_base"),
            F.count_if(F.col("weight") < 0).alias("negative_weight"),
        )
        rows.append(
            stats.select(
                F.lit(g).alias("granularity"),
                bases.select(F.count(F.lit(1))).scalar().alias("base_rows"),
                periods.select(F.count(F.lit(1))).scalar().alias("period_rows"),
                weights.select(F.count(F.lit(1))).scalar().alias("weight_rows"),
                "merged_rows",
                "null_base",
                "zero_base",
                "negative_weight",
            )
        )
    diag = cut_lineage(rows[0].unionByName(rows[1]), "index_diagnostics")
    for r in diag.collect():
        if r["merged_rows"] == 0:
            raise ValueError(f"{r['granularity']} index: no rows after joining prices, bases and weights")
        if r["null_base"] > 0:
            log.warning("%s index: %d joined rows have a null base price", r["granularity"], r["null_base"])
    return diag


def _both_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prices, categories = _inputs(spark, data_dir)
    sums = cut_lineage(index_sums(prices, agg.BASE_WINDOW, agg.REPORT_WINDOW), "index_sums")
    monthly = index_series(prices, categories, "month", sums=sums)
    daily = index_series(prices, categories, "day", sums=sums)
    return monthly, daily


def trend_series(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Both series in long form: ``series, date, cpi_index``."""
    return monthly.select(
        F.lit("Monthly CPI").alias("series"),
        F.col("time_period_month").alias("date"),
        F.col("cpi_index_month").alias("cpi_index"),
    ).unionByName(
        daily.select(
            F.lit("Daily CPI").alias("series"),
            F.col("time_period_day").alias("date"),
            F.col("cpi_index_day").alias("cpi_index"),
        )
    )


def combine_series(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Pair each day with the nearest month start (ties to the earlier month).

    Both inputs hold one row per period, so the as-of windows see at most a
    few thousand rows however large the price table is.
    """
    joined = asof.asof_nearest(
        daily.withColumnRenamed("cpi", "cpi_x"),
        monthly.withColumnRenamed("cpi", "cpi_y"),
        "time_period_day",
        "time_period_month",
    )
    return joined.select(
        "time_period_day", "cpi_x", "cpi_index_day", "time_period_month", "cpi_y", "cpi_index_month"
    )


def cpi_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both index series in long form, the data behind the trend chart."""
    monthly, daily = _both_series(spark, data_dir)
    return trend_series(monthly, daily)


def combined_cpi_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily index aligned with the nearest monthly index; writes the report and trend data.

    ``output_dir`` receives ``combined_cpi_results`` (one UTF-8 CSV with a
    header, ordered by day) and ``cpi_trend_series`` (the chart data).
    """
    monthly, daily = _both_series(spark, data_dir)
    report = combine_series(monthly, daily)
    out = (output_dir or work_path(spark, "combined_cpi_report")).rstrip("/")
    sinks.write_csv(report, f"{out}/combined_cpi_results", single_file=True, order_by=["time_period_day"])
    sinks.write_csv(trend_series(monthly, daily), f"{out}/cpi_trend_series", single_file=True,
                    order_by=["series", "date"])
    log.info("combined CPI report written to %s", out)
    return report


def cpi_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month and year-over-year percent change of the monthly index."""
    monthly = cpi_monthly(spark, data_dir)
    prev = monthly.select(F.col("time_period_month").alias("_p"), F.col("cpi").alias("_prev_cpi"))
    year = monthly.select(F.col("time_period_month").alias("_y"), F.col("cpi").alias("_year_cpi"))
    out = (
        monthly.join(prev, F.add_months(monthly["time_period_month"], -1) == prev["_p"], "left")
        .join(year, F.add_months(monthly["time_period_month"], -12) == year["_y"], "left")
    )

    def pct(prior: str):
        return (F.try_divide(F.col("cpi"), F.col(prior)) - F.lit(1.0)) * F.lit(100.0)

    return out.select("time_period_month", "cpi_index_month", pct("_prev_cpi").alias("mom_pct"),
                      pct("_year_cpi").alias("yoy_pct"))


def cpi_daily_rolling(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of the daily index; days without a row are skipped.

    Each daily value is sent to the ``days`` dates whose trailing window
    contains it and averaged there: a fixed fan-out and one aggregation
    instead of a window that would gather the whole series in one task.
    """
    daily = cpi_daily(spark, data_dir)
    spread = daily.where(F.col("cpi_index_day").isNotNull()).select(
        F.explode(F.sequence(F.col("time_period_day"), F.date_add("time_period_day", days - 1))).alias("_t"),
        F.col("cpi_index_day").alias("_v"),
    )
    rolled = spread.groupBy("_t").agg(F.avg("_v").alias("rolling_7d"), F.count("_v").alias("days_used"))
    return daily.join(rolled, daily["time_period_day"] == rolled["_t"], "left").select(
        "time_period_day",
        "cpi_index_day",
        "rolling_7d",
        F.coalesce(F.col("days_used"), F.lit(0)).cast("bigint").alias("days_used"),
    )


def cpi_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's weighted contribution to each month's index value."""
    prices, categories = _inputs(spark, data_dir)
    terms = single_pass_terms(prices, categories, "month")
    w, r = F.col("weight"), F.col("price_index")
    per_month = Window.partitionBy("time_period")
    return (
        terms.withColumn("_total", F.sum(w).over(per_month))
        .groupBy(F.col("time_period").alias("time_period_month"), "category_id")
        .agg(
            F.try_divide(
                F.coalesce(F.sum(F.when(w.isNotNull() & r.isNotNull(), w * r)), F.lit(0.0)),
                F.first("_total"),
            ).alias("contribution")
        )
    )


def category_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: weighted categories the index covers and their share of total weight."""
    prices, categories = _inputs(spark, data_dir)
    sums = cut_lineage(index_sums(prices, agg.BASE_WINDOW, agg.REPORT_WINDOW), "index_sums")
    weighted = wts.category_weights(categories).where(F.col("weight").isNotNull())
    total = weighted.agg(F.sum("weight")).scalar()
    periods = agg.period_prices_from_sums(sums, *agg.REPORT_WINDOW, "month")
    bases = agg.base_prices_from_sums(sums, *agg.BASE_WINDOW).where(F.col("base_price").isNotNull())
    covered = (
        periods.select("time_period", "category_id")
        .join(bases.select("category_id"), "category_id")
        .join(weighted, "category_id")
        .groupBy("time_period")
        .agg(F.count_distinct("category_id").alias("covered"), F.sum("weight").alias("_w"))
    )
    months = periods.select("time_period").distinct()
    return months.join(covered, "time_period", "left").select(
        F.col("time_period").alias("time_period_month"),
        F.coalesce(F.col("covered"), F.lit(0)).cast("bigint").alias("covered"),
        F.try_divide(F.coalesce(F.col("_w"), F.lit(0.0)), total).alias("weight_share"),
    )


def categories_without_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted categories with no usable base-year price, and why."""
    prices, categories = _inputs(spark, data_dir)
    sums = index_sums(prices, agg.BASE_WINDOW, agg.REPORT_WINDOW)
    in_base = agg.in_window("date", *agg.BASE_WINDOW)
    in_report = agg.in_window("date", *agg.REPORT_WINDOW)
    stats = sums.groupBy("category_id").agg(
        F.sum(F.when(in_base, F.col("row_count"))).alias("_base_rows"),
        F.sum(F.when(in_base, F.col("price_count"))).alias("_base_prices"),
        F.sum(F.when(in_report, F.col("row_count"))).alias("_report_rows"),
    )
    codes = wts.category_weights(categories).select("category_id").distinct()
    joined = codes.join(stats, "category_id", "left")
    reason = (
        F.when(F.coalesce(F.col("_base_rows"), F.lit(0)) == 0, F.lit("no_rows"))
        .when(F.coalesce(F.col("_base_prices"), F.lit(0)) == 0, F.lit("null_prices"))
    )
    return joined.select(
        "category_id",
        reason.alias("reason"),
        F.coalesce(F.col("_report_rows"), F.lit(0)).cast("bigint").alias("report_rows"),
    ).where(F.col("reason").isNotNull())


def late_data_revisions(spark: SparkSession, data_dir: str, max_lag_days: int = 1) -> DataFrame:
    """How much late-arriving rows revise the monthly index.

    ``cpi_first`` is the index from the rows loaded within ``max_lag_days``
    of their date (what was known on time); ``cpi_final`` uses every row.
    ``revision_pct = 100 * (cpi_final / cpi_first - 1)``, null without a
    first value or when it is 0.  One row per month of the final series.
    """
    prices, categories = _inputs(spark, data_dir)
    on_time = F.datediff(F.to_date("loaded_at"), F.col("date")) <= max_lag_days
    prices = prices.where(agg.in_window("date", agg.BASE_WINDOW[0], agg.REPORT_WINDOW[1]))
    sums = cut_lineage(agg.daily_sums(prices.withColumn("on_time", on_time), keys=("on_time",)), "late_data_sums")
    first_terms = index_terms_from_sums(sums.where("on_time"), categories, "month")
    first = idx.weighted_index(first_terms).select(
        F.col("time_period").alias("time_period_month"), F.col("cpi").alias("cpi_first")
    )
    final = index_series(prices, categories, "month", sums=sums).select(
        "time_period_month", F.col("cpi").alias("cpi_final")
    )
    return final.join(first, "time_period_month", "left").select(
        "time_period_month",
        "cpi_first",
        "cpi_final",
        ((F.try_divide(F.col("cpi_final"), F.col("cpi_first")) - F.lit(1.0)) * F.lit(100.0)).alias("revision_pct"),
    )


def cpi_matched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index from each product's price relative to its own base-year price.

    An item is a product within a category.  A category's relative is the
    geometric mean over its items, so a changing product mix does not move it.
    Only finite prices above zero count, and only items with a base price.
    Prices are reduced to one row per item and month before the window over an
    item's months.
    """
    prices, categories = _inputs(spark, data_dir)
    in_base, in_report = agg.in_window("date", *agg.BASE_WINDOW), agg.in_window("date", *agg.REPORT_WINDOW)
    usable = (F.col("price") > 0) & (F.col("price") < F.lit(float("inf")))
    item = ["category_id", "product_id"]
    months = (
        prices.where(usable & (in_base | in_report))
        .groupBy(*item, F.trunc("date", "month").alias("time_period"))
        .agg(
            F.avg(F.when(in_report, F.col("price"))).alias("price"),
            F.sum(F.when(in_base, F.col("price"))).alias("_sum"),
            F.count_if(in_base).alias("_count"),
        )
    )
    own = Window.partitionBy(*item)
    base = F.try_divide(F.sum("_sum").over(own), F.sum("_count").over(own))
    relatives = (
        months.withColumn("_log", F.ln("price") - F.ln(base))
        .where(F.col("_log").isNotNull())
        .groupBy("time_period", "category_id")
        .agg((F.exp(F.avg("_log")) * 100.0).alias("relative"), F.count(F.lit(1)).alias("items"))
    )
    weights = wts.category_weights(categories).where("weight IS NOT NULL")
    totals = weights.groupBy("category_id").agg(F.sum("weight").alias("weight"))  # repeated codes count each time
    series = (
        relatives.join(totals, "category_id")
        .groupBy("time_period")
        .agg(
            F.sum("items").alias("items"),
            F.try_divide(F.sum(F.col("weight") * F.col("relative")), F.sum("weight")).alias("cpi"),
        )
    )
    rebased = idx.rebase(cut_lineage(series, "cpi_matched_products"), "time_period", "cpi_index_month")
    return rebased.select(F.col("time_period").alias("time_period_month"), "items", "cpi", "cpi_index_month")


def _sub_index(terms: DataFrame, key: str) -> DataFrame:
    # One row per key and month, written once so rebasing does not rescan the prices.
    series = cut_lineage(idx.weighted_index(terms.where(F.col(key).isNotNull()), "time_period", keys=[key]),
                         f"sub_index_{key}")
    rebased = idx.rebase(series, "time_period", "cpi_index", keys=[key])
    return rebased.select(key, F.col("time_period").alias("time_period_month"), "cpi", "cpi_index")


def cpi_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sub-index per level-2 parent, from the level-3 categories under it."""
    prices, categories = _inputs(spark, data_dir)
    terms = single_pass_terms(prices, categories, "month", with_parent=True)
    return _sub_index(terms, "parent_id")


def cpi_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sub-index per top-level category (root of each parent chain)."""
    prices, categories = _inputs(spark, data_dir)
    terms = single_pass_terms(prices, categories, "month")
    roots = hierarchy.ancestry(categories).select("category_id", "root_id")
    return _sub_index(terms.join(roots, "category_id", "left"), "root_id")
