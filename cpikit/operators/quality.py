"""Data-quality reports over the stored tables.

Each report aggregates first (partial aggregation keeps hot keys cheap) and
only then joins the small aggregate against a dimension, so no join ever
sees raw fact rows of a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpikit.functions.numbers import nan_to_null
from cpikit.operators.weights import INDEX_LEVEL

PRICE_COLUMNS = ["product_id", "category_id", "name", "price", "date", "batch_id", "loaded_at"]


def index_codes(categories: DataFrame, level: str = INDEX_LEVEL) -> DataFrame:
    """Distinct codes of the category rows whose label is exactly ``level``."""
    return categories.where(F.col("hierarchy") == F.lit(level)).select("category_id").distinct()


def exact_duplicates(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``columns`` (nulls equal, NaN equal NaN) with more than one row."""
    out = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return out.select(*(keep or columns), "copies")


def without_nan(prices: DataFrame) -> DataFrame:
    """The prices with NaN turned into null."""
    return prices.withColumn("price", nan_to_null("price"))


def orphan_categories(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Price rows whose category has no index weight, per code (null is a group)."""
    per_code = prices.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_code.join(index_codes(categories), "category_id", "left_anti")


def unknown_products(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product codes of the prices that the catalog does not list, with their row counts."""
    per_product = prices.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")


def catalog_report(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Counts of the catalog's rule breaks, one row per rule (always all four)."""
    codes = index_codes(categories).withColumnRenamed("category_id", "_code")
    dup = catalog.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    dup_rows = dup.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))).scalar()
    flagged = catalog.join(codes, catalog["category_id"] == codes["_code"], "left")
    counts = flagged.agg(
        F.count_if(F.col("category_id").isNull()).alias("null_category"),
        F.count_if(F.col("category_id").isNotNull() & F.col("_code").isNull()).alias("unknown_category"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("duplicate_product_id").alias("rule"), dup_rows.cast("bigint").alias("rows")),
                F.struct(F.lit("null_category").alias("rule"), F.col("null_category").alias("rows")),
                F.struct(F.lit("unknown_category").alias("rule"), F.col("unknown_category").alias("rows")),
                F.struct(F.lit("null_name").alias("rule"), F.col("null_name").alias("rows")),
            )
        ).alias("r")
    ).select("r.rule", F.col("r.rows").cast("bigint").alias("rows"))


def month_summary(prices: DataFrame) -> DataFrame:
    """Per month of date: rows, bad prices, distinct batches, late rows."""
    p = F.col("price")
    bad = p.isNull() | F.isnan(p) | (p <= 0)
    late = F.to_date("loaded_at") > F.date_add("date", 1)
    return prices.groupBy(F.trunc("date", "month").alias("time_period_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("bad_price"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_if(late).alias("late"),
    )


def price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per category and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy`` of the group size) and returns actual prices of the group.
    """
    p = F.col("price")
    valid = prices.where(p.isNotNull() & ~F.isnan(p))
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return valid.groupBy("category_id", F.trunc("date", "month").alias("time_period_month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "category_id", "time_period_month", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def distinct_products(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products (HyperLogLog++) and exact rows per category and month."""
    return prices.groupBy("category_id", F.trunc("date", "month").alias("time_period_month")).agg(
        F.approx_count_distinct("product_id", rsd).alias("products"),
        F.count(F.lit(1)).alias("rows"),
    )


def load_lag(cleaned: DataFrame) -> DataFrame:
    """Histogram of days between the observation date and the load date."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("date")).cast("bigint")
    return cleaned.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def deliveries(raw: DataFrame, key: str = "file_name", version: str = "loaded_at") -> DataFrame:
    """Files delivered more than once: count, first and last load, their row counts."""
    per = raw.groupBy(key, version).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(version).alias("first_loaded_at"),
            F.max(version).alias("last_loaded_at"),
            F.min_by("_n", version).alias("rows_first"),
            F.max_by("_n", version).alias("rows_last"),
        )
        .where(F.col("deliveries") > 1)
    )
