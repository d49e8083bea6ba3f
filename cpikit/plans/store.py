"""Jobs over the stored price table, the product catalog and the category tree."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpikit.operators import hierarchy, products, quality
from cpikit.session import work_path
from cpikit.sources import sinks
from cpikit.sources import tables as tables_source
from cpikit.sources.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_store")


def product_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and observation count per product and day."""
    return products.daily_prices(_prices(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each product's daily mean price from its previous observed day."""
    return products.price_changes(products.daily_prices(_prices(spark, data_dir)))


def latest_price_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's most recent observed date and its mean price that day."""
    return products.latest_prices(_prices(spark, data_dir))


def top_products_by_observations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most observed products (ties at rank ``k`` kept) and their share of all rows."""
    return products.top_by_rows(_prices(spark, data_dir), k)


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes in the stored prices that the catalog does not list."""
    return quality.unknown_products(_prices(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def price_store_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows present more than once, identical in all seven columns."""
    return quality.exact_duplicates(_prices(spark, data_dir), quality.PRICE_COLUMNS)


def orphan_price_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose category carries no index weight, counted per code."""
    return quality.orphan_categories(_prices(spark, data_dir), read_table(spark, data_dir, "category_tree"))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's rule breaks: repeated codes, missing or unknown categories, missing names."""
    return quality.catalog_report(
        read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "category_tree")
    )


def price_store_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quality profile: volume, bad prices, load batches and late rows."""
    return quality.month_summary(_prices(spark, data_dir))


def category_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per category and month."""
    return quality.price_quantiles(_prices(spark, data_dir))


def distinct_products_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and exact rows per category and month."""
    return quality.distinct_products(_prices(spark, data_dir))


def compacted(prices: DataFrame) -> DataFrame:
    """NaN prices as null, then each distinct row once (nulls equal)."""
    return quality.without_nan(prices).select(*quality.PRICE_COLUMNS).distinct()


def compact_price_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the stored prices without repeated rows; the old table is replaced only when the new one is complete.

    The new table is partitioned by month of date.  By default it is written
    to a fresh folder, never over the source.
    """
    table = compacted(_prices(spark, data_dir))
    path = target or work_path(spark, "price_store_compacted")
    sinks.replace_when_complete(table, path, lambda df, p: sinks.write_by_month(df, p))
    return sinks.read_by_month(spark, path, table.schema).select(*quality.PRICE_COLUMNS)


def repair_price_categories(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored prices with a category outside the index given the one their product has in the catalog.

    ``source`` tells where the category comes from: ``store``, ``catalog`` or
    ``none`` (no index category found, left as stored).  The table is written as
    ``<output_dir>/price_store.parquet``, where the index jobs can read it.  An
    earlier table there is moved aside once the new one is complete.
    """
    codes = quality.index_codes(read_table(spark, data_dir, "category_tree"))
    catalog = read_table(spark, data_dir, "product_catalog").join(codes, "category_id", "left_semi")
    listed = catalog.groupBy("product_id").agg(F.min("category_id").alias("_listed"))
    known = codes.select(F.col("category_id").alias("_known"))
    prices = _prices(spark, data_dir)
    source = F.when(F.col("_known").isNotNull(), "store").when(F.col("_listed").isNotNull(), "catalog").otherwise("none")
    repaired = (
        prices.join(known, F.col("category_id") == F.col("_known"), "left")
        .join(listed, "product_id", "left")
        .withColumn("source", source)
        .withColumn("category_id", F.when(F.col("source") == "catalog", F.col("_listed")).otherwise(F.col("category_id")))
        .select(*quality.PRICE_COLUMNS, "source")
    )
    path = f"{(output_dir or work_path(spark, 'repaired_prices')).rstrip('/')}/price_store.parquet"
    sinks.replace_when_complete(repaired, path, lambda df, p: df.write.parquet(p))
    return spark.read.schema(repaired.schema).parquet(path)


BASE_YEAR_PRICES = """
SELECT category_id, count(*) AS observations, avg(nanvl(price, NULL)) AS avg_price
FROM price_store
WHERE date BETWEEN :start_date AND :end_date
  AND category_id IN (SELECT category_id FROM category_tree WHERE hierarchy = :hierarchy)
GROUP BY category_id
"""
BASE_YEAR = {"start_date": dt.date(2025, 5, 17), "end_date": dt.date(2026, 5, 17), "hierarchy": "3"}


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = BASE_YEAR_PRICES,
    values: Mapping[str, object] = BASE_YEAR,
    tables: Sequence[str] = ("price_store", "category_tree"),
) -> DataFrame:
    """Run an SQL text with named values (``:name``) over stored tables called by their names.

    The names live in a session of their own, so they hide no table of the
    caller's.  By default: observations and mean price of the index categories
    in the base year.
    """
    own = spark.newSession()
    for name in tables:
        read_table(own, data_dir, name).createTempView(name)
    return tables_source.run_sql(own, query, values)


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's chain of parents up to its top-level category, with orphans and cycles flagged."""
    return hierarchy.ancestry(read_table(spark, data_dir, "category_tree"))


def category_weight_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total level-3 index weight under every category of the tree."""
    return hierarchy.weight_rollup(read_table(spark, data_dir, "category_tree"))
