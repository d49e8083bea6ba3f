"""Per-product price statistics.

One product may hold a large share of all rows.  Every job here first
reduces rows to one per product and date with a partial (map-side)
aggregate, so the hot product costs one partial row per task in the
shuffle; later windows see at most one row per product and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpikit.functions.numbers import nan_to_null
from cpikit.session import cut_lineage


def daily_prices(prices: DataFrame) -> DataFrame:
    """``product_id, date, avg_price, observations`` over all stored rows."""
    return prices.groupBy("product_id", "date").agg(
        F.avg(nan_to_null("price")).alias("avg_price"),
        F.count(F.lit(1)).alias("observations"),
    )


def price_changes(daily: DataFrame) -> DataFrame:
    """Change of each product's daily mean from its previous kept day (``avg_price > 0``)."""
    w = Window.partitionBy("product_id").orderBy("date")
    kept = daily.where(F.col("avg_price") > 0)
    return kept.select(
        "product_id",
        "date",
        "avg_price",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("avg_price").over(w).alias("prev_price"),
    ).withColumn("change_pct", (F.try_divide(F.col("avg_price"), F.col("prev_price")) - F.lit(1.0)) * F.lit(100.0))


def latest_prices(prices: DataFrame) -> DataFrame:
    """Each product's last observed date, its mean price that day and the row count."""
    p = nan_to_null("price")
    valid = prices.where(p.isNotNull() & (F.col("price") > 0))
    per_day = valid.groupBy("product_id", "date").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    last = per_day.groupBy("product_id").agg(F.max_by(F.struct("date", "_sum", "_n"), "date").alias("_l"))
    return last.select(
        "product_id",
        F.col("_l.date").alias("last_date"),
        (F.col("_l._sum") / F.col("_l._n")).alias("last_price"),
        F.col("_l._n").alias("observations"),
    )


def top_by_rows(prices: DataFrame, k: int = 20) -> DataFrame:
    """Products with rank <= k by row count (ties at the boundary all kept) and their share.

    ``rank`` is 1 plus the number of products with more rows.  The per-product
    counts are written once (one row per product); the k largest counts are
    gathered as a bounded top-k, the threshold is applied as a filter and the
    ranks come from counting products per count value, so no step orders all
    products in one task.
    """
    counts = cut_lineage(prices.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")), "product_counts")
    total = counts.select(F.sum("rows")).scalar()
    threshold = counts.select("rows").orderBy(F.col("rows").desc()).limit(k).agg(F.min("rows")).scalar()
    top = counts.where(F.col("rows") >= threshold)
    per_count = top.groupBy("rows").agg(F.count(F.lit(1)).alias("_n"))
    ranked = per_count.withColumn(
        "rank",
        F.lit(1) + F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return top.join(ranked.select("rows", "rank"), "rows").select(
        "product_id", "rows", F.col("rank").cast("bigint").alias("rank"), (F.col("rows") / total).alias("share")
    )
