"""Further views of the stored prices: index variants, prices in force, breaks, samples, code groups."""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpikit.operators import aggregates as agg
from cpikit.operators import index as idx
from cpikit.operators import matching, replicas, series_math
from cpikit.operators import weights as wts
from cpikit.plans import cpi
from cpikit.session import cut_lineage
from cpikit.sources.tables import SCHEMAS, read_table

cloudpickle.register_pickle_by_value(series_math)
cloudpickle.register_pickle_by_value(replicas)

#: Products of a category that one task replicates.
PRODUCTS_AT_ONCE = 50_000


def usable(price: str = "price") -> Column:
    """A finite price above zero."""
    return (F.col(price) > 0) & (F.col(price) < float("inf"))


def product_code_groups(spark: SparkSession, data_dir: str, share: tuple[int, int] = (2, 3)) -> DataFrame:
    """Product codes whose names share at least ``share`` of their words, directly or through others.

    A product that was listed again under a new code keeps one price history that way.
    """
    return matching.name_groups(read_table(spark, data_dir, "product_catalog"), share)


def _months(start, end) -> int:
    return (end.year - start.year) * 12 + end.month - start.month + 1


def cpi_confidence_bands(spark: SparkSession, data_dir: str, n_replicas: int = 1000, seed: int = 1) -> DataFrame:
    """Monthly index with a 95% band that shows how much it depends on the products priced.

    A bootstrap over products: see ``operators.replicas``.  The prices are read once and
    reduced to sums per product and month.  A large category is cut by product, so
    that no task replicates more than ``PRODUCTS_AT_ONCE`` or so of its products.
    """
    prices, categories = read_table(spark, data_dir, "price_store"), read_table(spark, data_dir, "category_tree")
    (start, end), names = agg.check_window(*agg.REPORT_WINDOW), ("r_sum", "r_count", "r_rows", "b_sum", "b_count", "b_rows")
    if agg.check_window(*agg.BASE_WINDOW)[0] < start.replace(day=1):
        raise ValueError("the base window starts before the report window")
    months = _months(start, end)
    month = ((F.year("time_period") - start.year) * 12 + F.month("time_period") - start.month).cast("int").alias("month")
    weights = wts.category_weights(categories).groupBy("category_id").agg(F.sum("weight").alias("weight")).where("weight IS NOT NULL")
    fact = F.struct(month, *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in names])
    products = agg.window_sums(prices, "month", keys=("product_id",)).groupBy("category_id", "product_id").agg(F.collect_list(fact).alias("facts"))
    products = cut_lineage(products.join(weights, "category_id"), "product-sums")
    sizes = products.groupBy("category_id").agg(F.ceil(F.count(F.lit(1)) / PRODUCTS_AT_ONCE).alias("pieces"))
    draw = F.xxhash64("product_id", F.lit(seed))
    dealt = products.join(sizes, "category_id").select(
        F.concat_ws(":", F.pmod(draw, F.col("pieces")), "category_id").alias("part"), "weight", F.pmod(draw, F.col("pieces")).alias("piece"), draw.alias("product"), "facts"
    )
    sums = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(replicas.sum_batches(months, n_replicas), replicas.SUMS)
    whole = sums.withColumn("category_id", F.regexp_replace("category_id", "^[0-9]+:", "")).repartition("category_id").sortWithinPartitions("category_id", "month")
    totals = whole.mapInArrow(replicas.term_batches(months, n_replicas), replicas.TOTALS)
    bands = totals.groupBy("month").applyInPandas(replicas.bands, "month int, lower double, upper double")
    series = cpi.index_series(prices, categories, "month").select("time_period_month", "cpi")
    place = (F.year("time_period_month") - start.year) * 12 + F.month("time_period_month") - start.month
    return series.join(bands, place == F.col("month"), "left").select("time_period_month", "cpi", "lower", "upper")


def cpi_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index from a fit of every item's price level and every month's.

    All items count from their first month on, also those without a base-year price.
    The items are reduced to the equations of the months on the executors; the driver
    solves those, one per month.
    """
    prices, categories = read_table(spark, data_dir, "price_store"), read_table(spark, data_dir, "category_tree")
    start, end = agg.check_window(*agg.REPORT_WINDOW)
    months = _months(start, end)
    month = ((F.year("date") - start.year) * 12 + F.month("date") - start.month).cast("int").alias("month")
    weights = wts.category_weights(categories).groupBy("category_id").agg(F.sum("weight").alias("weight")).where("weight > 0")
    items = (
        prices.where(usable() & agg.in_window("date", start, end))
        .groupBy("category_id", "product_id", month).agg(F.avg("price").alias("price"))
        .join(weights, "category_id")
    )
    items = cut_lineage(items, "item-months")
    counts = items.groupBy("category_id", "month").agg(F.count(F.lit(1)).alias("n"))
    fact = F.struct("month", (F.col("weight") / F.col("n")).alias("w"), F.ln("price").alias("y"))
    lists = items.join(counts, ["category_id", "month"]).groupBy("category_id", "product_id").agg(F.collect_list(fact).alias("facts"))
    sums = lists.select("facts").mapInArrow(series_math.effect_sums(months), "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total"))
    priced = {r["month"]: r["items"] for r in items.groupBy("month").agg(F.count(F.lit(1)).alias("items")).collect()}
    if not priced:
        raise ValueError("month effects: no item price is left")
    totals = np.zeros(months * months + months)
    for row in sums.collect():  # months squared, whatever the number of items
        totals[row["slot"]] = row["total"]
    effects = series_math.month_effects(totals[: months * months].reshape(months, months), totals[months * months :], min(priced))
    place = lambda m: start.replace(year=start.year + (start.month - 1 + m) // 12, month=(start.month - 1 + m) % 12 + 1, day=1)
    rows = [(place(m), n, 100 * float(np.exp(effects[m])) if m in effects else None) for m, n in sorted(priced.items())]
    return spark.createDataFrame(rows, "time_period_month date, items bigint, cpi_index_month double")


def category_prices_in_force(
    spark: SparkSession, data_dir: str, start: agg.DateLike = agg.REPORT_WINDOW[0], end: agg.DateLike = agg.REPORT_WINDOW[1]
) -> DataFrame:
    """Mean price per day and category from each item's latest price so far.

    An observation changes its category's sum and number of items from that day on.
    Running sums over these changes give each day's mean, so no price is copied to
    the days on which it holds.
    """
    first, last = agg.check_window(start, end)
    item = ["category_id", "product_id"]
    prices = read_table(spark, data_dir, "price_store").where(usable() & (F.col("date") <= last))
    days = prices.groupBy(*item, "date").agg(F.avg("price").alias("price"))
    before = F.lag("price").over(Window.partitionBy(*item).orderBy("date"))
    changes = days.withColumn("before", before).groupBy("category_id", F.greatest("date", F.lit(first)).alias("date")).agg(
        F.sum(F.col("price") - F.coalesce("before", F.lit(0.0))).alias("price"), F.count_if(F.col("before").isNull()).alias("items")
    )
    in_order = Window.partitionBy("category_id").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), F.lit(last))
    held = changes.select("category_id", "date", until.alias("until"), F.sum("items").over(in_order).alias("items"), F.sum("price").over(in_order).alias("total"))
    return held.select(
        F.explode(F.sequence("date", "until")).alias("date"), "category_id", "items", (F.col("total") / F.col("items")).alias("avg_price")
    )


def category_price_breaks(spark: SparkSession, data_dir: str, penalty: float = 3.0) -> DataFrame:
    """Spans of dates between which a category's price level shifts.

    A task sees one category's daily means, at most one row per calendar day.
    """
    prices = read_table(spark, data_dir, "price_store").where(usable() & F.col("category_id").isNotNull())
    days = prices.groupBy("category_id", "date").agg(F.avg("price").alias("price"))
    schema = "category_id string, first_date date, last_date date, days bigint, level double"
    return days.groupBy("category_id").applyInPandas(series_math.segment_batches(penalty), schema)


def price_sample(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """``size`` stored prices per category, with estimates that add up to the total of any part.

    Priority sampling: each row gets a random share u from a hash, and the largest
    values of price / u are drawn.  The next largest one is the threshold; a drawn price
    below it stands for that much.  Every task first keeps its own largest ones, so
    a large category is never gathered.
    """
    columns = [c.split()[0] for c in SCHEMAS["price_store"].split(", ")]
    rows = read_table(spark, data_dir, "price_store").where(usable()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_times"))
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    draw = F.xxhash64(*columns, "_copy", F.lit(seed))
    share = (F.pmod(draw, F.lit(1 << 52)) + 1) / float(1 << 52)
    ranked = copies.withColumns({"_draw": draw, "_priority": F.col("price") / share, "_part": F.pmod(draw, F.lit(61))})
    largest = [F.desc("_priority"), "_draw"]
    for keys in (["category_id", "_part"], ["category_id"]):
        ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*largest))).where(F.col("_rank") <= size + 1)
    threshold = F.max(F.when(F.col("_rank") == size + 1, F.col("_priority"))).over(Window.partitionBy("category_id"))
    drawn = ranked.withColumn("estimate", F.greatest("price", threshold)).where(F.col("_rank") <= size)
    return drawn.select(*columns, "estimate")


def cpi_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly index as it stood at the end of every month in which prices were loaded.

    The prices are summed once per month of load.  Those sums, not the prices, are then
    added up for each vintage that knows them.
    """
    prices, categories = read_table(spark, data_dir, "price_store"), read_table(spark, data_dir, "category_tree")
    prices = prices.withColumn("loaded", F.trunc(F.to_date("loaded_at"), "month"))
    vintages = prices.select(F.sort_array(F.collect_set("loaded")).alias("months")).first()["months"]  # one per calendar month
    sums = agg.window_sums(prices, "month", keys=("loaded",))
    known = F.filter(F.array(*[F.lit(v) for v in vintages]).cast("array<date>"), lambda v: v >= F.col("loaded"))
    spread = sums.withColumn("vintage", F.explode(known))
    totals = spread.groupBy("vintage", "time_period", "category_id").agg(
        *[F.sum(c).alias(c) for c in ("r_sum", "r_count", "r_rows", "b_sum", "b_count", "b_rows")]
    )
    terms = idx.terms_with_weights(agg.periods_with_base(totals, keys=("vintage",)), wts.category_weights(categories))
    series = cut_lineage(idx.weighted_index(terms, "time_period", keys=["vintage"]), "cpi-vintages")
    rebased = idx.rebase(series, "time_period", "cpi_index_month", keys=["vintage"])
    return rebased.select("vintage", F.col("time_period").alias("time_period_month"), "cpi", "cpi_index_month")
