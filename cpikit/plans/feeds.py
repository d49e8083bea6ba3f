"""Jobs over delivered price data: raw feed rows and delivered CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cpikit.functions.dates import format_date, parse_date
from cpikit.operators import asof, cleaning, quality
from cpikit.operators import weights as wts
from cpikit.plans import cpi
from cpikit.plans.price_store import ROW_KEYS, STORE_COLUMNS, load_price_store
from cpikit.session import cut_lineage, work_path
from cpikit.sources import feed_files as ff
from cpikit.sources import sinks
from cpikit.sources.feed_codec import REQUIRED
from cpikit.sources.tables import read_table, readable_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- feed rows


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows")


def clean_feed_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean raw text rows into typed observations; write them and count kept and dropped rows.

    The output is a parquet table with the date as ``yyyy-MM-dd`` text.  The kept and
    dropped counts are observed metrics of its write, and the returned DataFrame reads
    it, so the feed is cleaned and written exactly once.
    """
    raw = _feed_rows(spark, data_dir)
    counts = Observation("clean_feed_rows")
    observed = cleaning.annotate(raw).observe(
        counts,
        F.count_if(F.col("reject_reason").isNull()).alias("kept"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("dropped"),
    )
    path = output_dir or work_path(spark, "clean_feed_rows")
    written = cleaning.kept(observed, ROW_KEYS).withColumn("date", format_date("date"))
    sinks.refuse_self_overwrite(written, path)
    written.write.mode("overwrite").parquet(path)
    log.info("clean_feed_rows: %s", counts.get)
    return spark.read.schema(written.schema).parquet(path).withColumn("date", F.col("date").cast("date"))


def price_row_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows that cleaning drops, with the first rule each breaks; writes the quarantine table."""
    rejected = cleaning.rejects(cleaning.annotate(_feed_rows(spark, data_dir)))
    path = quarantine_path or work_path(spark, "price_row_rejects")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ROW_KEYS, F.col("reject_reason").alias("reason"))


def parse_change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text mapped to the date it denotes, or null."""
    texts = read_table(spark, data_dir, "feed_rows").select("change_date").where(F.col("change_date").isNotNull())
    return texts.distinct().select("change_date", parse_date("change_date").alias("date"))


def load_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days cleaned observations reach the loader after their date."""
    return quality.load_lag(cleaning.clean(_feed_rows(spark, data_dir), ROW_KEYS))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines present more than once, identical in every column."""
    raw = read_table(spark, data_dir, "feed_rows")
    return quality.exact_duplicates(raw, raw.columns, keep=ROW_KEYS)


def redelivered_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, with the sizes of the first and last delivery."""
    return quality.deliveries(read_table(spark, data_dir, "feed_rows"))


def loaded_store(raw: DataFrame) -> DataFrame:
    """Cleaned rows of the newest delivery of every file (store columns)."""
    cleaned = cleaning.clean(raw, ROW_KEYS)
    return cleaning.keep_latest(cleaned, cleaning.latest_deliveries(raw)).select(*STORE_COLUMNS)


def feed_to_cpi_monthly(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Raw feed rows to the monthly index: clean, keep latest deliveries, store, index."""
    store = load_price_store(spark, data_dir, store_path)
    if store.isEmpty():
        raise ValueError("no feed row survived cleaning")
    categories = read_table(spark, data_dir, "category_tree")
    return cpi.index_series(store, categories, "month")


def feed_vs_store_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned feed price paired with the same product's stored price on the nearest date.

    Both sides are first reduced to distinct (product, date) keys, the store
    side with its mean price, so the as-of windows see at most one row per
    product and calendar day on each side.  The result is joined back to the
    feed rows on (product, date); adaptive execution splits a skewed key.
    """
    feed = cleaning.clean(read_table(spark, data_dir, "feed_rows"), ROW_KEYS)
    store = quality.without_nan(read_table(spark, data_dir, "price_store")).where(F.col("price").isNotNull())
    store_days = store.groupBy("product_id", F.col("date").alias("store_date")).agg(
        F.avg("price").alias("store_price")
    )
    keys = feed.select("product_id", "date").distinct()
    nearest = asof.asof_nearest(keys, store_days, "date", "store_date", by=["product_id"])
    return feed.join(nearest, ["product_id", "date"], "left").select(
        "file_name", "line_no", "product_id", "date", "price", "store_date", "store_price"
    )


# ---------------------------------------------------------------- delivered files


def _feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def _csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ff.csv_files(_feed_files(spark, data_dir))


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files (suffix in any letter case) with their sizes."""
    return _csv_files(spark, data_dir).select("file_id", "path", "length")


def detect_feed_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file labelled with an encoding that decodes all of it."""
    facts = ff.encoding_facts(_feed_files(spark, data_dir))
    return facts.select("file_id", "path", "encoding", "has_bom", "lossy")


def guess_encoding_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical guess from the first 10,000 bytes; below 0.7 confidence, GB18030."""
    return ff.guess_by_prefix(_feed_files(spark, data_dir))


def feed_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header lines of the delivered files and whether they carry the required columns."""
    facts = ff.encoding_facts(_feed_files(spark, data_dir)).where(F.col("header").isNotNull())
    names = F.split(F.col("header"), ",", -1)
    has_required = F.forall(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: F.array_contains(names, c))
    return facts.groupBy("header").agg(F.count(F.lit(1)).alias("files")).withColumn("has_required", has_required)


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records of every readable delivered file, matched by header name."""
    return ff.records(ff.parsed(_feed_files(spark, data_dir)))


def clean_records(records: DataFrame) -> DataFrame:
    """Parsed file records cleaned by the feed-row rules, with their file id and path."""
    return cleaning.clean(records, ["file_id", "path"]).select(
        "file_id", "path", "product_id", "category_id", "name", "price", "date"
    )


def file_status(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per file: status, records and the records kept by cleaning."""
    kept = cleaned.groupBy("file_id").agg(F.count(F.lit(1)).alias("kept"))
    return ff.statuses(parsed).join(kept, "file_id", "left").select(
        "file_id", "path", "status", "records", F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept")
    )


def parse_and_clean(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and clean the files' CSV text in one pass, written once: ``(status per file, cleaned prices)``."""
    rows = cleaning.annotate(ff.parsed(files))
    # The status rows (record_no 0) pass through cleaning.
    rows = rows.withColumn("reject_reason", F.when(F.col("record_no") > 0, F.col("reject_reason")))
    staged = cut_lineage(cleaning.kept(rows, ["file_id", "path", "status", "records", "record_no"]), "feed_file_prices")
    cleaned = staged.where(F.col("record_no") > 0).drop("status", "records", "record_no")
    return file_status(staged, cleaned), cleaned


def feed_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered CSV file: processed or skipped, records found and kept."""
    return parse_and_clean(_csv_files(spark, data_dir))[0]


def summary_frame(status: DataFrame) -> DataFrame:
    """One row: files seen, files processed (even if all their records were dropped), rows kept."""
    return status.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "processed").alias("processed"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("kept"),
    )


def summarise(status: DataFrame) -> dict:
    """:func:`summary_frame` as a dict (one small row to the driver)."""
    return summary_frame(status).first().asDict()


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a consolidation run; fails when no file was processed."""
    summary = cut_lineage(summary_frame(feed_file_status(spark, data_dir)), "ingest_summary")
    if summary.first()["processed"] == 0:
        raise ValueError("no delivered file could be processed")
    return summary


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the product and category tables; fails when either cannot be read."""
    products = readable_table(spark, data_dir, "product_catalog")
    categories = readable_table(spark, data_dir, "category_tree")
    count = F.count(F.lit(1)).alias("rows")
    return products.agg(count).select(F.lit("product_catalog").alias("table_name"), "rows").unionByName(
        categories.agg(count).select(F.lit("category_tree").alias("table_name"), "rows")
    )


def consolidate_feed_prices(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every delivered CSV file decoded, parsed, cleaned and unioned into one price table.

    Checks both dimension tables first, writes a status row per file, the
    cleaned prices (CSV with header) and the category table with nulls filled
    as -1 to a new path, and fails when no file yields usable rows.
    """
    return consolidate(spark, _csv_files(spark, data_dir), data_dir, output_dir)


def consolidate_feed_directory(
    spark: SparkSession, directory: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """As :func:`consolidate_feed_prices`, for a folder of delivered ``*.csv`` files.

    ``data_dir`` holds the product and category tables.
    """
    return consolidate(spark, ff.read_feed_directory(spark, directory), data_dir, output_dir)


def consolidate(spark: SparkSession, files: DataFrame, data_dir: str, output_dir: str | None) -> DataFrame:
    """The consolidation run over a DataFrame of delivered files (``file_id, path, content``...)."""
    readable_table(spark, data_dir, "product_catalog")
    categories = readable_table(spark, data_dir, "category_tree")
    status, cleaned = parse_and_clean(files)
    status = cut_lineage(status, "feed_file_status")
    summary = summarise(status)
    log.info("consolidate: %d files, %d processed, %d price rows kept",
             summary["files"], summary["processed"], summary["kept"])
    if summary["processed"] == 0:
        raise ValueError("no delivered file yields a usable price table")
    out = (output_dir or work_path(spark, "consolidate_feed_prices")).rstrip("/")
    status.write.mode("overwrite").parquet(f"{out}/file_status")
    sinks.write_csv(cleaned.drop("file_id", "path"), f"{out}/price")
    sinks.write_csv(wts.fill_nulls(categories), f"{out}/categories_filled")
    return cleaned


def newest_deliveries(files: DataFrame) -> DataFrame:
    """``file_id`` of the newest delivery of every path (latest modified, then larger id)."""
    return files.groupBy("path").agg(F.max_by("file_id", F.struct("modified", "file_id")).alias("file_id"))


def files_to_cpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files to the monthly index in one run.

    Decode, parse and clean every delivered CSV file, keep the newest
    delivery of each path (a folder of files holds only the last copy of a
    name), and compute the monthly index over the resulting prices.  Fails
    when no file yields rows or no category joins.
    """
    files = _csv_files(spark, data_dir)
    prices = parse_and_clean(files)[1].join(newest_deliveries(files).select("file_id"), "file_id", "left_semi")
    if prices.isEmpty():
        raise ValueError("no delivered file yields a usable price row")
    categories = read_table(spark, data_dir, "category_tree")
    return cpi.index_series(prices, categories, "month")


def transcode_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, target_encoding: str = "utf-8"
) -> DataFrame:
    """Re-encode every delivered CSV file (to UTF-8 by default) under its own name; report encoding and loss.

    Where a path was delivered more than once, the latest (by modification
    time, then file id) is the written file, and a newer delivery replaces the text
    of an older one.  The deliveries written by complete runs are listed in
    ``<output_dir>-deliveries`` and not decoded again.  After a run that stopped half way,
    files that already hold their text are left as they are.
    """
    out = output_dir or work_path(spark, "transcode_feed_files")
    return transcode(_csv_files(spark, data_dir), out, target_encoding)


def transcode_feed_directory(
    spark: SparkSession, directory: str, output_dir: str, target_encoding: str = "utf-8"
) -> DataFrame:
    """As :func:`transcode_feed_files`, for a folder of delivered ``*.csv`` files."""
    return transcode(ff.read_feed_directory(spark, directory), output_dir, target_encoding)


def refuse_name_clashes(files: DataFrame) -> None:
    """Raise when files of different folders would be written under one name."""
    name = F.regexp_extract("path", r"([^/]*)$", 1).alias("name")
    clashes = files.groupBy(name).agg(F.min("path").alias("a"), F.max("path").alias("b")).where("a <> b").head(5)
    if clashes:
        raise ValueError("files share a name: " + "; ".join(f"{c['a']} and {c['b']}" for c in clashes))


def transcode(files: DataFrame, output_dir: str, target_encoding: str = "utf-8") -> DataFrame:
    """Write the newest delivery of each name to ``output_dir``; report every file, decoded as it is read."""
    spark, record = files.sparkSession, f"{output_dir.rstrip('/')}-deliveries"
    newest = newest_deliveries(files)
    refuse_name_clashes(newest)
    sinks.make_folder(spark, record)
    written = spark.read.schema("file_id bigint, target string, encoding string, run timestamp").parquet(record)
    # Of each name the delivery that was written last is in place.
    current = written.groupBy("target").agg(F.max_by(F.struct("file_id", "encoding"), "run").alias("last"))
    done = current.where(F.col("last.encoding") == target_encoding).select("last.file_id")
    to_write = files.join(newest.select("file_id"), "file_id", "left_semi").join(done, "file_id", "left_anti")
    manifest = ff.write_texts(ff.decoded(to_write), output_dir, target_encoding)
    manifest.select("file_id", "target", F.lit(target_encoding).alias("encoding"), F.current_timestamp().alias("run")).write.mode("append").parquet(record)
    log.info("transcode: newest deliveries of all names are in %s", output_dir)
    return ff.decoded(files).select("file_id", "path", F.col("encoding").alias("source_encoding"), "lossy", "text")


def preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection check: up to three product rows with status ``has_data``, or ``empty``.

    Only the limited rows reach the driver; a failed read raises.
    """
    products = readable_table(spark, data_dir, "product_catalog")
    cols = ["product_id", "category_id", "name"]
    sample = products.select(*cols).limit(3)
    schema = "product_id string, category_id string, name string, status string"
    rows = sample.collect()
    if not rows:
        return spark.createDataFrame([(None, None, None, "empty")], schema)
    return spark.createDataFrame([(*r, "has_data") for r in rows], schema)


def fill_category_nulls(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The category table with every null text field as ``-1``, written as CSV to a new path."""
    filled = wts.fill_nulls(read_table(spark, data_dir, "category_tree"))
    sinks.write_csv(filled, output_path or work_path(spark, "categories_filled"))
    return filled
