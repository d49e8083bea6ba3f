"""The lasting price store: cleaned feed rows that are replaced file by file.

``<store>/rows`` holds the cleaned rows, partitioned by month of date and by
load.  ``<store>/deliveries`` holds one row per file and load with what the
load changed; it is renamed into place last, so a load counts completely or not
at all.  Readers take, per file, the rows of its newest counting delivery.  A
load therefore reads only the new deliveries and the small delivery table, and
never rewrites stored prices; ``compact`` does, when superseded rows have piled up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpikit.operators import cleaning
from cpikit.session import work_path
from cpikit.sources import sinks
from cpikit.sources.large_csv import read_large_csv
from cpikit.sources.tables import read_table

ROW_KEYS = ["file_name", "line_no", "loaded_at"]
STORE_COLUMNS = ["file_name", "line_no", "product_id", "category_id", "name", "price", "date", "loaded_at"]
ROWS = (
    "file_name string, line_no bigint, product_id string, category_id string, name string, price double, "
    "date date, loaded_at timestamp_ntz, month string, load string"
)
DELIVERIES = (
    "file_name string, action string, loaded_at timestamp_ntz, rows_removed bigint, rows_added bigint, load string"
)


def _deliveries(spark: SparkSession, path: str) -> DataFrame:
    sinks.make_folder(spark, f"{path}/deliveries")
    return spark.read.schema(DELIVERIES).parquet(f"{path}/deliveries")


def _current(deliveries: DataFrame) -> DataFrame:
    """Per file its counting delivery: the latest ``loaded_at``, then the latest load."""
    newest = F.max_by(F.struct("loaded_at", "load", "rows_added"), F.struct("loaded_at", "load")).alias("d")
    return deliveries.where("action <> 'ignored'").groupBy("file_name").agg(newest).select("file_name", "d.*")


def load(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Merge raw feed rows into the store and return what changed per file.

    Of every file only the newest delivery in ``raw`` is loaded.  ``action`` is
    ``added`` for a file new to the store, ``replaced`` when the delivery is not
    older than the stored one (all stored rows of the file leave, even if no new
    row survives cleaning), else ``ignored``.
    """
    known = _deliveries(spark, path)
    last = known.agg(F.max("load")).first()[0]
    name = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:8]}"
    stored = _current(known).select("file_name", F.col("loaded_at").alias("_stored_at"), F.col("rows_added").alias("_stored"))
    action = (
        F.when(F.col("_stored_at").isNull(), F.lit("added"))
        .when(F.col("loaded_at") >= F.col("_stored_at"), F.lit("replaced"))
        .otherwise(F.lit("ignored"))
    )
    arrived = cleaning.latest_deliveries(raw).join(stored, "file_name", "left").withColumn("action", action)
    accepted = arrived.where("action <> 'ignored'").select("file_name", "loaded_at")
    rows = cleaning.keep_latest(cleaning.clean(raw, ROW_KEYS), accepted).select(*STORE_COLUMNS)
    sinks.append_load_by_month(rows, f"{path}/rows", name)

    written = spark.read.schema(ROWS).parquet(f"{path}/rows").where(F.col("load") == name)
    added = written.groupBy("file_name").agg(F.count(F.lit(1)).alias("_added"))
    changes = arrived.join(added, "file_name", "left").select(
        "file_name",
        "action",
        "loaded_at",
        F.when(F.col("action") == "replaced", F.col("_stored")).otherwise(0).cast("bigint").alias("rows_removed"),
        F.coalesce("_added", F.lit(0)).cast("bigint").alias("rows_added"),
    )
    sinks.write_then_rename(changes, f"{path}/deliveries/load={name}")
    return _deliveries(spark, path).where(F.col("load") == name).drop("load")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored prices: the rows of every file's counting delivery."""
    rows = spark.read.schema(ROWS).parquet(f"{path}/rows")
    current = _current(_deliveries(spark, path)).select("file_name", "load")
    return rows.join(current, ["file_name", "load"], "left_semi").select(*STORE_COLUMNS)


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the stored rows so that only each file's counting delivery is left; returns the stored prices.

    The records of all deliveries stay, so an older one that arrives later is still ignored.
    The old rows are moved aside to ``rows.previous-<id>`` once the new ones are complete.
    """
    current = _current(_deliveries(spark, path)).select("file_name", "load")
    rows = spark.read.schema(ROWS).parquet(f"{path}/rows").join(current, ["file_name", "load"], "left_semi")

    def write(df: DataFrame, target: str) -> None:
        df.hint("rebalance", "month").write.partitionBy("month", "load").parquet(target)

    sinks.replace_when_complete(rows, f"{path}/rows", write)
    return read(spark, path)


def load_price_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Load all cleaned feed rows into the price store; newer deliveries of a file replace older ones."""
    path = (store_path or work_path(spark, "price_store")).rstrip("/")
    load(spark, read_table(spark, data_dir, "feed_rows"), path)
    return read(spark, path)


def update_price_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Bring the price store up to date from ``feed_updates`` alone; returns what changed per file.

    A store that holds nothing yet is first filled from ``feed_rows``.
    """
    path = (store_path or work_path(spark, "price_store")).rstrip("/")
    if _deliveries(spark, path).isEmpty():
        load(spark, read_table(spark, data_dir, "feed_rows"), path)
    return load(spark, read_table(spark, data_dir, "feed_updates"), path)


def load_price_csv(spark: SparkSession, csv_path: str, output_path: str, encoding: str = "utf-8") -> DataFrame:
    """Clean one price CSV file of any size and write its prices by month to ``output_path``.

    Written as ``<data_dir>/price_store.parquet``, the table serves the index jobs.
    ``encoding`` is ``utf-8`` (with or without byte-order mark) or ``gb18030``.
    """
    cleaned = cleaning.clean(read_large_csv(spark, csv_path, encoding))
    sinks.write_by_month(cleaned, output_path)
    return sinks.read_by_month(spark, output_path, cleaned.schema)
