"""Streams of stored price rows: running sums, the live index and report, de-duplication.

The running sums are a streaming aggregation keyed by (date, category); its
state holds one row per key, bounded by calendar days times categories, not
by the number of price rows, so late rows of any age update their old date
and no watermark is needed to keep the state small.  The monthly or daily
index and the combined report are recomputed from those sums after each
batch, which is cheap for the same reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cpikit.operators import aggregates as agg
from cpikit.operators.quality import PRICE_COLUMNS
from cpikit.plans import cpi
from cpikit.sources import sinks
from cpikit.sources.tables import SCHEMAS
from cpikit.streaming.common import latest_versions, publish_version, read_published, run

log = logging.getLogger(__name__)

SUM_KEYS = ["date", "category_id"]
SUM_COLUMNS = ["date", "category_id", "price_sum", "price_count", "row_count"]
SUMS_TABLE = (
    "date date, category_id string, price_sum double, price_count bigint, row_count bigint, "
    "month string, batch bigint"
)
REPORT_TABLE = (
    "time_period_day date, cpi_x double, cpi_index_day double, time_period_month date, cpi_y double, "
    "cpi_index_month double"
)


def start_daily_sums(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain per-date, per-category sums and counts in a month-partitioned table.

    A batch writes one file for each month it touches: a month has at most one
    row per day and category, so one task can hold it.
    """
    sums = agg.daily_sums(stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        by_month = batch.select(*SUM_COLUMNS).repartition(F.date_format("date", "yyyy-MM"))
        sinks.write_batch_by_month(by_month, table_path, batch_id)

    writer = sums.writeStream.outputMode("update").foreachBatch(upsert)
    return run(writer, checkpoint, available_now, processing_time)


def read_daily_sums(spark: SparkSession, table_path: str) -> DataFrame:
    """The current sums: the newest version of every (date, category) key."""
    return latest_versions(spark.read.schema(SUMS_TABLE).parquet(table_path), SUM_KEYS).select(*SUM_COLUMNS)


def start_cpi_index(
    stream: DataFrame,
    categories: DataFrame,
    index_path: str,
    checkpoint: str,
    granularity: str = "day",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the monthly or daily index current: publish a new index version after every batch.

    The stream keeps one running sum per date and category and hands all of
    them to each batch, so a batch costs the same however many came before.
    Each batch's index is written under ``version=<batch id>``; readers take
    the newest version, so a half-written publication is never visible and
    a replayed batch rewrites its own version.  Monthly means are summed from
    the daily sums, not averaged from daily means.
    """
    sums = agg.daily_sums(stream)
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        terms = cpi.index_terms_from_sums(batch.select(*SUM_COLUMNS), categories, granularity)
        publish_version(cpi.series_from_terms(terms, granularity), index_path, batch_id)
        log.info("%s index version %d published", granularity, batch_id)

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, available_now, processing_time)


def start_cpi_daily(
    stream: DataFrame,
    categories: DataFrame,
    index_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the daily index current (see :func:`start_cpi_index`)."""
    return start_cpi_index(stream, categories, index_path, checkpoint, "day", available_now, processing_time)


def start_cpi_report(
    stream: DataFrame,
    categories: DataFrame,
    report_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the combined day/month report current as stored prices arrive.

    After each batch, both series are recomputed
    from the running sums (monthly means are summed from the daily sums, not averaged
    from daily means) and the nearest-month report is published as a new
    ``version``.
    """
    sums = agg.daily_sums(stream)
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = batch.select(*SUM_COLUMNS).persist()
        monthly = cpi.series_from_terms(cpi.index_terms_from_sums(current, categories, "month"), "month")
        daily = cpi.series_from_terms(cpi.index_terms_from_sums(current, categories, "day"), "day")
        publish_version(cpi.combine_series(monthly, daily), report_path, batch_id)
        current.unpersist()

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, available_now, processing_time)


def read_published_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The newest published combined report."""
    return read_published(spark, report_path, REPORT_TABLE)


def read_published_index(spark: SparkSession, index_path: str, granularity: str = "day") -> DataFrame:
    """The newest published index of a granularity."""
    g = cpi.check_granularity(granularity)
    return read_published(spark, index_path, f"time_period_{g} date, cpi double, cpi_index_{g} double")


def start_dedup(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Emit each distinct price row once, however late a copy of it arrives.

    Each batch drops its own repeated rows and those that earlier batches have
    written.  Equal rows share their load time, and the table is partitioned by
    month of load, so a batch is compared only with the months it holds and,
    within them, with the row groups that overlap its span of load times: the
    table itself is the memory, and no streaming state grows with the history.
    A replayed batch ignores and rewrites its own files.
    """
    spark = stream.sparkSession

    def append_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*PRICE_COLUMNS).distinct().withColumn("load_month", F.date_format("loaded_at", "yyyy-MM")).persist()
        spans = rows.groupBy("load_month").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        spans = spans.collect()  # at most one per calendar month
        if spans:
            known = _emitted(spark, out_path).where(F.col("batch") < batch_id)
            known = known.where(_loaded_within([s for s in spans if s["load_month"]])).alias("k")
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in PRICE_COLUMNS]
            (
                rows.alias("n").join(known, same, "left_anti")
                .withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
                .hint("rebalance", "load_month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_month", "batch")
                .parquet(out_path)
            )
        rows.unpersist()

    return run(stream.writeStream.foreachBatch(append_new), checkpoint, available_now, processing_time)


def _loaded_within(spans: list[Row]) -> Column:
    """Rows of the months in ``spans``, between the first and last load of all, or without a load time."""
    if not spans:
        return F.col("loaded_at").isNull()
    ends = min(s["first"] for s in spans), max(s["last"] for s in spans)
    first, last = (F.lit(end.isoformat(" ")).cast("timestamp_ntz") for end in ends)
    month = F.col("load_month").isin([s["load_month"] for s in spans]) | F.col("load_month").isNull()
    return month & (F.col("loaded_at").between(first, last) | F.col("loaded_at").isNull())


def _emitted(spark: SparkSession, out_path: str) -> DataFrame:
    sinks.make_folder(spark, out_path)
    return spark.read.schema(f"{SCHEMAS['price_store']}, load_month string, batch bigint").parquet(out_path)


def read_dedup(spark: SparkSession, out_path: str) -> DataFrame:
    """The distinct price rows emitted so far."""
    return _emitted(spark, out_path).select(*PRICE_COLUMNS)


def compact_daily_sums(spark: SparkSession, table_path: str, target: str) -> DataFrame:
    """Rewrite the running sums with one row per key (the newest version), by month."""
    current = read_daily_sums(spark, table_path)
    sinks.replace_when_complete(current, target, lambda df, p: sinks.write_by_month(df, p))
    return sinks.read_by_month(spark, target, current.schema).select(*SUM_COLUMNS)
