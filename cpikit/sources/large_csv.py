"""Read one CSV file of any size with many tasks.

Spark's own CSV reader takes a file with quoted line breaks as one piece.  Here the file
is divided at line feeds, which never lie inside a character of UTF-8 or GB18030, and
two passes over its lines find out which of them are inside quoted fields (see
``csv_ranges``).  The driver sees three values per byte range.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpikit.sources import csv_ranges, feed_codec

cloudpickle.register_pickle_by_value(csv_ranges)
cloudpickle.register_pickle_by_value(feed_codec)

FIELDS = ", ".join(f"{name} string" for name in feed_codec.REQUIRED)
ENCODINGS = ("utf-8", "gb18030")


def _header(lines: DataFrame, encoding: str) -> str:
    """The first record, which may span several lines; blank lines before it are skipped."""
    wanted = 1
    while True:
        found = [bytes(r["line"]) for r in lines.select("line").limit(wanted).collect()]
        inside, record = False, []
        for line in found:
            if record or line.strip(b"\r"):
                record.append(line)
                inside = csv_ranges.ends_inside(line, inside)
                if not inside:
                    return b"\n".join(record).removeprefix(feed_codec.BOM).decode(encoding).removesuffix("\r")
        if len(found) < wanted:
            raise ValueError("the file has no complete header")
        wanted *= 10


def read_large_csv(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """The records of one headered CSV file as text columns ``product_id`` to ``change_date``.

    Fields match header names in any order.  A missing column is an error.  Empty
    fields are null.  How Spark divides the file changes nothing.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, got {encoding!r}")
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))
    header = _header(lines, encoding)
    status, _ = feed_codec.parse(f"{header}\n" + "," * len(feed_codec.REQUIRED))
    if status == "missing_column":
        raise ValueError(f"{path!r} lacks one of the columns {', '.join(feed_codec.REQUIRED)}")
    outcomes = lines.mapInArrow(csv_ranges.outcome_batches, "start bigint, outside boolean, inside boolean, closes boolean").collect()  # one row per task
    states = csv_ranges.range_states([tuple(r) for r in outcomes])
    whole = lines.mapInArrow(csv_ranges.record_batches(states, header, encoding), FIELDS)
    if not any(owner is not None for owner in states.values()):
        return whole
    pieces = lines.mapInArrow(csv_ranges.piece_batches(states), "owner bigint, place bigint, piece binary")
    pieces = pieces.groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"))
    return whole.union(pieces.select("pieces").mapInArrow(csv_ranges.joined_batches(header, encoding), FIELDS))
