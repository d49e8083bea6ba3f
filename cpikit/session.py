"""Session helpers: shared work folders and lineage cuts.

Jobs that materialise intermediate tables write them below the folder the
cluster names in ``spark.checkpoint.dir``, which must be storage that every
executor can reach.  When a session has none configured we fall back to a
folder below ``spark.sql.warehouse.dir`` (also shared by convention), so the
jobs never write to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"

#: Paths of the intermediate tables made inside the current ``temporary_tables`` block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure Spark checkpoints there."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_cpikit_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cpikit-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a parquet table in the shared checkpoint folder and read it back.

    Used for small intermediate results (one row per period and category, or
    per file) that several later actions read: the expensive scan and
    aggregation run once, the result survives executor loss, and the planner
    sees the real file sizes when it decides which joins to broadcast.

    The table stays on disk, because the returned DataFrame reads it, unless a
    :func:`temporary_tables` block is open.  So it is compressed with zstd, which
    takes less room than Spark's default.
    """
    path = work_path(df.sparkSession, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that :func:`cut_lineage` writes inside the block when it ends.

    Write, show or collect results before the end; a DataFrame that reads a
    deleted table fails afterwards.  Only tables of the same thread count, so
    that streams running side by side keep theirs.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(hadoop).delete(folder, True)
