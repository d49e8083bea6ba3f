"""Nearest as-of join built from windows.

Spark has no public as-of join operator, and pairing every left row with
every right row of its group would grow quadratically.  Instead both sides
are stacked into one frame ordered by the join key; one window running
forwards finds the latest right row at or before each left key, one running
backwards the earliest right row at or after it, and the closer of the two
wins (ties go to the earlier right row).  Right rows sort before left rows
on equal keys, so an exact match counts as distance zero.  Each right row is
carried as one struct, so a null payload value is never filled in from a
different right row.

Partitioning by ``by`` keeps each group in its own window partition.  Callers
should pass distinct keys per group (for example one row per product and
date), which bounds a partition by the number of distinct dates, not by the
number of observations, even for a group that holds a large share of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: list[str] | None = None,
    key_type: str = "date",
) -> DataFrame:
    """Left as-of join: each left row gets the right row nearest in ``*_on``.

    Returns every left column followed by every right column (right
    ``by`` columns dropped).  Right columns are null for a left row whose
    group has no right row or whose key is null; right rows with a null key
    never match.  ``key_type`` is ``"date"`` (distance in days) or
    ``"number"``.
    """
    by = by or []
    lcols = list(left.columns)
    rcols = [c for c in right.columns if c not in by]
    key = "_asof_key"
    side = "_asof_side"  # 0 = right, 1 = left: right rows first on equal keys

    l_part = left.select(
        *[F.col(b) for b in by],
        F.col(left_on).alias(key),
        F.lit(1).alias(side),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*rcols)).schema[0].dataType).alias("_r"),
    )
    r_part = right.where(F.col(right_on).isNotNull()).select(
        *[F.col(b) for b in by],
        F.col(right_on).alias(key),
        F.lit(0).alias(side),
        F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in rcols]).alias("_r"),
    )
    stacked = l_part.unionByName(r_part)

    def ordered(*cols):
        spec = Window.partitionBy(*by).orderBy(*cols) if by else Window.orderBy(*cols)
        return spec.rowsBetween(Window.unboundedPreceding, 0)

    back = ordered(F.col(key).asc(), F.col(side).asc())
    fwd = ordered(F.col(key).desc(), F.col(side).asc())
    rkey = F.struct(F.col(key).alias("k"), F.col("_r").alias("r"))
    right_key = F.when(F.col(side) == 0, rkey)

    with_candidates = stacked.select(
        "*",
        F.last(right_key, ignorenulls=True).over(back).alias("_prev"),
        F.last(right_key, ignorenulls=True).over(fwd).alias("_next"),
    ).where(F.col(side) == 1)

    if key_type == "date":
        d_prev = F.datediff(F.col(key), F.col("_prev.k"))
        d_next = F.datediff(F.col("_next.k"), F.col(key))
    else:
        d_prev = F.col(key) - F.col("_prev.k")
        d_next = F.col("_next.k") - F.col(key)
    chosen = (
        F.when(F.col(key).isNull(), F.lit(None))
        .when(F.col("_prev").isNull(), F.col("_next.r"))
        .when(F.col("_next").isNull(), F.col("_prev.r"))
        .when(d_prev <= d_next, F.col("_prev.r"))
        .otherwise(F.col("_next.r"))
    )
    return with_candidates.select(
        *[F.col("_l").getField(c).alias(c) for c in lcols],
        *[chosen.getField(c).alias(c) for c in rcols],
    )
