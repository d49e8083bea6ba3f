"""Date parsing for feed text and period keys for the index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted observation-date layouts, tried in this order.  The time of day,
# when present, is dropped.
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd", "yyyy-M-d H:m:s", "yyyy/M/d H:m:s")

# The overall shapes those layouts may take; anything else is not a date even
# if a lenient parser would accept it.
_DASHED = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_SLASHED = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
_TIME = r"( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
_COMPACT = r"^[0-9]{8}$"

GRANULARITIES = ("month", "day")


def parse_date(col: Column | str, formats: tuple[str, ...] | None = None) -> Column:
    """Text to ``DateType``; bad input is null instead of an error.

    With the default layouts the shape of the text picks the one layout to
    try, so each row is parsed once and the result does not depend on row
    order.  Impossible calendar dates (``2026-02-30``, month 13) and times
    out of range give null.  A custom ``formats`` tuple is tried in order.
    """
    c = F.col(col) if isinstance(col, str) else col
    if formats is not None:
        return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats]).cast("date")

    def at(fmt: str) -> Column:
        return F.try_to_timestamp(c, F.lit(fmt))

    parsed = (
        F.when(c.rlike(_DASHED + "$"), at("yyyy-M-d"))
        .when(c.rlike(_SLASHED + "$"), at("yyyy/M/d"))
        .when(c.rlike(_COMPACT), at("yyyyMMdd"))
        .when(c.rlike(_DASHED + _TIME + "$"), at("yyyy-M-d H:m:s"))
        .when(c.rlike(_SLASHED + _TIME + "$"), at("yyyy/M/d H:m:s"))
    )
    return parsed.cast("date")


def format_date(col: Column | str) -> Column:
    """Date (or timestamp) to ``yyyy-MM-dd`` text, dropping any time of day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c.cast("date"), "yyyy-MM-dd")


def check_granularity(granularity: str) -> str:
    """Return ``granularity`` if it is ``month`` or ``day``; raise ``ValueError`` otherwise."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, got {granularity!r}")
    return granularity


def period_start(col: Column | str, granularity: str) -> Column:
    """The period key of a date: the month start for 'month', the date for 'day'."""
    c = F.col(col) if isinstance(col, str) else col
    if check_granularity(granularity) == "month":
        return F.trunc(c, "month")
    return c.cast("date")
