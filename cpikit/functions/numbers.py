"""Strict number parsing and the price-relative arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional surrounding spaces, optional sign, digits
# with an optional fraction, optional exponent.  Thousands separators,
# currency symbols and words (NaN, Infinity) do not match.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN turned into null (null stays null)."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def price_relative(avg_price: Column | str, base_price: Column | str) -> Column:
    """``100 * avg / base``; null when either side is null or base is 0."""
    return F.try_divide(_col(avg_price), _col(base_price)) * F.lit(100.0)
