"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from cpikit.functions.dates import DATE_FORMATS, format_date, parse_date, period_start
from cpikit.functions.numbers import nan_to_null, parse_decimal, price_relative
from cpikit.functions.text import MISSING_TOKENS, is_missing, null_if_missing

__all__ = [
    "DATE_FORMATS",
    "format_date",
    "MISSING_TOKENS",
    "is_missing",
    "nan_to_null",
    "null_if_missing",
    "parse_date",
    "parse_decimal",
    "period_start",
    "price_relative",
]
