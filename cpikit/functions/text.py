"""Missing-value handling for text fields of delivered price files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that count as missing, as the common CSV readers treat them:
# the empty string plus the usual NA spellings.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def is_missing(col: Column | str) -> Column:
    """True when the text is null or exactly one of ``MISSING_TOKENS``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """The text itself, or null when it is a missing token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_missing(c), c)
