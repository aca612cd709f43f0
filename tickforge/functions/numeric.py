"""Rounding and storage casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
METRIC_TYPE = "decimal(10,4)"
# A valid price rounds to an absolute value below this bound (the largest DECIMAL(10,2) is
# 99,999,999.99).
PRICE_LIMIT = 100000000.0
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_price(col: Column) -> Column:
    """Store a price: half away from zero at 2 decimals, judged on the double's decimal text.

    Spark's double-to-decimal cast reads the double through its shortest decimal form and
    rounds half up, which is the rule stored prices follow.  Out-of-range values become NULL.
    """
    return col.try_cast(PRICE_TYPE)


def to_metric(col: Column) -> Column:
    """Store a metric: half away from zero at 4 decimals; NULL when it does not fit."""
    return col.try_cast(METRIC_TYPE)


def number_or_null(text: Column, kind: str) -> Column:
    """Read decimal text as a number; anything else (``NaN``, ``12d``, ``Infinity``) is NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(kind))


def round_half_even(col: Column, places: int = 4) -> Column:
    """Round to ``places`` decimals with ties to the even digit: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def finite_or_null(col: Column) -> Column:
    """Turn NaN and infinities into NULL."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def format_percent(col: Column) -> Column:
    """A percentage as text with two decimals, such as ``12.34%``."""
    return F.format_string("%.2f%%", col)
