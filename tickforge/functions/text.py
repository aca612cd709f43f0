"""Ticker and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed from the edges of tickers and labels: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, tabs included (a character-set trim, far
    cheaper per row than a regular expression)."""
    return F.trim(col, F.lit(WHITESPACE))


def normalize_ticker(col: Column) -> Column:
    """Ticker as stored: edge white space removed, upper case.  NULL stays NULL; an all-blank
    ticker becomes the empty string, which validation rejects."""
    return F.upper(strip_space(col))


def ticker_from_symbol(symbol: Column) -> Column:
    """Ticker from a listing ``Symbol`` of the form ``"<company>: <ticker>"``.

    Takes the second colon-separated field, strips white space and upper-cases it.  NULL when the
    symbol has no colon or the field is empty.
    """
    field = F.get(F.split(symbol, ":"), 1)
    ticker = normalize_ticker(field)
    return F.when(ticker != "", ticker)


def label_key(col: Column) -> Column:
    """Case- and edge-space-insensitive form of a sector label, for comparisons."""
    return F.upper(strip_space(col))
