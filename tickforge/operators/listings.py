"""The sector listing: one company and sector per ticker.

The listing is a small CSV-shaped table (``COMPANY``, ``sector``, ``Symbol``) where ``Symbol`` is
``"<company>: <ticker>"``.  It may repeat rows, and a ticker may be listed with different companies
or sectors; the pair with the smallest sector, then the smallest company (NULL last, binary
order), is the one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.text import ticker_from_symbol


def listing_pairs(listings: DataFrame) -> DataFrame:
    """Distinct (ticker, company, sector) with the number of listing rows behind each.

    Grouping on the whole pair pre-aggregates repeated rows on the map side, so a ticker listed
    many times never moves as many rows through the shuffle.
    """
    return (listings
            .select(ticker_from_symbol(F.col("Symbol")).alias("ticker"),
                    F.col("COMPANY").alias("company"), F.col("sector"))
            .where(F.col("ticker").isNotNull())
            .groupBy("ticker", "company", "sector")
            .agg(F.count(F.lit(1)).alias("rows")))


def _preferred_pair() -> F.Column:
    # Struct comparison: a False null-flag sorts first, so non-NULL values win, then the smallest
    # value in binary order.
    return F.min(F.struct(F.col("sector").isNull().alias("sn"), F.col("sector").alias("s"),
                          F.col("company").isNull().alias("cn"), F.col("company").alias("c")))


def sector_map(listings: DataFrame) -> DataFrame:
    """One row per listed ticker: ticker, company, sector."""
    chosen = listing_pairs(listings).groupBy("ticker").agg(_preferred_pair().alias("p"))
    return chosen.select("ticker", F.col("p.c").alias("company"), F.col("p.s").alias("sector"))


def sector_map_conflicts(listings: DataFrame) -> DataFrame:
    """Tickers listed with at least two different (company, sector) pairs.

    ``variants`` counts the distinct pairs (NULL counts as a value), ``rows`` the listing rows,
    and ``chosen_sector`` is the sector ``sector_map`` keeps.
    """
    grouped = (listing_pairs(listings).groupBy("ticker")
               .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"),
                    _preferred_pair().alias("p")))
    return (grouped.where(F.col("variants") >= 2)
            .select("ticker", "variants", F.col("rows").cast("bigint").alias("rows"),
                    F.col("p.s").alias("chosen_sector")))
