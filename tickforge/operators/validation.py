"""Validation, sector mapping and deduplication of raw bar records.

A raw record (``bar_records`` or a parsed YAML delivery) carries the ticker and date as text and
prices as doubles.  The load rules are:

* ``missing_ticker``: ticker NULL or empty after trimming;
* ``bad_date``: date NULL or not a valid bar date;
* ``missing_price``: open, high, low or close NULL or NaN;
* ``price_out_of_range``: a price whose absolute value rounded to 2 decimals is 1e8 or more;
* ``missing_volume``: volume NULL;
* ``unmapped_ticker``: a non-empty ticker absent from the sector map.

Valid, mapped records are deduplicated per (ticker, date): the greatest
(file_modified, source_file, record_index) wins, so repeated deliveries count once and a later
restatement replaces an earlier version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.dates import parse_bar_date
from tickforge.functions.numeric import PRICE_LIMIT
from tickforge.functions.text import label_key, normalize_ticker
from tickforge.operators.joins import sized_broadcast

Parser = Callable[[Column], Column]
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")
RULES = ("missing_ticker", "bad_date", "missing_price", "price_out_of_range",
         "missing_volume", "unmapped_ticker")


def _price_missing(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _price_out_of_range(c: str) -> F.Column:
    col = F.col(c)
    # Only values within a cent of the limit need the (costly) decimal rounding; the cheap
    # comparison comes first and short-circuits the rest.
    return (col.isNotNull() & ~F.isnan(col) & (F.abs(col) >= F.lit(PRICE_LIMIT - 0.01))
            & (F.abs(F.round(col, 2)) >= F.lit(PRICE_LIMIT)))


def with_rule_flags(records: DataFrame, parse: Parser = parse_bar_date) -> DataFrame:
    """Add ``bar_ticker``, ``bar_date`` and one boolean per rule that needs no sector map.

    ``parse`` turns the text in ``date`` into the bar's date, or its time for intraday bars."""
    ticker = normalize_ticker(F.col("ticker"))
    return records.withColumns({
        "bar_ticker": F.when(ticker != "", ticker),
        "bar_date": parse(F.col("date")),
    }).withColumns({
        "missing_ticker": F.col("bar_ticker").isNull(),
        "bad_date": F.col("bar_date").isNull(),
        "missing_price": _any(_price_missing(c) for c in PRICE_COLUMNS),
        "price_out_of_range": _any(_price_out_of_range(c) for c in PRICE_COLUMNS),
        "missing_volume": F.col("volume").isNull(),
    })


def _any(conditions) -> F.Column:
    result = None
    for cond in conditions:
        result = cond if result is None else (result | cond)
    return result


def usable_records(records: DataFrame, parse: Parser = parse_bar_date) -> DataFrame:
    """Records that pass every rule except the sector lookup, with normalised ticker and date."""
    flagged = with_rule_flags(records, parse)
    ok = ~(F.col("missing_ticker") | F.col("bad_date") | F.col("missing_price")
           | F.col("price_out_of_range") | F.col("missing_volume"))
    return flagged.where(ok)


def mapped_records(records: DataFrame, sectors: DataFrame, with_labels: bool = True,
                   parse: Parser = parse_bar_date) -> DataFrame:
    """Usable records whose ticker is in the sector map.

    Columns: ticker, date (date), open, high, low, close, volume, the record identity
    (file_modified, source_file, record_index) and, with ``with_labels``, the map's company and
    sector.
    """
    usable = usable_records(records, parse).select(
        F.col("bar_ticker").alias("ticker"), F.col("bar_date").alias("date"),
        *PRICE_COLUMNS, "volume", "file_modified", "source_file", "record_index")
    if with_labels:
        return usable.join(sized_broadcast(sectors.select("ticker", "company", "sector")), "ticker")
    return usable.join(sized_broadcast(sectors.select("ticker")), "ticker", "left_semi")


def latest_version(mapped: DataFrame) -> DataFrame:
    """One row per (ticker, date): the record with the greatest
    (file_modified, source_file, record_index).

    An aggregate rather than a window: partial aggregation collapses repeated copies on the map
    side, so a (ticker, date) delivered many times never gathers its copies in one task.
    """
    version = F.struct(
        F.col("file_modified").alias("m"), F.col("source_file").alias("f"),
        F.col("record_index").alias("i"), *[F.col(c) for c in PRICE_COLUMNS], F.col("volume"))
    best = mapped.groupBy("ticker", "date").agg(F.max(version).alias("v"))
    return best.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in PRICE_COLUMNS],
                       F.col("v.volume").alias("volume"))


def clean_bars(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """Validated, mapped and deduplicated bars: ticker, date, open, high, low, close, volume,
    company, sector.

    Records are first reduced to mapped tickers (a semi-join), deduplicated, and only then given
    the listing's company and sector, so the labels never travel through the shuffle.
    """
    latest = latest_version(mapped_records(records, sectors, with_labels=False))
    labels = sized_broadcast(sectors.select("ticker", "company", "sector"))
    return latest.join(labels, "ticker").select(*BAR_COLUMNS, "company", "sector")


RAW_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def violation_rows(records: DataFrame, sectors: DataFrame, parse: Parser = parse_bar_date) -> DataFrame:
    """One row per rule a raw record breaks, carrying the record's identity and raw values.

    Repeated copies of a record give repeated rows; deduplicate on
    (source_file, record_index, rule).
    """
    flagged = with_rule_flags(records, parse)
    known = sized_broadcast(sectors.select(F.col("ticker").alias("bar_ticker"),
                                           F.lit(True).alias("mapped")))
    flagged = flagged.join(known, "bar_ticker", "left").withColumn(
        "unmapped_ticker", F.col("bar_ticker").isNotNull() & F.col("mapped").isNull())
    rules = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return flagged.select("source_file", "record_index", F.explode(rules).alias("rule"), *RAW_COLUMNS)


def bar_violations(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per (source_file, record_index, rule) for every rule a record breaks."""
    return violation_rows(records, sectors).select("source_file", "record_index", "rule").distinct()


def quarantine_rows(records: DataFrame, sectors: DataFrame, parse: Parser = parse_bar_date) -> DataFrame:
    """Every rejected record with the rule it breaks (one row per record and rule).

    Only violating rows are shuffled; valid records never leave their scan task.
    """
    return violation_rows(records, sectors, parse).dropDuplicates(["source_file", "record_index", "rule"])


def unmapped_tickers(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """Tickers dropped by the sector join.

    ``no_listing``: usable records whose ticker has no listing, counted with repeats.
    ``no_bars``: listed tickers without a usable record, with 0 records.
    """
    usable = (usable_records(records).groupBy(F.col("bar_ticker").alias("ticker"))
              .agg(F.count(F.lit(1)).alias("records")))
    listed = sectors.select("ticker", F.lit(True).alias("listed"))
    return (usable.join(listed, "ticker", "full_outer")
            .where(F.col("listed").isNull() | F.col("records").isNull())
            .select("ticker", F.when(F.col("listed").isNull(), "no_listing").otherwise("no_bars").alias("side"),
                    F.coalesce("records", F.lit(0).cast("bigint")).alias("records")))


def restated_bars(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """(ticker, date) keys delivered in versions that differ in any price or the volume.

    ``versions`` counts distinct (source_file, record_index); ``first_close`` belongs to the
    smallest (file_modified, source_file, record_index) and ``final_close`` to the greatest.
    """
    mapped = mapped_records(records, sectors)
    key = F.struct("file_modified", "source_file", "record_index")
    values = F.struct(*PRICE_COLUMNS, "volume")
    # First collapse exact copies of one record identity, so the count below is of identities.
    per_record = (mapped.groupBy("ticker", "date", "file_modified", "source_file", "record_index")
                  .agg(F.first(values).alias("vals")))
    per_key = per_record.groupBy("ticker", "date").agg(
        F.count_distinct("source_file", "record_index").alias("versions"),
        F.count_distinct("vals").alias("variants"),
        F.min_by(F.col("vals.close"), key).alias("first_close"),
        F.max_by(F.col("vals.close"), key).alias("final_close"))
    return (per_key.where(F.col("variants") >= 2)
            .select("ticker", "date", "versions", "first_close", "final_close"))


def record_sector_mismatch(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """Feed sector labels that disagree with the listing (case and edge space ignored)."""
    rows = (records.where(F.col("sector").isNotNull())
            .select(normalize_ticker(F.col("ticker")).alias("ticker"),
                    F.col("sector").alias("record_sector")))
    mapped = rows.join(sized_broadcast(sectors.select("ticker", F.col("sector").alias("map_sector"))),
                       "ticker")
    disagree = mapped.where(F.col("map_sector").isNull()
                            | (label_key(F.col("record_sector")) != label_key(F.col("map_sector"))))
    return (disagree.groupBy("ticker", "map_sector", "record_sector")
            .agg(F.count(F.lit(1)).alias("records")))
