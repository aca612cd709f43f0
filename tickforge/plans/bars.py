"""Jobs over raw bar records and the sector listing: validation reports, clean bars,
indicators and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.numeric import to_metric
from tickforge.operators import calendar as C
from tickforge.operators import indicators as I
from tickforge.operators import listings as L
from tickforge.operators import validation as V
from tickforge.operators.panel import top_n
from tickforge.operators.vintages import returns_as_known
from tickforge.plans import inputs
from tickforge.session import fresh_dir, materialize, stored
from tickforge.sources.csv_io import export_csv

METRIC_COLUMNS = ("ticker", "date", "close", "prev_close", "daily_return", "volatility",
                  "cumulative_return", "ma20", "ma50")


def sector_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.sectors(spark, tables_dir)


def sector_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sector_map_conflicts(inputs.listings(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.clean_bars(inputs.records(spark, tables_dir), inputs.sectors(spark, tables_dir))


def bar_violations(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every (source_file, record_index, rule) broken by a raw record.

    The violating records, with their rules, are written to ``quarantine_dir`` (a new folder;
    a fresh one by default) so they can be inspected and replayed; the result is read back
    from there.
    """
    records = inputs.records(spark, tables_dir)
    sectors = inputs.sectors(spark, tables_dir)
    path = quarantine_dir or fresh_dir(spark, "quarantine")
    V.quarantine_rows(records, sectors).write.parquet(path)
    return spark.read.parquet(path).select("source_file", "record_index", "rule")


def unmapped_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.unmapped_tickers(inputs.records(spark, tables_dir), inputs.sectors(spark, tables_dir))


def restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.restated_bars(inputs.records(spark, tables_dir), inputs.sectors(spark, tables_dir))


def record_sector_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.record_sector_mismatch(inputs.records(spark, tables_dir),
                                    inputs.sectors(spark, tables_dir))


def metrics_of(bars: DataFrame) -> DataFrame:
    """bar_metrics columns for a DataFrame of clean bars."""
    return I.bar_metrics(bars.select("ticker", "date", "close")).select(*METRIC_COLUMNS)


def bar_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_of(clean_bars(spark, tables_dir))


def calendar_table(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Calendar features of every clean bar, exported as CSV with a header row.

    The table is computed once into the run folder; the CSV export and the result read it.
    """
    import os
    run = fresh_dir(spark, "calendar-table")
    staged = os.path.join(run, "table")
    bars = stored(clean_bars(spark, tables_dir).select("ticker", "date"), "calendar-bars")
    C.calendar_table(bars).write.parquet(staged)
    table = spark.read.parquet(staged)
    export_csv(table, export_dir or os.path.join(run, "csv"))
    return table


def panel_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's total return as a report at the end of any past month would have shown it."""
    return returns_as_known(inputs.records(spark, tables_dir), materialize(inputs.sectors(spark, tables_dir)))


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of market days on which a traded ticker has no bar, so that they can be requested again."""
    return C.missing_bars(materialize(clean_bars(spark, tables_dir).select("ticker", "date")))


def sorted_bars(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n clean bars in (ticker, date) order: a top-k, never a full sort."""
    return (clean_bars(spark, tables_dir).orderBy("ticker", "date").limit(n)
            .select(*V.BAR_COLUMNS))


def rsi(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    return I.rsi(clean_bars(spark, tables_dir).select("ticker", "date", "close"), n).select(
        "ticker", "date", "rsi")


def top_volatile_fresh(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most volatile tickers from raw records, with returns as the store would hold them:
    rounded half away from zero to 4 decimals, then in percent."""
    m = bar_metrics(spark, tables_dir)
    stored = (to_metric(F.col("daily_return")) * F.lit(100)).cast("double")
    vol = m.groupBy("ticker").agg(F.stddev_samp(stored).alias("volatility"))
    return top_n(vol, "volatility", n, rank_on=F.round(F.col("volatility"), 6)).select(
        "rank", "ticker", "volatility")


# DuckDB statements stating what the jobs above return, over the input tables as views.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
SECTOR_MAP_CTE = f"""
listing_rows AS (
  SELECT nullif(upper(trim(split_part(Symbol, ':', 2), {_WS})), '') AS ticker,
         COMPANY AS company, sector
  FROM listings WHERE strpos(Symbol, ':') > 0
),
sector_map AS (
  SELECT ticker, company, sector FROM (SELECT DISTINCT ticker, company, sector FROM listing_rows
                                       WHERE ticker IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY ticker
                             ORDER BY sector ASC NULLS LAST, company ASC NULLS LAST) = 1
)"""
RECORD_RULES_CTE = f"""
rec AS (
  SELECT source_file, file_modified, record_index, open, high, low, close, volume,
         nullif(upper(trim(ticker, {_WS})), '') AS t,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
              THEN try_cast(substr(date, 1, 10) AS DATE) END AS d
  FROM bar_records
),
flagged AS (
  SELECT *, t IS NULL AS missing_ticker, d IS NULL AS bad_date,
         (open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
          OR close IS NULL OR isnan(close)) AS missing_price,
         (coalesce(NOT isnan(open) AND abs(round(open, 2)) >= 100000000, false)
          OR coalesce(NOT isnan(high) AND abs(round(high, 2)) >= 100000000, false)
          OR coalesce(NOT isnan(low) AND abs(round(low, 2)) >= 100000000, false)
          OR coalesce(NOT isnan(close) AND abs(round(close, 2)) >= 100000000, false)) AS price_out_of_range,
         volume IS NULL AS missing_volume
  FROM rec
),
usable AS (
  SELECT * FROM flagged
  WHERE NOT (missing_ticker OR bad_date OR missing_price OR price_out_of_range OR missing_volume)
)"""
CLEAN_BARS_CTE = SECTOR_MAP_CTE + "," + RECORD_RULES_CTE + """,
clean_bars AS (
  SELECT u.t AS ticker, u.d AS date, u.open, u.high, u.low, u.close, u.volume,
         s.company, s.sector
  FROM usable u JOIN sector_map s ON u.t = s.ticker
  QUALIFY row_number() OVER (PARTITION BY u.t, u.d
                             ORDER BY u.file_modified DESC, u.source_file DESC, u.record_index DESC) = 1
)"""
BAR_METRICS_CTE = CLEAN_BARS_CTE + """,
with_prev AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
  FROM clean_bars
),
with_return AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return FROM with_prev
),
bar_metrics AS (
  SELECT ticker, date, close, prev_close, daily_return,
         stddev_samp(daily_return) OVER (PARTITION BY ticker) AS volatility,
         CASE WHEN daily_return IS NOT NULL THEN sum(daily_return) OVER (
           PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
           AS cumulative_return,
         CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date
                                      ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN avg(close) OVER (PARTITION BY ticker ORDER BY date
                                    ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
         CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date
                                      ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
              THEN avg(close) OVER (PARTITION BY ticker ORDER BY date
                                    ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma50
  FROM with_return
)"""

SECTOR_MAP_SQL = "WITH " + SECTOR_MAP_CTE + "\nSELECT ticker, company, sector FROM sector_map"
SECTOR_MAP_CONFLICTS_SQL = "WITH " + SECTOR_MAP_CTE + """
SELECT r.ticker, count(DISTINCT (r.company, r.sector)) AS variants, count(*) AS rows,
       any_value(m.sector) AS chosen_sector
FROM listing_rows r JOIN sector_map m ON r.ticker = m.ticker
GROUP BY r.ticker HAVING count(DISTINCT (r.company, r.sector)) >= 2"""
CLEAN_BARS_SQL = "WITH " + CLEAN_BARS_CTE + "\nSELECT * FROM clean_bars"
BAR_VIOLATIONS_SQL = "WITH " + SECTOR_MAP_CTE + "," + RECORD_RULES_CTE + """,
rules AS (
  SELECT source_file, record_index, 'missing_ticker' AS rule FROM flagged WHERE missing_ticker
  UNION SELECT source_file, record_index, 'bad_date' FROM flagged WHERE bad_date
  UNION SELECT source_file, record_index, 'missing_price' FROM flagged WHERE missing_price
  UNION SELECT source_file, record_index, 'price_out_of_range' FROM flagged WHERE price_out_of_range
  UNION SELECT source_file, record_index, 'missing_volume' FROM flagged WHERE missing_volume
  UNION SELECT source_file, record_index, 'unmapped_ticker' FROM flagged
        WHERE t IS NOT NULL AND t NOT IN (SELECT ticker FROM sector_map)
)
SELECT DISTINCT source_file, record_index, rule FROM rules"""
UNMAPPED_TICKERS_SQL = "WITH " + SECTOR_MAP_CTE + "," + RECORD_RULES_CTE + """
SELECT t AS ticker, 'no_listing' AS side, count(*) AS records FROM usable
WHERE t NOT IN (SELECT ticker FROM sector_map) GROUP BY t
UNION ALL
SELECT ticker, 'no_bars', 0 FROM sector_map WHERE ticker NOT IN (SELECT t FROM usable)"""
RESTATED_BARS_SQL = "WITH " + SECTOR_MAP_CTE + "," + RECORD_RULES_CTE + """,
mapped AS (SELECT u.* FROM usable u WHERE u.t IN (SELECT ticker FROM sector_map))
SELECT t AS ticker, d AS date, count(DISTINCT (source_file, record_index)) AS versions,
       arg_min(close, (file_modified, source_file, record_index)) AS first_close,
       arg_max(close, (file_modified, source_file, record_index)) AS final_close
FROM mapped GROUP BY t, d
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2"""
RECORD_SECTOR_MISMATCH_SQL = "WITH " + SECTOR_MAP_CTE + f"""
SELECT m.ticker, m.sector AS map_sector, r.sector AS record_sector, count(*) AS records
FROM bar_records r JOIN sector_map m ON upper(trim(r.ticker, {_WS})) = m.ticker
WHERE r.sector IS NOT NULL
  AND (m.sector IS NULL OR upper(trim(r.sector, {_WS})) <> upper(trim(m.sector, {_WS})))
GROUP BY m.ticker, m.sector, r.sector"""
BAR_METRICS_SQL = "WITH " + BAR_METRICS_CTE + "\nSELECT * FROM bar_metrics"
SORTED_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, date, open, high, low, close, volume FROM clean_bars ORDER BY ticker, date LIMIT 10"""
RSI_SQL = "WITH " + CLEAN_BARS_CTE + """,
changes AS (
  SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change
  FROM clean_bars
),
gl AS (
  SELECT ticker, date, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
         CASE WHEN change < 0 THEN -change ELSE 0 END AS loss FROM changes
),
means AS (
  SELECT ticker, date,
         avg(gain) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
         avg(loss) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM gl
)
SELECT ticker, date, CASE WHEN g + l <> 0 THEN 100 * g / (g + l) END AS rsi FROM means"""
CALENDAR_TABLE_SQL = "WITH " + CLEAN_BARS_CTE + """,
parts AS (
  SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(weekofyear(date) AS INTEGER) AS week_of_year, CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(CASE WHEN quarter(date) <= 2 THEN 1 ELSE 2 END AS INTEGER) AS semester,
         day(date) = 1 AS is_month_start, date = last_day(date) AS is_month_end,
         date = date_trunc('quarter', date) AS is_quarter_start,
         date = last_day(date) AND month(date) % 3 = 0 AS is_quarter_end,
         dayofyear(date) = 1 AS is_year_start, month(date) = 12 AND day(date) = 31 AS is_year_end,
         strftime(date, '%Y-%m') AS year_month, strftime(date, '%Y-W%U') AS year_week
  FROM clean_bars
)
SELECT *,
  CAST(row_number() OVER (PARTITION BY ticker, year, week_of_year ORDER BY date) AS INTEGER) AS trading_day_of_week,
  CAST(row_number() OVER (PARTITION BY ticker, year, month ORDER BY date) AS INTEGER) AS trading_day_of_month,
  CAST(row_number() OVER (PARTITION BY ticker, year, quarter ORDER BY date) AS INTEGER) AS trading_day_of_quarter,
  CAST(row_number() OVER (PARTITION BY ticker, year ORDER BY date) AS INTEGER) AS trading_day_of_year,
  lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_trading_date,
  CAST(date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS days_since_last_trade
FROM parts"""
TOP_VOLATILE_FRESH_SQL = "WITH " + BAR_METRICS_CTE + """,
vol AS (
  SELECT ticker, stddev_samp(CAST(CAST(daily_return AS VARCHAR) AS DECIMAL(18,4)) * 100) AS volatility
  FROM bar_metrics GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY round(volatility, 6) DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       ticker, volatility
FROM vol QUALIFY rank <= 10"""
PANEL_AS_KNOWN_SQL = "WITH " + BAR_METRICS_CTE + """,
months AS (SELECT DISTINCT strftime(file_modified, '%Y-%m') AS month FROM bar_records),
known AS (
  SELECT m.month, u.t AS ticker, u.d AS date, arg_max(u.close, (u.file_modified, u.source_file, u.record_index)) AS close
  FROM months m JOIN usable u ON strftime(u.file_modified, '%Y-%m') <= m.month
  WHERE u.t IN (SELECT ticker FROM sector_map) GROUP BY 1, 2, 3
),
known_prev AS (
  SELECT *, lag(close) OVER (PARTITION BY month, ticker ORDER BY date) AS prev_close FROM known
),
known_totals AS (
  SELECT month, ticker, count(*) AS bars, max(date) AS last_date,
         sum(CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END) AS known_return
  FROM known_prev GROUP BY 1, 2
)
SELECT k.month, k.ticker, k.bars, k.last_date, k.known_return,
       (SELECT sum(b.daily_return) FROM bar_metrics b WHERE b.ticker = k.ticker AND b.date <= k.last_date) AS final_return
FROM known_totals k"""

REFERENCE_SQL = {
    "panel_as_known": PANEL_AS_KNOWN_SQL,
    "sector_map": SECTOR_MAP_SQL,
    "sector_map_conflicts": SECTOR_MAP_CONFLICTS_SQL,
    "clean_bars": CLEAN_BARS_SQL,
    "bar_violations": BAR_VIOLATIONS_SQL,
    "unmapped_tickers": UNMAPPED_TICKERS_SQL,
    "restated_bars": RESTATED_BARS_SQL,
    "record_sector_mismatch": RECORD_SECTOR_MISMATCH_SQL,
    "bar_metrics": BAR_METRICS_SQL,
    "sorted_bars": SORTED_BARS_SQL,
    "rsi": RSI_SQL,
    "calendar_table": CALENDAR_TABLE_SQL,
    "top_volatile_fresh": TOP_VOLATILE_FRESH_SQL,
}
