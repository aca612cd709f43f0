"""Calendar features and per-ticker trading-day positions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.dates import month_key, weekday_monday0, year_week
from tickforge.operators.joins import sized_broadcast
from tickforge.session import materialize

ROWS_PER_TASK = 250_000                     # bars that one task numbers, whatever the table's size

CALENDAR_COLUMNS = (
    "year", "month", "day", "day_of_week", "week_of_year", "quarter", "semester",
    "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end", "is_year_start",
    "is_year_end", "year_month", "year_week", "trading_day_of_week", "trading_day_of_month",
    "trading_day_of_quarter", "trading_day_of_year", "prev_trading_date", "days_since_last_trade")


def calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Date-only features: parts, ISO week, quarter, semester, period flags and labels."""
    d = F.col(date)
    q = F.quarter(d)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": weekday_monday0(d),
        "week_of_year": F.weekofyear(d),
        "quarter": q,
        "semester": ((q + F.lit(1)) / F.lit(2)).cast("int"),
        "is_month_start": F.dayofmonth(d) == 1,
        "is_month_end": d == F.last_day(d),
        "is_quarter_start": d == F.trunc(d, "quarter"),
        "is_quarter_end": (d == F.last_day(d)) & (F.month(d) % 3 == 0),
        "is_year_start": F.dayofyear(d) == 1,
        "is_year_end": (F.month(d) == 12) & (F.dayofmonth(d) == 31),
        "year_month": month_key(d),
        "year_week": year_week(d),
    })


def calendar_table(bars: DataFrame, key: str = "ticker", date: str = "date",
                   iso_year: bool = False) -> DataFrame:
    """One row per bar with the calendar columns and trading-day ordinals.

    The weekly ordinal groups by calendar year and ISO week by default; ``iso_year=True`` groups
    by the ISO week-numbering year instead.  Month, quarter and year are contiguous runs in a
    ticker's date order, so their ordinals come from one ordered pass (position minus the
    position where the run started).  A (calendar year, ISO week) group can be split between
    early January and late December, so the weekly ordinal keeps a window of its own.  One
    shuffle on the ticker serves every window.  ``bars`` is counted first, so that the number of
    tasks follows it; store it if it is costly to compute.
    """
    tasks = max(1, math.ceil(bars.count() / ROWS_PER_TASK))
    out = calendar_parts(bars.select(key, date).repartition(tasks, key), date)
    week_year = F.expr(f"extract(YEAROFWEEK FROM {date})") if iso_year else F.col("year")
    w = Window.partitionBy(key).orderBy(date)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumns({
        "_week_year": week_year,
        "_pos": F.row_number().over(w),
        "prev_trading_date": F.lag(date).over(w),
    })
    # Integer keys of the contiguous periods; a run starts where the key changes.
    periods = {
        "trading_day_of_month": F.col("year") * 12 + F.col("month"),
        "trading_day_of_quarter": F.col("year") * 4 + F.col("quarter"),
        "trading_day_of_year": F.col("year"),
    }
    out = out.withColumns({
        f"_start_{name}": F.when(F.coalesce(F.lag(period).over(w) != period, F.lit(True)),
                                 F.col("_pos"))
        for name, period in periods.items()})
    out = out.withColumns({
        name: (F.col("_pos") - F.max(f"_start_{name}").over(running) + 1).cast("int")
        for name in periods})
    out = out.withColumns({
        "trading_day_of_week": F.row_number().over(
            Window.partitionBy(key, "_week_year", "week_of_year").orderBy(date)),
        "days_since_last_trade": F.datediff(F.col(date), F.col("prev_trading_date")),
    })
    return out.select(key, date, *CALENDAR_COLUMNS)


def missing_bars(bars: DataFrame) -> DataFrame:
    """Runs of market days on which a ticker has no bar between its first and its last one.

    Market days are the dates on which any ticker has a bar.  They are numbered, so a gap is a jump
    in a ticker's day numbers; the numbered calendar has one row per date and stays small.
    """
    days = bars.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    days = sized_broadcast(materialize(days))
    before = F.lag("_day").over(Window.partitionBy("ticker").orderBy("_day"))
    gaps = (bars.select("ticker", "date").join(days, "date").withColumn("_before", before)
            .where(F.col("_day") - F.col("_before") > 1)
            .select("ticker", (F.col("_before") + 1).alias("_first"), (F.col("_day") - 1).alias("_last")))
    first = days.select(F.col("_day").alias("_first"), F.col("date").alias("first_day"))
    last = days.select(F.col("_day").alias("_last"), F.col("date").alias("last_day"))
    return gaps.join(first, "_first").join(last, "_last").select(
        "ticker", "first_day", "last_day", (F.col("_last") - F.col("_first") + 1).cast("long").alias("days"))
