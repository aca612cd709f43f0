"""Bar-date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar date: YYYY-MM-DD, optionally followed by a space or 'T' and a time HH:MM:SS.
BAR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_bar_date(text: Column) -> Column:
    """The calendar date of a bar, or NULL when the text is not a valid bar date.

    The shape is checked first, then the date part must be a real calendar date; any time of day
    is dropped.
    """
    day = F.substring(text, 1, 10).try_cast("date")
    return F.when(text.rlike(BAR_DATE_PATTERN), day)


def parse_bar_time(text: Column) -> Column:
    """The start of an intraday bar (``YYYY-MM-DD``, a space or 'T', ``HH:MM:SS``), or NULL."""
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    return F.when(text.rlike(shape), text.try_cast("timestamp_ntz"))


def month_key(d: Column) -> Column:
    """Month label such as ``2024-01``."""
    return F.date_format(d, "yyyy-MM")


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday, days before the first Sunday in week 0."""
    # dayofweek: Sunday = 1 ... Saturday = 7.
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def year_week(d: Column) -> Column:
    """Label such as ``2024-W00`` built from the calendar year and the Sunday-based week."""
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(sunday_week(d).cast("string"), 2, "0"))


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(d)


def format_date(d: Column) -> Column:
    """ISO date text, ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def as_instant(time: Column) -> Column:
    """A time without zone as a timestamp, read as UTC whatever the session's zone (event times need timestamps)."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", start, time))


def from_instant(instant: Column) -> Column:
    """The inverse of ``as_instant``."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), start)
