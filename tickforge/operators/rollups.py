"""Monthly summaries that merge, so that a report over any span of months reads no daily rows.

Sums are kept as whole numbers of ten-thousandths of a percent, which the stored returns are, so merged
results equal those of the daily rows exactly.  Distributions are kept as bins of equal weight.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.dates import month_key
from tickforge.operators.panel import _keys, exact_percent

PERIODS = (1, 3, 6, 12, 36, 60)
UNIT = 10_000


def month_number(day: Column) -> Column:
    """Consecutive number of a date's calendar month."""
    return F.year(day) * 12 + F.month(day)


def _month_start(number: int) -> date:
    return date((number - 1) // 12, (number - 1) % 12 + 1, 1)


def _units() -> Column:
    return (exact_percent("daily_return") * UNIT).cast("decimal(16,0)")


def return_totals(panel: DataFrame, *group: str) -> DataFrame:
    """Number, sum and sum of squares of the non-null daily returns of each group."""
    units = panel.select(*group, _units().alias("_r"))
    return units.groupBy(*group).agg(
        F.count("_r").alias("returns"), F.coalesce(F.sum("_r"), F.lit(0)).cast("decimal(38,0)").alias("total"),
        F.coalesce(F.sum(F.col("_r") * F.col("_r")), F.lit(0)).cast("decimal(38,0)").alias("squares"))


def monthly_totals(panel: DataFrame) -> DataFrame:
    """``return_totals`` of every ticker and calendar month with panel rows."""
    months = panel.withColumns({"month": month_key(F.col("date")), "number": month_number(F.col("date"))})
    return return_totals(months, *_keys(panel), "month", "number")


def merged(total: Column, squares: Column, returns: Column) -> tuple[Column, Column]:
    """Sum and sample standard deviation, in percent, of merged totals."""
    count = returns.cast("decimal(12,0)")
    spread = (count * squares - total * total).cast("double") / (returns * (returns - 1))
    return (F.round(total.cast("double") / UNIT, 4),
            F.when(returns > 1, F.round(F.sqrt(spread) / UNIT, 4)))


def look_back(totals: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Return and volatility of every ticker over the last months, at each month in which it has rows.

    A period appears once the ticker's rows go back that far.
    """
    keys = _keys(totals)
    by_month = Window.partitionBy(*keys).orderBy("number")
    spans = [F.struct(F.lit(p).alias("period"), *[
        F.sum(c).over(by_month.rangeBetween(1 - p, 0)).cast(kind).alias(c)
        for c, kind in (("returns", "bigint"), ("total", "decimal(38,0)"), ("squares", "decimal(38,0)"))]) for p in periods]
    first = F.min("number").over(Window.partitionBy(*keys))
    rows = (totals.select("ticker", "month", "number", first.alias("_first"), F.array(*spans).alias("_spans"))
            .select("ticker", "month", "number", "_first", F.inline("_spans"))
            .where(F.col("number") - F.col("period") + 1 >= F.col("_first")))
    total, volatility = merged(F.col("total"), F.col("squares"), F.col("returns"))
    return rows.select("ticker", "month", "period", "returns", total.alias("total_return"), volatility.alias("volatility"))


def span_returns(totals: DataFrame, panel: DataFrame, start: str, end: str) -> DataFrame:
    """Return and volatility of every ticker between two dates: whole months from ``totals``, and
    only the days of partly covered months from ``panel``."""
    low, high = date.fromisoformat(start), date.fromisoformat(end)
    after = high + timedelta(days=1)
    first = low.year * 12 + low.month + (low.day > 1)
    last = after.year * 12 + after.month - 1                     # the last month that ends by then
    day = F.col("date")
    inside = (day >= _month_start(first)) & (day < _month_start(last + 1)) if first <= last else F.lit(False)
    days = return_totals(panel.where(day.between(low, high) & ~inside), *_keys(panel))
    whole = totals.where(F.col("number").between(first, last))
    columns = (*_keys(panel), "returns", "total", "squares")
    both = whole.select(*columns).unionByName(days.select(*columns)).groupBy(*_keys(panel)).agg(
        F.sum("returns").alias("returns"), *[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("total", "squares")])
    total, volatility = merged(F.col("total"), F.col("squares"), F.col("returns"))
    return both.select("ticker", "returns", total.alias("total_return"), volatility.alias("volatility"))


def monthly_distributions(panel: DataFrame, bins: int = 250) -> DataFrame:
    """The distribution of each sector's daily returns in each month, as at most about twice ``bins`` bins.

    A bin holds neighbouring values with a share of 1/``bins`` of the month's returns at most, or one value of a larger
    share.  Equal values are counted first, so what one task orders is bounded by the number of different returns.
    """
    months = panel.select("sector", month_key(F.col("date")).alias("month"), month_number(F.col("date")).alias("number"),
                          exact_percent("daily_return").alias("value"))
    keys = ("sector", "month", "number")
    counts = months.groupBy(*keys, "value").agg(F.count("value").alias("n"))
    whole = Window.partitionBy(*keys)
    running = F.sum("n").over(whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    width = F.greatest(F.lit(1.0), F.sum("n").over(whole) / bins)
    binned = counts.withColumns({"bin": F.floor((running - F.col("n")) / width), "alone": F.when(F.col("n") > width, F.col("value"))})
    value = F.col("value").cast("double")
    made = binned.groupBy(*keys, "bin", "alone").agg(F.sum("n").alias("n"), F.when(
        F.min("value") == F.max("value"), F.min(value)).otherwise(F.sum(value * F.col("n")) / F.sum("n")).alias("mean"))
    return made.groupBy(*keys).agg(F.sum("n").alias("returns"),
                                   F.collect_list(F.when(F.col("n") > 0, F.struct("mean", "n"))).alias("bins"))


def tail_risk(distributions: DataFrame, months: int = 12, one_in: int = 20) -> DataFrame:
    """Value at risk and expected shortfall of each sector over the last ``months`` months.

    The value at risk is the return that one in ``one_in`` falls below, the shortfall the mean of those.  Months are
    merged by their bins, so ranks are off by no more than a bin's share, and bins of one value are exact.
    """
    span = Window.partitionBy("sector").orderBy("number").rangeBetween(1 - months, 0)
    rows = distributions.select("month", "sector", F.sum("returns").over(span).alias("returns"),
                                F.array_sort(F.flatten(F.collect_list("bins").over(span))).alias("bins"))
    rows = rows.withColumn("lowest", F.floor((F.col("returns") + (one_in - 1)) / one_in).cast("bigint"))

    def add(seen: Column, one: Column) -> Column:
        take = F.least(one["n"], F.col("lowest") - seen["n"])
        return F.struct((seen["n"] + take).alias("n"), (seen["total"] + take * one["mean"]).alias("total"),
                        F.when(take > 0, one["mean"]).otherwise(seen["last"]).alias("last"))

    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("last"))
    return (rows.withColumn("tail", F.aggregate("bins", start, add))
            .select("month", "sector", "returns", F.col("tail.last").alias("value_at_risk"),
                    F.try_divide(F.col("tail.total"), F.col("tail.n")).alias("expected_shortfall")))
