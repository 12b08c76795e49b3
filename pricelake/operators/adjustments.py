"""Split-adjusted prices and drawdowns.

A split of ratio r on day d (``stock_splits`` = r, e.g. 2.0 for two-for-one)
divides every earlier price by r; prices on day d are already post-split.
Back-adjusting keeps a ticker's history on one scale, so trailing means and
drawdowns are not broken by splits.

Ratios are gathered per (ticker, date), one per day, and multiplied over the
later days of the same ticker with one window over those per-day rows, which
a ticker holds one of per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import nan_to_null
from pricelake.operators.fact import with_moving_averages


def split_factors(bars: DataFrame) -> DataFrame:
    """(ticker, date, split_factor): the product of the split ratios on the
    ticker's later days (1.0 when none). One ratio per day: the largest
    positive ``stock_splits`` delivered for that day."""
    ratio = nan_to_null("stock_splits")
    per_day = bars.groupBy("ticker", "date").agg(
        F.max(F.when(ratio > 0, ratio)).alias("ratio")
    )
    # Latest day first, so that the product runs along instead of starting anew on every row.
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.product(F.coalesce("ratio", F.lit(1.0))).over(later)
    return per_day.select("ticker", "date", F.coalesce(factor, F.lit(1.0)).alias("split_factor"))


def split_adjusted(bars: DataFrame) -> DataFrame:
    """Each bar with ``split_factor`` and ``adjusted_close`` = close / factor."""
    return bars.join(split_factors(bars), ["ticker", "date"]).select(
        "ticker",
        "date",
        "close",
        "split_factor",
        F.try_divide(F.col("close"), F.col("split_factor")).alias("adjusted_close"),
    )


def yearly_drawdowns(adjusted: DataFrame) -> DataFrame:
    """Per ticker and calendar year: the deepest fall of the adjusted close
    below its running peak within the year, as a (negative) fraction.

    The peak covers every row dated up to the current day (a RANGE frame), so
    rows sharing a day never depend on their order.
    """
    year = F.year("date")
    to_date = (
        Window.partitionBy("ticker", year)
        .orderBy("date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fall = F.try_divide(F.col("adjusted_close"), F.max("adjusted_close").over(to_date)) - F.lit(1.0)
    return (
        adjusted.select("ticker", year.alias("year"), fall.alias("fall"))
        .groupBy("ticker", "year")
        .agg(F.min("fall").alias("max_drawdown"), F.count(F.lit(1)).alias("n_rows"))
    )


def dividend_yields(bars: DataFrame) -> DataFrame:
    """Per ticker and calendar year: cash dividends paid, the mean close and
    their ratio. Each trading day counts once (its largest delivered dividend
    and its mean close), so repeated rows do not pay twice."""
    days = bars.groupBy("ticker", "date").agg(
        F.max("dividends").alias("dividend"), F.avg("close").alias("day_close")
    )
    yearly = days.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividends"),
        F.avg("day_close").alias("avg_close"),
    )
    return yearly.withColumn("dividend_yield", F.try_divide(F.col("dividends"), F.col("avg_close")))


def adjusted_moving_averages(adjusted: DataFrame) -> DataFrame:
    """The 50/100/200-row trailing means over split-adjusted closes, one row
    per stored bar: (ticker, date, adjusted_close, rolling_N_day_avg...)."""
    rows = adjusted.select("ticker", "date", F.col("adjusted_close").alias("close"))
    return with_moving_averages(rows).withColumnRenamed("close", "adjusted_close")


# DuckDB statements; they build on ``current_bars``.
MEMBER_BARS_CTE = """
member_bars AS (
  SELECT * FROM current_bars WHERE ticker IN (SELECT ticker FROM index_members)
),
split_days AS (
  SELECT ticker, date, max(CASE WHEN stock_splits > 0 THEN stock_splits END) AS ratio
  FROM member_bars GROUP BY ticker, date
),
factors AS (
  SELECT d.ticker, d.date, coalesce(
    (SELECT product(s.ratio) FROM split_days s
     WHERE s.ticker = d.ticker AND s.date > d.date AND s.ratio IS NOT NULL), 1.0) AS split_factor
  FROM split_days d
),
adjusted AS (
  SELECT b.ticker, b.date, b.close, f.split_factor, b.close / f.split_factor AS adjusted_close
  FROM member_bars b JOIN factors f ON b.ticker = f.ticker AND b.date = f.date
)"""
