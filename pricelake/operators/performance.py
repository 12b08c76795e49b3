"""Performance of members from one trading day to the next.

A member's close on a date is the mean of the closes that the lake holds for it,
so each date weighs once, however often a ticker is listed or a bar repeated.
Dates without a close are skipped. Windows hold one ticker's dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import fraction_change
from pricelake.operators.fetches import CURRENT_BARS_CTES

#: Means that differ by less than this part count as equal, so rounding makes no signals.
TOLERANCE = 1e-9


def member_closes(bars: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member and date with a close: (ticker, date, close)."""
    listed = bars.join(members.select("ticker").distinct(), "ticker", "left_semi")
    return listed.where(F.col("close").isNotNull()).groupBy("ticker", "date").agg(F.avg("close").alias("close"))


def trend_crossovers(closes: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Days on which the mean of the last closes crosses that of many more.

    Both means cover the day's close and up to ``short`` or ``long`` closes before
    it. A day is on the upper or lower side of its long mean, or on neither; it is
    a signal if it differs from the last side that the member was on. Its first
    side is none.
    """
    order = Window.partitionBy("ticker").orderBy("date")
    mean = lambda n: F.avg("close").over(order.rowsBetween(-n, Window.currentRow))
    apart = F.col("short_mean") - F.col("long_mean")
    least = F.abs("long_mean") * TOLERANCE
    sided = closes.select("*", mean(short).alias("short_mean"), mean(long).alias("long_mean")).withColumn(
        "signal", F.when(apart > least, "up").when(apart < -least, "down")
    )
    before = F.last("signal", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        sided.withColumn("before", before)
        .where("signal <> before")
        .select("ticker", "date", "signal", "close", "short_mean", "long_mean")
    )


def yearly_risk_return(closes: DataFrame) -> DataFrame:
    """Close-to-close return and volatility of each member and calendar year.

    ``year_return`` compares the year's last close with that of the year before,
    and ``volatility`` is the sample standard deviation of the daily returns, the
    first of which reaches back to the last close before the year.
    """
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    daily = closes.withColumn("daily_return", fraction_change("close", before))
    years = daily.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count("*").alias("n_days"),
        F.max_by("close", "date").alias("last_close"),
        F.stddev_samp("daily_return").alias("volatility"),
    )
    order = Window.partitionBy("ticker").orderBy("year")
    base = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("last_close").over(order))
    return years.withColumn("base", base).select(
        "ticker", "year", "n_days", fraction_change("last_close", "base").alias("year_return"), "volatility"
    )


# DuckDB statements of the same rules.
_CLOSES_SQL = f"""
WITH {CURRENT_BARS_CTES},
closes AS (
  SELECT ticker, date, avg(close) AS close FROM current_bars
  WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM index_members) GROUP BY ticker, date
)"""

TREND_CROSSOVERS_SQL = _CLOSES_SQL + """,
means AS (
  SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS short_mean,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS long_mean
  FROM closes
),
sided AS (
  SELECT *, CASE WHEN short_mean > long_mean * (1 + 1e-9) THEN 'up' WHEN short_mean < long_mean * (1 - 1e-9) THEN 'down' END AS signal
  FROM means
)
SELECT ticker, date, signal, close, short_mean, long_mean FROM (
  SELECT *, lag(signal) OVER (PARTITION BY ticker ORDER BY date) AS before FROM sided WHERE signal IS NOT NULL)
WHERE signal <> before"""

YEARLY_RISK_RETURN_SQL = _CLOSES_SQL + """,
daily AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return FROM closes
),
years AS (
  SELECT ticker, year(date)::INTEGER AS year, count(*) AS n_days, arg_max(close, date) AS last_close,
    stddev_samp(daily_return) AS volatility
  FROM daily GROUP BY ALL
)
SELECT y.ticker, y.year, y.n_days, y.last_close / nullif(p.last_close, 0) - 1 AS year_return, y.volatility
FROM years y LEFT JOIN years p ON p.ticker = y.ticker AND p.year = y.year - 1"""
