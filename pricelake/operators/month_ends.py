"""Yearly returns as the lake gave them at the end of each month.

Each fetch is summed up once, per calendar year. What the lake held at a month's
end then follows from a few rows per fetch, however many months are closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.fact import with_daily_return
from pricelake.operators.fetches import CURRENT_BARS_CTES, DATE_SQL, pick_fetch_per_slice, stamp_bars


def closing_days(fetch_runs: DataFrame) -> list[dt.date]:
    """The last day of operation of each calendar month, in order."""
    months = fetch_runs.where("run_date is not null").groupBy(F.trunc("run_date", "month")).agg(F.max("run_date").alias("day"))
    return sorted(row.day for row in months.collect())


def fetch_returns(fetch_runs: DataFrame, daily_bars: DataFrame, members: DataFrame) -> DataFrame:
    """Per non-empty fetch of a member and calendar year of its bars: ``total`` and number ``n`` of daily returns.

    Rows without a valid day count as year NULL, which only shows that the fetch is not empty.
    """
    fetches = fetch_runs.join(members.select("ticker").distinct(), "ticker", "left_semi")
    sums = with_daily_return(stamp_bars(daily_bars, fetches)).groupBy("delivery_id", F.year("date").alias("bar_year")).agg(
        F.sum("daily_return").alias("total"), F.count("daily_return").alias("n")
    )
    return sums.join(fetches.select("delivery_id", "ticker", "year", "run_date", "fetched_at"), "delivery_id")


def yearly_returns_at(returns: DataFrame, day: dt.date) -> DataFrame:
    """Per member and year, the mean daily return over the lake as it was after the run of ``day``."""
    fetched = returns.where(F.col("run_date") <= F.lit(day))
    held = fetched.join(pick_fetch_per_slice(fetched).select("delivery_id"), "delivery_id", "left_semi")
    return held.where("bar_year is not null").groupBy("ticker", F.col("bar_year").alias("year")).agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("annual_avg_return")
    )


def with_previous(versions: DataFrame, days: list[dt.date]) -> DataFrame:
    """All versions with the return that the version just before holds for the same ticker and year."""
    following = F.array_min(F.filter(F.array(*map(F.lit, days)), lambda day: day > F.col("version")))
    before = versions.select(following.alias("version"), "ticker", "year", F.col("annual_avg_return").alias("previous_return"))
    return versions.join(before, ["version", "ticker", "year"], "left")


# DuckDB statement of the same versions: every month's whole lake.
MONTH_END_VERSIONS_SQL = f"""
WITH {CURRENT_BARS_CTES},
days AS (SELECT max(run_date) AS version FROM fetch_runs GROUP BY date_trunc('month', run_date)),
ordered AS (SELECT version, lag(version) OVER (ORDER BY version) AS before FROM days),
held AS (
  SELECT d.version, f.ticker, f.year, arg_max(f.delivery_id, (f.fetched_at, f.delivery_id)) AS delivery_id
  FROM days d JOIN fetch_runs f ON f.run_date <= d.version
  WHERE f.delivery_id IN (SELECT delivery_id FROM daily_bars) GROUP BY ALL
),
bars AS (
  SELECT h.version, h.ticker, {DATE_SQL.format(col="b.trade_date")} AS date,
    CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open, CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close
  FROM held h JOIN daily_bars b ON b.delivery_id = h.delivery_id WHERE h.ticker IN (SELECT ticker FROM index_members)
),
yearly AS (
  SELECT version, ticker, year(date)::INTEGER AS year, avg((close - open) / nullif(open, 0)) AS annual_avg_return
  FROM bars WHERE date IS NOT NULL GROUP BY ALL
)
SELECT y.version, y.ticker, y.year, y.annual_avg_return, p.annual_avg_return AS previous_return
FROM yearly y JOIN ordered o ON o.version = y.version
  LEFT JOIN yearly p ON p.version = o.before AND p.ticker = y.ticker AND p.year = y.year"""
