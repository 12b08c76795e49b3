"""One trusted bar per ticker and trading day, merged from all fetches, and longer bars made of them.

A bar is usable if its open and close are finite and above zero. The newest fetch
with a usable bar for a day supplies it, so a hole or a bad price in the current
fetch is filled from an earlier one. Days are decided by one aggregation, however
often a slice is fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import nan_to_null, parse_trade_date
from pricelake.operators.fetches import CURRENT_BARS_CTES, DATE_SQL
from pricelake.schemas import BAR_VALUES

#: Of several usable bars in one fetch, the largest by these columns counts.
PREFERENCE = ["volume", "close", "open", "high", "low", "dividends", "stock_splits"]
PERIODS = ["week", "month", "year"]


def _price(name: str) -> Column:
    return (F.col(name) > 0) & (F.col(name) < float("inf"))


def best_bars(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Every ticker-day of any fetch with its ``bar``, which is null if none is usable."""
    fetches = fetch_runs.select("delivery_id", F.col("ticker").alias("slice_ticker"), "fetched_at")
    rows = daily_bars.join(fetches, "delivery_id").withColumn("date", parse_trade_date("trade_date")).where("date is not null")
    order = [nan_to_null(c).alias(f"by_{c}") if c != "volume" else F.col(c).alias("by_volume") for c in PREFERENCE]
    bar = F.struct("fetched_at", "delivery_id", *order, *BAR_VALUES)
    return rows.groupBy(F.col("slice_ticker").alias("ticker"), "date").agg(F.max(F.when(_price("open") & _price("close"), bar)).alias("bar"))


def trusted_bars(best: DataFrame, current: DataFrame) -> DataFrame:
    """The usable bars; ``patched`` tells those that the slice's ``current`` fetch lacks."""
    values = [nan_to_null(f"bar.{c}").alias(c) if c in ("high", "low") else F.col(f"bar.{c}") for c in BAR_VALUES]
    bars = best.where("bar is not null").select("ticker", "date", *values, "bar.delivery_id")
    held = current.select("delivery_id", F.lit(False).alias("patched"))
    return bars.join(held, "delivery_id", "left").select("ticker", "date", *BAR_VALUES, "delivery_id", F.coalesce("patched", F.lit(True)).alias("patched"))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (from Monday), monthly and yearly bars of daily ones."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start_date")) for p in PERIODS]))
    rows = bars.select("*", periods.alias("in")).select("*", "in.*")
    return rows.groupBy("ticker", "period", "start_date").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_days"),
    )


# DuckDB statements of the same rules.
_NUMBER = "CASE WHEN isnan({0}) THEN NULL ELSE {0} END"
_TRUSTED_CTES = f"""
WITH {CURRENT_BARS_CTES},
ranked AS (
  SELECT f.ticker, {DATE_SQL.format(col="b.trade_date")} AS date, b.open, b.high, b.low, b.close, b.volume, b.dividends,
    b.stock_splits, b.delivery_id, row_number() OVER (
      PARTITION BY f.ticker, {DATE_SQL.format(col="b.trade_date")}
      ORDER BY f.fetched_at DESC, b.delivery_id DESC, b.volume DESC NULLS LAST,
        {', '.join(_NUMBER.format('b.' + c) + ' DESC NULLS LAST' for c in PREFERENCE[1:])}) AS place
  FROM daily_bars b JOIN fetch_runs f ON f.delivery_id = b.delivery_id
  WHERE isfinite(b.open) AND isfinite(b.close) AND b.open > 0 AND b.close > 0
),
trusted_bars AS (
  SELECT ticker, date, open, {_NUMBER.format('high')} AS high, {_NUMBER.format('low')} AS low, close, volume, dividends,
    stock_splits, delivery_id, delivery_id NOT IN (SELECT delivery_id FROM current_fetches) AS patched
  FROM ranked WHERE place = 1 AND date IS NOT NULL
)"""
TRUSTED_BARS_SQL = _TRUSTED_CTES + "\nSELECT * FROM trusted_bars"
PERIOD_BARS_SQL = _TRUSTED_CTES + "\nUNION ALL".join(
    f"""
SELECT ticker, '{period}' AS period, date_trunc('{period}', date)::DATE AS start_date, arg_min(open, date) AS open,
  max(high) AS high, min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS n_days
FROM trusted_bars GROUP BY ticker, date_trunc('{period}', date)"""
    for period in PERIODS
)
