"""Which fetch of a ticker-year slice is stored, and the bars it holds.

A slice is a (ticker, year) of ``fetch_runs``. Every refetch restates the whole
slice, so the stored lake keeps, per slice, only the rows of its *current*
fetch: the non-empty fetch with the latest ``fetched_at`` (ties to the larger
``delivery_id``). A fetch is non-empty when any bar row carries its id.

All choices are made on fetch-level rows (one per fetch) and then applied to the
bars with a join on ``delivery_id``. A slice that is refetched over and over
therefore never gathers its raw rows into one task: bars are only ever keyed by
their fetch, and one fetch holds at most a year of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import nan_to_null, parse_trade_date

PRICE_COLUMNS = ["open", "high", "low", "close"]


def nonempty_fetches(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Fetch rows that delivered at least one bar (any bar, even one with a bad date)."""
    delivered = daily_bars.select("delivery_id").distinct()
    return fetch_runs.join(delivered, "delivery_id", "left_semi")


def pick_fetch_per_slice(fetches: DataFrame, newest: bool = True) -> DataFrame:
    """One fetch per (ticker, year): the newest (or the earliest) by
    ``fetched_at``, ties broken by ``delivery_id`` in the same direction."""
    order = F.struct("fetched_at", "delivery_id")
    pick = (F.max(order) if newest else F.min(order)).alias("pick")
    return fetches.groupBy("ticker", "year").agg(pick).select(
        F.col("pick.delivery_id").alias("delivery_id"),
        "ticker",
        "year",
        F.col("pick.fetched_at").alias("fetched_at"),
    )


def current_fetches(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Each slice's current fetch: (delivery_id, ticker, year, fetched_at)."""
    return pick_fetch_per_slice(nonempty_fetches(fetch_runs, daily_bars), newest=True)


def earliest_fetches(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Each slice's first non-empty fetch: (delivery_id, ticker, year, fetched_at)."""
    return pick_fetch_per_slice(nonempty_fetches(fetch_runs, daily_bars), newest=False)


def stamp_bars(daily_bars: DataFrame, fetches: DataFrame) -> DataFrame:
    """Bars of the given fetches, carrying the fetch's slice and a parsed date.

    The slice's ticker and year come from the fetch, not from the bar row. NaN
    prices become NULL; every other value is copied. Rows whose day text is not
    a date keep a NULL ``date`` so that callers can quarantine them.
    """
    slices = fetches.select(
        "delivery_id",
        F.col("ticker").alias("slice_ticker"),
        F.col("year").alias("slice_year"),
    )
    return daily_bars.join(slices, "delivery_id").select(
        "delivery_id",
        F.col("slice_ticker").alias("ticker"),
        F.col("slice_year").alias("year"),
        parse_trade_date("trade_date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "dividends",
        "stock_splits",
        "trade_date",
    )


def bars_of_fetches(daily_bars: DataFrame, fetches: DataFrame) -> DataFrame:
    """Lake rows of the given fetches: rows with a valid date, lake columns only."""
    stamped = stamp_bars(daily_bars, fetches)
    return stamped.where(F.col("date").isNotNull()).drop("trade_date")


def current_bars(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """The stored price lake: bars of each slice's current fetch.

    Repeated rows within a fetch stay repeated; rows of unknown fetches and rows
    without a valid date are left out.
    """
    return bars_of_fetches(daily_bars, current_fetches(fetch_runs, daily_bars))


def bad_date_rows(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Rows of current fetches whose day text is not a date (the quarantine)."""
    stamped = stamp_bars(daily_bars, current_fetches(fetch_runs, daily_bars))
    return stamped.where(F.col("date").isNull())


def bar_dates(daily_bars: DataFrame) -> DataFrame:
    """Every raw bar with its parsed calendar date; repeats kept."""
    return daily_bars.select(
        "delivery_id", "ticker", "trade_date", parse_trade_date("trade_date").alias("date")
    )


# DuckDB statement of the same rules, used to check the Spark plans.
DATE_SQL = (
    "CASE WHEN regexp_full_match(substr({col}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE END"
)

CURRENT_BARS_CTES = f"""
nonempty_fetches AS (
  SELECT delivery_id, ticker, year, fetched_at FROM fetch_runs
  WHERE delivery_id IN (SELECT delivery_id FROM daily_bars)
),
current_fetches AS (
  SELECT delivery_id, ticker, year, fetched_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, year ORDER BY fetched_at DESC, delivery_id DESC) AS rn
    FROM nonempty_fetches)
  WHERE rn = 1
),
current_bars AS (
  SELECT b.delivery_id, c.ticker, c.year, {DATE_SQL.format(col="b.trade_date")} AS date,
    CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
    CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
    CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
    CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
    b.volume, b.dividends, b.stock_splits
  FROM daily_bars b JOIN current_fetches c ON b.delivery_id = c.delivery_id
  WHERE {DATE_SQL.format(col="b.trade_date")} IS NOT NULL
)"""

CURRENT_BARS_SQL = f"WITH {CURRENT_BARS_CTES}\nSELECT * FROM current_bars"

BAR_DATE_PARSE_SQL = f"""
SELECT delivery_id, ticker, trade_date, {DATE_SQL.format(col="trade_date")} AS date
FROM daily_bars"""
