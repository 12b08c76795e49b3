"""The daily price fact: member bars with returns, moving means and the return
since a base date, plus the basket and index views built on it.

Formulas, kept exactly as the published tables define them:

* ``daily_return`` runs from the open to the close of one day, as a fraction.
* ``rolling_N_day_avg`` is the mean close of the current row and up to N rows
  before it of the same ticker (rows, not calendar days; up to N+1 rows).
* ``relative_return`` is the percent change of the close from the ticker's
  close on one exact base date; a ticker without a bar that day has NULL.

Physical plan: the member list holds a row per listed ticker and is joined by
ticker, so the planner broadcasts it while it is small and falls back to a
shuffle join beyond its size threshold. The three moving means and the
gathering of base-date closes share one shuffle and one sort by ticker and
date, over bars scanned once. A ticker's window partition holds its stored
history: at most one row per trading day for each time the ticker is listed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import config
from pricelake.functions import fraction_change, percent_change
from pricelake.schemas import PRICE_FACT_COLUMNS

#: What the fact and its roll-ups need of the stored bars.
BAR_COLUMNS = ["ticker", "date", "open", "close"]
ENRICHED_COLUMNS = ["company_name", "ticker", "date", "open", "close", "sector", "sub_industry"]


def enrich(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Attach company, sector and sub-industry to every bar of a member.

    Inner join on the exact ticker text: bars of non-members and members
    without bars give nothing, and a member listed k times yields k copies.
    """
    return bars.join(members, "ticker").select(*ENRICHED_COLUMNS)


def with_daily_return(df: DataFrame) -> DataFrame:
    """Add ``daily_return`` = (close - open) / open; NULL for a zero or missing price."""
    return df.withColumn("daily_return", fraction_change("close", "open"))


# Row order within a ticker: by date, then by the row's values, so rows that
# share a date always take the same positions (NULL first).
ROW_ORDER = ["date", "close", "open", "company_name", "sector", "sub_industry"]


def _row_order(columns: list[str]) -> WindowSpec:
    """Each ticker's rows by date and then by their values, so the positions of
    rows sharing a date never depend on how the data was partitioned."""
    return Window.partitionBy("ticker").orderBy(*[F.col(c).asc_nulls_first() for c in ROW_ORDER if c in columns])


def _trailing_means(numbered: DataFrame, windows: tuple[int, ...]) -> DataFrame:
    """Replace ``_position``, a row's number within its ticker, by the trailing means.

    The rows come straight from the window that numbered them: each ticker in one
    partition, in order. Spark's own frames would visit up to N rows for each row
    one by one; here the closes of a ticker are added as arrays, oldest first, which
    gives the same sums. Only the last rows of a batch are kept for the next one.
    """
    rows = numbered.drop("_position")
    means = [T.StructField(f"rolling_{n}_day_avg", T.DoubleType()) for n in windows]
    widest = max(windows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((2, widest))
        for batch in batches:
            closes = batch.column("close").cast(pa.float64())
            # A missing close adds nothing to the sum and nothing to the count.
            found = np.stack([closes.fill_null(0.0).to_numpy(), closes.is_valid().to_numpy(zero_copy_only=False)])
            position = batch.column("_position").to_numpy()
            sums, counts = np.zeros((2, len(windows), len(batch)))
            starts = np.union1d(np.flatnonzero(position == 1), [0] if len(batch) else []).astype(int).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if position[start] == 1:
                    before = np.zeros((2, widest))
                values, seen = joined = np.concatenate([before, found[:, start:end]], axis=1)
                so_far = np.concatenate([[0], np.cumsum(seen)])
                for i, n in enumerate(windows):
                    for back in range(min(n, position[end - 1] - 1), -1, -1):
                        sums[i, start:end] += values[widest - back : len(values) - back]
                    counts[i, start:end] = so_far[widest + 1 :] - so_far[widest - n : len(values) - n]
                before = joined[:, -widest:]
            averages = [pa.array(s / np.maximum(c, 1), mask=c == 0) for s, c in zip(sums, counts)]
            kept = batch.drop_columns("_position")
            yield pa.RecordBatch.from_arrays([*kept.columns, *averages], names=[*kept.schema.names, *(f.name for f in means)])

    return numbered.mapInArrow(measure, T.StructType([*rows.schema.fields, *means]))


def with_moving_averages(df: DataFrame, windows: tuple[int, ...] = config.MOVING_WINDOWS) -> DataFrame:
    """Add ``rolling_N_day_avg`` for each N: the mean close of a row and up to N before it."""
    return _trailing_means(df.withColumn("_position", F.row_number().over(_row_order(df.columns))), windows)


def base_closes(enriched: DataFrame, base_date: dt.date = config.BASE_DATE) -> DataFrame:
    """Each member bar on exactly ``base_date``: (ticker, base_close); copies kept."""
    return enriched.where(F.col("date") == F.lit(base_date)).select(
        "ticker", F.col("close").alias("base_close")
    )


def member_returns(enriched: DataFrame, base_date: dt.date = config.BASE_DATE) -> DataFrame:
    """The fact's rows with their returns but without moving means.

    Base closes are a row or so per ticker, so joining them is cheaper than the
    window that the fact needs anyway: no bar is shuffled or sorted.
    """
    paired = with_daily_return(enriched).join(base_closes(enriched, base_date), "ticker", "left")
    return paired.withColumn("relative_return", percent_change("close", "base_close")).drop("base_close")


def price_fact(
    bars: DataFrame,
    members: DataFrame,
    base_date: dt.date = config.BASE_DATE,
    windows: tuple[int, ...] = config.MOVING_WINDOWS,
) -> DataFrame:
    """The denormalised daily price fact.

    Means are computed over the enriched rows before base pairing, then each
    row is paired with its ticker's base closes: it appears once for each of them, or
    once with a NULL return if there are none, as in a left join. A ticker has only a
    few rows on one date, so they are gathered in the window that numbers the rows:
    the bars are scanned, shuffled and sorted once. Every column depends on the
    row's own ticker only, so restricting ``bars`` to some tickers first gives
    exactly those tickers' fact rows.
    """
    rows = with_daily_return(enrich(bars, members))
    order = _row_order(rows.columns)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    on_base = F.when(F.col("date") == F.lit(base_date), F.struct(F.col("close").alias("close")))
    numbered = rows.select("*", F.row_number().over(order).alias("_position"), F.collect_list(on_base).over(whole).alias("_bases"))
    paired = _trailing_means(numbered, windows).select("*", F.explode_outer("_bases").alias("_base"))
    return paired.withColumn("relative_return", percent_change("close", "_base.close")).select(*PRICE_FACT_COLUMNS)


def basket_tickers(watchlists: DataFrame, list_name: str = config.BASKET_LIST) -> DataFrame:
    """The distinct tickers of one watchlist, as typed (exact match later)."""
    return watchlists.where(F.col("list_name") == list_name).select("ticker").distinct()


def restrict_to_basket(df: DataFrame, basket: DataFrame) -> DataFrame:
    """Rows whose ticker is in the basket; copies kept.

    The basket comes from a watchlist of a few entries: the planner broadcasts
    it by its estimated size, so the rows are filtered where they lie, and
    would fall back to a shuffle join for a basket beyond the threshold.
    """
    return df.join(basket, "ticker", "left_semi")


def index_returns(fact: DataFrame) -> DataFrame:
    """Equal-weight index: per date, the mean of the non-NULL relative returns."""
    return fact.groupBy("date").agg(F.avg("relative_return").alias("index_return"))


def basket_vs_index(
    basket_fact: DataFrame,
    fact: DataFrame,
    label: str = config.INDEX_LABEL,
    index_ticker: str = config.INDEX_TICKER,
) -> DataFrame:
    """Distinct basket series followed by the index series, as one long table."""
    basket = basket_fact.select("date", "company_name", "ticker", "relative_return").distinct()
    index = index_returns(fact).select(
        "date",
        F.lit(label).alias("company_name"),
        F.lit(index_ticker).alias("ticker"),
        F.col("index_return").alias("relative_return"),
    )
    return basket.unionByName(index)


def preview(df: DataFrame, n: int = config.PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by ticker, date and relative return (NULL first)."""
    return df.orderBy(
        F.col("ticker").asc(), F.col("date").asc(), F.col("relative_return").asc_nulls_first()
    ).limit(n)


# DuckDB statement of the same rules, used to check the Spark plans. The CTEs
# build on ``current_bars`` from the fetches module.
ENRICHED_CTE = """
enriched AS (
  SELECT m.company AS company_name, b.ticker, b.date, b.open, b.close,
         m.gics_sector AS sector, m.gics_sub_industry AS sub_industry
  FROM current_bars b JOIN index_members m ON b.ticker = m.ticker
)"""

_SQL_ROW_ORDER = "date, " + ", ".join(f"{c} NULLS FIRST" for c in ROW_ORDER[1:])

PRICE_FACT_CTES = (
    ENRICHED_CTE
    + """,
measured AS (
  SELECT *, (close - open) / nullif(open, 0) AS daily_return,
    avg(close) OVER (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 50 PRECEDING AND CURRENT ROW)
      AS rolling_50_day_avg,
    avg(close) OVER (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 100 PRECEDING AND CURRENT ROW)
      AS rolling_100_day_avg,
    avg(close) OVER (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 200 PRECEDING AND CURRENT ROW)
      AS rolling_200_day_avg
  FROM enriched
),
base AS (SELECT ticker, close AS base_close FROM enriched WHERE date = DATE '2015-01-02'),
price_fact AS (
  SELECT m.ticker, m.company_name, m.date, m.open, m.close, m.sector, m.sub_industry,
    m.daily_return, m.rolling_50_day_avg, m.rolling_100_day_avg, m.rolling_200_day_avg,
    (m.close - b.base_close) / nullif(b.base_close, 0) * 100 AS relative_return
  FROM measured m LEFT JOIN base b ON m.ticker = b.ticker
),
basket AS (SELECT DISTINCT ticker FROM watchlists WHERE list_name = 'core_seven'),
basket_fact AS (SELECT * FROM price_fact WHERE ticker IN (SELECT ticker FROM basket)),
index_return AS (
  SELECT date, avg(relative_return) AS index_return FROM price_fact GROUP BY date
),
basket_vs_index AS (
  SELECT * FROM (
    SELECT DISTINCT date, company_name, ticker, relative_return FROM basket_fact)
  UNION ALL
  SELECT date, 'Member Index' AS company_name, 'index' AS ticker, index_return AS relative_return
  FROM index_return
)"""
).replace("{order}", _SQL_ROW_ORDER)
