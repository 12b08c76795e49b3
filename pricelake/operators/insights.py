"""Dashboard reports and basket analytics over the published tables."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import config


def mean_daily_return_by(calendar: DataFrame, field: str) -> DataFrame:
    """Mean of non-NULL daily returns per calendar field (weekday, month, ...)."""
    return calendar.groupBy(field).agg(F.avg("daily_return").alias("avg_daily_return"))


def top_groups(yearly: DataFrame, key: str, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` groups with the highest mean yearly return, ranked 1..k.

    Each year weighs once. Groups whose mean is NULL are not ranked; ties go to
    the smaller name (code-point order, NULL last). Only ``k`` rows reach the
    final single-partition ranking step.
    """
    means = (
        yearly.groupBy(key)
        .agg(F.avg("annual_avg_return").alias("avg_annual_return"))
        .where(F.col("avg_annual_return").isNotNull())
    )
    order = [F.col("avg_annual_return").desc(), F.col(key).asc_nulls_last()]
    top = means.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "avg_annual_return",
    )


def sector_distribution(dim_stock: DataFrame, level: str = "sector") -> DataFrame:
    """Companies per group and their share; each ticker counts once.

    The share divides by the total over all groups, taken from the grouped
    rows (one per group), so the global step sees only a handful of rows.
    """
    counts = dim_stock.groupBy(level).agg(F.countDistinct("ticker").alias("n_companies"))
    total = F.sum("n_companies").over(Window.partitionBy())
    return counts.select(level, "n_companies", (F.col("n_companies") / total).alias("share"))


def approx_distinct_tickers(fact: DataFrame, level: str = "sector", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per group (relative error ``rsd``)."""
    return fact.groupBy(level).agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers")
    )


def date_range(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included."""
    return df.where(F.col("date").between(F.lit(start), F.lit(end)))


def trend(basket_fact: DataFrame) -> DataFrame:
    """Distinct (ticker, date, close, rolling_200_day_avg) rows of the basket."""
    return basket_fact.select("ticker", "date", "close", "rolling_200_day_avg").distinct()


def relative_strength(fact: DataFrame, level: str = "sector") -> DataFrame:
    """Per group and date: the group's mean return since the base date, the
    member index that date, and their difference (percentage points).

    Both means run over the fact's rows (copies count), so the index is the
    one of ``index_returns``. The fact is aggregated once, to sums and counts
    per group and date; the day's index comes from those partial sums, over
    the few group rows of each date.
    """
    parts = fact.groupBy("date", level).agg(
        F.sum("relative_return").alias("total"), F.count("relative_return").alias("n")
    )
    day = Window.partitionBy("date")
    group_return = F.try_divide(F.col("total"), F.col("n"))
    index_return = F.try_divide(F.sum("total").over(day), F.sum("n").over(day))
    return parts.select(
        "date",
        level,
        group_return.alias("group_return"),
        index_return.alias("index_return"),
        (group_return - index_return).alias("relative_strength"),
    )


def return_correlations(basket_fact: DataFrame, tickers: list[str]) -> DataFrame:
    """Pearson correlation of daily returns for every pair of basket tickers.

    ``tickers`` is the basket as listed (a watchlist of a few entries). The
    fact is pivoted to one row per date with one return column per ticker (the
    mean of that day's non-NULL returns, so copies give one value); every pair's
    moments are then computed in one aggregation pass over those rows, so no
    pair rows are ever emitted. A pair is reported when both tickers have rows;
    correlation is NULL with fewer than two common days or a constant series.
    """
    names = sorted(set(tickers))
    if len(names) < 2:
        return basket_fact.sparkSession.createDataFrame(
            [], "ticker_a string, ticker_b string, n_days bigint, correlation double"
        )
    wide = (
        basket_fact.groupBy("date")
        .pivot("ticker", names)
        .agg(F.avg("daily_return").alias("r"), F.count(F.lit(1)).alias("n"))
    )
    wide = wide.toDF("date", *[f"{part}_{i}" for i in range(len(names)) for part in ("r", "n")])
    aggs = [F.sum(F.col(f"n_{i}")).alias(f"rows_{i}") for i in range(len(names))]
    for i, j in combinations(range(len(names)), 2):
        both = F.col(f"r_{i}").isNotNull() & F.col(f"r_{j}").isNotNull()
        x, y = F.when(both, F.col(f"r_{i}")), F.when(both, F.col(f"r_{j}"))
        aggs += [
            F.count_if(both).alias(f"days_{i}_{j}"),
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(
                f"corr_{i}_{j}"
            ),
        ]
    moments = wide.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(names[i]).alias("ticker_a"),
                F.lit(names[j]).alias("ticker_b"),
                (
                    (F.coalesce(F.col(f"rows_{i}"), F.lit(0)) > 0)
                    & (F.coalesce(F.col(f"rows_{j}"), F.lit(0)) > 0)
                ).alias("both_listed"),
                F.col(f"days_{i}_{j}").cast("bigint").alias("n_days"),
                F.when(F.col(f"days_{i}_{j}") >= 2, F.col(f"corr_{i}_{j}")).alias("correlation"),
            )
            for i, j in combinations(range(len(names)), 2)
        ]
    )
    return (
        moments.select(F.inline(pairs))
        .where(F.col("both_listed"))
        .select("ticker_a", "ticker_b", "n_days", "correlation")
    )


# DuckDB statement; it builds on the fact CTEs.
BASKET_RETURN_CORRELATION_BODY = """
, day_returns AS (
  SELECT ticker, date, avg(daily_return) AS r FROM basket_fact GROUP BY ticker, date
),
listed AS (SELECT DISTINCT ticker FROM basket_fact),
pairs AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b FROM listed a JOIN listed b ON a.ticker < b.ticker),
common AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.r AS ra, b.r AS rb
  FROM day_returns a JOIN day_returns b ON a.date = b.date AND a.ticker < b.ticker
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL
)
SELECT p.ticker_a, p.ticker_b, count(c.ra) AS n_days,
  CASE WHEN count(c.ra) >= 2 AND stddev_samp(c.ra) > 0 AND stddev_samp(c.rb) > 0
    THEN corr(c.ra, c.rb) END AS correlation
FROM pairs p LEFT JOIN common c ON p.ticker_a = c.ticker_a AND p.ticker_b = c.ticker_b
GROUP BY p.ticker_a, p.ticker_b"""
