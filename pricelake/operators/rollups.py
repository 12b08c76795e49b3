"""Roll-ups of member prices by sector, sub-industry, ticker and year.

All are hash aggregations with a map-side partial step, so a sector that
holds a third of all rows still ships at most one partial row per task and
group; none needs a custom strategy. Labels are grouped exactly as written
(case and spaces count) and NULL forms a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import fraction_change


def row_counts(enriched: DataFrame, level: str) -> DataFrame:
    """Price rows per value of ``level`` (sector or sub_industry): (level, n_rows)."""
    return enriched.groupBy(level).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_values(enriched: DataFrame, level: str) -> DataFrame:
    """The distinct values of ``level``, NULL included as one row."""
    return enriched.select(level).distinct()


def group_cardinality(enriched: DataFrame, levels: tuple[str, ...] = ("sector", "sub_industry")) -> DataFrame:
    """Exact number of distinct values per level, NULL counted as a value.

    ``count(DISTINCT x)`` would skip NULL, so each level is de-duplicated and
    its rows counted instead.
    """
    counts = [
        distinct_values(enriched, level).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(level).alias("level"), "n"
        )
        for level in levels
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def group_daily(enriched: DataFrame, level: str) -> DataFrame:
    """Per date and group: mean open, mean close and the return of those means.

    The return of mean prices weighs dearer stocks more; it is not the mean of
    member returns. The two means skip NULLs separately.
    """
    return (
        enriched.groupBy("date", level)
        .agg(F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close"))
        .withColumn("daily_return", fraction_change("avg_close", "avg_open"))
        .select("date", level, "avg_open", "avg_close", "daily_return")
    )


def yearly_mean_return(df: DataFrame, key: str) -> DataFrame:
    """Per key and calendar year, the plain mean of non-NULL daily returns.

    Nothing is compounded or annualised: it is the mean of daily fractions.
    """
    return df.groupBy(key, F.year("date").alias("year")).agg(
        F.avg("daily_return").alias("annual_avg_return")
    )


# DuckDB statements of the same rules; they build on the fact CTEs.
SECTOR_DAILY_CTE = """
sector_daily AS (
  SELECT date, sector, avg(open) AS avg_open, avg(close) AS avg_close,
    (avg(close) - avg(open)) / nullif(avg(open), 0) AS daily_return
  FROM enriched GROUP BY date, sector
),
sub_industry_daily AS (
  SELECT date, sub_industry, avg(open) AS avg_open, avg(close) AS avg_close,
    (avg(close) - avg(open)) / nullif(avg(open), 0) AS daily_return
  FROM enriched GROUP BY date, sub_industry
),
ticker_yearly AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, avg(daily_return) AS annual_avg_return
  FROM price_fact GROUP BY ticker, year(date)
),
basket_yearly AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, avg(daily_return) AS annual_avg_return
  FROM basket_fact GROUP BY ticker, year(date)
),
sector_yearly AS (
  SELECT sector, CAST(year(date) AS INTEGER) AS year, avg(daily_return) AS annual_avg_return
  FROM sector_daily GROUP BY sector, year(date)
),
sub_industry_yearly AS (
  SELECT sub_industry, CAST(year(date) AS INTEGER) AS year, avg(daily_return) AS annual_avg_return
  FROM sub_industry_daily GROUP BY sub_industry, year(date)
)"""
