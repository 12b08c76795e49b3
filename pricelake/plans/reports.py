"""Dashboard reports and basket analytics, as lazy plans over the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions import weekday
from pricelake.operators import adjustments, dimensions, insights, performance, portfolios, rollups
from pricelake.operators import fact as fact_ops
from pricelake.operators.fetches import CURRENT_BARS_CTES
from pricelake.plans.common import Job
from pricelake.plans.transform import FACT_SQL_PREFIX


def _calendar_rows(job: Job) -> DataFrame:
    """Fact rows with their calendar fields.

    The date dimension holds exactly the fact's dates, so joining it back adds
    fields and drops nothing; deriving the fields in place gives the same rows
    without the extra join.
    """
    return job.member_returns().select(
        "daily_return", F.month("date").alias("month"), weekday("date").alias("weekday")
    )


def weekday_returns(spark: SparkSession, source: str) -> DataFrame:
    """Mean daily return of member rows per weekday (Sunday 0 to Saturday 6)."""
    return insights.mean_daily_return_by(_calendar_rows(Job(spark, source)), "weekday")


def monthly_returns(spark: SparkSession, source: str) -> DataFrame:
    """Mean daily return of member rows per month of the year, all years pooled."""
    return insights.mean_daily_return_by(_calendar_rows(Job(spark, source)), "month")


def top_sub_industries(spark: SparkSession, source: str) -> DataFrame:
    """The ten sub-industries with the highest mean yearly return."""
    daily = rollups.group_daily(Job(spark, source).enriched(), "sub_industry")
    yearly = rollups.yearly_mean_return(daily, "sub_industry")
    return insights.top_groups(yearly, "sub_industry", config.TOP_K)


def sector_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Member companies per sector and their share."""
    dim_stock = dimensions.stock_dimension(Job(spark, source).enriched())
    return insights.sector_distribution(dim_stock, "sector")


def approx_group_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct tickers per sector (HyperLogLog++, 1% target error)."""
    return insights.approx_distinct_tickers(Job(spark, source).enriched(), "sector", 0.01)


def basket_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Basket members against the member index within the display range.

    The range is applied after the base pairing, so returns stay measured from
    the base date.
    """
    job = Job(spark, source)
    fact = job.member_returns()
    combined = fact_ops.basket_vs_index(fact_ops.restrict_to_basket(fact, job.basket()), fact)
    return insights.date_range(combined, config.COMPARISON_START, config.COMPARISON_END)


def basket_trend(spark: SparkSession, source: str) -> DataFrame:
    """Each basket member's close against its 200-row trailing mean."""
    return insights.trend(Job(spark, source).basket_fact())


def basket_tickers_listed(job: Job) -> list[str]:
    """The basket's tickers as typed in its watchlist.

    A watchlist is a fixed list of a few entries, so bringing its distinct
    tickers to the driver is bounded by the list, not by the data.
    """
    return [row.ticker for row in job.basket().collect()]


def basket_return_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlation of daily returns for every pair of basket members."""
    job = Job(spark, source)
    return insights.return_correlations(job.basket_fact(), basket_tickers_listed(job))


def _member_bars(job: Job) -> DataFrame:
    """Stored bars of member tickers, once per stored bar (listing copies do
    not multiply them)."""
    tickers = job.inputs.index_members.select("ticker").distinct()
    return job.current_bars().join(tickers, "ticker", "left_semi")


def split_adjusted_closes(spark: SparkSession, source: str) -> DataFrame:
    """Member closes back-adjusted for later stock splits."""
    return adjustments.split_adjusted(_member_bars(Job(spark, source)))


def ticker_drawdowns(spark: SparkSession, source: str) -> DataFrame:
    """Per member and year, the deepest fall of the split-adjusted close below
    its running peak within the year."""
    adjusted = adjustments.split_adjusted(_member_bars(Job(spark, source)))
    return adjustments.yearly_drawdowns(adjusted)


def split_adjusted_moving_averages(spark: SparkSession, source: str) -> DataFrame:
    """Trailing 50-, 100- and 200-row means of split-adjusted member closes."""
    adjusted = adjustments.split_adjusted(_member_bars(Job(spark, source)))
    return adjustments.adjusted_moving_averages(adjusted)


def sector_relative_strength(spark: SparkSession, source: str) -> DataFrame:
    """Per sector and day, the sector's return since the base date against
    the member index."""
    return insights.relative_strength(Job(spark, source).member_returns(), "sector")


def dividend_yield_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Per member and year, cash dividends over the mean close."""
    return adjustments.dividend_yields(_member_bars(Job(spark, source)))


def trend_crossovers(spark: SparkSession, source: str) -> DataFrame:
    """Days on which a member's 50-row mean close crosses its 200-row mean."""
    job = Job(spark, source)
    return performance.trend_crossovers(performance.member_closes(job.current_bars(), job.inputs.members))


def yearly_risk_return(spark: SparkSession, source: str) -> DataFrame:
    """Per member and year, the close-to-close return and the volatility behind it."""
    job = Job(spark, source)
    return performance.yearly_risk_return(performance.member_closes(job.current_bars(), job.inputs.members))


def portfolio_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Daily value of 100 invested in each watchlist and in the whole member list."""
    job = Job(spark, source)
    return portfolios.portfolio_backtest(job.current_bars(), job.inputs.index_members, job.inputs.watchlists)


# DuckDB statements of what each report returns.
PORTFOLIO_BACKTEST_SQL = portfolios.PORTFOLIO_BACKTEST_SQL
TREND_CROSSOVERS_SQL = performance.TREND_CROSSOVERS_SQL
YEARLY_RISK_RETURN_SQL = performance.YEARLY_RISK_RETURN_SQL
REPORT_SQL_PREFIX = FACT_SQL_PREFIX + "," + dimensions.DIMENSION_CTES
WEEKDAY_RETURNS_SQL = REPORT_SQL_PREFIX + """
SELECT weekday, avg(daily_return) AS avg_daily_return FROM calendar_fact GROUP BY weekday"""
MONTHLY_RETURNS_SQL = REPORT_SQL_PREFIX + """
SELECT month, avg(daily_return) AS avg_daily_return FROM calendar_fact GROUP BY month"""
TOP_SUB_INDUSTRIES_SQL = REPORT_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY avg_annual_return DESC, sub_industry ASC NULLS LAST) AS INTEGER) AS rank,
  sub_industry, avg_annual_return
FROM (SELECT sub_industry, avg(annual_avg_return) AS avg_annual_return
      FROM sub_industry_yearly GROUP BY sub_industry)
WHERE avg_annual_return IS NOT NULL
ORDER BY rank LIMIT 10"""
SECTOR_DISTRIBUTION_SQL = REPORT_SQL_PREFIX + """
SELECT sector, n_companies, n_companies / sum(n_companies) OVER () AS share
FROM (SELECT sector, count(DISTINCT ticker) AS n_companies FROM dim_stock GROUP BY sector)"""
BASKET_COMPARISON_SQL = REPORT_SQL_PREFIX + """
SELECT * FROM basket_vs_index WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'"""
BASKET_TREND_SQL = REPORT_SQL_PREFIX + """
SELECT DISTINCT ticker, date, close, rolling_200_day_avg FROM basket_fact"""
BASKET_RETURN_CORRELATION_SQL = REPORT_SQL_PREFIX + insights.BASKET_RETURN_CORRELATION_BODY

ADJUSTED_PREFIX = f"WITH {CURRENT_BARS_CTES},{adjustments.MEMBER_BARS_CTE}"
SPLIT_ADJUSTED_CLOSES_SQL = ADJUSTED_PREFIX + "\nSELECT * FROM adjusted"
TICKER_DRAWDOWNS_SQL = ADJUSTED_PREFIX + """
SELECT ticker, year, min(fall) AS max_drawdown, count(*) AS n_rows FROM (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
    adjusted_close / nullif(max(adjusted_close) OVER (
      PARTITION BY ticker, year(date) ORDER BY date
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS fall
  FROM adjusted)
GROUP BY ticker, year"""
SPLIT_ADJUSTED_MOVING_AVERAGES_SQL = ADJUSTED_PREFIX + "\nSELECT ticker, date, adjusted_close, " + ", ".join(
    f"avg(adjusted_close) OVER (PARTITION BY ticker ORDER BY date, adjusted_close NULLS FIRST "
    f"ROWS BETWEEN {n} PRECEDING AND CURRENT ROW) AS rolling_{n}_day_avg"
    for n in config.MOVING_WINDOWS
) + " FROM adjusted"
SECTOR_RELATIVE_STRENGTH_SQL = REPORT_SQL_PREFIX + """
SELECT g.date, g.sector, g.group_return, i.index_return, g.group_return - i.index_return AS relative_strength
FROM (SELECT date, sector, avg(relative_return) AS group_return FROM price_fact GROUP BY date, sector) g
JOIN index_return i ON g.date = i.date"""
DIVIDEND_YIELD_YEARLY_SQL = ADJUSTED_PREFIX + """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
  coalesce(sum(dividend), 0.0) AS dividends, avg(day_close) AS avg_close,
  coalesce(sum(dividend), 0.0) / nullif(avg(day_close), 0) AS dividend_yield
FROM (SELECT ticker, date, max(dividends) AS dividend, avg(close) AS day_close
      FROM member_bars GROUP BY ticker, date)
GROUP BY ticker, year(date)"""
