"""Jobs of the transform: lake plus member list to the fact and its roll-ups.

Each function takes a session and the folder holding the delivered tables and
returns a DataFrame. Read-only reports are single lazy plans; jobs that publish
a table write it and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import config
from pricelake.operators import fact as fact_ops
from pricelake.operators import fetches, rollups
from pricelake.plans.common import Job
from pricelake.sources.lake import read_lake, write_lake
from pricelake.sources.members_csv import read_members_csv, write_members_csv


def bar_date_parse(spark: SparkSession, source: str) -> DataFrame:
    """Every raw bar with the calendar date its day text names."""
    return fetches.bar_dates(Job(spark, source).inputs.daily_bars)


def enriched_bars(spark: SparkSession, source: str) -> DataFrame:
    """Stored bars of members with company, sector and sub-industry."""
    return Job(spark, source).enriched()


def daily_return(spark: SparkSession, source: str) -> DataFrame:
    """Open-to-close return of each member bar, as a fraction."""
    enriched = Job(spark, source).enriched()
    return fact_ops.with_daily_return(enriched).select("ticker", "date", "open", "close", "daily_return")


def base_close(spark: SparkSession, source: str) -> DataFrame:
    """Each member's close on the base date."""
    return fact_ops.base_closes(Job(spark, source).enriched(), config.BASE_DATE)


def relative_return(spark: SparkSession, source: str) -> DataFrame:
    """Percent change of each member close from its base-date close."""
    return Job(spark, source).member_returns().select("ticker", "date", "close", "relative_return")


def moving_averages(spark: SparkSession, source: str) -> DataFrame:
    """Trailing 50-, 100- and 200-row mean closes per member."""
    enriched = Job(spark, source).enriched().select("ticker", "date", "close")
    return fact_ops.with_moving_averages(enriched)


def ticker_universe(spark: SparkSession, source: str) -> DataFrame:
    """The distinct member tickers, exact text."""
    return Job(spark, source).inputs.index_members.select("ticker").distinct()


def store_sources(job: Job, lake: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the member snapshot (and the lake, unless an already maintained
    ``lake`` is given), and read both back.

    Returns (lake bars, members), each read with its declared schema, so the
    transform always starts from what is stored. Of the bars, only the columns
    that the fact and the roll-ups need are read.
    """
    snapshot = job.versions("members_csv").new()
    if lake is None:
        lake = job.versions("lake").new()
        write_lake(job.current_bars(), lake)
    write_members_csv(job.inputs.members, snapshot)
    return read_lake(job.spark, lake, fact_ops.BAR_COLUMNS), read_members_csv(job.spark, snapshot)


def publish_price_fact(job: Job) -> DataFrame:
    """The whole transform, written once as table ``price_fact`` (replaced)."""
    bars, members = store_sources(job)
    return job.warehouse.publish(fact_ops.price_fact(bars, members), "price_fact")


def price_fact(spark: SparkSession, source: str) -> DataFrame:
    """Lake plus member list to the published daily price fact."""
    return publish_price_fact(Job(spark, source))


def basket_fact(spark: SparkSession, source: str) -> DataFrame:
    """The price fact of the basket members, published as ``basket_fact``."""
    job = Job(spark, source)
    return job.warehouse.publish(job.basket_fact(), "basket_fact")


def bars_preview(spark: SparkSession, source: str) -> DataFrame:
    """The first rows of the price fact in a fixed order."""
    return fact_ops.preview(Job(spark, source).price_fact(), config.PREVIEW_ROWS)


def index_return(spark: SparkSession, source: str) -> DataFrame:
    """The equal-weight member index: mean relative return per date."""
    return fact_ops.index_returns(Job(spark, source).member_returns())


def basket_vs_index(spark: SparkSession, source: str) -> DataFrame:
    """Basket series and the member index as one long table, partitioned by year."""
    job = Job(spark, source)
    fact = job.member_returns()
    combined = fact_ops.basket_vs_index(fact_ops.restrict_to_basket(fact, job.basket()), fact)
    return job.warehouse.publish(combined, "basket_vs_index", period="year")


def sector_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Member price rows per sector."""
    return rollups.row_counts(Job(spark, source).enriched(), "sector")


def sub_industry_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Member price rows per sub-industry."""
    return rollups.row_counts(Job(spark, source).enriched(), "sub_industry")


def distinct_sectors(spark: SparkSession, source: str) -> DataFrame:
    """Sectors that have member prices."""
    return rollups.distinct_values(Job(spark, source).enriched(), "sector")


def distinct_sub_industries(spark: SparkSession, source: str) -> DataFrame:
    """Sub-industries that have member prices."""
    return rollups.distinct_values(Job(spark, source).enriched(), "sub_industry")


def group_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Exact numbers of sectors and sub-industries, NULL counted."""
    return rollups.group_cardinality(Job(spark, source).enriched())


def sector_daily(spark: SparkSession, source: str) -> DataFrame:
    """Per sector and day: mean open, mean close and their return."""
    return rollups.group_daily(Job(spark, source).enriched(), "sector")


def sub_industry_daily(spark: SparkSession, source: str) -> DataFrame:
    """Per sub-industry and day: mean open, mean close and their return."""
    return rollups.group_daily(Job(spark, source).enriched(), "sub_industry")


def ticker_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Per member and year, the mean daily return; published.

    The fact repeats all rows of a ticker equally often, which leaves its means
    as they are, so the enriched bars are enough.
    """
    job = Job(spark, source)
    returns = fact_ops.with_daily_return(job.enriched())
    return job.warehouse.publish(rollups.yearly_mean_return(returns, "ticker"), "ticker_yearly")


def basket_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Per basket member and year, the mean daily return; published."""
    job = Job(spark, source)
    return job.warehouse.publish(rollups.yearly_mean_return(job.basket_fact(), "ticker"), "basket_yearly")


def sector_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Per sector and year, the mean of the sector's daily returns; published."""
    job = Job(spark, source)
    daily = rollups.group_daily(job.enriched(), "sector")
    return job.warehouse.publish(rollups.yearly_mean_return(daily, "sector"), "sector_yearly")


def sub_industry_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Per sub-industry and year, the mean of its daily returns; published."""
    job = Job(spark, source)
    daily = rollups.group_daily(job.enriched(), "sub_industry")
    return job.warehouse.publish(
        rollups.yearly_mean_return(daily, "sub_industry"), "sub_industry_yearly"
    )



# DuckDB statements of what each job returns, over the delivered tables
# registered as views under their own names; the tests compare against them.
FACT_SQL_PREFIX = (
    "WITH "
    + fetches.CURRENT_BARS_CTES
    + ","
    + fact_ops.PRICE_FACT_CTES
    + ","
    + rollups.SECTOR_DAILY_CTE
)

CURRENT_BARS_SQL = fetches.CURRENT_BARS_SQL
BAR_DATE_PARSE_SQL = fetches.BAR_DATE_PARSE_SQL
ENRICHED_BARS_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM enriched"
DAILY_RETURN_SQL = FACT_SQL_PREFIX + "\nSELECT ticker, date, open, close, daily_return FROM measured"
BASE_CLOSE_SQL = FACT_SQL_PREFIX + "\nSELECT ticker, base_close FROM base"
RELATIVE_RETURN_SQL = FACT_SQL_PREFIX + """
SELECT e.ticker, e.date, e.close, (e.close - b.base_close) / nullif(b.base_close, 0) * 100 AS relative_return
FROM enriched e LEFT JOIN base b ON e.ticker = b.ticker"""
MOVING_AVERAGES_SQL = FACT_SQL_PREFIX + """
SELECT ticker, date, close, rolling_50_day_avg, rolling_100_day_avg, rolling_200_day_avg FROM measured"""
PRICE_FACT_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM price_fact"
BASKET_FACT_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM basket_fact"
TICKER_UNIVERSE_SQL = "SELECT DISTINCT ticker FROM index_members"
BARS_PREVIEW_SQL = FACT_SQL_PREFIX + """
SELECT * FROM price_fact ORDER BY ticker, date, relative_return NULLS FIRST LIMIT 20"""
INDEX_RETURN_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM index_return"
BASKET_VS_INDEX_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM basket_vs_index"
SECTOR_ROW_COUNTS_SQL = FACT_SQL_PREFIX + "\nSELECT sector, count(*) AS n_rows FROM enriched GROUP BY sector"
SUB_INDUSTRY_ROW_COUNTS_SQL = (
    FACT_SQL_PREFIX + "\nSELECT sub_industry, count(*) AS n_rows FROM enriched GROUP BY sub_industry"
)
DISTINCT_SECTORS_SQL = FACT_SQL_PREFIX + "\nSELECT DISTINCT sector FROM enriched"
DISTINCT_SUB_INDUSTRIES_SQL = FACT_SQL_PREFIX + "\nSELECT DISTINCT sub_industry FROM enriched"
GROUP_CARDINALITY_SQL = FACT_SQL_PREFIX + """
SELECT 'sector' AS level, (SELECT count(*) FROM (SELECT DISTINCT sector FROM enriched)) AS n
UNION ALL
SELECT 'sub_industry', (SELECT count(*) FROM (SELECT DISTINCT sub_industry FROM enriched))"""
SECTOR_DAILY_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM sector_daily"
SUB_INDUSTRY_DAILY_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM sub_industry_daily"
TICKER_YEARLY_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM ticker_yearly"
BASKET_YEARLY_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM basket_yearly"
SECTOR_YEARLY_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM sector_yearly"
SUB_INDUSTRY_YEARLY_SQL = FACT_SQL_PREFIX + "\nSELECT * FROM sub_industry_yearly"
