"""Load jobs: publish the six transform tables, then build the seven warehouse
models from them in dependency order.

Lineage (each model is built after the tables it reads, and no model reads a
table it is writing)::

    lake + members -> price_fact, sector_yearly, sub_industry_yearly
    price_fact -> basket_fact, ticker_yearly;  basket_fact -> basket_yearly
    price_fact -> price_fact_clustered;  basket_fact -> basket_fact_clustered
    ticker_yearly -> ticker_yearly_clustered
    price_fact_clustered -> dim_date, dim_stock
    price_fact_clustered + dim_date -> calendar_fact
    price_fact_clustered + basket_fact_clustered -> basket_vs_index

The fact is written once; everything after it reads the written table, so no
step recomputes the windows from the raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import dimensions, rollups
from pricelake.operators import fact as fact_ops
from pricelake.plans.common import Job
from pricelake.plans.reports import REPORT_SQL_PREFIX
from pricelake.plans.transform import publish_price_fact, store_sources

TRANSFORM_TABLES = [
    "price_fact",
    "basket_fact",
    "ticker_yearly",
    "basket_yearly",
    "sector_yearly",
    "sub_industry_yearly",
]

MODEL_TABLES = [
    "price_fact_clustered",
    "basket_fact_clustered",
    "ticker_yearly_clustered",
    "dim_date",
    "dim_stock",
    "calendar_fact",
    "basket_vs_index",
]


def publish_transform_tables(job: Job, mode: str = "overwrite", lake: str | None = None) -> DataFrame:
    """Compute and publish the six transform tables; returns their row counts.

    ``overwrite`` replaces each table, so a rerun changes nothing; ``append``
    adds this run's rows. Every table of the run is derived from this run's
    fact (staged in the shared folder when appending), never from rows that
    earlier runs appended.
    """
    wh = job.warehouse
    stored, members = store_sources(job, lake)
    # The lake has a small file for each slice. It is read once, into a few large files.
    copied = job.versions("transform_bars").new()
    stored.repartition("ticker").write.parquet(copied)
    bars = job.spark.read.schema(stored.schema).parquet(copied)
    built = fact_ops.price_fact(bars, members)
    if mode == "overwrite":
        fact = wh.publish(built, "price_fact")
    else:
        staged = job.versions("staged_fact").new()
        built.write.parquet(staged)
        fact = job.spark.read.parquet(staged)
        wh.publish(fact, "price_fact", mode=mode)
    basket = fact_ops.restrict_to_basket(fact, job.basket())
    wh.publish(basket, "basket_fact", mode=mode)
    wh.publish(rollups.yearly_mean_return(fact, "ticker"), "ticker_yearly", mode=mode)
    wh.publish(rollups.yearly_mean_return(basket, "ticker"), "basket_yearly", mode=mode)
    enriched = fact_ops.enrich(bars, members)
    for level in ("sector", "sub_industry"):
        yearly = rollups.yearly_mean_return(rollups.group_daily(enriched, level), level)
        wh.publish(yearly, f"{level}_yearly", mode=mode)
    return wh.row_counts(TRANSFORM_TABLES)


def warehouse_publish(spark: SparkSession, source: str) -> DataFrame:
    """Publish the six transform tables, replacing them; returns row counts."""
    return publish_transform_tables(Job(spark, source), "overwrite")


def build_models(job: Job, period: str = "year") -> DataFrame:
    """Build the seven models from the published tables; returns row counts."""
    wh = job.warehouse
    wh.publish(wh.table("price_fact"), "price_fact_clustered", period=period, cluster_by="ticker")
    wh.publish(wh.table("basket_fact"), "basket_fact_clustered", period=period, cluster_by="ticker")
    wh.publish(wh.table("ticker_yearly"), "ticker_yearly_clustered", cluster_by="ticker")
    fact = wh.table("price_fact_clustered")
    wh.publish(dimensions.date_dimension(fact), "dim_date", order_by="date")
    wh.publish(dimensions.stock_dimension(fact), "dim_stock", order_by="ticker")
    wh.publish(dimensions.with_calendar(fact), "calendar_fact", period=period, cluster_by="ticker")
    combined = fact_ops.basket_vs_index(wh.table("basket_fact_clustered"), fact)
    wh.publish(combined, "basket_vs_index", period=period)
    return wh.row_counts(MODEL_TABLES)


def star_schema_build(spark: SparkSession, source: str) -> DataFrame:
    """Publish the transform tables, then build every model; returns row counts."""
    job = Job(spark, source)
    publish_transform_tables(job, "overwrite")
    return build_models(job)


def price_fact_clustered(spark: SparkSession, source: str) -> DataFrame:
    """The published fact, partitioned by year of date and clustered by ticker."""
    job = Job(spark, source)
    publish_price_fact(job)
    wh = job.warehouse
    return wh.publish(wh.table("price_fact"), "price_fact_clustered", period="year", cluster_by="ticker")


def basket_fact_clustered(spark: SparkSession, source: str) -> DataFrame:
    """The published basket fact, partitioned by year and clustered by ticker."""
    job = Job(spark, source)
    wh = job.warehouse
    wh.publish(job.basket_fact(), "basket_fact")
    return wh.publish(
        wh.table("basket_fact"), "basket_fact_clustered", period="year", cluster_by="ticker"
    )


def ticker_yearly_clustered(spark: SparkSession, source: str) -> DataFrame:
    """The published per-ticker yearly returns, clustered by ticker."""
    job = Job(spark, source)
    wh = job.warehouse
    returns = fact_ops.with_daily_return(job.enriched())
    wh.publish(rollups.yearly_mean_return(returns, "ticker"), "ticker_yearly")
    return wh.publish(wh.table("ticker_yearly"), "ticker_yearly_clustered", cluster_by="ticker")


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """Calendar dimension of the fact's trading dates, published in date order."""
    job = Job(spark, source)
    return job.warehouse.publish(dimensions.date_dimension(job.enriched()), "dim_date", order_by="date")


def dim_stock(spark: SparkSession, source: str) -> DataFrame:
    """Stock dimension of the fact, published in ticker order."""
    job = Job(spark, source)
    return job.warehouse.publish(
        dimensions.stock_dimension(job.enriched()), "dim_stock", order_by="ticker"
    )


def calendar_fact(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows with calendar fields, partitioned by year and clustered by ticker."""
    job = Job(spark, source)
    rows = dimensions.with_calendar(job.member_returns())
    return job.warehouse.publish(rows, "calendar_fact", period="year", cluster_by="ticker")


# DuckDB statements of what each load returns.
PRICE_FACT_CLUSTERED_SQL = REPORT_SQL_PREFIX + "\nSELECT * FROM price_fact"
BASKET_FACT_CLUSTERED_SQL = REPORT_SQL_PREFIX + "\nSELECT * FROM basket_fact"
TICKER_YEARLY_CLUSTERED_SQL = REPORT_SQL_PREFIX + "\nSELECT * FROM ticker_yearly"
DIM_DATE_SQL = REPORT_SQL_PREFIX + "\nSELECT * FROM dim_date"
DIM_STOCK_SQL = REPORT_SQL_PREFIX + "\nSELECT * FROM dim_stock"
CALENDAR_FACT_SQL = REPORT_SQL_PREFIX + "\nSELECT * FROM calendar_fact"
_TRANSFORM_COUNTS = """
SELECT 'price_fact' AS table_name, count(*) AS n_rows FROM price_fact
UNION ALL SELECT 'basket_fact', count(*) FROM basket_fact
UNION ALL SELECT 'ticker_yearly', count(*) FROM ticker_yearly
UNION ALL SELECT 'basket_yearly', count(*) FROM basket_yearly
UNION ALL SELECT 'sector_yearly', count(*) FROM sector_yearly
UNION ALL SELECT 'sub_industry_yearly', count(*) FROM sub_industry_yearly"""
_MODEL_COUNTS = """
SELECT 'price_fact_clustered' AS table_name, count(*) AS n_rows FROM price_fact
UNION ALL SELECT 'basket_fact_clustered', count(*) FROM basket_fact
UNION ALL SELECT 'ticker_yearly_clustered', count(*) FROM ticker_yearly
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_stock', count(*) FROM dim_stock
UNION ALL SELECT 'calendar_fact', count(*) FROM calendar_fact
UNION ALL SELECT 'basket_vs_index', count(*) FROM basket_vs_index"""
WAREHOUSE_PUBLISH_SQL = REPORT_SQL_PREFIX + _TRANSFORM_COUNTS
STAR_SCHEMA_BUILD_SQL = REPORT_SQL_PREFIX + _MODEL_COUNTS
END_TO_END_REFRESH_SQL = REPORT_SQL_PREFIX + _TRANSFORM_COUNTS + "\nUNION ALL" + _MODEL_COUNTS
