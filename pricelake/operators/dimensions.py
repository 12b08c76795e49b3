"""Star-schema dimensions over the price fact.

The calendar holds only dates seen in the fact (no calendar filling). Its
weekday numbers Sunday 0 through Saturday 6. The stock dimension is distinct
over all four descriptive columns, so a ticker listed twice with different
labels gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelake.functions import calendar_fields

STOCK_COLUMNS = ["ticker", "company_name", "sector", "sub_industry"]
CALENDAR_FACT_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "sub_industry",
    "date",
    "year",
    "month",
    "day",
    "weekday",
    "daily_return",
]


def date_dimension(fact: DataFrame) -> DataFrame:
    """One row per distinct date of the fact: date, year, month, day, weekday."""
    return fact.select("date").distinct().select("date", *calendar_fields("date"))


def stock_dimension(fact: DataFrame) -> DataFrame:
    """The distinct (ticker, company_name, sector, sub_industry) combinations."""
    return fact.select(*STOCK_COLUMNS).distinct()


def with_calendar(fact: DataFrame) -> DataFrame:
    """Every fact row with its calendar fields.

    The date dimension holds exactly the fact's dates, so joining it would give
    the same rows; deriving the fields in place needs no second fact.
    """
    return fact.select("*", *calendar_fields("date")).select(*CALENDAR_FACT_COLUMNS)


# DuckDB statements; they build on the fact CTEs.
DIMENSION_CTES = """
dim_date AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) AS INTEGER) AS weekday
  FROM (SELECT DISTINCT date FROM price_fact)
),
dim_stock AS (SELECT DISTINCT ticker, company_name, sector, sub_industry FROM price_fact),
calendar_fact AS (
  SELECT f.ticker, f.company_name, f.sector, f.sub_industry, f.date, d.year, d.month, d.day,
    d.weekday, f.daily_return
  FROM price_fact f JOIN dim_date d ON f.date = d.date
)"""
