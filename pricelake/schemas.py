"""Explicit schemas for every input and for the lake.

Reading with a declared schema keeps scans cheap (no inference pass over the
files) and safe: an empty or oddly typed file from a failed fetch cannot change
column types for the whole read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The member list as delivered: one row per listed member.
INDEX_MEMBERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("gics_sector", T.StringType()),
        T.StructField("gics_sub_industry", T.StringType()),
    ]
)

# The member list as used by the transform (the "constituents").
CONSTITUENTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("sub_industry", T.StringType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

DAILY_BARS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
    ]
)

# Value columns of a bar, in delivery order.
BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

# Stored bars: one row per bar of a slice's current fetch.
LAKE_BARS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)
LAKE_COLUMNS = [f.name for f in LAKE_BARS.fields]

# The denormalised daily price fact.
PRICE_FACT_COLUMNS = [
    "ticker",
    "company_name",
    "date",
    "open",
    "close",
    "sector",
    "sub_industry",
    "daily_return",
    "rolling_50_day_avg",
    "rolling_100_day_avg",
    "rolling_200_day_avg",
    "relative_return",
]
