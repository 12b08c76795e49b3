"""The member snapshot as a CSV file with a header row.

Quotes are escaped by doubling them (RFC 4180), so company names holding both
quotes and commas survive; leading and trailing spaces are kept as written.
Columns are found by header name, never by position, and nothing is inferred:
every column is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the member snapshot, in the order they are written.
CSV_HEADERS = {
    "ticker": "Ticker",
    "company_name": "Company",
    "sector": "GICS Sector",
    "sub_industry": "GICS Sub-Industry",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_members_csv(members: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (ticker, company_name, sector, sub_industry) rows under the header names."""
    members.select(*[F.col(c).alias(h) for c, h in CSV_HEADERS.items()]).write.mode(mode).options(
        **CSV_OPTIONS
    ).csv(path)


def read_members_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a member snapshot back as (ticker, company_name, sector, sub_industry).

    Columns may come in any order, beside others; a missing one fails by name.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    return df.select(*[F.col(f"`{h}`").alias(c) for c, h in CSV_HEADERS.items()])
