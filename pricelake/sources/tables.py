"""Readers for the delivered input tables, each with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas

_SCHEMAS = {
    "index_members": schemas.INDEX_MEMBERS,
    "listing_pages": schemas.LISTING_PAGES,
    "fetch_runs": schemas.FETCH_RUNS,
    "daily_bars": schemas.DAILY_BARS,
    "watchlists": schemas.WATCHLISTS,
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``source``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{source.rstrip('/')}/{name}.parquet")


def landing(source: str, name: str) -> str:
    """Where files of table ``name`` land: the first and all later deliveries."""
    return f"{source.rstrip('/')}/{name}*.parquet"


def read_landed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read every landed file of table ``name``: ``<name>.parquet`` and any
    later deliveries ``<name>*.parquet`` beside it. The folder is listed
    anew each time this is called."""
    return spark.read.schema(_SCHEMAS[name]).parquet(landing(source, name))


def constituents(index_members: DataFrame) -> DataFrame:
    """The member list under the transform's column names."""
    return index_members.select(
        "ticker",
        F.col("company").alias("company_name"),
        F.col("gics_sector").alias("sector"),
        F.col("gics_sub_industry").alias("sub_industry"),
    )


@dataclass
class Inputs:
    """The delivered tables under one folder, read lazily.

    Bars and fetches are read from every file that has landed, as the streams do.
    """

    spark: SparkSession
    source: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @property
    def index_members(self) -> DataFrame:
        return self.table("index_members")

    @property
    def members(self) -> DataFrame:
        return constituents(self.index_members)

    @property
    def fetch_runs(self) -> DataFrame:
        return read_landed(self.spark, self.source, "fetch_runs")

    @property
    def daily_bars(self) -> DataFrame:
        return read_landed(self.spark, self.source, "daily_bars")

    @property
    def watchlists(self) -> DataFrame:
        return self.table("watchlists")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")
