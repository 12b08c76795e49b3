"""Jobs that keep the past: month-end closings and the archive of all fetched prices."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import month_ends, price_archive
from pricelake.plans.common import Job
from pricelake.storage import discard


VERSIONS = "version date, ticker string, year int, annual_avg_return double, previous_return double"


def _table(day: dt.date) -> str:
    return f"ticker_yearly_{day:%Y_%m_%d}"


def month_end_versions(spark: SparkSession, source: str) -> DataFrame:
    """Publish the yearly returns of each month's last run as a table of its own; returns all of them.

    A month that is closed already keeps its table (``ticker_yearly_<day>``),
    whatever lands later. A run that stopped halfway goes on with the next month.
    """
    job = Job(spark, source)
    runs = job.inputs.fetch_runs
    days = month_ends.closing_days(runs)
    if not days:
        return spark.createDataFrame([], VERSIONS)
    closed = {day: job.warehouse.restored(_table(day)) for day in days}
    if any(rows is None for rows in closed.values()):
        sums = month_ends.fetch_returns(runs, job.inputs.daily_bars, job.inputs.index_members)
        returns = job.warehouse.publish(sums, "fetch_returns")
        for day in days:
            if closed[day] is None:
                closed[day] = job.warehouse.publish(month_ends.yearly_returns_at(returns, day), _table(day))
    versions = [rows.select(F.lit(day).alias("version"), "*") for day, rows in closed.items()]
    return month_ends.with_previous(reduce(DataFrame.unionByName, versions), days)


def price_versions(spark: SparkSession, source: str) -> DataFrame:
    """Take new fetches into the archive of all opens and closes the lake held; returns the archive.

    The bars of a fetch can be deleted once the archive holds it. The prices of new
    fetches are staged, and the staging folder goes when the archive is complete.
    """
    job = Job(spark, source)
    archive = job.versions("price_archive/runs")
    listed = lambda path: path.replace("/price_archive/runs/", "/price_archive/fetches/")
    held, history, known, fetches = archive.newest(), None, None, job.inputs.fetch_runs
    if held:
        history, known = spark.read.parquet(held), spark.read.parquet(listed(held))
        fetches = fetches.join(known.select("delivery_id"), "delivery_id", "left_anti")
    staging = job.versions("price_archive/staging").new()
    price_archive.held_prices(fetches, job.inputs.daily_bars).write.parquet(staging)
    staged = spark.read.parquet(staging)
    if history is None or not staged.isEmpty():
        runs, fetches = price_archive.extended(history, known, staged)
        held = archive.new()
        # The archive counts once its runs are complete, so the list of fetches comes first.
        fetches.write.parquet(listed(held))
        runs.write.parquet(held)
    discard(spark, staging)
    return spark.read.parquet(held).drop("to_delivery_id")


# DuckDB statements of what each job returns.
MONTH_END_VERSIONS_SQL = month_ends.MONTH_END_VERSIONS_SQL
PRICE_VERSIONS_SQL = price_archive.PRICE_VERSIONS_SQL
