"""Stream-fed jobs and the whole daily run.

The delivered ``daily_bars`` and ``fetch_runs`` files are the landing folder:
new deliveries arrive as new files next to them (``daily_bars*.parquet``),
and every stream picks up only files it has not applied yet.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.plans.common import Job
from pricelake.plans.ingest import publish_member_snapshot
from pricelake.plans.models import MODEL_TABLES, TRANSFORM_TABLES, build_models, publish_transform_tables
from pricelake.operators.ledger import LAKE_LEDGER_SQL, lake_ledger
from pricelake.sources.tables import landing
from pricelake.storage import path_exists
from pricelake.streaming.fact_refresh import FactRefresh
from pricelake.streaming.fetch_monitor import FetchMonitor


def slice_refresh_stream(spark: SparkSession, source: str) -> DataFrame:
    """Apply newly landed bar files to the daily lake, slice by slice; returns the lake."""
    return Job(spark, source).refreshed_lake().lake_rows()


def daily_lake_ledger(spark: SparkSession, source: str) -> DataFrame:
    """What each day's run added to the daily lake and replaced, and what it then held.

    The lake takes in the files that no earlier run has applied, whatever days
    they belong to. The ledger follows from its fetch index, so a late delivery
    counts for the day that fetched it. Published as ``lake_ledger``.
    """
    job = Job(spark, source)
    index = job.refreshed_lake().fetch_index()
    return job.warehouse.publish(lake_ledger(job.inputs.fetch_runs, index), "lake_ledger", order_by="run_date")


def incremental_price_fact(spark: SparkSession, source: str) -> DataFrame:
    """Keep a lake and its fact current as bar files land; publishes ``price_fact``.

    The fact has a lake of its own, since it must see every slice that changes.
    """
    job = Job(spark, source)
    facts = FactRefresh(spark, job.lake_refresh("fact_lake"), job.inputs.members, job.path("fact_lake", "fact"))
    facts.run(landing(source, "daily_bars"))
    return job.warehouse.publish(facts.fact_rows(), "price_fact")


def fetch_monitor_stream(spark: SparkSession, source: str) -> DataFrame:
    """Per run date: fetches, empty fetches, bars and bad dates, from streams."""
    job = Job(spark, source)
    monitor = FetchMonitor(spark, job.path("fetch_monitor"))
    monitor.run(landing(source, "fetch_runs"), landing(source, "daily_bars"))
    return monitor.report()


LEDGER = T.StructType([T.StructField("stage", T.StringType()), T.StructField("done_at", T.TimestampType())])


class DailyRun:
    """One daily run, resumable at the stage where it stopped.

    Stages, in order: member snapshot from the stored pages, refresh of the daily
    lake from bars landed since the last run, the six transform tables, the seven models. A finished stage
    is recorded in the run's ledger and skipped when the run is resumed; every
    stage replaces what it writes, so redoing an unfinished one leaves no
    duplicates.
    """

    STAGES = ("member_snapshot", "lake_refresh", "transform", "models")

    def __init__(self, job: Job, run_id: str):
        self.job = job
        self.root = job.path("daily_runs", run_id)
        self.refresh = job.lake_refresh()

    def _ledger(self, stage: str) -> str:
        return f"{self.root}/ledger/{stage}"

    def done(self, stage: str) -> bool:
        return path_exists(self.job.spark, self._ledger(stage))

    def _mark(self, stage: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.job.spark.createDataFrame([(stage, now)], LEDGER).write.mode("overwrite").parquet(
            self._ledger(stage)
        )

    def member_snapshot(self) -> None:
        publish_member_snapshot(self.job, f"{self.root}/member_snapshot_csv")

    def lake_refresh(self) -> None:
        self.refresh.run(landing(self.job.source, "daily_bars"))

    def transform(self) -> None:
        publish_transform_tables(self.job, "overwrite", lake=self.refresh.lake)

    def models(self) -> None:
        build_models(self.job)

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        """Run every unfinished stage, or stop after ``stop_after``.

        Returns the row count of every published table once all stages are
        done, and None when stopped early.
        """
        for stage in self.STAGES:
            if not self.done(stage):
                getattr(self, stage)()
                self._mark(stage)
            if stage == stop_after:
                return None
        return self.job.warehouse.row_counts(TRANSFORM_TABLES + MODEL_TABLES)


def end_to_end_refresh(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """One full daily run from stored pages and landed fetches to every table."""
    job = Job(spark, source)
    return DailyRun(job, run_id or uuid.uuid4().hex).run()


DAILY_LAKE_LEDGER_SQL = LAKE_LEDGER_SQL

# DuckDB statement of the final monitor counts once every row has landed.
FETCH_MONITOR_STREAM_SQL = """
WITH bars AS (
  SELECT delivery_id, count(*) AS n,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(substr(trade_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS bad
  FROM daily_bars GROUP BY delivery_id
)
SELECT f.run_date, count(*) AS n_fetches, count(*) FILTER (WHERE b.n IS NULL) AS n_empty,
  coalesce(sum(b.n), 0) AS n_bars, coalesce(sum(b.bad), 0) AS n_bad_date
FROM fetch_runs f LEFT JOIN bars b ON f.delivery_id = b.delivery_id GROUP BY f.run_date"""
