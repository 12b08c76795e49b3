"""Jobs on membership: its history, an index of the members of the time, and a clean member list.

Each of them parses the stored listing pages once and reports pages without a
valid member table in ``listing_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import membership
from pricelake.plans.common import Job
from pricelake.plans.ingest import extract_listing_pages


def member_history(spark: SparkSession, source: str) -> DataFrame:
    """Who was listed, under which name and labels, from when until when."""
    rows, _ = extract_listing_pages(Job(spark, source))
    return membership.member_history(rows)


def point_in_time_index(spark: SparkSession, source: str) -> DataFrame:
    """The daily index of the members of the time, beside that of today's members."""
    job = Job(spark, source)
    rows, _ = extract_listing_pages(job)
    return membership.point_in_time_index(job.current_bars(), rows)


def index_change_effect(spark: SparkSession, source: str) -> DataFrame:
    """How tickers moved against the market around joining or leaving the list."""
    job = Job(spark, source)
    rows, _ = extract_listing_pages(job)
    return membership.index_change_effect(job.current_bars(), rows)


def member_master(spark: SparkSession, source: str) -> DataFrame:
    """One clean row per member, for joins and totals that lose nothing."""
    job = Job(spark, source)
    rows, _ = extract_listing_pages(job)
    return membership.member_master(job.inputs.index_members, rows)
