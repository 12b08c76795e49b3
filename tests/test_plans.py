"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import os
import re

import pytest

from pricelake.plans import reports, transform
from pricelake.plans.common import Job


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_three_moving_means_share_one_window(spark, source):
    plan = optimized(transform.moving_averages(spark, source))
    assert plan.count("Window [") == 1


def test_moving_means_need_no_frame_of_200_rows_for_each_row(spark, source):
    plan = optimized(Job(spark, source).price_fact())
    assert "-200" not in plan and plan.count("Window [") == 1


def test_bar_scan_reads_only_needed_columns(spark, source):
    plan = executed(transform.daily_return(spark, source))
    bar_scans = [part for part in plan.split("FileScan") if "daily_bars" in part]
    assert bar_scans
    for scan in bar_scans:
        read_schema = scan.split("ReadSchema:")[1].split("\n")[0]
        assert "high" not in read_schema and "volume" not in read_schema


def test_basket_filter_is_a_broadcast_semi_join(spark, source):
    plan = executed(Job(spark, source).basket_fact())
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_dashboard_computes_no_moving_means(spark, source):
    plan = optimized(reports.weekday_returns(spark, source))
    assert "-200" not in plan and "-50," not in plan


def test_fact_scans_the_bars_once(spark, source):
    plan = executed(Job(spark, source).price_fact())
    # One scan for the rows, one for the ids of fetches that delivered rows.
    assert plan.count("daily_bars.parquet") == 2
    assert len(re.findall(r"hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1
