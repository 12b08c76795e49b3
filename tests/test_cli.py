"""The command line runs a named job and writes or shows its result."""

from __future__ import annotations

import os

from pricelake.__main__ import available_jobs, main


def test_every_plan_job_is_listed():
    jobs = available_jobs()
    assert "transform.price_fact" in jobs and "daily_run.end_to_end_refresh" in jobs
    assert "transform.publish_price_fact" not in jobs
    assert len(jobs) >= 67


def test_runs_a_job_and_writes_its_result(spark, data_dir, scratch, capsys):
    source = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "weekday")
    assert main(["reports.weekday_returns", source, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["weekday", "avg_daily_return"] and written.count() > 0
    assert main(["quality.backfill_grid", source, "--show", "3"], spark=spark) == 0
    assert "start_date" in capsys.readouterr().out
