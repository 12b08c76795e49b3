"""The daily run resumes where it stopped; loads replace or append on request."""

from __future__ import annotations

import os
import uuid

from pricelake.plans import daily_run, models
from pricelake.plans.common import Job
from tests.conftest import as_bag, duckdb_rows


def test_resumed_run_gives_the_same_tables(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    # A path of its own (same files) keeps these tables apart from other tests.
    job = Job(spark, source + "/.")
    run_id = uuid.uuid4().hex
    first = daily_run.DailyRun(job, run_id)
    assert first.run(stop_after="lake_refresh") is None
    assert first.done("lake_refresh") and not first.done("transform")
    resumed = daily_run.DailyRun(job, run_id)
    counts = resumed.run().collect()
    expected = duckdb_rows(source, models.END_TO_END_REFRESH_SQL)
    assert as_bag(counts) == as_bag(expected)
    again = daily_run.DailyRun(job, run_id).run().collect()
    assert as_bag(again) == as_bag(counts)


def test_append_mode_doubles_and_overwrite_restores(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    job = Job(spark, source + "/./.")
    once = {r.table_name: r.n_rows for r in models.publish_transform_tables(job).collect()}
    twice = {r.table_name: r.n_rows for r in models.publish_transform_tables(job, "append").collect()}
    assert twice == {name: 2 * n for name, n in once.items()}
    again = {r.table_name: r.n_rows for r in models.publish_transform_tables(job).collect()}
    assert again == once
