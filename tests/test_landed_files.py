"""Bars and fetches that arrive late, in several files, or leave a slice empty."""

from __future__ import annotations

import datetime as dt

from tests.conftest import as_bag

from pricelake.plans import models
from pricelake.plans.common import Job
from pricelake.schemas import DAILY_BARS, FETCH_RUNS, INDEX_MEMBERS, WATCHLISTS
from pricelake.streaming.slice_refresh import SliceRefresh


def bar(fetch: int, day: str, close: float) -> tuple:
    return (fetch, "AA", day, close, close, close, close, 1, 0.0, 0.0)


def fetch(number: int, hour: int) -> tuple:
    day = dt.date(2024, 1, 1)
    return (number, "AA", 2024, day, dt.date(2024, 12, 31), day, dt.datetime(2024, 7, 1, hour), 1)


def test_batch_jobs_read_every_landed_file(spark, scratch):
    for name, number in (("", 1), ("-later", 2)):
        spark.createDataFrame([fetch(number, number)], FETCH_RUNS).write.parquet(f"{scratch}/fetch_runs{name}.parquet")
        rows = [bar(number, "2024-02-01 00:00:00-05:00", float(number))]
        spark.createDataFrame(rows, DAILY_BARS).write.parquet(f"{scratch}/daily_bars{name}.parquet")
    assert [row.close for row in Job(spark, scratch).current_bars().collect()] == [2.0]


def test_bars_are_applied_when_their_fetch_lands_last(spark, scratch):
    known = []
    refresh = SliceRefresh(spark, lambda: spark.createDataFrame(known, FETCH_RUNS), f"{scratch}/lake", f"{scratch}/state")
    rows = [bar(1, "2024-02-01 00:00:00-05:00", 5.0)]
    spark.createDataFrame(rows, DAILY_BARS).write.parquet(f"{scratch}/daily_bars.parquet")
    refresh.run(f"{scratch}/daily_bars*.parquet")
    assert refresh.lake_rows().count() == 0
    known.append(fetch(1, 1))
    for _ in range(2):
        refresh.run(f"{scratch}/daily_bars*.parquet")
        assert [row.close for row in refresh.lake_rows().collect()] == [5.0]


def test_a_replayed_batch_does_not_hold_rows_that_became_known(spark, scratch):
    known = []
    refresh = SliceRefresh(spark, lambda: spark.createDataFrame(known, FETCH_RUNS), f"{scratch}/lake", f"{scratch}/state")
    first = spark.createDataFrame([bar(1, "2024-02-01 00:00:00-05:00", 5.0)], DAILY_BARS)
    refresh.apply(first, 0)
    known.append(fetch(1, 1))
    refresh.apply(first, 0)
    refresh.apply(spark.createDataFrame([bar(1, "2024-02-02 00:00:00-05:00", 6.0)], DAILY_BARS), 1)
    assert as_bag([(row.close,) for row in refresh.lake_rows().collect()]) == [(5.0,), (6.0,)]


def test_roll_ups_do_not_read_the_lake_again(spark, scratch, monkeypatch):
    spark.createDataFrame([("AA", "Company", "Tech", None)], INDEX_MEMBERS).write.parquet(f"{scratch}/index_members.parquet")
    spark.createDataFrame([("basket", 1, "AA")], WATCHLISTS).write.parquet(f"{scratch}/watchlists.parquet")
    spark.createDataFrame([fetch(1, 1)], FETCH_RUNS).write.parquet(f"{scratch}/fetch_runs.parquet")
    spark.createDataFrame([bar(1, "2024-02-01", 5.0)], DAILY_BARS).write.parquet(f"{scratch}/daily_bars.parquet")
    files, group_daily = [], models.rollups.group_daily

    def noting_files(enriched, level):
        files.extend(enriched.inputFiles())
        return group_daily(enriched, level)

    monkeypatch.setattr(models.rollups, "group_daily", noting_files)
    counts = {row.table_name: row.n_rows for row in models.warehouse_publish(spark, scratch).collect()}
    assert counts["price_fact"] == counts["sector_yearly"] == counts["sub_industry_yearly"] == 1
    assert files and not any("year=" in name for name in files)
