"""Stream-fed jobs give the batch result whatever the arrival order,
batch boundaries and restarts.

Fetches, tickers and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pricelake.operators import fact as fact_ops
from pricelake.operators import fetches
from pricelake.schemas import CONSTITUENTS, DAILY_BARS, FETCH_RUNS
from pricelake.streaming.fact_refresh import FactRefresh
from pricelake.streaming.fetch_monitor import FetchMonitor
from pricelake.streaming.slice_refresh import SliceRefresh
from tests.conftest import as_bag

T0 = dt.datetime(2024, 7, 1, 6, 0)


def fetch(delivery_id, ticker, year, hours, run_day=1):
    return (
        delivery_id,
        ticker,
        year,
        dt.date(year, 1, 1),
        dt.date(year, 12, 31),
        dt.date(2024, 7, run_day),
        T0 + dt.timedelta(hours=hours),
        1,
    )


FETCHES = [
    fetch(1, "AAA", 2015, 0),
    fetch(2, "AAA", 2015, 5, run_day=2),
    fetch(3, "AAA", 2016, 1),
    fetch(4, "BBB", 2015, 2),
    fetch(5, "BBB", 2015, 3, run_day=2),
]


def bar(delivery_id, ticker, day, close, text=None):
    return (delivery_id, ticker, text or f"{day} 00:00:00-05:00", 1.0, 2.0, 0.5, close, 10, 0.0, 0.0)


BARS = [
    bar(1, "AAA", "2015-01-02", 10.0),
    bar(1, "AAA", "2015-01-05", 11.0),
    bar(2, "AAA", "2015-01-02", 10.5),
    bar(2, "AAA", "2015-01-05", 11.5),
    bar(2, "AAA", "2015-01-06", 12.0),
    bar(2, "AAA", "2015-01-06", 12.0),
    bar(2, "AAA", "x", 1.0, text="NaT"),
    bar(3, "AAA", "2016-01-04", 20.0),
    bar(4, "BBB", "2015-01-02", 5.0),
    bar(4, "BBB", "2015-01-05", float("nan")),
    bar(9, "ZZZ", "2015-01-05", 1.0),
]
# Fetch 5 of BBB delivered nothing: the slice keeps fetch 4.


def land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )


@pytest.fixture()
def world(spark, scratch):
    return spark.createDataFrame(FETCHES, FETCH_RUNS), os.path.join(scratch, "landing")


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 0, 2]])
def test_lake_equals_batch_result_after_restarts(spark, scratch, world, order):
    runs, landing = world
    waves = [BARS[0:4], BARS[4:7], BARS[7:]]
    refresh = SliceRefresh(spark, runs, f"{scratch}/lake", f"{scratch}/state")
    for step, wave in enumerate(order):
        land(spark, landing, waves[wave], DAILY_BARS, f"wave{step}")
        refresh.run(f"{landing}/wave*")
    # Running again with nothing new changes nothing.
    refresh.run(f"{landing}/wave*")
    expected = fetches.current_bars(runs, spark.createDataFrame(BARS, DAILY_BARS))
    assert as_bag(refresh.lake_rows().collect()) == as_bag(expected.collect())
    held = spark.read.parquet(refresh.quarantine).collect()
    assert [r.trade_date for r in held] == ["NaT"]


def test_replayed_batch_changes_nothing(spark, scratch, world):
    runs, landing = world
    refresh = SliceRefresh(spark, runs, f"{scratch}/lake", f"{scratch}/state")
    batch = spark.createDataFrame(BARS, DAILY_BARS)
    refresh.apply(batch, 0)
    refresh.apply(batch, 0)
    expected = fetches.current_bars(runs, batch)
    assert as_bag(refresh.lake_rows().collect()) == as_bag(expected.collect())


def test_fact_follows_the_lake(spark, scratch, world):
    runs, landing = world
    members = spark.createDataFrame(
        [("AAA", "Alpha", "Tech", "Software"), ("BBB", "Beta", "Tech", "Hardware")], CONSTITUENTS
    )
    lake = SliceRefresh(spark, runs, f"{scratch}/lake", f"{scratch}/state")
    facts = FactRefresh(spark, lake, members, f"{scratch}/fact", dt.date(2015, 1, 2))
    for step, wave in enumerate([BARS[4:], BARS[:4]]):
        land(spark, landing, wave, DAILY_BARS, f"wave{step}")
        facts.run(f"{landing}/wave*")
    batch = spark.createDataFrame(BARS, DAILY_BARS)
    expected = fact_ops.price_fact(fetches.current_bars(runs, batch), members, dt.date(2015, 1, 2))
    assert as_bag(facts.fact_rows().collect()) == as_bag(expected.collect())
    files = [name for folder, _, names in os.walk(f"{scratch}/fact") for name in names if "ticker=" in folder]
    assert len(files) == 2


def test_monitor_counts_bars_that_land_before_their_fetch(spark, scratch):
    bars_landing, fetch_landing = f"{scratch}/bars", f"{scratch}/fetches"
    monitor = FetchMonitor(spark, f"{scratch}/state")
    land(spark, bars_landing, BARS, DAILY_BARS, "b0")
    land(spark, fetch_landing, FETCHES[:2], FETCH_RUNS, "f0")
    monitor.run(f"{fetch_landing}/f*", f"{bars_landing}/b*")
    land(spark, fetch_landing, FETCHES[2:], FETCH_RUNS, "f1")
    monitor.run(f"{fetch_landing}/f*", f"{bars_landing}/b*")
    got = {r.run_date: tuple(r)[1:] for r in monitor.report().collect()}
    assert got == {
        dt.date(2024, 7, 1): (3, 0, 5, 0),
        dt.date(2024, 7, 2): (2, 1, 5, 1),
    }


def test_newest_fetch_without_a_valid_day_empties_its_slice(spark, scratch):
    runs = spark.createDataFrame([fetch(1, "AAA", 2015, 0), fetch(2, "AAA", 2015, 1)], FETCH_RUNS)
    landing = os.path.join(scratch, "landing")
    refresh = SliceRefresh(spark, runs, f"{scratch}/lake", f"{scratch}/state")
    land(spark, landing, [bar(1, "AAA", "2015-01-02", 10.0)], DAILY_BARS, "wave0")
    refresh.run(f"{landing}/wave*")
    assert refresh.lake_rows().count() == 1
    land(spark, landing, [bar(2, "AAA", "x", 1.0, text="NaT")], DAILY_BARS, "wave1")
    refresh.run(f"{landing}/wave*")
    assert refresh.lake_rows().count() == 0


def test_bars_that_land_before_their_fetch_row_are_applied_later(spark, scratch):
    fetch_folder, landing = os.path.join(scratch, "fetches"), os.path.join(scratch, "landing")
    land(spark, fetch_folder, FETCHES[:1], FETCH_RUNS, "f0")
    refresh = SliceRefresh(
        spark,
        lambda: spark.read.schema(FETCH_RUNS).parquet(f"{fetch_folder}/f*"),
        f"{scratch}/lake",
        f"{scratch}/state",
    )
    land(spark, landing, BARS, DAILY_BARS, "wave0")
    refresh.run(f"{landing}/wave*")
    assert {r.delivery_id for r in refresh.lake_rows().collect()} == {1}
    land(spark, fetch_folder, FETCHES[1:], FETCH_RUNS, "f1")
    land(spark, landing, [bar(3, "AAA", "2016-01-05", 21.0)], DAILY_BARS, "wave1")
    refresh.run(f"{landing}/wave*")
    land(spark, landing, [bar(4, "BBB", "2015-01-06", 6.0)], DAILY_BARS, "wave2")
    refresh.run(f"{landing}/wave*")
    everything = BARS + [bar(3, "AAA", "2016-01-05", 21.0), bar(4, "BBB", "2015-01-06", 6.0)]
    runs = spark.createDataFrame(FETCHES, FETCH_RUNS)
    expected = fetches.current_bars(runs, spark.createDataFrame(everything, DAILY_BARS))
    assert as_bag(refresh.lake_rows().collect()) == as_bag(expected.collect())


def test_monitor_reports_fetches_before_any_bar_lands(spark, scratch):
    fetch_landing = f"{scratch}/fetches"
    monitor = FetchMonitor(spark, f"{scratch}/state")
    land(spark, fetch_landing, FETCHES[:2], FETCH_RUNS, "f0")
    os.makedirs(f"{scratch}/bars")
    monitor.run(f"{fetch_landing}/f*", f"{scratch}/bars")
    got = {r.run_date: tuple(r)[1:] for r in monitor.report().collect()}
    assert got == {dt.date(2024, 7, 1): (1, 1, 0, 0), dt.date(2024, 7, 2): (1, 1, 0, 0)}
