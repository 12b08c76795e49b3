"""Quality checks on hand-built deliveries with odd rows.

Fetches, tickers and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pricelake.operators import quality
from pricelake.schemas import DAILY_BARS, FETCH_RUNS, LAKE_BARS

NAN = float("nan")
T0 = dt.datetime(2024, 7, 1, 6, 0)


def fetch(delivery_id, ticker, year, hours):
    return (delivery_id, ticker, year, dt.date(year, 1, 1), dt.date(year, 12, 31), dt.date(2024, 7, 1),
            T0 + dt.timedelta(hours=hours), 1)


def bar(delivery_id, ticker, text, open_, close):
    return (delivery_id, ticker, text, open_, 2.0, 0.5, close, 10, 0.0, 0.0)


DAY = "2015-01-02 00:00:00-05:00"
DAY2 = "2015-01-05 00:00:00-05:00"
DAY3 = "2015-01-06 00:00:00-05:00"


@pytest.fixture()
def deliveries(spark):
    runs = spark.createDataFrame(
        [fetch(1, "AAA", 2015, 0), fetch(2, "AAA", 2015, 1), fetch(3, "BBB", 2015, 0)], FETCH_RUNS
    )
    bars = spark.createDataFrame(
        [
            bar(1, "AAA", DAY, 1.0, NAN),
            bar(1, "AAA", DAY, 1.0, NAN),
            bar(1, "AAA", DAY, 1.0, NAN),
            bar(1, "AAA", DAY2, 0.0, 2.0),
            bar(1, "AAX", DAY3, 1.0, 2.0),
            bar(2, "AAA", DAY, 1.0, 3.0),
            bar(2, "AAA", DAY3, 1.0, 4.0),
            bar(2, "AAA", "NaT", 1.0, 4.0),
            bar(9, "ZZZ", DAY, 1.0, 1.0),
        ],
        DAILY_BARS,
    )
    return runs, bars


def test_failing_rows_are_counted_per_reason(deliveries):
    runs, bars = deliveries
    report = quality.validation_report(quality.quarantine_rows(runs, bars))
    got = {(r.delivery_id, r.ticker, r.trade_date, r.reason): r.n_rows for r in report.collect()}
    assert got == {
        (1, "AAA", DAY, "missing_close"): 3,
        (1, "AAA", DAY, "repeat"): 2,
        (1, "AAA", DAY2, "bad_open"): 1,
        (1, "AAX", DAY3, "orphan"): 1,
        (2, "AAA", "NaT", "bad_date"): 1,
        (9, "ZZZ", DAY, "orphan"): 1,
    }


def test_one_quality_line_per_fetch(deliveries):
    runs, bars = deliveries
    lines = {r.delivery_id: r for r in quality.delivery_quality(runs, bars).collect()}
    first, second, empty = lines[1], lines[2], lines[3]
    assert (first.n_rows, first.n_dates, first.repeated_rows, first.missing_close_rows) == (5, 3, 2, 3)
    assert (first.bad_open_rows, first.first_date, first.last_date) == (1, dt.date(2015, 1, 2), dt.date(2015, 1, 6))
    assert (second.n_rows, second.n_dates, second.bad_date_rows, second.is_current) == (3, 2, 1, True)
    assert first.is_current is False
    assert (empty.n_rows, empty.n_dates, empty.first_date, empty.is_current) == (0, 0, None, False)


def test_refetch_changes_by_date(deliveries):
    runs, bars = deliveries
    got = {(r.delivery_id, r.date): (r.previous_delivery_id, r.change) for r in quality.slice_revisions(runs, bars).collect()}
    assert got == {
        (2, dt.date(2015, 1, 2)): (1, "changed"),
        (2, dt.date(2015, 1, 5)): (1, "removed"),
        (2, dt.date(2015, 1, 6)): (1, "changed"),
    }


def test_days_inside_the_first_span_that_came_later(spark, deliveries):
    runs, bars = deliveries
    more = bars.unionByName(
        spark.createDataFrame([bar(1, "AAA", "2015-01-09 00:00:00-05:00", 1.0, 2.0),
                               bar(2, "AAA", "2015-01-08 00:00:00-05:00", 1.0, 2.0),
                               bar(2, "AAA", "2015-01-12 00:00:00-05:00", 1.0, 2.0)], DAILY_BARS)
    )
    got = [(r.ticker, r.date, r.delivery_id) for r in quality.late_arrivals(runs, more).collect()]
    assert got == [("AAA", dt.date(2015, 1, 8), 2)]


def lake(spark, rows):
    return spark.createDataFrame(
        [(1, t, d.year, d, 1.0, 1.0, 1.0, c, 1, 0.0, 0.0) for t, d, c in rows], LAKE_BARS
    )


def test_duplicate_keys_gaps_and_coverage(spark):
    D = dt.date
    stored = lake(
        spark,
        [
            ("AAA", D(2020, 1, 2), 1.0),
            ("AAA", D(2020, 1, 2), 1.0),
            ("AAA", D(2020, 1, 6), None),
            ("AAA", D(2020, 1, 6), None),
            ("AAA", D(2020, 1, 6), 2.0),
            ("AAA", D(2020, 1, 9), 3.0),
            ("BBB", D(2020, 1, 3), 1.0),
            ("BBB", D(2020, 1, 7), 1.0),
            ("OLD", D(2020, 1, 8), 1.0),
        ],
    )
    dups = {(r.ticker, r.date): (r.n_rows, r.n_distinct) for r in quality.duplicate_keys(stored).collect()}
    assert dups == {("AAA", D(2020, 1, 2)): (2, 1), ("AAA", D(2020, 1, 6)): (3, 2)}
    gaps = sorted((r.ticker, r.date) for r in quality.trading_day_gaps(stored).collect())
    # Market days are the dates any ticker has: 2, 3, 6, 7, 8 and 9 January.
    assert gaps == [
        ("AAA", D(2020, 1, 3)),
        ("AAA", D(2020, 1, 7)),
        ("AAA", D(2020, 1, 8)),
        ("BBB", D(2020, 1, 6)),
    ]
    members = spark.createDataFrame(
        [("AAA", "A", "S", "U"), ("BBB", "B", "S", "U"), ("NEW", "N", "S", "U"), ("NEW", "N", "S", "U")],
        "ticker string, company string, gics_sector string, gics_sub_industry string",
    )
    coverage = {(r.ticker, r.side): r.n_bars for r in quality.member_coverage(members, stored).collect()}
    assert coverage == {("NEW", "no_bars"): 0, ("OLD", "not_member"): 1}
