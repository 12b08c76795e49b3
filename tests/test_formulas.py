"""Formula edge cases on small hand-built inputs.

The companies, tickers and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.functions import day_text, parse_trade_date
from pricelake.operators import adjustments, dimensions, insights, rollups
from pricelake.operators import fact as fact_ops
from pricelake.schemas import CONSTITUENTS

D = dt.date
BASE = D(2015, 1, 2)

MEMBERS = [
    ("AAA", 'Alpha "A", Inc.', "Tech", "Software"),
    ("BBB", "Beta Corp", "Tech", "Hardware"),
    ("CCC", "Gamma Ltd", "Health", "Biotech"),
    ("DDD", "Delta plc", "Health", "Biotech"),
]
BARS = [
    ("AAA", D(2015, 1, 2), 10.0, 11.0),
    ("AAA", D(2015, 1, 5), 11.0, 22.0),
    ("AAA", D(2016, 1, 4), 20.0, 16.5),
    ("BBB", D(2015, 1, 2), 100.0, 90.0),
    ("BBB", D(2015, 1, 5), 0.0, 45.0),
    ("BBB", D(2016, 1, 4), 50.0, None),
    ("CCC", D(2016, 1, 4), 4.0, 5.0),
    ("CCC", D(2016, 1, 5), 5.0, 4.0),
    ("ZZZ", D(2015, 1, 2), 1.0, 2.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    members = spark.createDataFrame(MEMBERS, CONSTITUENTS)
    bars = spark.createDataFrame(BARS, "ticker string, date date, open double, close double")
    basket = spark.createDataFrame([("AAA",), ("AAA",), ("CCC",)], "ticker string").distinct()
    fact = fact_ops.price_fact(bars, members, BASE)
    return members, bars, basket, fact


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def close_to(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_fact_rows(inputs):
    _, _, _, fact = inputs
    rows = by_key(fact.collect(), "ticker", "date")
    assert len(rows) == 8
    expected = {
        ("AAA", D(2015, 1, 2)): (0.1, 11, 0),
        ("AAA", D(2015, 1, 5)): (1, 16.5, 100),
        ("AAA", D(2016, 1, 4)): (-0.175, 16.5, 50),
        ("BBB", D(2015, 1, 2)): (-0.1, 90, 0),
        ("BBB", D(2015, 1, 5)): (None, 67.5, -50),
        ("BBB", D(2016, 1, 4)): (None, 67.5, None),
        ("CCC", D(2016, 1, 4)): (0.25, 5, None),
        ("CCC", D(2016, 1, 5)): (-0.2, 4.5, None),
    }
    for key, (ret, mean, rel) in expected.items():
        row = rows[key]
        assert close_to(row.daily_return, ret), key
        for n in (50, 100, 200):
            assert close_to(row[f"rolling_{n}_day_avg"], mean), key
        assert close_to(row.relative_return, rel), key


def test_group_return_is_return_of_mean_prices(inputs):
    members, bars, _, _ = inputs
    enriched = fact_ops.enrich(bars, members)
    tech = sorted(
        rollups.group_daily(enriched, "sector").where(F.col("sector") == "Tech").collect(),
        key=lambda r: r.date,
    )
    assert [round(r.daily_return, 6) for r in tech] == [-0.081818, 5.090909, -0.528571]


def test_yearly_means(inputs):
    members, bars, _, fact = inputs
    yearly = by_key(rollups.yearly_mean_return(fact, "ticker").collect(), "ticker", "year")
    assert close_to(yearly[("AAA", 2015)].annual_avg_return, 0.55)
    assert close_to(yearly[("AAA", 2016)].annual_avg_return, -0.175)
    assert close_to(yearly[("BBB", 2015)].annual_avg_return, -0.1)
    assert yearly[("BBB", 2016)].annual_avg_return is None
    assert close_to(yearly[("CCC", 2016)].annual_avg_return, 0.025)
    daily = rollups.group_daily(fact_ops.enrich(bars, members), "sector")
    sectors = by_key(rollups.yearly_mean_return(daily, "sector").collect(), "sector", "year")
    assert close_to(sectors[("Health", 2016)].annual_avg_return, 0.025)
    assert close_to(sectors[("Tech", 2015)].annual_avg_return, 2.504545)
    assert close_to(sectors[("Tech", 2016)].annual_avg_return, -0.528571)


def test_index_weekday_and_counts(inputs):
    members, bars, basket, fact = inputs
    index = sorted(fact_ops.index_returns(fact).collect(), key=lambda r: r.date)
    assert [None if r.index_return is None else round(r.index_return, 6) for r in index] == [
        0,
        25,
        50,
        None,
    ]
    dates = sorted(dimensions.date_dimension(fact).collect(), key=lambda r: r.date)
    assert [r.weekday for r in dates] == [5, 1, 1, 2]
    enriched = fact_ops.enrich(bars, members)
    counts = {r.sector: r.n_rows for r in rollups.row_counts(enriched, "sector").collect()}
    assert counts == {"Health": 2, "Tech": 6}
    shares = by_key(
        insights.sector_distribution(dimensions.stock_dimension(fact)).collect(), "sector"
    )
    assert shares[("Health",)].n_companies == 1 and shares[("Tech",)].n_companies == 2
    assert close_to(sum(r.share for r in shares.values()), 1.0)
    basket_fact = fact_ops.restrict_to_basket(fact, basket)
    assert basket_fact.count() == 5
    assert fact_ops.basket_vs_index(basket_fact, fact).count() == 9


def test_member_listed_twice_multiplies_rows(spark):
    members = spark.createDataFrame(
        [("AAA", "Alpha", "Tech", "Software"), ("AAA", "Alpha", "Tech", "Software")], CONSTITUENTS
    )
    bars = spark.createDataFrame(
        [("AAA", BASE, 1.0, 2.0), ("AAA", D(2015, 1, 5), 2.0, 3.0)],
        "ticker string, date date, open double, close double",
    )
    fact = fact_ops.price_fact(bars, members, BASE)
    assert fact_ops.enrich(bars, members).count() == 4
    assert fact.count() == 8


def test_ramp_pins_the_frame_width(spark):
    bars = spark.createDataFrame(
        [("RMP", D(2000, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(300)],
        "ticker string, date date, close double",
    )
    rows = sorted(fact_ops.with_moving_averages(bars).collect(), key=lambda r: r.date)
    means = [(r.rolling_50_day_avg, r.rolling_100_day_avg, r.rolling_200_day_avg) for r in rows]
    assert means[0] == (1, 1, 1)
    assert means[1] == (1.5, 1.5, 1.5)
    assert means[50] == (26, 26, 26)
    assert means[51] == (27, 26.5, 26.5)
    assert means[299] == (275, 250, 200)


def test_means_equal_those_of_window_frames(spark):
    closes = [None, float("inf"), float("nan"), 1e300, -0.0]
    rows = [
        (f"T{t}", D(2000, 1, 1) + dt.timedelta(days=i), closes[i % 5] if i % 97 < t else (i * 7919 % 1000) / 7)
        for t, n in enumerate([1, 700, 2, 450, 201]) for i in range(n)
    ] + [(None, D(2000, 1, 1), 3.0), (None, D(2000, 1, 2), 4.0), ("NUL", D(2000, 1, 1), None)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double").repartition(3)
    order = Window.partitionBy("ticker").orderBy("date")
    frames = [F.avg("close").over(order.rowsBetween(-n, 0)) for n in (50, 100, 200)]
    expected = bars.select("*", *frames).collect()
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "64")
        found = fact_ops.with_moving_averages(bars).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, expected)))


def test_scaling_prices_leaves_returns_unchanged(inputs, spark):
    members, bars, _, fact = inputs
    scaled = bars.select("ticker", "date", (F.col("open") * 3).alias("open"), (F.col("close") * 3).alias("close"))
    again = fact_ops.price_fact(scaled, members, BASE)
    left = by_key(fact.collect(), "ticker", "date")
    for row in again.collect():
        other = left[(row.ticker, row.date)]
        assert close_to(row.daily_return, other.daily_return)
        assert close_to(row.relative_return, other.relative_return)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_day_text_ignores_the_session_time_zone(spark, zone):
    texts = [
        ("2015-01-02 00:00:00-05:00",),
        ("2019-07-01 00:00:00-04:00",),
        ("NaT",),
        ("",),
        ("2019-02-30 00:00:00-05:00",),
        ("2019-3-05",),
        (None,),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(texts, "trade_date string")
        got = [r.date for r in df.select(parse_trade_date("trade_date").alias("date")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [D(2015, 1, 2), D(2019, 7, 1), None, None, None, None, None]


def test_splits_adjust_only_earlier_days(spark):
    rows = [
        ("SPL", D(2020, 1, 2), 100.0, 0.0),
        ("SPL", D(2020, 1, 3), 104.0, 0.0),
        ("SPL", D(2020, 1, 3), 104.0, 0.0),
        ("SPL", D(2020, 1, 6), 52.0, 2.0),
        ("SPL", D(2020, 1, 7), 13.0, 4.0),
        ("SPL", D(2020, 1, 8), 12.0, 0.0),
        ("ONE", D(2020, 1, 2), 5.0, 0.0),
    ]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double, stock_splits double")
    got = sorted(
        (r.ticker, r.date, r.split_factor, r.adjusted_close)
        for r in adjustments.split_adjusted(bars).collect()
    )
    # Brute force: divide by the ratio of every later split day of the ticker.
    splits = {(t, d): s for t, d, _, s in rows if s > 0}
    expected = []
    for t, d, c, _ in rows:
        factor = math.prod(s for (t2, d2), s in splits.items() if t2 == t and d2 > d)
        expected.append((t, d, float(factor), c / factor))
    expected.sort()
    assert got == expected
    drawdowns = {
        (r.ticker, r.year): r.max_drawdown
        for r in adjustments.yearly_drawdowns(adjustments.split_adjusted(bars)).collect()
    }
    # Adjusted closes 12.5, 13, 13, 13, 13, 12: the deepest fall is 12 / 13 - 1.
    assert close_to(drawdowns[("SPL", 2020)], 12 / 13 - 1)
    assert drawdowns[("ONE", 2020)] == 0


def test_day_text_reads_back_as_its_date(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 5, 0, 0),)], "ts timestamp")
    got = df.select(parse_trade_date(day_text("ts")).alias("d")).first().d
    assert got == D(2019, 3, 5)
