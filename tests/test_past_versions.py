"""Portfolios, month-end closings and the archive of prices on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pricelake.operators import portfolios, price_archive
from pricelake.plans import versions
from pricelake.schemas import DAILY_BARS, FETCH_RUNS, INDEX_MEMBERS, LAKE_BARS, WATCHLISTS
from tests.conftest import as_bag


def fetch(number: int, day: dt.date, ticker: str = "A", year: int = 2024) -> tuple:
    return (number, ticker, year, dt.date(year, 1, 1), dt.date(year, 12, 31), day, dt.datetime(day.year, day.month, day.day, 12), 1)


def raw(number: int, day: str, open_: float | None, close: float | None, ticker: str = "A") -> tuple:
    return (number, ticker, day, open_, open_, open_, close, 1, 0.0, 0.0)


def test_portfolios_are_rebalanced_on_the_first_day_of_a_quarter(spark):
    days = [dt.date(2024, 1, 2), dt.date(2024, 2, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 7, 1), dt.date(2024, 8, 1)]
    closes = {"A": [None, 1.0, 10.0, 20.0, None, 40.0], "B": [None, None, 5.0, float("inf"), 5.0, 10.0], "C": [2.0, 0.0, None, 3.0, None, None]}
    bars = [
        (1, ticker, 2024, day, 1.0, 1.0, 1.0, close, 1, 0.0, 0.0)
        for ticker, own in closes.items() for day, close in zip(days, own, strict=True) if close is not None
    ]
    lists = [("pair", 1, "A"), ("pair", 2, "B"), ("pair", 3, "A"), ("alone", 1, "C"), ("none", 1, "a"), ("index", 1, "A")]
    members = [("C", "Gamma", None, None)] * 2 + [("B", "Beta", None, None)]
    found = portfolios.portfolio_backtest(
        spark.createDataFrame(bars, LAKE_BARS), spark.createDataFrame(members, INDEX_MEMBERS), spark.createDataFrame(lists, WATCHLISTS)
    )
    # The pair doubles in A by May; in July only B trades, so all of it goes to B.
    pair = [(days[2], 2, 100.0), (days[3], 2, 150.0), (days[4], 1, 150.0), (days[5], 1, 300.0)]
    alone = [(day, 1, value) for day, value in zip(days, [100.0, 100.0, 100.0, 150.0, 150.0, 150.0], strict=True)]
    index = [(day, 1, value) for day, value in zip(days, [100.0, 100.0, 100.0, 100.0, 100.0, 200.0], strict=True)]
    expected = [(name, *row) for name, rows in (("pair", pair), ("alone", alone), ("index", index)) for row in rows]
    assert as_bag(found.collect()) == as_bag(expected)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (0, 3, 1, 2), (1, 3, 0, 2), (2, 0, 3, 1)])
def test_archive_does_not_depend_on_the_order_of_arrival(spark, scratch, order):
    fetches = [fetch(n, dt.date(2024, 7, day)) for n, day in ((9, 1), (4, 2), (7, 3), (5, 4))]
    held = {9: [1.0, None], 4: [1.0, None, None], 7: [2.0], 5: [1.0, float("nan")]}
    history = known = None
    for i, at in enumerate(order):
        number = fetches[at][0]
        bars = [raw(number, f"2024-07-0{1 + (close != close or close is None)} 00:00:00-04:00", 1.0, close) for close in held[number]]
        prices = price_archive.held_prices(spark.createDataFrame([fetches[at]], FETCH_RUNS), spark.createDataFrame(bars + [raw(number, "NaT", 1.0, 1.0)], DAILY_BARS))
        for name, rows in zip(("runs", "fetches"), price_archive.extended(history, known, prices), strict=True):
            rows.write.parquet(f"{scratch}/{name}{i}")
        history, known = (spark.read.parquet(f"{scratch}/{name}{i}") for name in ("runs", "fetches"))
    at = lambda day: dt.datetime(2024, 7, day, 12)
    first, second = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    assert as_bag(history.drop("to_delivery_id").collect()) == as_bag([
        ("A", 2024, first, 1.0, 1.0, 9, at(1), at(3)), ("A", 2024, first, 1.0, 2.0, 7, at(3), at(4)), ("A", 2024, first, 1.0, 1.0, 5, at(4), None),
        ("A", 2024, second, 1.0, None, 9, at(1), at(3)), ("A", 2024, second, 1.0, None, 5, at(4), None),
    ])


def land(spark, source: str, part: str, fetches: list[tuple], bars: list[tuple]) -> None:
    spark.createDataFrame(fetches, FETCH_RUNS).write.parquet(f"{source}/fetch_runs{part}.parquet")
    spark.createDataFrame(bars, DAILY_BARS).write.parquet(f"{source}/daily_bars{part}.parquet")


def test_closed_months_and_archived_prices_stay(spark, scratch):
    spark.createDataFrame([("A", "Alpha", None, None)] * 2, INDEX_MEMBERS).write.parquet(f"{scratch}/index_members.parquet")
    july, august = dt.date(2024, 7, 30), dt.date(2024, 8, 2)
    land(spark, scratch, "", [fetch(1, july)], [raw(1, "2024-07-01", 10.0, 11.0), raw(1, "2024-07-02", 0.0, 1.0)])
    first = versions.month_end_versions(spark, scratch)
    assert as_bag(first.collect()) == as_bag([(july, "A", 2024, 0.1, None)])
    archived = versions.price_versions(spark, scratch)
    assert archived.count() == 2
    # A fetch of July that lands after the closing changes August only.
    land(spark, scratch, "_2", [fetch(2, july), fetch(3, august, "B")], [raw(2, "2024-07-01", 10.0, 12.0), raw(3, "2024-07-01", 1.0, 1.0, "B")])
    for _ in range(2):
        found = versions.month_end_versions(spark, scratch).collect()
        assert as_bag(found) == as_bag([(july, "A", 2024, 0.1, None), (august, "A", 2024, 0.2, 0.1)])
        later = versions.price_versions(spark, scratch)
        assert later.count() == 4 and later.where("valid_to is null").count() == 2
    assert archived.count() == 2
