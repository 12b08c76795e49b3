"""Membership over time, clean members, trends and yearly returns on made-up rows."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelake.operators import keys, membership, performance
from pricelake.plans import daily_run, ingest, reports, transform
from pricelake.plans.common import Job
from pricelake.schemas import INDEX_MEMBERS, LAKE_BARS
from tests.conftest import as_bag

PAGE_ROWS = "page_id long, fetched_at timestamp, row_number int, ticker string, company_name string, sector string, sub_industry string"


def noon(day: int) -> dt.datetime:
    return dt.datetime(2024, 7, day, 12)


def listed(page: int, day: int, *members: tuple) -> list[tuple]:
    """The rows of one page; a page without members has one row without a number."""
    rows = [(page, noon(day), i, *member) for i, member in enumerate(members)]
    return rows or [(page, noon(day), None, None, None, None, None)]


def bar(ticker: str, day: dt.date, open_: float | None, close: float | None) -> tuple:
    return (1, ticker, day.year, day, open_, open_, open_, close, 1, 0.0, 0.0)


def test_history_has_a_row_for_each_unbroken_run(spark):
    a, b = ("A", "Alpha Inc.", "Tech", None), ("B", "Beta", "Tech", "Chips")
    rows = listed(5, 1, a, a, b) + listed(3, 2, ("A", "Alpha Inc. [1][23]", "Tech", None)) + listed(9, 3, b, a)
    rows += listed(1, 4) + listed(2, 5, b, ("A", "Alpha Inc.", "tech", None))
    found = membership.member_history(spark.createDataFrame(rows, PAGE_ROWS)).collect()
    assert as_bag(found) == as_bag([
        (*a, 5, noon(1), noon(4)), (*b, 5, noon(1), noon(2)), (*b, 9, noon(3), noon(4)),
        (*b, 2, noon(5), None), ("A", "Alpha Inc.", "tech", None, 2, noon(5), None),
    ])


def test_index_takes_the_list_from_before_the_day(spark):
    member = lambda ticker: (ticker, ticker, None, None)
    rows = listed(1, 1, member("A"), member("A"), member("B")) + listed(2, 3, member("B"), member("C")) + listed(3, 3)
    rows += [(4, dt.datetime(2024, 7, 5), i, *member(ticker)) for i, ticker in enumerate("CD")]
    day = lambda n: dt.date(2024, 7, n)
    bars = [bar("A", day(n), 10.0, 11.0) for n in range(1, 7)] + [bar("C", day(n), 10.0, 12.0) for n in range(1, 7)]
    bars += [bar("A", day(2), 10.0, 13.0), bar("B", day(2), 0.0, 5.0), bar("B", day(3), 10.0, 9.0), bar("D", day(6), None, 1.0)]
    found = membership.point_in_time_index(spark.createDataFrame(bars, LAKE_BARS), spark.createDataFrame(rows, PAGE_ROWS))
    assert as_bag(found.collect()) == as_bag([
        (day(2), 1, 2, 1, 0.2, 0.2), (day(3), 1, 2, 2, 0.0, 0.2), (day(4), 3, 0, 0, None, 0.2),
        (day(5), 3, 0, 0, None, 0.2), (day(6), 4, 2, 1, 0.2, 0.2),
    ])


def test_changes_are_compared_with_the_market(spark):
    member = lambda ticker: (ticker, ticker, None, None)
    # B joins on a Saturday, so its day 0 is the Monday after; A leaves after the last trading day.
    rows = listed(1, 1, member("A"), member("Z")) + listed(2, 6, member("A"), member("Z"), member("B")) + listed(3, 20, member("B"), member("Z"))
    rows += listed(4, 9, member("A"), member("Z"))
    days = [dt.date(2024, 7, n) for n in (4, 5, 8, 9)]
    closes = {"A": [10.0, 11.0, 11.0, 22.0], "B": [10.0, 10.0, 15.0, None], "Z": [10.0, None, 10.0, 10.0]}
    bars = [bar(ticker, day, 1.0, close) for ticker, own in closes.items() for day, close in zip(days, own, strict=True)]
    found = membership.index_change_effect(spark.createDataFrame(bars, LAKE_BARS), spark.createDataFrame(rows, PAGE_ROWS)).collect()
    filled = {(r.change, r.day): (r.n_events, r.mean_excess) for r in found if r.n_events}
    # The market moved by 5 %, 25 % and 50 %. B leaves on the 9th.
    near = lambda x: pytest.approx(x)
    assert filled == {("added", 0): (1, near(0.25)), ("added", -1): (1, near(-0.05)), ("removed", -1): (1, near(0.25)), ("removed", -2): (1, near(-0.05))}
    assert len(found) == 42 and [r.cumulative_excess for r in found if r.day == 10] == [near(0.2)] * 2


def test_members_are_repaired_from_most_rows_and_the_newest_page(spark):
    members = [
        ("A", "Alpha", "Tech", None), (" A", "Alpha", "tech ", "Chips"), ("A ", "Alfa", "TECH", " "), ("B", " Beta ", "Tech", "chips"),
        ("B", "Beta B", None, None), ("C", "Gamma", "", None), ("D", "Delta", None, None), (None, "Nobody", "Tech", "Chips"),
    ]
    rows = listed(1, 1, ("C", "x", "TECH", "New"), ("D", "x", "", None)) + listed(2, 2, ("C ", "x", "", "Newer"), ("C", "x", " ", "Newest"))
    found = membership.member_master(spark.createDataFrame(members, INDEX_MEMBERS), spark.createDataFrame(rows, PAGE_ROWS))
    assert as_bag(found.collect()) == as_bag([
        ("A", "Alpha", "Tech", "Chips", 3), ("B", "Beta", "Tech", "Chips", 2), ("C", "Gamma", "Tech", "Newer", 1), ("D", "Delta", None, None, 1),
    ])


def test_days_without_a_side_make_no_signal(spark):
    start = dt.date(2024, 1, 1)
    prices = [10.0, 10.0, 12.0, 10.0, 8.0, 10.0, 30.0]
    rows = [("A", start + dt.timedelta(days=i), price) for i, price in enumerate(prices)]
    closes = spark.createDataFrame(rows, "ticker string, date date, close double")
    found = performance.trend_crossovers(closes, short=0, long=1).orderBy("date").collect()
    assert [(r.date.day, r.signal, r.short_mean, r.long_mean) for r in found] == [(4, "down", 10.0, 11.0), (6, "up", 10.0, 9.0)]


def test_yearly_returns_reach_back_to_the_year_before(spark):
    days = [(2019, 5, 10.0), (2020, 1, 11.0), (2020, 2, 22.0), (2022, 1, 44.0), (2023, 1, 0.0), (2023, 2, 5.0), (2024, 1, 10.0)]
    bars = spark.createDataFrame([bar("A", dt.date(year, 3, day), 1.0, close) for year, day, close in days] + [bar("A", dt.date(2020, 3, 9), 1.0, None)], LAKE_BARS)
    members = spark.createDataFrame([("A",), ("A",), ("B",)], "ticker string")
    found = {r.year: tuple(r)[2:] for r in performance.yearly_risk_return(performance.member_closes(bars, members)).collect()}
    assert found[2019] == (1, None, None) and found[2022] == (1, None, None) and found[2024] == (1, 1.0, None)
    assert found[2020] == (2, pytest.approx(1.2), pytest.approx(0.9 / 2**0.5))
    assert found[2023] == (2, pytest.approx(5 / 44 - 1), None)


def test_failing_keys_are_counted_and_named(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 1), ("A", 1), (None, 2), (None, 2), ("B", 3)], "ticker string, year int")
    found = {(r.check_name, r.failing_key): r.n_rows for r in keys.key_failures(rows, "t", ["ticker", "year"]).collect()}
    nobody = '{"ticker":null,"year":2}'
    assert found == {("unique", '{"ticker":"A","year":1}'): 3, ("unique", nobody): 2, ("not_null", nobody): 2}
    lost = keys.reference_failures(rows, "t", "year", rows.where("year > 1"), "dim").collect()
    assert [tuple(r) for r in lost] == [("t", "in_dim", '{"year":1}', 3)]


def test_files_of_a_fetcher_are_loaded_whatever_the_ticker(spark, scratch):
    # Made-up prices.
    days = {".DJI": "2019-03-05 00:00:00-05:00", "_X": "NaT", "A+ B": "2019-03-06 00:00:00-05:00", "^IX": "2019-03-07"}
    root = f"{scratch}/stocks"
    for ticker, day in days.items():
        folder = pa.fs.LocalFileSystem()
        folder.create_dir(f"{root}/{ticker}", recursive=True)
        table = pa.table({"Date": [day, "2019-12-31 x"], "Close": [1.5, float("nan")], "Volume": [7, None], "Stock Splits": [0.0, 2.0], "More": [1, 2]})
        pq.write_table(table, f"{root}/{ticker}/{ticker}_2019.parquet")
        pq.write_table(table.slice(0, 0), f"{root}/{ticker}/{ticker}_2020.parquet")
    rows = [("Tech", f'"{ticker}", Inc.', ticker, "Chips") for ticker in [*days, ".DJI", "gone"] if ticker != "^IX"]
    members = spark.createDataFrame(rows, ["GICS Sector", "Company", "Ticker", "GICS Sub-Industry"])
    members.write.options(header=True, escape='"').csv(f"{scratch}/members")
    found = ingest.import_fetcher_files(spark, scratch, root, f"{scratch}/members").collect()
    assert sorted((r.ticker, str(r.date), r.close, r.volume, r.stock_splits, r.open) for r in found if r.close) == [
        (".DJI", "2019-03-05", 1.5, 7, 0.0, None)] * 2 + [("A+ B", "2019-03-06", 1.5, 7, 0.0, None)]
    assert len(found) == 7 and {r.company_name for r in found if r.ticker == "_X"} == {'"_X", Inc.'}
    assert [(r.ticker, r.trade_date) for r in Job(spark, scratch).warehouse.table("import_quarantine").collect()] == [("_X", "NaT")]


def test_results_stay_readable_when_other_jobs_replace_them(spark, data_dir):
    source = f"{data_dir}/odd/./."
    jobs = [ingest.current_bars, transform.basket_yearly, ingest.constituents_csv_roundtrip, daily_run.slice_refresh_stream, reports.trend_crossovers]
    found = [job(spark, source) for job in jobs]
    before = [frame.count() for frame in found]
    for job in (ingest.one_ticker_history, transform.price_fact, *jobs):
        job(spark, source)
    assert [frame.count() for frame in found] == before


def test_single_slices_can_be_filled_again(spark, data_dir):
    source = f"{data_dir}/odd/././."
    whole = as_bag(ingest.price_history_backfill(spark, source).collect())
    ticker = next(row[1] for row in whole if row[2] == 2020)
    again = ingest.price_history_backfill(spark, source, tickers=[ticker], years=[2020])
    assert as_bag(again.collect()) == whole
    changed = [path for path in again.inputFiles() if "year=2020" in path]
    assert changed and len(whole) > 0
