"""Properties of the fact over generated bars (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.functions import parse_trade_date
from pricelake.operators import fact as fact_ops
from pricelake.schemas import CONSTITUENTS
from tests.conftest import as_bag

BASE = dt.date(2015, 1, 2)
DAYS = [BASE + dt.timedelta(days=i) for i in range(0, 40, 3)]
PRICE = st.one_of(st.none(), st.floats(min_value=0.0, max_value=500.0, allow_nan=False))

bar_lists = st.lists(
    st.tuples(st.sampled_from(["AA", "BB", "CC"]), st.sampled_from(DAYS), PRICE, PRICE),
    min_size=1,
    max_size=40,
)


def members(spark):
    return spark.createDataFrame(
        [("AA", "A", "S1", "U1"), ("BB", "B", "S1", "U2"), ("BB", "B2", "S2", "U2")],
        CONSTITUENTS,
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bar_lists, parts=st.integers(min_value=1, max_value=6))
def test_fact_does_not_depend_on_partitioning(spark, rows, parts):
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, close double")
    one = fact_ops.price_fact(bars.coalesce(1), members(spark), BASE).collect()
    many = fact_ops.price_fact(bars.repartition(parts), members(spark), BASE).collect()
    assert as_bag(one) == as_bag(many)
    closes = {}
    for ticker, _, _, close in rows:
        if close is not None:
            closes.setdefault(ticker, []).append(close)
    for row in one:
        for n in (50, 100, 200):
            mean = row[f"rolling_{n}_day_avg"]
            if mean is not None:
                assert min(closes[row.ticker]) - 1e-9 <= mean <= max(closes[row.ticker]) + 1e-9
        if row.date == BASE and row.close and row.relative_return is not None:
            bases = {c for t, d, _, c in rows if t == row.ticker and d == BASE}
            if bases == {row.close}:
                assert row.relative_return == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    days=st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=20),
    tails=st.lists(st.text(max_size=12), min_size=1, max_size=20),
    junk=st.lists(st.text(max_size=14), min_size=1, max_size=20),
)
def test_day_text_parses_its_date_and_never_raises(spark, days, tails, junk):
    texts = [(d.isoformat() + tails[i % len(tails)], d) for i, d in enumerate(days)]
    df = spark.createDataFrame(texts, "trade_date string, expected date")
    parsed = df.select(parse_trade_date("trade_date").alias("date"), "expected").collect()
    assert all(r.date == r.expected for r in parsed)
    odd = spark.createDataFrame([(t,) for t in junk], "trade_date string")
    odd.select(parse_trade_date("trade_date")).collect()
