"""Data-quality checks over raw deliveries and the stored lake.

Bad rows are counted and kept in a quarantine, never dropped silently. Every
check works on fetch-level rows (one per fetch) or keys raw rows by fetch or by
(slice, date); a slice that was fetched hundreds of times is thus spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import is_missing, parse_trade_date
from pricelake.operators.fetches import (
    current_fetches,
    nonempty_fetches,
    pick_fetch_per_slice,
)
from pricelake.schemas import BAR_VALUES, DAILY_BARS

RAW_COLUMNS = [f.name for f in DAILY_BARS.fields]
REPORT_KEY = ["delivery_id", "ticker", "trade_date", "reason"]


def _row_reasons() -> F.Column:
    """Per-row failed checks as an array of reason names."""
    checks = F.array(
        F.when(parse_trade_date("trade_date").isNull(), F.lit("bad_date")),
        F.when(is_missing("close"), F.lit("missing_close")),
        F.when(is_missing("open") | (F.col("open") == 0), F.lit("bad_open")),
        F.when(
            F.col("fetch_ticker").isNull() | (F.col("fetch_ticker") != F.col("ticker")),
            F.lit("orphan"),
        ),
    )
    return F.filter(checks, lambda reason: reason.isNotNull())


def quarantine_rows(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Raw rows that fail a check, with ``reason`` and ``copies``.

    Per-row checks give one row per failing row and reason (copies 1). A row
    repeated within its fetch (all columns equal, NaN equal to NaN and NULL to
    NULL) gives one ``repeat`` row carrying the number of extra copies.
    """
    fetch = fetch_runs.select("delivery_id", F.col("ticker").alias("fetch_ticker"))
    per_row = (
        daily_bars.join(fetch, "delivery_id", "left")
        .select(*RAW_COLUMNS, F.explode(_row_reasons()).alias("reason"))
        .withColumn("copies", F.lit(1).cast("bigint"))
    )
    repeats = (
        daily_bars.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*RAW_COLUMNS, F.lit("repeat").alias("reason"), (F.col("n") - 1).alias("copies"))
    )
    return per_row.unionByName(repeats)


def validation_report(quarantine: DataFrame) -> DataFrame:
    """Failing rows per (delivery_id, ticker, trade_date, reason)."""
    return quarantine.groupBy(*REPORT_KEY).agg(F.sum("copies").alias("n_rows"))


def delivery_quality(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """One quality line per fetch: counts of rows, dates and bad rows, the
    covered days and whether it is its slice's current fetch.

    Rows are first collapsed to distinct rows with their copy counts; the
    per-fetch totals are then sums over those, so repeats are counted without
    a second pass.
    """
    distinct_rows = daily_bars.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    dated = distinct_rows.withColumn("date", parse_trade_date("trade_date"))
    copies = F.col("copies")
    per_fetch = dated.groupBy("delivery_id").agg(
        F.sum(copies).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.countDistinct("date").alias("n_dates"),
        F.sum(F.when(F.col("date").isNull(), copies).otherwise(0)).alias("bad_date_rows"),
        F.sum(F.when(is_missing("close"), copies).otherwise(0)).alias("missing_close_rows"),
        F.sum(
            F.when(is_missing("open") | (F.col("open") == 0), copies).otherwise(0)
        ).alias("bad_open_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    current = current_fetches(fetch_runs, daily_bars).select(
        "delivery_id", F.lit(True).alias("is_current")
    )
    zero = F.lit(0).cast("bigint")
    return (
        fetch_runs.join(per_fetch, "delivery_id", "left")
        .join(current, "delivery_id", "left")
        .select(
            "delivery_id",
            "ticker",
            "year",
            "fetched_at",
            F.coalesce("n_rows", zero).alias("n_rows"),
            F.coalesce("n_dates", zero).alias("n_dates"),
            F.coalesce("bad_date_rows", zero).alias("bad_date_rows"),
            F.coalesce("missing_close_rows", zero).alias("missing_close_rows"),
            F.coalesce("bad_open_rows", zero).alias("bad_open_rows"),
            F.coalesce(F.col("n_rows") - F.col("n_distinct"), zero).alias("repeated_rows"),
            "first_date",
            "last_date",
            F.coalesce("is_current", F.lit(False)).alias("is_current"),
        )
    )


def _valid_values(daily_bars: DataFrame) -> DataFrame:
    """(delivery_id, date, values) of rows with a valid date; repeats are left
    in, since the comparison below groups on the values anyway."""
    return daily_bars.select(
        "delivery_id", parse_trade_date("trade_date").alias("date"), *BAR_VALUES
    ).where(F.col("date").isNotNull())


def revision_chain(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Each non-first non-empty fetch of a slice with the fetch just before it.

    Ordered by ``fetched_at`` then ``delivery_id``; computed on fetch-level
    rows, one per fetch.
    """
    order = Window.partitionBy("ticker", "year").orderBy("fetched_at", "delivery_id")
    return (
        nonempty_fetches(fetch_runs, daily_bars)
        .select("delivery_id", "ticker", "year", F.lag("delivery_id").over(order).alias("previous_delivery_id"))
        .where(F.col("previous_delivery_id").isNotNull())
    )


def slice_revisions(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Dates each refetch added, removed or restated against the fetch before it.

    Both fetches' distinct value rows are tagged by side and grouped on
    (fetch, date, values): a date whose value set differs has a value seen on
    one side only. Keys include the date, so no slice gathers in one task.
    """
    chain = revision_chain(fetch_runs, daily_bars)
    values = _valid_values(daily_bars)
    later = values.join(chain.select("delivery_id"), "delivery_id").select(
        F.col("delivery_id").alias("fetch"), "date", *BAR_VALUES, F.lit(True).alias("in_later")
    )
    earlier = values.join(
        chain.select(F.col("previous_delivery_id").alias("delivery_id"), F.col("delivery_id").alias("fetch")),
        "delivery_id",
    ).select("fetch", "date", *BAR_VALUES, F.lit(False).alias("in_later"))
    per_value = (
        later.unionByName(earlier)
        .groupBy("fetch", "date", *BAR_VALUES)
        .agg(F.bool_or("in_later").alias("later"), F.bool_or(~F.col("in_later")).alias("earlier"))
    )
    per_date = per_value.groupBy("fetch", "date").agg(
        F.bool_or("later").alias("any_later"),
        F.bool_or("earlier").alias("any_earlier"),
        F.bool_or(F.col("later") != F.col("earlier")).alias("differs"),
    )
    change = (
        F.when(~F.col("any_earlier"), F.lit("added"))
        .when(~F.col("any_later"), F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return (
        per_date.select(F.col("fetch").alias("delivery_id"), "date", change.alias("change"))
        .where(F.col("change").isNotNull())
        .join(chain, "delivery_id")
        .select("delivery_id", "previous_delivery_id", "ticker", "year", "date", "change")
    )


def late_arrivals(fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Days inside a slice's first fetch's span that it skipped, with the
    earliest later fetch that delivered each."""
    fetches = nonempty_fetches(fetch_runs, daily_bars)
    first = pick_fetch_per_slice(fetches, newest=False)
    valid = daily_bars.select("delivery_id", parse_trade_date("trade_date").alias("date")).where(
        F.col("date").isNotNull()
    )
    first_days = (
        valid.join(first.select("delivery_id", "ticker", "year"), "delivery_id")
        .select("ticker", "year", "date")
        .distinct()
    )
    spans = first_days.groupBy("ticker", "year").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    later_fetches = (
        fetches.join(first.select("delivery_id"), "delivery_id", "left_anti")
        .join(spans, ["ticker", "year"])
        .select("delivery_id", "ticker", "year", "fetched_at", "lo", "hi")
    )
    arrivals = (
        valid.join(later_fetches, "delivery_id")
        .where(F.col("date").between(F.col("lo"), F.col("hi")))
        .groupBy("ticker", "year", "date")
        .agg(F.min(F.struct("fetched_at", "delivery_id")).alias("first_seen"))
    )
    return arrivals.join(first_days, ["ticker", "year", "date"], "left_anti").select(
        "ticker",
        "year",
        "date",
        F.col("first_seen.fetched_at").alias("first_seen_at"),
        F.col("first_seen.delivery_id").alias("delivery_id"),
    )


def duplicate_keys(lake: DataFrame) -> DataFrame:
    """(ticker, date) keys stored more than once, with how many distinct rows."""
    return (
        lake.groupBy("ticker", "date", *BAR_VALUES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("ticker", "date")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def trading_day_gaps(lake: DataFrame) -> DataFrame:
    """Market days strictly inside a ticker's stored span on which it has no bar.

    The market calendar is every date any ticker has. Each ticker's candidate
    days are generated from its own span (bounded by the history length) and
    kept where the market traded and the ticker did not; only equi-joins.
    """
    days = lake.select("ticker", "date").distinct()
    calendar = days.select("date").distinct()
    spans = days.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    inside = F.when(
        F.datediff("hi", "lo") >= 2, F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))
    ).otherwise(F.array().cast("array<date>"))
    candidates = spans.select("ticker", F.explode(inside).alias("date"))
    return candidates.join(calendar, "date", "left_semi").join(days, ["ticker", "date"], "left_anti").select(
        "ticker", "date"
    )


def member_coverage(index_members: DataFrame, lake: DataFrame) -> DataFrame:
    """Members without stored bars, and stored tickers that are not members."""
    members = index_members.select("ticker").distinct()
    stored = lake.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    no_bars = members.join(stored, "ticker", "left_anti").select(
        "ticker", F.lit("no_bars").alias("side"), F.lit(0).cast("bigint").alias("n_bars")
    )
    not_member = stored.join(members, "ticker", "left_anti").select(
        "ticker", F.lit("not_member").alias("side"), "n_bars"
    )
    return no_bars.unionByName(not_member)


def grid_gaps(grid: DataFrame, fetch_runs: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Grid slices with no non-empty fetch, with how often each was tried."""
    filled = nonempty_fetches(fetch_runs, daily_bars).select("ticker", "year").distinct()
    tried = fetch_runs.groupBy("ticker", "year").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        grid.select("ticker", "year")
        .join(filled, ["ticker", "year"], "left_anti")
        .join(tried, ["ticker", "year"], "left")
        .select(
            "ticker",
            "year",
            F.coalesce("n_fetches", F.lit(0).cast("bigint")).alias("n_fetches"),
            "last_fetched_at",
        )
    )
