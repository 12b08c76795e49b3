"""Who was a member when, from the stored listing pages and the member list.

Page rows come from ``extract_member_tables``: one row per member of a valid page,
and one without a ``row_number`` for a valid page that lists nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import fraction_change

MEMBER_CELLS = ["ticker", "company_name", "sector", "sub_industry"]
#: Marks such as " [3][12]" that a page puts behind a company name.
FOOTNOTES = r"([\s\x{A0}]*\[[0-9]+\])+\z"


def member_history(rows: DataFrame) -> DataFrame:
    """Unbroken runs of pages that list a member under the same name and labels.

    Pages are numbered by time. While a member is on every page, its page number
    and its count of pages so far grow alike, so their difference marks a run.
    ``valid_to`` is the time of the first page after the run, or null.
    """
    # One row per stored page.
    pages = rows.groupBy("page_id", "fetched_at").agg(F.row_number().over(Window.orderBy("fetched_at", "page_id")).alias("number"))
    cells = rows.where("row_number is not null").withColumn("company_name", F.regexp_replace("company_name", FOOTNOTES, ""))
    listed = cells.select("page_id", *MEMBER_CELLS).distinct().join(pages, "page_id")
    so_far = F.row_number().over(Window.partitionBy(*MEMBER_CELLS).orderBy("number"))
    runs = listed.withColumn("run", F.col("number") - so_far).groupBy(*MEMBER_CELLS, "run").agg(
        F.min(F.struct("number", "page_id", "fetched_at")).alias("first"), (F.max("number") + 1).alias("number")
    )
    after = pages.select("number", F.col("fetched_at").alias("valid_to"))
    return runs.join(after, "number", "left").select(
        *MEMBER_CELLS, F.col("first.page_id").alias("from_page_id"), F.col("first.fetched_at").alias("valid_from"), "valid_to"
    )


def _utc_day(timestamp: str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def lists_by_date(dates: DataFrame, rows: DataFrame) -> DataFrame:
    """The newest page from before each date began: (date, page_id).

    Only the last page of a day can be the newest for a later date. Pages and
    dates are laid on one time line of at most two rows a day, and each date takes
    the last page before it. Dates before the first page are left out.
    """
    newest = F.max(F.struct("fetched_at", "page_id"))["page_id"]
    pages = rows.groupBy(_utc_day("fetched_at").alias("date")).agg(newest.alias("page_id"))
    line = dates.select("date", F.lit(0).alias("turn"), F.lit(None).cast("long").alias("seen")).unionByName(
        pages.select("date", F.lit(1).alias("turn"), F.col("page_id").alias("seen"))
    )
    so_far = Window.orderBy("date", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("page_id", F.last("seen", ignorenulls=True).over(so_far))
    return line.where("turn = 0 and page_id is not null").select("date", "page_id")


def point_in_time_index(bars: DataFrame, rows: DataFrame) -> DataFrame:
    """Daily mean return of the members listed at the time and of those listed last.

    A ticker's return on a day is the mean of its open-to-close returns, so each
    ticker weighs once.
    """
    days = lists_by_date(bars.select("date").distinct(), rows)
    lists = rows.where("ticker is not null and row_number is not null").select("page_id", "ticker").distinct()
    last = rows.agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    newest = lists.join(last, "page_id", "left_semi").select("ticker", F.lit(True).alias("newest"))
    returns = bars.groupBy("ticker", "date").agg(F.avg(fraction_change("close", "open")).alias("gain")).where("gain is not null")
    marked = (
        returns.join(days, "date")
        .join(lists.withColumn("listed", F.lit(True)), ["page_id", "ticker"], "left")
        .join(newest, "ticker", "left")
    )
    means = marked.groupBy("date").agg(
        F.count_if("listed").alias("n_priced"),
        F.avg(F.when(F.col("listed"), F.col("gain"))).alias("index_return"),
        F.avg(F.when(F.col("newest"), F.col("gain"))).alias("newest_list_return"),
    )
    sizes = lists.groupBy("page_id").agg(F.count("*").alias("n_listed"))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return days.join(sizes, "page_id", "left").join(means, "date", "left").select(
        "date", "page_id", number("n_listed"), number("n_priced"), "index_return", "newest_list_return"
    )


def _changes(rows: DataFrame) -> DataFrame:
    """Tickers that a page lists and the page before does not, or the reverse."""
    # One row per stored page.
    pages = rows.groupBy("page_id", "fetched_at").agg(F.row_number().over(Window.orderBy("fetched_at", "page_id")).alias("number"))
    listed = rows.where("ticker is not null").select("page_id", "ticker").distinct().join(pages.select("page_id", "number"), "page_id")
    last = pages.agg(F.max("number").alias("last"))
    next_page = listed.select((F.col("number") + 1).alias("number"), "ticker")
    added = listed.where("number > 1").join(next_page, ["number", "ticker"], "left_anti").select("number", "ticker", F.lit("added").alias("change"))
    gone = next_page.join(listed, ["number", "ticker"], "left_anti").join(last, F.col("number") <= F.col("last"), "left_semi")
    changes = added.unionByName(gone.withColumn("change", F.lit("removed")))
    return changes.join(pages.select("number", _utc_day("fetched_at").alias("date")), "number").select("ticker", "change", "date")


def index_change_effect(bars: DataFrame, rows: DataFrame, reach: int = 10) -> DataFrame:
    """Mean return beyond the market in the days around joining or leaving the list.

    Day 0 is the first trading day from the changed page's day on. A ticker's
    excess is its return from the trading day before, less the mean return of all
    tickers that day; a ticker without a close on either day has none.
    """
    # One row per trading day.
    calendar = bars.select("date").distinct().withColumn("at", F.row_number().over(Window.orderBy("date")))
    closes = bars.where("close is not null").groupBy("ticker", "date").agg(F.avg("close").alias("close")).join(calendar, "date")
    order = Window.partitionBy("ticker").orderBy("at")
    base = F.when(F.lag("at").over(order) == F.col("at") - 1, F.lag("close").over(order))
    returns = closes.withColumn("gain", fraction_change("close", base)).where("gain is not null")
    market = returns.groupBy("at").agg(F.avg("gain").alias("market"))
    excess = returns.join(market, "at").select("ticker", "at", (F.col("gain") - F.col("market")).alias("excess"))
    changes = _changes(rows)
    line = changes.select("date").distinct().join(calendar, "date", "full")
    ahead = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    starts = line.select("date", F.first("at", ignorenulls=True).over(ahead).alias("start"))
    days = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    events = changes.join(starts, "date").select("ticker", "change", "start", days.alias("day")).withColumn("at", F.col("start") + F.col("day"))
    means = events.join(excess, ["ticker", "at"]).groupBy("change", "day").agg(F.count("*").alias("n_events"), F.avg("excess").alias("mean_excess"))
    kinds = F.explode(F.array(F.lit("added"), F.lit("removed"))).alias("change")
    every = bars.sparkSession.range(1).select(kinds).select("change", days.alias("day"))
    so_far = Window.partitionBy("change").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.join(means, ["change", "day"], "left").select(
        "change", "day", F.coalesce("n_events", F.lit(0).cast("long")).alias("n_events"), "mean_excess",
        F.sum(F.coalesce("mean_excess", F.lit(0.0))).over(so_far).alias("cumulative_excess"),
    )


def _most_frequent(values: DataFrame, *keys: str) -> DataFrame:
    """The most frequent ``value`` of each key; of equally frequent ones the first."""
    counted = values.where("value is not null").groupBy(*keys, "value").agg((-F.count("*")).alias("rank"))
    return counted.groupBy(*keys).agg(F.min(F.struct("rank", "value"))["value"].alias("value"))


def member_master(index_members: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per member ticker, with its most frequent name and labels.

    Text is taken without spaces around it, and what is then empty is missing.
    Labels that differ only in case are written as most rows write them. A label
    that the member list lacks comes from the newest page that has one.
    """
    text = lambda name: F.nullif(F.trim(F.col(name)), F.lit(""))
    fields = {"company_name": "company", "sector": "gics_sector", "sub_industry": "gics_sub_industry"}
    cells = lambda names: F.explode(F.array(*[F.struct(F.lit(f).alias("field"), text(c).alias("value")) for f, c in names.items()]))
    values = index_members.select(text("ticker").alias("ticker"), cells(fields).alias("cell")).select("ticker", "cell.*")
    folded = F.when(F.col("field") == "company_name", F.col("value")).otherwise(F.lower("value"))
    spelling = _most_frequent(values.withColumn("folded", folded), "field", "folded").withColumnRenamed("value", "spelling")

    def spelled(frame: DataFrame) -> DataFrame:
        found = frame.withColumn("folded", folded).join(spelling, ["field", "folded"], "left")
        return found.withColumn("value", F.coalesce("spelling", "value")).drop("folded", "spelling")

    own = _most_frequent(spelled(values), "ticker", "field")
    labels = {name: name for name in ("sector", "sub_industry")}
    pages = rows.select(text("ticker").alias("ticker"), "fetched_at", "page_id", cells(labels).alias("cell"))
    newest = F.min(F.struct(-F.unix_micros("fetched_at"), -F.col("page_id"), F.col("cell.value").alias("value")))["value"]
    listed = pages.where("cell.value is not null").groupBy("ticker", F.col("cell.field").alias("field")).agg(newest.alias("value"))
    both = own.withColumn("source", F.lit(0)).unionByName(spelled(listed).withColumn("source", F.lit(1)))
    pick = lambda field: F.min(F.when(F.col("field") == field, F.struct("source", "value")))["value"].alias(field)
    found = both.groupBy("ticker").agg(*[pick(field) for field in fields])
    members = index_members.groupBy(text("ticker").alias("ticker")).agg(F.count("*").alias("n_rows")).where("ticker is not null")
    return members.join(found, "ticker", "left").select("ticker", *fields, "n_rows")
