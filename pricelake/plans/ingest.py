"""Ingest jobs: member snapshot, price lake, backfill and file round trips.

Every job writes under the input's share of ``spark.checkpoint.dir``, each time
to a new folder, and returns what it wrote as read back with the declared schema.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.operators import backfill, fetches, trusted
from pricelake.plans.common import Job
from pricelake.schemas import BAR_VALUES, LAKE_BARS
from pricelake.sources import fetcher_files, html_tables
from pricelake.sources.lake import lake_table, read_lake, read_ticker, replace_slices, write_lake
from pricelake.sources.members_csv import read_members_csv, write_members_csv
from pricelake.sources.ticker_folders import read_ticker_folders, write_ticker_folders
from pricelake.sources.warehouse import read_format, write_format

log = logging.getLogger(__name__)


def store_lake(job: Job) -> DataFrame:
    """Write each slice's current fetch to the lake and quarantine bad dates.

    Rows of current fetches whose day text is not a date go to table
    ``lake_date_quarantine`` and are counted in the log. Returns the lake.
    """
    inputs, path = job.inputs, job.versions("lake").new()
    write_lake(job.current_bars(), path)
    held = job.warehouse.publish(
        fetches.bad_date_rows(inputs.fetch_runs, inputs.daily_bars), "lake_date_quarantine"
    )
    log.info("quarantined %d bars without a valid date", held.count())
    return read_lake(job.spark, path)


def current_bars(spark: SparkSession, source: str) -> DataFrame:
    """The stored price lake: bars of each slice's newest non-empty fetch."""
    return store_lake(Job(spark, source))


def one_ticker_history(spark: SparkSession, source: str) -> DataFrame:
    """All stored bars of one ticker, read from its partitions of the daily lake only.

    Bars that have landed since the last run are taken into the lake first.
    """
    return read_ticker(spark, Job(spark, source).refreshed_lake().lake, config.ONE_TICKER)


def constituents_csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Write the member list as a headed CSV and read it back by header name."""
    job = Job(spark, source)
    path = job.versions("members_roundtrip_csv").new()
    write_members_csv(job.inputs.members, path)
    return read_members_csv(spark, path)


def lake_roundtrip_ticker_from_path(spark: SparkSession, source: str) -> DataFrame:
    """Write the lake in the folder-per-ticker layout and read it back."""
    job = Job(spark, source)
    root = job.versions("ticker_folders").new()
    write_ticker_folders(job.current_bars(), root).agg(F.sum("n_rows")).collect()
    return read_ticker_folders(spark, root)


def format_sink_roundtrip(
    spark: SparkSession, source: str, fmt: str = "json", options: dict[str, str] | None = None
) -> DataFrame:
    """Publish the lake through a named built-in format and read it back."""
    job = Job(spark, source)
    path = job.versions(f"format_sink_{fmt}").new()
    write_format(job.current_bars(), path, fmt, options, mode="overwrite")
    return read_format(spark, path, fmt, LAKE_BARS, options)


def lake_slice_replace(spark: SparkSession, source: str) -> DataFrame:
    """Store each slice's first fetch, then replace only the slices whose
    current fetch is a later one; every other slice stays untouched."""
    job = Job(spark, source)
    bars, runs = job.inputs.daily_bars, job.inputs.fetch_runs
    path = job.versions("slice_replace_lake").new()
    first = fetches.earliest_fetches(runs, bars)
    write_lake(fetches.bars_of_fetches(bars, first), path)
    newer = fetches.current_fetches(runs, bars).join(first.select("delivery_id"), "delivery_id", "left_anti")
    replace_slices(fetches.bars_of_fetches(bars, newer), newer, path)
    return read_lake(spark, path)


def price_history_backfill(
    spark: SparkSession, source: str, tickers: list[str] | None = None, years: list[int] | None = None
) -> DataFrame:
    """Member tickers to backfill grid to bars per ticker-year, written as a
    lake partitioned by ticker and year.

    A whole run writes a new lake, so slices of members that have left the list
    go. With ``tickers`` or ``years``, only those slices of the newest lake are
    replaced, and all others stay as they are.
    """
    job = Job(spark, source)
    grid = backfill.backfill_grid(job.inputs.index_members, config.FIRST_YEAR, config.LAST_YEAR)
    for column, chosen in (("ticker", tickers), ("year", years)):
        grid = grid if chosen is None else grid.where(F.col(column).isin(chosen))
    rows = backfill.history_extract(job.current_bars(), grid)
    lakes = job.versions("backfill_lake")
    path = None if tickers is None and years is None else lakes.newest()
    if path:
        replace_slices(rows, grid, path)
        # Whoever refills a few slices mostly reads those; filters on them skip other folders.
        return lake_table(spark, path)
    path = lakes.new()
    write_lake(rows, path)
    return read_lake(spark, path)


def targeted_backfill(
    spark: SparkSession, source: str, tickers: list[str] | None = None, years: list[int] | None = None
) -> DataFrame:
    """Refill the member ticker-years of a lake that have holes, and only those.

    The lake holds each slice's first fetch. Slices with missing days, or those of
    the chosen ``tickers`` and ``years``, get their current fetch instead. Returns
    how many days each lacked before and after, and its bars; the days still
    missing go to table ``missing_days``.
    """
    job = Job(spark, source)
    runs, bars = job.inputs.fetch_runs, job.inputs.daily_bars
    path, holes = job.versions("repaired_lake").new(), job.versions("lake_holes").new()
    first = fetches.earliest_fetches(runs, bars)
    write_lake(fetches.bars_of_fetches(bars, first), path)
    slices = first.select("ticker", "year").join(job.inputs.members, "ticker", "left_semi")
    for column, chosen in (("ticker", tickers), ("year", years)):
        slices = slices if chosen is None else slices.where(F.col(column).isin(chosen))
    # Kept, because the lake changes before they are counted.
    backfill.missing_days(read_lake(spark, path), slices).write.parquet(holes)
    missing = spark.read.parquet(holes)
    refilled = missing.select("ticker", "year").distinct() if tickers is None and years is None else slices
    current = fetches.current_fetches(runs, bars).join(refilled, ["ticker", "year"], "left_semi")
    replace_slices(fetches.bars_of_fetches(bars, current), current, path)
    lake = read_lake(spark, path)
    left = job.warehouse.publish(backfill.without_close(missing, lake), "missing_days")
    counts = {"missing_before": missing, "missing_after": left, "n_rows": lake}
    result = current.select("ticker", "year")
    for name, rows in counts.items():
        result = result.join(rows.groupBy("ticker", "year").agg(F.count("*").alias(name)), ["ticker", "year"], "left")
    return result.fillna(0, list(counts))


def trusted_bars(spark: SparkSession, source: str) -> DataFrame:
    """One trusted bar per ticker and trading day, published as ``trusted_bars``.

    Ticker-days without a usable bar in any fetch go to table ``untrusted_days``.
    """
    job = Job(spark, source)
    runs, bars = job.inputs.fetch_runs, job.inputs.daily_bars
    best = job.warehouse.publish(trusted.best_bars(runs, bars), "best_bars")
    job.warehouse.publish(best.where("bar is null").select("ticker", "date"), "untrusted_days")
    return job.warehouse.publish(trusted.trusted_bars(best, fetches.current_fetches(runs, bars)), "trusted_bars", cluster_by="ticker")


def period_bars(spark: SparkSession, source: str) -> DataFrame:
    """Weekly, monthly and yearly bars per ticker, from the trusted daily ones."""
    return trusted.period_bars(trusted_bars(spark, source))


def import_fetcher_files(spark: SparkSession, source: str, prices: str, members_csv: str) -> DataFrame:
    """Take over an existing lake: a fetcher's yearly price files and a member CSV.

    All loaded bars, also those of tickers that are no members, go to a lake
    partitioned by ticker and year; rows without a valid day go to table
    ``import_quarantine``. Returns the bars of members with their company and
    labels. ``source`` names the input whose share of the storage is used.
    """
    job = Job(spark, source)
    loaded = fetcher_files.read_fetcher_files(spark, prices)
    held = job.warehouse.publish(loaded.where(F.col("date").isNull()), "import_quarantine")
    log.info("quarantined %d imported bars without a valid date", held.count())
    path = job.versions("imported_lake").new()
    write_lake(loaded.where(F.col("date").isNotNull()), path)
    bars = read_lake(spark, path).select("ticker", "date", *BAR_VALUES)
    members = read_members_csv(spark, members_csv)
    return bars.join(members, "ticker").select(*members.columns, "date", *BAR_VALUES)


def extract_listing_pages(job: Job) -> tuple[DataFrame, DataFrame]:
    """Parse every stored page once; returns (rows of valid pages, page problems).

    A valid page without members has one row, whose ``row_number`` is NULL.

    The parsed rows are written to table ``listing_extract`` so that the rows
    and the problem report come from one parse. Pages without a valid member
    table are written, with the reason, to ``listing_quarantine``.
    """
    parsed = job.warehouse.publish(
        html_tables.extract_member_tables(job.inputs.listing_pages), "listing_extract"
    )
    problems = job.warehouse.publish(
        parsed.where(F.col("problem").isNotNull()).select("page_id", "url", "problem"),
        "listing_quarantine",
    )
    return parsed.where(F.col("problem").isNull()), problems


def html_member_tables(spark: SparkSession, source: str) -> DataFrame:
    """Member rows from the member table of every valid stored page."""
    rows, _ = extract_listing_pages(Job(spark, source))
    members = rows.where(F.col("row_number").isNotNull())
    return members.select("page_id", "ticker", "company_name", "sector", "sub_industry")


def member_snapshot_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Publish the newest valid page's member table as the member snapshot CSV."""
    job = Job(spark, source)
    return publish_member_snapshot(job, job.versions("member_snapshot_csv").new())


def publish_member_snapshot(job: Job, path: str) -> DataFrame:
    """Write the newest valid page's member rows as the snapshot CSV at ``path``
    (replacing it) and return the snapshot as read back.

    Fails clearly when no stored page has a valid member table.
    """
    spark = job.spark
    rows, _ = extract_listing_pages(job)
    newest = rows.agg(F.max(F.struct("fetched_at", "page_id")).alias("p")).first()["p"]
    if newest is None:
        raise ValueError("no stored listing page has a valid member table")
    snapshot = rows.where((F.col("page_id") == F.lit(newest["page_id"])) & F.col("row_number").isNotNull())
    write_members_csv(snapshot.select("ticker", "company_name", "sector", "sub_industry"), path)
    return read_members_csv(spark, path)


# DuckDB statements of what each job returns.
CURRENT_BARS_SQL = fetches.CURRENT_BARS_SQL
ONE_TICKER_HISTORY_SQL = CURRENT_BARS_SQL + "\nWHERE ticker = 'QVR'"
TRUSTED_BARS_SQL = trusted.TRUSTED_BARS_SQL
PERIOD_BARS_SQL = trusted.PERIOD_BARS_SQL
CONSTITUENTS_CSV_ROUNDTRIP_SQL = """
SELECT ticker, company AS company_name, gics_sector AS sector, gics_sub_industry AS sub_industry
FROM index_members"""
LAKE_ROUNDTRIP_TICKER_FROM_PATH_SQL = CURRENT_BARS_SQL
FORMAT_SINK_ROUNDTRIP_SQL = CURRENT_BARS_SQL
LAKE_SLICE_REPLACE_SQL = CURRENT_BARS_SQL
PRICE_HISTORY_BACKFILL_SQL = f"""
WITH {fetches.CURRENT_BARS_CTES}
SELECT b.* FROM current_bars b
WHERE b.ticker IN (SELECT ticker FROM index_members) AND b.year BETWEEN 2015 AND 2024
  AND b.date BETWEEN make_date(b.year, 1, 1) AND make_date(b.year, 12, 31)"""
TARGETED_BACKFILL_SQL = f"""
WITH {fetches.CURRENT_BARS_CTES},
first_fetches AS (
  SELECT ticker, year, arg_min(delivery_id, (fetched_at, delivery_id)) AS delivery_id FROM nonempty_fetches GROUP BY ticker, year
),
first_lake AS (
  SELECT f.ticker, f.year, {fetches.DATE_SQL.format(col="b.trade_date")} AS date, CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close
  FROM daily_bars b JOIN first_fetches f ON f.delivery_id = b.delivery_id
  WHERE {fetches.DATE_SQL.format(col="b.trade_date")} IS NOT NULL
),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM first_lake GROUP BY ticker),
missing AS (
  SELECT f.ticker, f.year, d.date FROM first_fetches f JOIN spans s ON s.ticker = f.ticker
    JOIN (SELECT DISTINCT date FROM first_lake) d ON year(d.date) = f.year AND d.date BETWEEN s.first AND s.last
  WHERE f.ticker IN (SELECT ticker FROM index_members) AND NOT EXISTS (
    SELECT 1 FROM first_lake l WHERE l.ticker = f.ticker AND l.year = f.year AND l.date = d.date AND l.close IS NOT NULL)
),
held AS (SELECT ticker, year, count(*) AS n_rows FROM current_bars GROUP BY ticker, year)
SELECT m.ticker, m.year, count(*) AS missing_before,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM current_bars b WHERE b.ticker = m.ticker AND b.year = m.year
    AND b.date = m.date AND b.close IS NOT NULL)) AS missing_after, coalesce(any_value(h.n_rows), 0) AS n_rows
FROM missing m LEFT JOIN held h ON h.ticker = m.ticker AND h.year = m.year GROUP BY m.ticker, m.year"""
