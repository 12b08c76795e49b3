"""Data-quality jobs over the deliveries and the stored lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import config
from pricelake.operators import backfill, quality
from pricelake.operators.fetches import CURRENT_BARS_CTES, DATE_SQL
from pricelake.plans.common import Job


def bar_validation(spark: SparkSession, source: str) -> DataFrame:
    """Raw bars failing a check, counted per key and reason.

    The failing rows are written to table ``bar_quarantine`` first; the report
    is computed from that table.
    """
    job = Job(spark, source)
    held = job.warehouse.publish(
        quality.quarantine_rows(job.inputs.fetch_runs, job.inputs.daily_bars), "bar_quarantine"
    )
    return quality.validation_report(held)


def delivery_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """One quality line per fetch."""
    job = Job(spark, source)
    return quality.delivery_quality(job.inputs.fetch_runs, job.inputs.daily_bars)


def slice_revision_diff(spark: SparkSession, source: str) -> DataFrame:
    """What each refetch of a slice added, removed or restated."""
    job = Job(spark, source)
    return quality.slice_revisions(job.inputs.fetch_runs, job.inputs.daily_bars)


def late_bar_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Days a slice's first fetch skipped inside its span, and when they came."""
    job = Job(spark, source)
    return quality.late_arrivals(job.inputs.fetch_runs, job.inputs.daily_bars)


def duplicate_bar_keys(spark: SparkSession, source: str) -> DataFrame:
    """Ticker-days stored more than once, and whether the copies agree."""
    return quality.duplicate_keys(Job(spark, source).current_bars())


def trading_day_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Market days missing inside each ticker's stored history."""
    return quality.trading_day_gaps(Job(spark, source).current_bars())


def member_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Members without prices and priced tickers that are not members."""
    job = Job(spark, source)
    return quality.member_coverage(job.inputs.index_members, job.current_bars())


def fetch_grid_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Member ticker-years of the backfill grid that no fetch has filled yet."""
    job = Job(spark, source)
    grid = backfill.backfill_grid(job.inputs.index_members, config.FIRST_YEAR, config.LAST_YEAR)
    return quality.grid_gaps(grid, job.inputs.fetch_runs, job.inputs.daily_bars)


def backfill_grid(spark: SparkSession, source: str) -> DataFrame:
    """The backfill work list: member tickers times history years."""
    return backfill.backfill_grid(
        Job(spark, source).inputs.index_members, config.FIRST_YEAR, config.LAST_YEAR
    )


def history_extract(spark: SparkSession, source: str) -> DataFrame:
    """Stored bars of each backfill unit."""
    job = Job(spark, source)
    grid = backfill.backfill_grid(job.inputs.index_members, config.FIRST_YEAR, config.LAST_YEAR)
    return backfill.history_extract(job.current_bars(), grid)


# DuckDB statements of what each check returns.
_VALID = DATE_SQL.format(col="trade_date")
_ALL = "delivery_id, ticker, trade_date, open, high, low, close, volume, dividends, stock_splits"

BAR_VALIDATION_SQL = f"""
WITH rows AS (
  SELECT b.*, f.ticker AS fetch_ticker FROM daily_bars b LEFT JOIN fetch_runs f
  ON b.delivery_id = f.delivery_id
),
flags AS (
  SELECT delivery_id, ticker, trade_date, 'bad_date' AS reason, 1 AS n FROM rows WHERE {_VALID} IS NULL
  UNION ALL SELECT delivery_id, ticker, trade_date, 'missing_close', 1 FROM rows
    WHERE close IS NULL OR isnan(close)
  UNION ALL SELECT delivery_id, ticker, trade_date, 'bad_open', 1 FROM rows
    WHERE open IS NULL OR isnan(open) OR open = 0
  UNION ALL SELECT delivery_id, ticker, trade_date, 'orphan', 1 FROM rows
    WHERE fetch_ticker IS NULL OR fetch_ticker <> ticker
  UNION ALL SELECT delivery_id, ticker, trade_date, 'repeat', count(*) - 1 FROM daily_bars
    GROUP BY {_ALL} HAVING count(*) > 1
)
SELECT delivery_id, ticker, trade_date, reason, CAST(sum(n) AS BIGINT) AS n_rows
FROM flags GROUP BY delivery_id, ticker, trade_date, reason"""

DELIVERY_QUALITY_REPORT_SQL = f"""
WITH {CURRENT_BARS_CTES},
dated AS (SELECT *, {_VALID} AS date FROM daily_bars),
per_fetch AS (
  SELECT delivery_id, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
    count(*) FILTER (WHERE date IS NULL) AS bad_date_rows,
    count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS missing_close_rows,
    count(*) FILTER (WHERE open IS NULL OR isnan(open) OR open = 0) AS bad_open_rows,
    min(date) AS first_date, max(date) AS last_date
  FROM dated GROUP BY delivery_id
),
distinct_rows AS (
  SELECT delivery_id, count(*) AS n_distinct FROM (SELECT DISTINCT {_ALL} FROM daily_bars)
  GROUP BY delivery_id
)
SELECT f.delivery_id, f.ticker, f.year, f.fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_dates, 0) AS n_dates,
  coalesce(p.bad_date_rows, 0) AS bad_date_rows,
  coalesce(p.missing_close_rows, 0) AS missing_close_rows,
  coalesce(p.bad_open_rows, 0) AS bad_open_rows,
  coalesce(p.n_rows - d.n_distinct, 0) AS repeated_rows,
  p.first_date, p.last_date,
  f.delivery_id IN (SELECT delivery_id FROM current_fetches) AS is_current
FROM fetch_runs f LEFT JOIN per_fetch p ON f.delivery_id = p.delivery_id
LEFT JOIN distinct_rows d ON f.delivery_id = d.delivery_id"""

SLICE_REVISION_DIFF_SQL = f"""
WITH {CURRENT_BARS_CTES},
chain AS (
  SELECT * FROM (
    SELECT delivery_id, ticker, year,
      lag(delivery_id) OVER (PARTITION BY ticker, year ORDER BY fetched_at, delivery_id)
        AS previous_delivery_id
    FROM nonempty_fetches)
  WHERE previous_delivery_id IS NOT NULL
),
vals AS (
  SELECT DISTINCT delivery_id, {_VALID} AS date, open, high, low, close, volume, dividends, stock_splits
  FROM daily_bars WHERE {_VALID} IS NOT NULL
),
later AS (SELECT DISTINCT c.delivery_id AS fid, v.date FROM vals v JOIN chain c ON v.delivery_id = c.delivery_id),
earlier AS (
  SELECT DISTINCT c.delivery_id AS fid, v.date FROM vals v JOIN chain c ON v.delivery_id = c.previous_delivery_id
),
lv AS (SELECT c.delivery_id AS fid, v.* EXCLUDE (delivery_id) FROM vals v JOIN chain c ON v.delivery_id = c.delivery_id),
ev AS (SELECT c.delivery_id AS fid, v.* EXCLUDE (delivery_id) FROM vals v JOIN chain c ON v.delivery_id = c.previous_delivery_id),
diff_values AS (
  SELECT DISTINCT fid, date FROM (
    SELECT * FROM (SELECT * FROM lv EXCEPT SELECT * FROM ev) a
    UNION ALL SELECT * FROM (SELECT * FROM ev EXCEPT SELECT * FROM lv) b) u
),
changes AS (
  SELECT fid, date, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) a
  UNION ALL SELECT fid, date, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later) r
  UNION ALL SELECT fid, date, 'changed' FROM (
    SELECT * FROM diff_values INTERSECT SELECT * FROM later INTERSECT SELECT * FROM earlier) c
)
SELECT x.fid AS delivery_id, c.previous_delivery_id, c.ticker, c.year, x.date, x.change
FROM changes x JOIN chain c ON x.fid = c.delivery_id"""

LATE_BAR_ARRIVALS_SQL = f"""
WITH {CURRENT_BARS_CTES},
first_fetch AS (
  SELECT delivery_id, ticker, year FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY fetched_at, delivery_id) AS rn
    FROM nonempty_fetches) WHERE rn = 1
),
valid AS (SELECT delivery_id, {_VALID} AS date FROM daily_bars WHERE {_VALID} IS NOT NULL),
first_days AS (
  SELECT DISTINCT f.ticker, f.year, v.date FROM valid v JOIN first_fetch f ON v.delivery_id = f.delivery_id
),
spans AS (SELECT ticker, year, min(date) AS lo, max(date) AS hi FROM first_days GROUP BY ticker, year),
arrivals AS (
  SELECT n.ticker, n.year, v.date, n.fetched_at, n.delivery_id FROM valid v
  JOIN nonempty_fetches n ON v.delivery_id = n.delivery_id
  JOIN spans s ON n.ticker = s.ticker AND n.year = s.year
  WHERE n.delivery_id NOT IN (SELECT delivery_id FROM first_fetch) AND v.date BETWEEN s.lo AND s.hi
    AND NOT EXISTS (SELECT 1 FROM first_days d WHERE d.ticker = n.ticker AND d.year = n.year AND d.date = v.date)
)
SELECT ticker, year, date, fetched_at AT TIME ZONE 'UTC' AS first_seen_at, delivery_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, year, date ORDER BY fetched_at, delivery_id) AS rn
  FROM arrivals) WHERE rn = 1"""

DUPLICATE_BAR_KEYS_SQL = f"""
WITH {CURRENT_BARS_CTES}
SELECT ticker, date, count(*) AS n_rows,
  count(DISTINCT (open, high, low, close, volume, dividends, stock_splits)) AS n_distinct
FROM current_bars GROUP BY ticker, date HAVING count(*) > 1"""

TRADING_DAY_GAPS_SQL = f"""
WITH {CURRENT_BARS_CTES},
calendar AS (SELECT DISTINCT date FROM current_bars),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM current_bars GROUP BY ticker)
SELECT s.ticker, c.date FROM spans s JOIN calendar c ON c.date > s.lo AND c.date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM current_bars b WHERE b.ticker = s.ticker AND b.date = c.date)"""

MEMBER_COVERAGE_SQL = f"""
WITH {CURRENT_BARS_CTES}
SELECT DISTINCT ticker, 'no_bars' AS side, CAST(0 AS BIGINT) AS n_bars FROM index_members
WHERE ticker NOT IN (SELECT ticker FROM current_bars)
UNION ALL
SELECT ticker, 'not_member', count(*) FROM current_bars
WHERE ticker NOT IN (SELECT ticker FROM index_members) GROUP BY ticker"""

BACKFILL_GRID_SQL = """
SELECT t.ticker, CAST(y.year AS INTEGER) AS year, make_date(y.year, 1, 1) AS start_date,
  make_date(y.year, 12, 31) AS end_date
FROM (SELECT DISTINCT ticker FROM index_members) t, range(2015, 2025) y(year)"""

FETCH_GRID_GAPS_SQL = f"""
WITH {CURRENT_BARS_CTES},
grid AS (
  SELECT t.ticker, CAST(y.year AS INTEGER) AS year
  FROM (SELECT DISTINCT ticker FROM index_members) t, range(2015, 2025) y(year)
)
SELECT g.ticker, g.year, count(f.delivery_id) AS n_fetches,
  max(f.fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
FROM grid g LEFT JOIN fetch_runs f ON g.ticker = f.ticker AND g.year = f.year
WHERE NOT EXISTS (SELECT 1 FROM nonempty_fetches n WHERE n.ticker = g.ticker AND n.year = g.year)
GROUP BY g.ticker, g.year"""

HISTORY_EXTRACT_SQL = f"""
WITH {CURRENT_BARS_CTES}
SELECT b.* FROM current_bars b
WHERE b.ticker IN (SELECT ticker FROM index_members) AND b.year BETWEEN 2015 AND 2024
  AND b.date BETWEEN make_date(b.year, 1, 1) AND make_date(b.year, 12, 31)"""
