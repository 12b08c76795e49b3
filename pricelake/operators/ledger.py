"""What each day's run changed in the price lake.

After the run of a day, every slice holds its newest non-empty fetch of that day
or an earlier one. All of this is decided on fetch-level rows: at most one per
slice and day enters the windows, however often a slice is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.fetches import DATE_SQL


def lake_ledger(fetch_runs: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per run date: ``slices_added``, ``slices_replaced``, ``lake_rows``.

    ``delivered`` has the non-empty fetches with ``n_valid``, their number of bars
    that carry a valid day; a fetch may come in several rows.
    """
    counts = delivered.groupBy("delivery_id").agg(F.sum("n_valid").alias("n_valid"))
    newest = F.max(F.struct("fetched_at", "delivery_id", "n_valid"))
    days = fetch_runs.join(counts, "delivery_id").groupBy("ticker", "year", "run_date").agg(newest.alias("newest"))
    order = Window.partitionBy("ticker", "year").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = days.withColumn("held", F.max("newest").over(order))
    before = F.lag("held").over(Window.partitionBy("ticker", "year").orderBy("run_date"))
    changes = held.withColumn("before", before).groupBy("run_date").agg(
        F.count_if(F.col("before").isNull()).alias("slices_added"),
        F.count_if(F.col("before.delivery_id") != F.col("held.delivery_id")).alias("slices_replaced"),
        F.sum(F.col("held.n_valid") - F.coalesce("before.n_valid", F.lit(0))).alias("more"),
    )
    # One row per day of operation.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return fetch_runs.select("run_date").distinct().join(changes, "run_date", "left").select(
        "run_date",
        number("slices_added").alias("slices_added"),
        number("slices_replaced").alias("slices_replaced"),
        number(F.sum("more").over(so_far)).alias("lake_rows"),
    )


# DuckDB statement of the same rules: every day's whole lake, compared with the day before.
LAKE_LEDGER_SQL = f"""
WITH counts AS (
  SELECT delivery_id, count({DATE_SQL.format(col="trade_date")}) AS n_valid FROM daily_bars GROUP BY delivery_id
),
days AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS day_before
  FROM (SELECT DISTINCT run_date FROM fetch_runs)
),
lakes AS (
  SELECT d.run_date, d.day_before, f.ticker, f.year,
    max_by(f.delivery_id, (f.fetched_at, f.delivery_id)) AS delivery_id
  FROM days d JOIN fetch_runs f ON f.run_date <= d.run_date
  WHERE f.delivery_id IN (SELECT delivery_id FROM counts)
  GROUP BY ALL
),
changes AS (
  SELECT l.run_date, count(*) FILTER (WHERE p.delivery_id IS NULL) AS slices_added,
    count(*) FILTER (WHERE p.delivery_id <> l.delivery_id) AS slices_replaced, sum(c.n_valid)::BIGINT AS lake_rows
  FROM lakes l JOIN counts c ON c.delivery_id = l.delivery_id
    LEFT JOIN lakes p ON p.run_date = l.day_before AND p.ticker = l.ticker AND p.year = l.year
  GROUP BY l.run_date
)
SELECT d.run_date, coalesce(slices_added, 0) AS slices_added, coalesce(slices_replaced, 0) AS slices_replaced,
  coalesce(lake_rows, 0) AS lake_rows
FROM days d LEFT JOIN changes c ON c.run_date = d.run_date"""
