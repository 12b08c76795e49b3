"""All fetches of the price lake, condensed into one history of the prices it held.

A price (a slice's date, open and close) is stored once for each unbroken run of
fetches that hold it. The runs and the list of fetches tell what every fetch held,
so a fetch that lands late can still be put in its place after the others are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import nan_to_null, parse_trade_date
from pricelake.operators.fetches import DATE_SQL

SLICE, PRICE = ["ticker", "year"], ["ticker", "year", "date", "open", "close"]
FETCH_COLUMNS = ["delivery_id", *SLICE, "fetched_at"]


def held_prices(fetches: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """The distinct prices of each non-empty fetch; rows without a valid day have no ``date``."""
    prices = daily_bars.select(
        "delivery_id", parse_trade_date("trade_date").alias("date"), nan_to_null("open").alias("open"), nan_to_null("close").alias("close")
    )
    return prices.join(fetches.select(FETCH_COLUMNS), "delivery_id").distinct()


def _cut(history: DataFrame, places: DataFrame) -> DataFrame:
    """Stored runs by the places of their fetches, cut wherever a new fetch lies inside."""
    place = lambda end, name: places.select(F.col("delivery_id").alias(end), F.col("place").alias(name))
    added = places.where("added").groupBy(SLICE).agg(F.collect_list("place").alias("added"))
    runs = history.join(added, SLICE).join(place("from_delivery_id", "start"), "from_delivery_id").join(place("to_delivery_id", "end"), "to_delivery_id")
    inside = F.array_sort(F.filter("added", lambda x: (x > F.col("start")) & (x < F.col("end"))))
    starts = F.concat(F.array("start"), F.transform("inside", lambda x: x + 1))
    ends = F.concat(F.transform("inside", lambda x: x - 1), F.array("end"))
    ends_of = runs.withColumn("inside", inside).select(*PRICE, starts.alias("starts"), ends.alias("ends"))
    pieces = ends_of.select(*PRICE, F.explode(F.arrays_zip("starts", "ends")).alias("piece"))
    return pieces.select(*PRICE, F.col("piece.starts").alias("start"), F.col("piece.ends").alias("end")).where("start <= end")


def extended(history: DataFrame | None, known: DataFrame | None, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history and its list of fetches after new fetches, in whatever order they come.

    ``prices`` comes from ``held_prices``. Slices without a new fetch stay as they are.
    """
    fetches = prices.select(FETCH_COLUMNS).distinct().withColumn("added", F.lit(True))
    if known is not None:
        fetches = fetches.unionByName(known.select(*FETCH_COLUMNS, F.lit(False).alias("added")))
    order = Window.partitionBy(SLICE).orderBy("fetched_at", "delivery_id")
    places = fetches.select("*", F.row_number().over(order).alias("place"), F.lead("fetched_at").over(order).alias("valid_to"))
    new = prices.where("date is not null").join(places.select("delivery_id", "place"), "delivery_id")
    pieces = new.select(*PRICE, F.col("place").alias("start"), F.col("place").alias("end"))
    if history is not None:
        pieces = pieces.unionByName(_cut(history, places))
    # Pieces that follow each other without a gap are one run.
    by_start = Window.partitionBy(PRICE).orderBy("start")
    gap = F.coalesce((F.col("start") != F.lag("end").over(by_start) + 1).cast("int"), F.lit(0))
    runs = pieces.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_start)).groupBy(*PRICE, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    first = places.select(*SLICE, F.col("place").alias("start"), F.col("delivery_id").alias("from_delivery_id"), F.col("fetched_at").alias("valid_from"))
    last = places.select(*SLICE, F.col("place").alias("end"), F.col("delivery_id").alias("to_delivery_id"), "valid_to")
    found = runs.join(first, [*SLICE, "start"]).join(last, [*SLICE, "end"]).select(
        *PRICE, "from_delivery_id", "valid_from", "valid_to", "to_delivery_id"
    )
    if history is not None:
        touched = places.where("added").select(SLICE).distinct()
        found = found.unionByName(history.join(touched, SLICE, "left_anti"))
    return found, fetches.select(FETCH_COLUMNS)


# DuckDB statement of the same history, from all fetches at once.
PRICE_VERSIONS_SQL = f"""
WITH places AS (
  SELECT *, row_number() OVER w AS place, lead(fetched_at) OVER w AS next_at FROM fetch_runs
  WHERE delivery_id IN (SELECT delivery_id FROM daily_bars)
  WINDOW w AS (PARTITION BY ticker, year ORDER BY fetched_at, delivery_id)
),
prices AS (
  SELECT DISTINCT p.ticker, p.year, {DATE_SQL.format(col="b.trade_date")} AS date, CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
    CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close, p.place, p.delivery_id, p.fetched_at, p.next_at
  FROM daily_bars b JOIN places p ON p.delivery_id = b.delivery_id
),
numbered AS (
  SELECT *, place - row_number() OVER (PARTITION BY ticker, year, date, open, close ORDER BY place) AS run
  FROM prices WHERE date IS NOT NULL
)
SELECT ticker, year, date, open, close, arg_min(delivery_id, place) AS from_delivery_id, arg_min(fetched_at, place) AS valid_from,
  arg_max(struct_pack(at := next_at), place).at AS valid_to
FROM numbered GROUP BY ticker, year, date, open, close, run"""
