"""What money invested in baskets of tickers became, with equal weights restored every quarter.

The time between two purchases is a turn: its share numbers are fixed, so the
portfolio grows by the mean of its tickers' growth since the purchase. Turns are
then chained, one small row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.fetches import CURRENT_BARS_CTES

START_VALUE = 100.0


def baskets(watchlists: DataFrame, members: DataFrame, index_name: str = "index") -> DataFrame:
    """The distinct tickers of each watchlist, and of the member list as ``index_name``."""
    lists = watchlists.where(F.col("list_name") != index_name).select(F.col("list_name").alias("portfolio"), "ticker")
    return lists.unionByName(members.select(F.lit(index_name).alias("portfolio"), "ticker")).distinct()


def trading_calendar(bars: DataFrame) -> DataFrame:
    """All dates with their ``day`` and ``quarter`` numbers, and ``end``, the last day's number.

    ``opens`` marks a quarter's first date.
    """
    # One row per date of the whole history.
    order = Window.orderBy("date")
    quarter = F.dense_rank().over(Window.orderBy(F.trunc("date", "quarter")))
    days = bars.select("date").distinct().select("date", F.row_number().over(order).alias("day"), F.count("*").over(Window.partitionBy()).alias("end"), quarter.alias("quarter"))
    return days.withColumn("opens", F.coalesce(F.col("quarter") != F.lag("quarter").over(order), F.lit(True)))


def latest_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each ticker's latest close on every date from its first one on; ``traded`` marks its own dates."""
    usable = bars.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    closes = usable.groupBy("ticker", "date").agg(F.avg("close").alias("close")).join(calendar.select("date", "day", "end"), "date")
    until = F.lead("day").over(Window.partitionBy("ticker").orderBy("day")) - 1
    held = closes.withColumn("until", F.coalesce(until, F.col("end").cast("int")))
    filled = held.select("ticker", "close", F.col("day").alias("since"), F.explode(F.sequence("day", "until")).alias("day"))
    return filled.join(calendar.drop("end"), "day").withColumn("traded", F.col("day") == F.col("since")).drop("since")


def portfolio_backtest(bars: DataFrame, members: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Daily value of each portfolio from its first purchase on, and how many tickers it holds.

    On a quarter's first date the whole value is spread over the tickers that trade
    that day; if none does, holdings stay. Tickers without a new close keep their last one.
    """
    closes = latest_closes(bars, trading_calendar(bars)).join(baskets(watchlists, members), "ticker")
    bought = closes.where("opens and traded").select("portfolio", "ticker", F.col("quarter").alias("turn"), F.col("close").alias("cost"))
    by_turn = Window.partitionBy("portfolio").orderBy("turn")
    turns = bought.groupBy("portfolio", "turn").agg(F.count("*").alias("n_held")).withColumn("next", F.lead("turn").over(by_turn))
    # Mostly one quarter each; the last turn goes on to the end.
    last = closes.groupBy("portfolio").agg(F.max("quarter").alias("last"))
    quarters = F.sequence("turn", F.coalesce(F.col("next") - 1, "last"))
    holdings = bought.join(turns, ["portfolio", "turn"]).join(last, "portfolio").withColumn("quarter", F.explode(quarters))
    # A quarter's first date also tells what the holdings before it became.
    in_quarters = F.when(F.col("opens"), F.array(F.col("quarter") - 1, "quarter")).otherwise(F.array("quarter"))
    valued = closes.select("portfolio", "ticker", "date", "close", F.col("quarter").alias("of"), F.explode(in_quarters).alias("quarter"))
    growth = (
        valued.join(holdings, ["portfolio", "ticker", "quarter"])
        .groupBy("portfolio", "turn", "date", "n_held", (F.col("of") == F.col("next")).alias("sold"))
        .agg(F.avg(F.col("close") / F.col("cost")).alias("growth"))
    )
    # One row per turn: what all turns before it made of the start value.
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    factors = growth.groupBy("portfolio", "turn").agg(F.max(F.when(F.col("sold"), F.col("growth"))).alias("factor"))
    chained = factors.select("portfolio", "turn", F.coalesce(F.product("factor").over(before), F.lit(1.0)).alias("so_far"))
    kept = growth.where(~F.coalesce("sold", F.lit(False))).join(chained, ["portfolio", "turn"])
    return kept.select("portfolio", "date", "n_held", (START_VALUE * F.col("so_far") * F.col("growth")).alias("value"))


# DuckDB statement of the same values: every day's holdings priced by their latest close.
PORTFOLIO_BACKTEST_SQL = f"""
WITH {CURRENT_BARS_CTES},
closes AS (
  SELECT ticker, date, avg(close) AS close FROM current_bars WHERE isfinite(close) AND close > 0 GROUP BY ticker, date
),
baskets AS (
  SELECT list_name AS portfolio, ticker FROM watchlists WHERE list_name <> 'index'
  UNION SELECT 'index', ticker FROM index_members
),
calendar AS (SELECT DISTINCT date FROM current_bars),
openings AS (SELECT min(date) AS date FROM calendar GROUP BY date_trunc('quarter', date)),
bought AS (
  SELECT b.portfolio, b.ticker, c.date AS since, c.close AS cost
  FROM baskets b JOIN closes c ON c.ticker = b.ticker JOIN openings o ON o.date = c.date
),
turns AS (
  SELECT portfolio, since, count(*) AS n_held, lead(since) OVER (PARTITION BY portfolio ORDER BY since) AS until
  FROM bought GROUP BY portfolio, since
),
holdings AS (
  SELECT t.portfolio, t.since, t.until, t.n_held, b.ticker, b.cost, d.date
  FROM turns t JOIN bought b ON b.portfolio = t.portfolio AND b.since = t.since
    JOIN calendar d ON d.date >= t.since AND (t.until IS NULL OR d.date <= t.until)
),
growth AS (
  SELECT h.portfolio, h.since, h.until, h.date, h.n_held, avg(c.close / h.cost) AS growth
  FROM holdings h ASOF JOIN closes c ON c.ticker = h.ticker AND c.date <= h.date GROUP BY ALL
),
factors AS (
  SELECT portfolio, until AS since, product(growth) OVER (PARTITION BY portfolio ORDER BY since) AS so_far
  FROM growth WHERE date = until
)
SELECT g.portfolio, g.date, g.n_held, 100 * coalesce(f.so_far, 1) * g.growth AS value
FROM growth g LEFT JOIN factors f ON f.portfolio = g.portfolio AND f.since = g.since
WHERE g.until IS NULL OR g.date < g.until"""
