"""Keep the price fact current as fetches land.

The lake is kept current by ``SliceRefresh``. After each micro-batch, every
ticker with a replaced slice has its fact rows recomputed from its whole
stored history (a revised bar moves up to 200 later moving means, and a
revised base-date bar moves every relative return of its ticker), and only
those tickers' partitions of the fact store are replaced. A ticker's fact
depends on that ticker's rows alone, so recomputing per ticker gives exactly
the rows a full batch build would give.

The recomputation reads the lake state, not the batch, so a replayed batch
writes the same partitions again: restarts neither lose nor double-apply a
fetch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.operators.fact import price_fact
from pricelake.schemas import PRICE_FACT_COLUMNS
from pricelake.sources.lake import lake_table
from pricelake.storage import SMALL_FILES, Versions, path_exists
from pricelake.streaming.slice_refresh import SliceRefresh


@dataclass
class FactRefresh:
    """Maintains a fact store partitioned by ticker at ``store``."""

    spark: SparkSession
    lake_refresh: SliceRefresh
    members: DataFrame
    store: str
    base_date: dt.date = config.BASE_DATE

    def update(self, batch_id: int, replaced: DataFrame) -> None:
        """Recompute the fact of every ticker with a replaced slice."""
        self._recompute(replaced.select("ticker").distinct())

    def _recompute(self, tickers: DataFrame) -> None:
        history = lake_table(self.spark, self.lake_refresh.lake).join(tickers, "ticker", "left_semi")
        rows = price_fact(history, self.members, self.base_date)
        # Each ticker also gets a row without a date, so that one without rows left is
        # replaced too; the history is not read again to find such tickers.
        (
            rows.unionByName(tickers, allowMissingColumns=True)
            .repartition("ticker")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ticker")
            .options(**SMALL_FILES)
            .parquet(self.store)
        )

    def run(self, landing: str, max_files_per_trigger: int | None = None) -> None:
        """Apply every landed file not yet applied to the lake and the fact, and
        recompute tickers whose member rows have changed since the last run."""
        self.lake_refresh.run(landing, on_batch=self.update, max_files_per_trigger=max_files_per_trigger)
        lists = Versions(self.spark, f"{self.store}_members")
        before, now = lists.newest(), self.members.groupBy(*self.members.columns).agg(F.count("*").alias("n"))
        if before:
            old = self.spark.read.schema(now.schema).parquet(before)
            changed = now.exceptAll(old).union(old.exceptAll(now)).select("ticker").distinct()
            if changed.isEmpty():
                return
            self._recompute(changed)
        now.write.parquet(lists.new())

    def fact_rows(self) -> DataFrame:
        """The maintained fact, in the published column order."""
        stored = price_fact(self.lake_refresh.lake_rows(), self.members, self.base_date)
        if path_exists(self.spark, self.store):
            stored = self.spark.read.schema(stored.schema).parquet(self.store)
        return stored.where("date is not null").select(*PRICE_FACT_COLUMNS)
