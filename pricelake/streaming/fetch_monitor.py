"""Running health of the daily fetch runs, updated as rows land.

Fetch rows and bar rows are read as two streams. Each micro-batch is reduced
to compact per-fetch facts (fetch rows with their run date; per-fetch bar and
bad-date counts for bars) written under the batch id, so a replayed batch
rewrites the same files. The report joins the per-fetch facts, so a bar that
lands before its fetch row, or long after it, still counts for that fetch's
run date; bars of fetches that never land count nowhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions import parse_trade_date
from pricelake.schemas import DAILY_BARS, FETCH_RUNS
from pricelake.storage import path_exists

FETCH_FACTS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
BAR_FACTS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("n_bars", T.LongType()),
        T.StructField("n_bad_date", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass
class FetchMonitor:
    """Per-run-date fetch health from streams of fetch rows and bar rows."""

    spark: SparkSession
    state: str

    def _write(self, df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.state}/{name}")
        )

    def _fetch_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.select("delivery_id", "run_date", F.lit(batch_id).cast("long").alias("batch_id")), "fetches")

    def _bar_batch(self, batch: DataFrame, batch_id: int) -> None:
        bad = parse_trade_date("trade_date").isNull().cast("long")
        counts = batch.groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("n_bars"), F.sum(bad).alias("n_bad_date")
        )
        self._write(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), "bars")

    def run(self, fetch_landing: str, bar_landing: str) -> None:
        """Apply every landed fetch and bar file not yet applied, then stop."""
        streams = [
            (FETCH_RUNS, fetch_landing, self._fetch_batch, "fetches"),
            (DAILY_BARS, bar_landing, self._bar_batch, "bars"),
        ]
        started = []
        for schema, landing, handle, name in streams:
            started.append(
                self.spark.readStream.schema(schema)
                .parquet(landing)
                .writeStream.foreachBatch(handle)
                .option("checkpointLocation", f"{self.state}/checkpoint_{name}")
                .trigger(availableNow=True)
                .start()
            )
        for query in started:
            query.awaitTermination()

    def _facts(self, name: str, schema: T.StructType) -> DataFrame:
        """Facts written so far (none before the first batch lands)."""
        path = f"{self.state}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def report(self) -> DataFrame:
        """One row per run date: fetches, empty fetches, bars and bad dates."""
        fetches = self._facts("fetches", FETCH_FACTS)
        bars = (
            self._facts("bars", BAR_FACTS)
            .groupBy("delivery_id")
            .agg(F.sum("n_bars").alias("n_bars"), F.sum("n_bad_date").alias("n_bad_date"))
        )
        zero = F.lit(0).cast("bigint")
        return (
            fetches.join(bars, "delivery_id", "left")
            .groupBy("run_date")
            .agg(
                F.count(F.lit(1)).alias("n_fetches"),
                F.count_if(F.col("n_bars").isNull()).alias("n_empty"),
                F.coalesce(F.sum("n_bars"), zero).alias("n_bars"),
                F.coalesce(F.sum("n_bad_date"), zero).alias("n_bad_date"),
            )
        )
