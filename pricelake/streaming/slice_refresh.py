"""Keep the price lake current as fetches land.

Bars arrive as files in a landing folder and are read with Structured
Streaming. Each micro-batch is applied by ``foreachBatch``:

1. rows are stamped with their fetch's slice and time, and staged for as long
   as the batch takes;
2. the fetch-level index records which fetches have delivered rows, and how
   many of them carry a valid day;
3. for every slice the batch touched, the newest delivered fetch is chosen
   from the index. If that fetch is in this batch, the slice is replaced by the
   batch's rows of the fetch, together with those that earlier batches brought,
   which the lake holds already. No other slice is touched, and a slice whose
   newest fetch holds no valid day is emptied;
4. rows whose day text is not a date go to a quarantine, never to the lake;
5. rows of a fetch whose fetch row has not landed yet are held as pending and
   released, once, by the first batch that knows the fetch.

Superseded fetches are thus kept nowhere: the state grows with the number of
fetches and batches, not with their bars.

Every write of a batch is keyed by its batch id and overwrites what that batch
id wrote before, and the lake's rows carry the id too, so a batch that is
replayed after a restart gives the same files again. Together with the stream
checkpoint, a restart neither loses nor re-applies a fetch, and rows of one fetch
spread over many batches all count. The final lake does not depend on arrival
order or batch size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions import nan_to_null, parse_trade_date
from pricelake.operators.fetches import PRICE_COLUMNS, pick_fetch_per_slice
from pricelake.schemas import DAILY_BARS, LAKE_BARS, LAKE_COLUMNS
from pricelake.sources.lake import read_lake, replace_slices
from pricelake.storage import discard, path_exists

BATCH_ID = T.StructField("batch_id", T.LongType())
KEPT = T.StructType([*LAKE_BARS.fields, BATCH_ID])
HELD = T.StructType([*DAILY_BARS.fields, BATCH_ID])
RELEASED = T.StructType([T.StructField("delivery_id", T.LongType()), BATCH_ID])
FETCH_INDEX = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_valid", T.LongType()),
        BATCH_ID,
    ]
)


@dataclass
class SliceRefresh:
    """Applies micro-batches of raw bars to the lake at ``lake``.

    ``state`` is a folder of the job's own (fetch index, pending rows, quarantine
    and the stream checkpoint) in shared storage. ``fetch_runs`` is the fetch
    table, or a callable that reads it afresh for every batch.
    """

    spark: SparkSession
    fetch_runs: DataFrame | Callable[[], DataFrame]
    lake: str
    state: str

    def fetches(self) -> DataFrame:
        """The fetch rows known now; a callable is asked again on every batch,
        so fetch rows that land later are seen by later batches."""
        return self.fetch_runs() if callable(self.fetch_runs) else self.fetch_runs

    @property
    def index(self) -> str:
        return f"{self.state}/fetch_index"

    @property
    def quarantine(self) -> str:
        return f"{self.state}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    @property
    def pending(self) -> str:
        return f"{self.state}/pending"

    @property
    def released(self) -> str:
        return f"{self.state}/released"

    def _with_pending(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's rows of known fetches, plus held rows whose fetch is now
        known; rows of still unknown fetches are held under this batch id."""
        known = self.fetches().select("delivery_id")
        # The whole folder of the batch is replaced, also by no rows.
        unknown = batch.join(known, "delivery_id", "left_anti")
        unknown.write.mode("overwrite").parquet(f"{self.pending}/batch_id={batch_id}")
        freed = self._releasable(batch_id).drop("batch_id")
        ids = freed.select("delivery_id").distinct()
        ids.write.mode("overwrite").parquet(f"{self.released}/batch_id={batch_id}")
        return batch.join(known, "delivery_id", "left_semi").unionByName(freed)

    def _releasable(self, batch_id: int) -> DataFrame:
        """Rows held by other batches, and released by none, whose fetch is now known."""
        spark, others = self.spark, F.col("batch_id") != batch_id
        held = spark.read.schema(HELD).parquet(self.pending).where(others)
        if path_exists(spark, self.released):
            done = spark.read.schema(RELEASED).parquet(self.released).where(others)
            held = held.join(done.select("delivery_id"), "delivery_id", "left_anti")
        return held.join(self.fetches().select("delivery_id"), "delivery_id", "left_semi")

    def stamp(self, batch: DataFrame, batch_id: int) -> DataFrame:
        fetches = self.fetches().select(
            "delivery_id",
            F.col("ticker").alias("slice_ticker"),
            F.col("year").alias("slice_year"),
            "fetched_at",
        )
        return batch.join(fetches, "delivery_id").select(
            "delivery_id",
            F.col("slice_ticker").alias("ticker"),
            F.col("slice_year").alias("year"),
            parse_trade_date("trade_date").alias("date"),
            *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
            "volume",
            "dividends",
            "stock_splits",
            "trade_date",
            "fetched_at",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply one micro-batch; returns the (ticker, year) slices it replaced
        in the lake, or None when the batch holds no rows of a known fetch."""
        spark = self.spark
        staging = f"{self.state}/staging/{uuid4().hex}"
        rows = self.stamp(self._with_pending(batch, batch_id), batch_id)
        rows.write.parquet(staging)
        stamped = spark.read.schema(rows.schema).parquet(staging)
        try:
            return None if stamped.isEmpty() else self._replace(stamped, batch_id)
        finally:
            discard(spark, staging)

    def _replace(self, stamped: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's fetches and replace the slices that they renew."""
        spark = self.spark
        fetched = stamped.groupBy("delivery_id", "ticker", "year", "fetched_at").agg(F.count("date").alias("n_valid"))
        fetched.write.mode("overwrite").parquet(f"{self.index}/batch_id={batch_id}")
        bad = stamped.where(F.col("date").isNull()).drop("date", "batch_id")
        bad.write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        index = self.fetch_index()
        touched = index.where(F.col("batch_id") == batch_id)
        slices = touched.select("ticker", "year").distinct()
        newest = pick_fetch_per_slice(index.join(slices, ["ticker", "year"], "left_semi")).drop("fetched_at")
        renewed = newest.join(touched.select("delivery_id").distinct(), "delivery_id", "left_semi")
        keys = ["ticker", "year", "delivery_id"]
        rows = stamped.where(F.col("date").isNotNull()).join(renewed, keys, "left_semi").select(*LAKE_COLUMNS, "batch_id")
        earlier = index.where((F.col("batch_id") != batch_id) & (F.col("n_valid") > 0)).select("delivery_id").distinct()
        if not renewed.join(earlier, "delivery_id", "left_semi").isEmpty():
            kept = spark.read.schema(KEPT).parquet(self.lake).where(F.col("batch_id") != batch_id)
            rows = rows.unionByName(kept.join(renewed, keys, "left_semi"))
        replace_slices(rows, renewed, self.lake)
        return renewed.select("ticker", "year")

    def fetch_index(self) -> DataFrame:
        """Every delivered fetch of each batch, with its number of bars with a valid day."""
        if not path_exists(self.spark, self.index):
            return self.spark.createDataFrame([], FETCH_INDEX)
        return self.spark.read.schema(FETCH_INDEX).parquet(self.index)

    def run(self, landing: str, on_batch=None, max_files_per_trigger: int | None = None) -> None:
        """Process every file matching ``landing`` not yet applied, then stop.

        ``landing`` is a folder or a glob of Parquet files of raw bars.
        ``on_batch(batch_id, replaced_slices)`` is called after each batch that
        replaced slices.
        """

        def handle(batch: DataFrame, batch_id: int) -> None:
            replaced = self.apply(batch, batch_id)
            if on_batch is not None and replaced is not None:
                on_batch(batch_id, replaced)

        reader = self.spark.readStream.schema(DAILY_BARS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(landing)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._reconcile(handle)

    def _reconcile(self, handle: Callable[[DataFrame, int], None]) -> None:
        """Apply held rows whose fetch has become known since the last batch.

        This is a batch without new rows, under a negative id of its own. The id
        is used up only when the batch is done, so a stopped one is repeated.
        """
        if not path_exists(self.spark, self.pending):
            return
        done = f"{self.state}/reconciled"
        turns = self.spark.read.schema("turn long").parquet(done).count() if path_exists(self.spark, done) else 0
        if self._releasable(-1 - turns).isEmpty():
            return
        handle(self.spark.createDataFrame([], DAILY_BARS), -1 - turns)
        self.spark.range(turns, turns + 1).toDF("turn").write.mode("append").parquet(done)

    def lake_rows(self) -> DataFrame:
        """The lake as it stands (empty before any batch was applied)."""
        if not path_exists(self.spark, self.lake):
            return self.spark.createDataFrame([], LAKE_BARS)
        return read_lake(self.spark, self.lake)
