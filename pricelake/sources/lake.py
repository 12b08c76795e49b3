"""The price lake: stored bars partitioned by ticker and year.

Each (ticker, year) slice is one partition folder, so replacing a slice, or
reading one ticker, touches only its folders. Rewrites use dynamic partition
overwrite: only the slices present in the written rows are replaced.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.schemas import LAKE_BARS, LAKE_COLUMNS
from pricelake.sources.ticker_folders import file_rows, filesystem, folders_for_tasks, joined
from pricelake.storage import SMALL_FILES, path_exists, qualified, ship_package

LAKE_PARTITIONS = ["ticker", "year"]
#: The batch that brought a row, in a lake that is kept current by batches.
KEEPER_COLUMNS = ["batch_id"]
#: The one file of a slice that tasks have written.
SLICE_FILE = "bars.parquet"
#: Columns of few values within a slice; building dictionaries of all prices takes long.
REPEATING = ["delivery_id", "dividends", "stock_splits", "batch_id"]


def partition_folder(column: str, value: str | int | None) -> str:
    """The name that Spark gives the folder of a partition."""
    if value is None or value == "":
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def partition_value(folder: str) -> str | None:
    """The value that a partition's folder is named for."""
    value = folder.split("=", 1)[1]
    if value == "__HIVE_DEFAULT_PARTITION__":
        return None
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), value)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut batches sorted by slice into runs of one slice each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = [batch.column(name) for name in LAKE_PARTITIONS]
        changed = [pc.fill_null(pc.not_equal(k[1:], k[:-1]), True) for k in keys]
        starts = [0, *(i + 1 for i in pc.indices_nonzero(pc.or_(*changed)).to_pylist()), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield tuple(k[start].as_py() for k in keys), batch.slice(start, end - start)


def _write_slices(rows: DataFrame, path: str) -> DataFrame:
    """Write slices of a lake on a local or mounted folder, each as one file.

    Hadoop starts a process for each file and folder that it makes there, which takes
    far longer than writing a slice. Tasks therefore write each slice with Arrow and
    move the finished file into place, over the slice's former one, so that a repeated
    task changes nothing. Returns the rows of slices that hold other files, as Spark's
    writer leaves them; those it has to replace itself.
    """
    ship_package(rows.sparkSession)
    root = filesystem(path)[1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(root, exist_ok=True)
        own = tempfile.mkdtemp(prefix=".new-slices-", dir=root)
        current, folder, writer = None, None, None

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.makedirs(folder, exist_ok=True)
                os.replace(f"{own}/{SLICE_FILE}", f"{folder}/{SLICE_FILE}")

        try:
            for key, part in _slices(batches):
                if key != current:
                    finish()
                    current, writer = key, None
                    folder = "/".join([root, *(partition_folder(c, v) for c, v in zip(LAKE_PARTITIONS, key))])
                    if not os.path.isdir(folder) or set(os.listdir(folder)) <= {SLICE_FILE}:
                        stored = part.drop_columns(LAKE_PARTITIONS).schema
                        writer = pq.ParquetWriter(f"{own}/{SLICE_FILE}", stored, use_dictionary=REPEATING)
                if writer is not None:
                    writer.write_batch(part.drop_columns(LAKE_PARTITIONS))
                else:
                    yield part
            finish()
        finally:
            shutil.rmtree(own)

    return rows.sortWithinPartitions(*LAKE_PARTITIONS).mapInArrow(write, rows.schema)


def write_lake(df: DataFrame, path: str, only_written_slices: bool = False) -> None:
    """Write lake rows partitioned by ticker and year.

    With ``only_written_slices`` the write replaces exactly the slices present
    in ``df`` and leaves every other slice as it was; a row without a date names a
    slice and is stored only if that has no bars. Otherwise the whole lake is replaced.
    Rows are first clustered by ticker, so that each slice becomes one
    file. Columns of the lake's keeper (see ``KEEPER_COLUMNS``) are stored too;
    readers of the lake don't see them.
    """
    path = qualified(df.sparkSession, path)
    columns = [*LAKE_COLUMNS, *[c for c in KEEPER_COLUMNS if c in df.columns]]
    # A partition's folder doesn't tell an empty ticker from a missing one.
    rows = df.select(*columns).withColumn("ticker", F.nullif("ticker", F.lit(""))).repartition("ticker")
    if only_written_slices:
        n_bars = F.count("date").over(Window.partitionBy(*LAKE_PARTITIONS))
        rows = rows.withColumn("n_bars", n_bars).where("date is not null or n_bars = 0").drop("n_bars")
    if path.startswith("file:"):
        rows = _write_slices(rows, path)
    writer = (
        rows.write.mode("overwrite")
        .partitionBy(*LAKE_PARTITIONS)
        .option("partitionOverwriteMode", "dynamic" if only_written_slices else "static")
        .options(**SMALL_FILES)
    )
    writer.parquet(path)


def lake_table(spark: SparkSession, path: str) -> DataFrame:
    """The lake through Spark's reader, for readers of few slices.

    Filters on ticker and year prune folders, but listing and opening the files of a
    whole lake takes long; see ``read_lake``.
    """
    return spark.read.schema(LAKE_BARS).parquet(path).where("date is not null").select(*LAKE_COLUMNS)


def _read_slices(spark: SparkSession, path: str, read_schema: StructType) -> DataFrame:
    """All rows of a lake on a local or mounted folder; each task lists and reads whole tickers."""
    ship_package(spark)
    fs, root = filesystem(path)
    schema = to_arrow_schema(read_schema)
    stored = pa.schema([f for f in schema if f.name not in LAKE_PARTITIONS])

    def slices(folders: Iterator[str]) -> Iterator[pa.RecordBatch]:
        for folder in folders:
            ticker = partition_value(folder)
            for inner in sorted(name for name in os.listdir(f"{root}/{folder}") if name.startswith("year=")):
                year = partition_value(inner)
                keys = {"ticker": ticker, "year": None if year is None else int(year)}
                for name in sorted(os.listdir(f"{root}/{folder}/{inner}")):
                    if not name.startswith((".", "_")):
                        for rows in file_rows(fs, f"{root}/{folder}/{inner}/{name}", stored):
                            columns = [
                                pa.repeat(pa.scalar(keys[f.name], f.type), len(rows)) if f.name in keys else rows.column(f.name)
                                for f in schema
                            ]
                            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return joined(slices(folder for batch in batches for folder in batch.column(0).to_pylist()))

    tickers = [name for name in os.listdir(root) if name.startswith("ticker=")]
    return folders_for_tasks(spark, tickers).mapInArrow(read, read_schema)


def read_lake(spark: SparkSession, path: str, columns: list[str] = LAKE_COLUMNS) -> DataFrame:
    """Read the whole lake with its declared schema (partition columns typed too).

    Only ``columns`` are read from the files. Every stored bar has a date; rows
    without one only mark emptied slices.
    """
    path = qualified(spark, path)
    if not path.startswith("file:"):
        return lake_table(spark, path).select(*columns)
    read_schema = StructType([f for f in LAKE_BARS if f.name in {*columns, "date"}])
    return _read_slices(spark, path, read_schema).where("date is not null").select(*columns)


def read_ticker(spark: SparkSession, path: str, ticker: str) -> DataFrame:
    """All stored bars of one ticker; no other ticker's folders are listed or read."""
    folder = f"{path}/{partition_folder('ticker', ticker)}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LAKE_BARS)
    rows = spark.read.schema(LAKE_BARS).option("basePath", path).parquet(folder)
    return rows.where((F.col("ticker") == F.lit(ticker)) & F.col("date").isNotNull()).select(*LAKE_COLUMNS)


def replace_slices(rows: DataFrame, slices: DataFrame, path: str) -> None:
    """Make each (ticker, year) of ``slices`` hold exactly its ``rows``.

    The slices are replaced in one write. One that must become empty (its newest
    fetch holds no valid day) gets a row without a date, which readers skip.
    """
    marks = slices.select(*LAKE_PARTITIONS).distinct()
    write_lake(rows.unionByName(marks, allowMissingColumns=True), path, only_written_slices=True)
