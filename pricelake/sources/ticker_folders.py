"""Bars in a folder-per-ticker layout: ``<root>/<ticker>/<ticker>_<year>.parquet``.

This is the layout in which fetchers deliver files: the ticker is written only
in the folder name, never as a column. Files are written by Spark tasks, one
per (ticker, year) slice, and read back through one pattern over all folders,
taking each row's ticker from the path of the file it came from.

Spark skips names that start with a dot or an underscore, and a slash would open
another folder. Those characters, and the percent sign, are percent-encoded.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import LAKE_BARS, LAKE_COLUMNS
from pricelake.storage import qualified, ship_package

FILE_SCHEMA = T.StructType([f for f in LAKE_BARS.fields if f.name != "ticker"])
FILE_COLUMNS = [f.name for f in FILE_SCHEMA.fields]


def filesystem(root: str):
    """The file system of a qualified path and the path within it, for use in tasks."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


def file_rows(fs: pafs.FileSystem, path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A Parquet file's rows under ``schema``; columns that it lacks are null.

    Handing the columns of a small file to threads would take longer than reading them.
    """
    with fs.open_input_file(path) as source:
        file = pq.ParquetFile(source)
        held = set(file.schema_arrow.names)
        for rows in file.iter_batches(columns=[name for name in schema.names if name in held], use_threads=False):
            columns = [rows.column(f.name).cast(f.type) if f.name in held else pa.nulls(len(rows), f.type) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def joined(batches: Iterator[pa.RecordBatch], least: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least so many, since each batch has a cost of its own."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= least:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if size:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def folders_for_tasks(spark: SparkSession, names: list[str]) -> DataFrame:
    """Folder names (``folder``), dealt out to tasks that read the folders' small files."""
    tasks = max(spark.sparkContext.defaultParallelism * 2, len(names) // 64)
    return spark.createDataFrame([(name,) for name in names], "folder string").repartition(tasks)


def folder_name(ticker: str) -> str:
    """The ticker as a name that Spark reads as one visible folder."""
    return re.sub(r"^[._]|[/%]", lambda m: f"%{ord(m[0]):02X}", ticker)


def write_ticker_folders(df: DataFrame, root: str) -> DataFrame:
    """Write one file per (ticker, year) slice; returns (ticker, year, n_rows).

    Each slice is written by one task (a slice holds at most a year of days).
    A file is first written under a temporary name and then moved into place,
    so a retried or speculative task never leaves a partial file. The result
    is lazy: the files are written when it is evaluated.
    """
    root = qualified(df.sparkSession, root).rstrip("/")
    ship_package(df.sparkSession)

    def write_slice(table: pa.Table) -> pa.Table:
        ticker = table.column("ticker")[0].as_py()
        year = table.column("year")[0].as_py()
        fs, base = filesystem(root)
        name = folder_name(ticker)
        folder = f"{base}/{name}"
        fs.create_dir(folder, recursive=True)
        target = f"{folder}/{name}_{year}.parquet"
        temporary = f"{folder}/.{name}_{year}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temporary) as out:
            pq.write_table(table.select(FILE_COLUMNS), out)
        fs.move(temporary, target)
        return pa.table(
            {"ticker": [ticker], "year": pa.array([year], pa.int32()), "n_rows": [table.num_rows]}
        )

    return (
        df.select(*LAKE_COLUMNS)
        .groupBy("ticker", "year")
        .applyInArrow(write_slice, "ticker string, year int, n_rows bigint")
    )


def ticker_from_path(path: F.Column) -> F.Column:
    """The ticker of the folder holding a file.

    Spark gives paths in URI form, which encodes the folder name once more. A
    literal ``+`` is protected before each decoding so that it is not read as a
    space.
    """
    name = F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)
    for _ in range(2):
        name = F.url_decode(F.regexp_replace(name, r"\+", "%2B"))
    return name


def read_ticker_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``<ticker>/<file>.parquet`` under ``root`` with the declared
    schema (extra columns ignored, empty files add nothing); the ticker comes
    from each file's folder."""
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{root.rstrip('/')}/*/*.parquet")
    return files.select(
        "*", ticker_from_path(F.col("_metadata.file_path")).alias("ticker")
    ).select(*LAKE_COLUMNS)
