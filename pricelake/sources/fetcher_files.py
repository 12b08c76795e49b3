"""Price files as fetchers write them: ``<root>/<ticker>/<ticker>_<year>.parquet``.

Columns have capitalised names, the day is text, and only the path tells the
ticker. Tasks list the folders and read their files with Arrow. That is faster for
very many small files on a local or mounted folder. Elsewhere Spark reads them, but
passes over names that start with a dot or an underscore, as those of some tickers do,
so only such folders are left to tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from pricelake.functions import nan_to_null, parse_trade_date
from pricelake.operators.fetches import PRICE_COLUMNS
from pricelake.schemas import BAR_VALUES, LAKE_COLUMNS
from pricelake.sources.ticker_folders import file_rows, filesystem, folders_for_tasks, joined
from pricelake.storage import children, qualified, ship_package

#: The files' columns, by the names of a bar's values.
FILE_HEADERS = {name: name.replace("_", " ").title() for name in BAR_VALUES}
FILES = StructType().add("Date", StringType())
for _name, _header in FILE_HEADERS.items():
    FILES = FILES.add(_header, LongType() if _name == "volume" else DoubleType())


def _hidden(name: str) -> bool:
    return name.startswith((".", "_"))


def _read_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The rows of all files in ``folders``, each with the path it came from."""
    stored, schema = to_arrow_schema(FILES), StructType([*FILES.fields]).add("path", StringType())

    def files(folder: str) -> Iterator[pa.RecordBatch]:
        fs, inner = filesystem(f"{root}/{folder}")
        names = sorted(info.base_name for info in fs.get_file_info(FileSelector(inner)))
        for name in names:
            if name.endswith(".parquet") and (_hidden(folder) or not _hidden(name)):
                for rows in file_rows(fs, f"{inner}/{name}", stored):
                    yield rows.append_column("path", pa.repeat(pa.scalar(f"{root}/{folder}/{name}"), len(rows)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return joined(rows for batch in batches for folder in batch.column(0).to_pylist() for rows in files(folder))

    ship_package(spark)
    return folders_for_tasks(spark, folders).mapInArrow(read, schema)


def read_fetcher_files(spark: SparkSession, root: str) -> DataFrame:
    """All bars under ``root`` as rows of the lake, with ``trade_date`` beside.

    ``date`` is the day that starts the day text, or null; NaN prices become null.
    The year is that of the file's name. Files without rows add nothing, columns
    that a file lacks are null, and ``delivery_id`` is null throughout.
    """
    root = qualified(spark, root).rstrip("/")
    if root.startswith("file:"):
        files = _read_folders(spark, root, [entry.name for entry in os.scandir(filesystem(root)[1]) if entry.is_dir()])
    else:
        folders = children(spark, root)
        # Spark gives paths in URI form. A plus sign is no space there.
        decoded = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
        files = _read_folders(spark, root, [name for name in folders if _hidden(name)])
        if not all(_hidden(name) for name in folders):
            files = spark.read.schema(FILES).parquet(f"{root}/*/*.parquet").select("*", decoded.alias("path")).unionByName(files)
    values = {name: F.col(header) for name, header in FILE_HEADERS.items()}
    bars = files.select(
        F.lit(None).cast("long").alias("delivery_id"),
        # Cut first: searching the whole path for either takes most of the time of a row.
        F.substring_index(F.substring_index("path", "/", -2), "/", 1).alias("ticker"),
        F.regexp_extract(F.substring_index("path", "_", -1), r"\A([0-9]+)\.parquet\z", 1).try_cast("int").alias("year"),
        parse_trade_date("Date").alias("date"),
        *[(nan_to_null(value) if name in PRICE_COLUMNS else value).alias(name) for name, value in values.items()],
        F.col("Date").alias("trade_date"),
    )
    return bars.select(*LAKE_COLUMNS, "trade_date")
