"""Published tables in the session catalog, with their physical layouts.

Layouts:

* plain: one table, replaced whole or appended to;
* partitioned by a period of ``date`` (year by default; month or day on
  request) through a helper column ``date_<period>``, so a date-range read
  touches only its partitions;
* clustered by ticker: rows are range-partitioned on (period, ticker) and
  sorted within each task, so every file covers a narrow, sorted ticker range.

Replacing a table writes a new folder and then points the table to it, so rows
read before stay readable and readers never meet a half-written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions import period_of
from pricelake.storage import Versions, database_for, sql_text, workspace


PERIODS = ("year", "month", "day")


def period_column(period: str) -> str:
    """The partition helper column for a period of ``date``."""
    return f"date_{period}"


class Warehouse:
    """Tables published from one input, kept in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "Warehouse":
        return cls(spark, database_for(spark, source), workspace(spark, source, "warehouse"))

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

    def publish(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        period: str | None = None,
        cluster_by: str | None = None,
        order_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as ``table`` and return the table as read back.

        ``period`` partitions by a period of ``date``; ``cluster_by`` sorts rows
        by that column within each partition; ``order_by`` writes the table in
        one global order.
        """
        columns = df.columns
        partition_cols: list[str] = []
        if period is not None:
            partition_cols = [period_column(period)]
            df = df.withColumn(partition_cols[0], period_of("date", period))
        if cluster_by is not None:
            df = df.repartitionByRange(*partition_cols, cluster_by).sortWithinPartitions(
                *partition_cols, cluster_by
            )
        elif order_by is not None:
            df = df.orderBy(order_by)
        elif partition_cols:
            # Contiguous date ranges per task: few files per period, and no
            # period is ever funnelled through a single task.
            df = df.repartitionByRange(*partition_cols, "date")
        versions = Versions(self.spark, f"{self.location}/{table}")
        # Rows are appended to the newest version, also to one of an earlier session.
        path = (mode == "append" and versions.newest()) or versions.new()
        df.write.mode("append").partitionBy(*partition_cols).parquet(path)
        self._point(table, df.schema, partition_cols, path)
        return self.spark.read.schema(df.schema).parquet(path).select(*columns)

    def _point(self, table: str, schema: StructType, partition_cols: list[str], path: str) -> None:
        """Make ``table`` the files at ``path``; those it had before stay."""
        name = self.qualified(table)
        partitions = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partitions} LOCATION '{sql_text(path)}'")
        if partition_cols:
            self.spark.catalog.recoverPartitions(name)

    def restored(self, table: str) -> DataFrame | None:
        """The newest complete version of a table without partitions, if any run has written one.

        The catalog may lack it, in a new session or after a run that stopped.
        """
        path = Versions(self.spark, f"{self.location}/{table}").newest()
        if path is None:
            return None
        rows = self.spark.read.parquet(path)
        if not self.spark.catalog.tableExists(self.qualified(table)):
            self._point(table, rows.schema, [], path)
        return rows

    def table(self, table: str) -> DataFrame:
        """A published table, without its partition helper column."""
        df = self.spark.table(self.qualified(table))
        return df.drop(*[period_column(p) for p in PERIODS])

    def date_range(self, table: str, start: dt.date, end: dt.date, period: str = "year") -> DataFrame:
        """Rows of a date-partitioned table within [start, end]; only the
        partitions that hold those dates are read."""
        df = self.spark.table(self.qualified(table))
        helper = period_column(period)
        lo, hi = (period_of(F.lit(d), period) for d in (start, end))
        bounded = df.where(F.col(helper).between(lo, hi)).where(
            F.col("date").between(F.lit(start), F.lit(end))
        )
        return bounded.drop(helper)

    def row_counts(self, tables: list[str]) -> DataFrame:
        """(table_name, n_rows) for each published table, counted by Spark."""
        counts = [
            self.spark.table(self.qualified(t))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(t).alias("table_name"), "n_rows")
            for t in tables
        ]
        result = counts[0]
        for more in counts[1:]:
            result = result.unionByName(more)
        return result


def write_format(
    df: DataFrame, path: str, fmt: str, options: dict[str, str] | None = None, mode: str = "overwrite"
) -> None:
    """Write through a caller-named built-in file format with its options."""
    df.write.format(fmt).options(**(options or {})).mode(mode).save(path)


def read_format(
    spark: SparkSession, path: str, fmt: str, schema, options: dict[str, str] | None = None
) -> DataFrame:
    """Read what ``write_format`` wrote, with the same schema."""
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
