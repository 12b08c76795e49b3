"""Intermediate tables that several steps of one operator read.

They are written to the folder that all executors share, so a lost executor
costs nothing that was written, and the plan of the next step starts from a
file scan. The folders go when the session's file system closes.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.storage import shared_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder, deleted when the application ends."""
    path = f"{shared_root(spark)}/pricelake/corpus/{label}-{uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame``, computed once and read back from the shared folder."""
    path = new_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Turns:
    """A table that a loop writes anew each turn; the files of the turn before go."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.path = spark, label, None

    def written(self, frame: DataFrame) -> DataFrame:
        """``frame``, which may read the turn before, computed once and read back."""
        before, self.path = self.path, new_folder(self.spark, self.label)
        frame.write.parquet(self.path)
        if before:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(frame.schema).parquet(self.path)


def split_join(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins ``values``, which an aggregation made for each ``key``, to ``rows``.

    A bit of the key's hash is a second join key. Both sides are thereby dealt
    out for the join alone, and only then can adaptive execution spread a key
    that holds a large part of ``rows`` over several tasks.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(2))
    return rows.withColumn("_bit", bit).join(values.withColumn("_bit", bit), [key, "_bit"], how).drop("_bit")
