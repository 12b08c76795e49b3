"""Checks of the keys of tables, each in one pass over its table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILURES = "table_name string, check_name string, failing_key string, n_rows long"


def _failures(groups: DataFrame, table: str, keys: list[str], checks: dict) -> DataFrame:
    """Groups of equal keys that fail a check, with the key as JSON."""
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks.items()]))
    key = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    return groups.select(F.lit(table).alias("table_name"), F.explode(failed).alias("check_name"), key.alias("failing_key"), "n_rows")


def key_failures(frame: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Keys that more than one row has (``unique``) or that hold a null (``not_null``)."""
    groups = frame.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    missing = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in keys])
    return _failures(groups, table, keys, {"unique": F.col("n_rows") > 1, "not_null": missing})


def reference_failures(frame: DataFrame, table: str, key: str, dimension: DataFrame, name: str) -> DataFrame:
    """Values of ``key`` that the dimension ``name`` lacks."""
    groups = frame.groupBy(key).agg(F.count("*").alias("n_rows"))
    lost = groups.join(dimension.select(key).distinct(), key, "left_anti")
    return _failures(lost, table, [key], {f"in_{name}": F.lit(True)})
