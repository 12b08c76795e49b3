"""Checks of the published tables and models before anybody reads them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.keys import key_failures, reference_failures
from pricelake.plans.common import Job
from pricelake.plans.models import build_models, publish_transform_tables
from pricelake.plans.reports import REPORT_SQL_PREFIX

#: The columns that should identify a row of each table.
KEYS = {
    "price_fact": ["ticker", "date"],
    "basket_fact": ["ticker", "date"],
    "calendar_fact": ["ticker", "date"],
    "basket_vs_index": ["ticker", "date"],
    "ticker_yearly": ["ticker", "year"],
    "basket_yearly": ["ticker", "year"],
    "sector_yearly": ["sector", "year"],
    "sub_industry_yearly": ["sub_industry", "year"],
    "dim_date": ["date"],
    "dim_stock": ["ticker"],
}
#: Tables whose rows must have a row in a dimension, by a common column.
REFERENCES = [("calendar_fact", "date", "dim_date"), ("calendar_fact", "ticker", "dim_stock")]


def check_tables(job: Job) -> DataFrame:
    """Check the published tables; returns every check with ``n_failing``.

    That is the number of repeated keys for ``unique``, and else of failing rows.
    The failing keys go to table ``warehouse_failures``; no other table changes.
    """
    tables = job.warehouse.table
    found = [key_failures(tables(name), name, keys) for name, keys in KEYS.items()]
    found += [reference_failures(tables(name), name, key, tables(other), other) for name, key, other in REFERENCES]
    failures = job.warehouse.publish(reduce(DataFrame.unionByName, found), "warehouse_failures")
    checks = [(name, check) for name in KEYS for check in ("unique", "not_null")] + [(name, f"in_{other}") for name, _, other in REFERENCES]
    size = F.when(F.col("check_name") == "unique", 1).otherwise(F.col("n_rows"))
    failing = failures.groupBy("table_name", "check_name").agg(F.sum(size).alias("n_failing"))
    every = job.spark.createDataFrame(checks, "table_name string, check_name string")
    return every.join(failing, ["table_name", "check_name"], "left").fillna(0)


def warehouse_checks(spark: SparkSession, source: str) -> DataFrame:
    """Publish the tables and models, then check their keys and references."""
    job = Job(spark, source)
    publish_transform_tables(job)
    build_models(job)
    return check_tables(job)


# DuckDB statement of the same checks.
WAREHOUSE_CHECKS_SQL = REPORT_SQL_PREFIX + "\nUNION ALL".join(
    [
        f"""
SELECT '{name}' AS table_name, 'unique' AS check_name, count(*) AS n_failing
FROM (SELECT {', '.join(keys)} FROM {name} GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT '{name}', 'not_null', count(*) FROM {name} WHERE {' OR '.join(f'{key} IS NULL' for key in keys)}"""
        for name, keys in KEYS.items()
    ]
    + [
        f"\nSELECT '{name}', 'in_{other}', count(*) FROM {name} f WHERE NOT EXISTS (SELECT 1 FROM {other} d WHERE d.{key} = f.{key})"
        for name, key, other in REFERENCES
    ]
)
