"""Run one job from the command line.

    python -m pricelake --list
    python -m pricelake transform.price_fact /data/prices --show 20
    python -m pricelake reports.weekday_returns /data/prices --out /data/out/weekday --format parquet

A job is named ``<module>.<function>`` of ``pricelake.plans`` and takes the
folder of delivered tables. The result is shown, or written with Spark to
``--out`` (replacing what is there), never collected whole to the driver.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

MODULES = ("ingest", "transform", "reports", "models", "quality", "daily_run")


def available_jobs() -> dict:
    """Every public ``(spark, source)`` function of the plans modules, by name."""
    jobs = {}
    for module_name in MODULES:
        module = importlib.import_module(f"pricelake.plans.{module_name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source"]:
                jobs[f"{module_name}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="<module>.<function>, see --list")
    parser.add_argument("source", nargs="?", help="folder holding the delivered tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:50s} {doc}")
        return 0
    if args.job not in jobs or not args.source:
        parser.error("give a job from --list and the source folder")
    session = spark or SparkSession.builder.appName(f"pricelake {args.job}").getOrCreate()
    result = jobs[args.job](session, args.source)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
