"""Where jobs keep what they write.

Everything a job writes (lake slices, published tables, stream checkpoints,
quarantine files) lives under one shared folder: the one the cluster names in
``spark.checkpoint.dir``. Executors on any machine can reach it, so a lost
executor never takes written data with it. Only a local session without that
setting gets a fresh folder of its own.

What is replaced as a whole is written to a new folder each time, and readers are
then pointed to it. A result that was read before stays readable, and two jobs
that write the same thing at once don't disturb each other.

Each input gets its own sub-folder and catalog database, keyed by a digest of
the input location, so jobs over different inputs never overwrite each other.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
from uuid import uuid4

from pyspark.sql import SparkSession


#: Write options for datasets of very many small files. On a local or mounted folder,
#: Hadoop would otherwise put a checksum file beside each of them and start a process
#: for every change of their access rights. Parquet's pages carry checksums of their own.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, set as
    its checkpoint folder; a cluster session without it is refused.
    """
    sc = spark.sparkContext
    for value in (sc.getConf().get("spark.checkpoint.dir", None), sc.getCheckpointDir()):
        if value:
            return qualified(spark, value).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return qualified(spark, sc.getCheckpointDir()).rstrip("/")


def input_key(source: str) -> str:
    """A short stable name for an input location."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def workspace(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for the outputs of jobs over the input at ``source``."""
    return "/".join([shared_root(spark), "pricelake", input_key(source), *parts])


def database_for(spark: SparkSession, source: str) -> str:
    """The catalog database that holds the tables published from ``source``."""
    name = "pricelake_" + input_key(source)
    location = workspace(spark, source, "warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{sql_text(location)}'")
    return name


def sql_text(value: str) -> str:
    return re.sub(r"(['\\])", r"\\\1", value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python inside tasks (page parsing, slice file writing) call
    this first. When the shared folder is on the local file system the package
    is zipped into it and added with ``addPyFile``; on a cluster file system
    the package is expected on the executors already (``spark.submit.pyFiles``
    or an installed wheel). Later calls in the same session do nothing.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_pricelake_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = "/".join([shared_root(spark), "pricelake", "lib", sc.applicationId])
    local_dir = target_dir[len("file:"):] if target_dir.startswith("file:") else target_dir
    if "://" in local_dir:
        sc._pricelake_shipped = True
        return
    os.makedirs(local_dir, exist_ok=True)
    archive = os.path.join(local_dir, "pricelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._pricelake_shipped = True


def _located(spark: SparkSession, path: str):
    """The cluster's file system that holds ``path``, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system spelled out, so that Spark and Python tasks
    on any machine take it for the same place."""
    fs, hadoop_path = _located(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system."""
    fs, hadoop_path = _located(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, also those that Spark's readers pass over."""
    fs, hadoop_path = _located(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job has written and needs no more."""
    fs, hadoop_path = _located(spark, path)
    fs.delete(hadoop_path, True)


class Versions:
    """A dataset that is replaced as a whole, one folder under ``root`` for each version.

    A version counts once Spark has marked its folder as complete. Earlier ones
    stay until the owner of the storage removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new(self) -> str:
        """A folder for the next version; names sort by time."""
        return f"{self.root}/{time.time_ns():020d}-{uuid4().hex[:8]}"

    def newest(self) -> str | None:
        """The newest complete version, if there is one."""
        names = reversed(children(self.spark, self.root))
        complete = (name for name in names if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"))
        name = next(complete, None)
        return name and f"{self.root}/{name}"
