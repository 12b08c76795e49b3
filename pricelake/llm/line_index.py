"""Lines that several documents hold, kept up to date as documents come and go.

An index holds which documents have which lines. Its exact table has a row for
each line and document that came or went. Next to it, the lines are dealt out to
shards, each with a cuckoo filter that holds a line once if one document has it
and twice if several do. What a filter does not know needs no look at the table:
a line without a copy is new, and one with fewer than two is in one document
only. Filters forget lines of deleted documents, so deleting what was inserted
brings back the state before.

Changes are numbered. A change counts once its filters are complete; one that
stopped halfway is written again by the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.cuckoo import CuckooFilter
from pricelake.llm.scratch import split_join, written
from pricelake.llm.words import UPPER
from pricelake.storage import path_exists

SPACES = b"\t\n\v\f\r "
LOWER = bytes.maketrans(UPPER, UPPER.lower())
#: Shorter lines (in characters, without spaces around) may repeat.
SHORTEST = 10
#: A new index gets a shard for about so many lines.
SHARD_LINES = 1 << 14
FILTERS = "shard long, filter binary"


def line_keys(text: str | None) -> list[bytes | None]:
    """A key for every line of a text: equal for lines that differ only in A-Z
    or in the spaces around them, and None for short lines."""
    keys = []
    for line in (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split(b"\n"):
        line = line.strip(SPACES)
        # A character has up to four bytes.
        long = len(line) >= 4 * SHORTEST or len(line.decode("utf-8", "surrogatepass")) >= SHORTEST
        keys.append(blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _held_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key`` and ``doc``: each line of a document once. Rows without an id have none."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({key for key in line_keys(text.as_py()) if key}) for text in batch.column(1)]
            owners = pa.array([i for i, own in enumerate(keys) for _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for own in keys for key in own], pa.binary()), batch.column(0).take(owners)], names=["key", "doc"]
            )

    rows = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    return rows.mapInArrow(lines, "key binary, doc long")


def _look_up(keys: pa.Table, filters: pa.Table) -> pa.Table:
    held = CuckooFilter(filters.column("filter")[0].as_py() if len(filters) else None)
    return keys.select(["shard", "key", "n"]).append_column("copies", pa.array(held.copies(keys.column("key").to_pylist())))


def _changed(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """A shard's filter after keys went from ``before`` to ``after`` documents."""
    held = CuckooFilter(filters.column("filter")[0].as_py())
    names = keys.column("key").to_pylist()
    steps = [min(a, 2) - min(b, 2) for b, a in zip(keys.column("before").to_pylist(), keys.column("after").to_pylist(), strict=True)]
    held.remove([name for name, step in zip(names, steps, strict=True) for _ in range(-step)])
    held.add([name for name, step in zip(names, steps, strict=True) for _ in range(step)])
    return pa.table({"shard": filters.column("shard"), "filter": pa.array([bytes(held)], pa.binary())})


class LineIndex:
    """The index in ``folder``, which all executors must reach.

    Ids are whole numbers; documents without one are not held and keep all their
    lines. Rows that repeat an id count as one document with the lines of all. A
    null text is empty. Other columns than the id and the text are not read.
    """

    def __init__(self, spark: SparkSession, folder: str, id_column: str = "doc_id", text_column: str = "text"):
        self.spark, self.folder, self.id, self.text = spark, folder.rstrip("/"), id_column, text_column
        self.change = 0
        while path_exists(spark, f"{self.folder}/filters/{self.change + 1}/_SUCCESS"):
            self.change += 1

    def _holders(self, changes: int) -> DataFrame:
        """Rows of the exact table: ``key``, ``doc``, ``n`` (came or went) and ``change``."""
        parts = [f"{self.folder}/lines/change={i}" for i in range(1, changes + 1)]
        reader = self.spark.read.option("basePath", f"{self.folder}/lines")
        return reader.schema("key binary, doc long, n int, change int").parquet(*parts)

    def _filters(self) -> DataFrame:
        return self.spark.read.schema(FILTERS).parquet(f"{self.folder}/filters/{self.change}")

    def _by_shard(self, lines: DataFrame, filters: DataFrame) -> DataFrame:
        """Each line once, with its shard and how many rows have it."""
        return lines.groupBy("key").agg(F.count("*").alias("n")).select(
            F.pmod(F.xxhash64("key"), F.lit(filters.count())).alias("shard"), "key", "n"
        )

    def _copies(self, lines: DataFrame, filters: DataFrame) -> DataFrame:
        """Each line with at least the number of ``copies`` that its filter holds."""
        keys = self._by_shard(lines, filters).groupBy("shard")
        return keys.cogroup(filters.groupBy("shard")).applyInArrow(_look_up, "shard long, key binary, n long, copies long")

    def _apply(self, rows: DataFrame) -> None:
        """Writes a change to the exact table, then the filters that follow from it."""
        number = self.change + 1
        rows.write.mode("overwrite").parquet(f"{self.folder}/lines/change={number}")
        lines = self.spark.read.schema("key binary, doc long, n int").parquet(f"{self.folder}/lines/change={number}")
        if self.change:
            filters = self._filters()
            seen = written(self._copies(lines, filters), "copies")
            # Only lines that the filters know are looked up in the exact table.
            known = seen.where("copies > 0").select("key", "shard")
            old = F.sum(F.when(F.col("change") < number, F.col("n")).otherwise(0)) > 0
            per_document = split_join(self._holders(number), known, "key").groupBy("shard", "key", "doc").agg(
                old.alias("old"), (F.sum("n") > 0).alias("new")
            )
            exact = per_document.groupBy("shard", "key").agg(F.count_if("old").alias("before"), F.count_if("new").alias("after"))
            new = seen.where("copies = 0").select("shard", "key", F.lit(0).cast("long").alias("before"), F.col("n").alias("after"))
            changes = new.union(exact)
        else:
            shards = lines.count() // SHARD_LINES + 1
            filters = self.spark.range(shards).select(F.col("id").alias("shard"), F.lit(None).cast("binary").alias("filter"))
            changes = self._by_shard(lines, filters).select("shard", "key", F.lit(0).cast("long").alias("before"), F.col("n").alias("after"))
        updated = changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_changed, FILTERS)
        updated.write.mode("overwrite").parquet(f"{self.folder}/filters/{number}")
        self.change = number

    def insert(self, documents: DataFrame) -> None:
        """Adds documents. One that the index has already gets the new lines too."""
        lines = _held_lines(documents, self.id, self.text).distinct()
        self._apply(lines.select("key", "doc", F.lit(1).alias("n")))

    def delete(self, documents: DataFrame) -> None:
        """Takes out documents by their ids; unknown ids change nothing."""
        if not self.change:
            return
        ids = documents.select(F.col(self.id).cast("long").alias("doc")).distinct()
        held = self._holders(self.change).join(ids, "doc", "left_semi").groupBy("key", "doc").agg(F.sum("n").alias("n"))
        self._apply(held.where("n > 0").select("key", "doc", (-F.col("n")).cast("int").alias("n")))

    def cleaned(self, documents: DataFrame) -> DataFrame:
        """Documents without the lines that one with a smaller id holds too.

        ``documents`` should be in the index. Returns per row the id, ``text``
        (null stays null), ``n_lines`` before, and ``n_dropped``. An empty table
        gives no rows.
        """
        own = documents.select(F.col(self.id).alias("id"), F.col(self.text).alias("text"))
        if self.change:
            lines = written(_held_lines(documents, self.id, self.text), "lines")
            maybe = self._copies(lines, self._filters()).where("copies > 1").select("key")
            held = split_join(self._holders(self.change), maybe, "key").groupBy("key", "doc").agg(F.sum("n").alias("n")).where("n > 0")
            first = held.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
            repeated = split_join(lines, first.select("key", "first"), "key").where("doc > first")
            drops = repeated.groupBy(F.col("doc").alias("id")).agg(F.collect_set("key").alias("drops"))
        else:
            drops = self.spark.createDataFrame([], "id long, drops array<binary>")

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, before, dropped = [], [], []
                for text, drops in zip(batch.column(1), batch.column(2), strict=True):
                    text, drops = text.as_py(), set(drops.as_py() or ())
                    lines = kept = (text or "").split("\n")
                    if drops:
                        kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in drops]
                        text = "\n".join(kept)
                    texts.append(text)
                    before.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                    names=[self_id, "text", "n_lines", "n_dropped"],
                )

        self_id, kind = self.id, own.schema["id"].dataType.simpleString()
        rows = own.join(drops, "id", "left").select("id", "text", "drops")
        return rows.mapInArrow(clean, f"`{self_id}` {kind}, text string, n_lines long, n_dropped long")
