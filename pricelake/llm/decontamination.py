"""Benchmark passages in training documents, found through suffix arrays.

Every batch of documents is a shard with a suffix array over its words. Every
suffix of every benchmark item is looked up in it by binary search, which gives
all places where the next words of the item stand in the shard. Places that
follow each other in both texts join to the longest verbatim match.

The array holds only suffixes that can match: those whose next words all occur
in the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.scratch import written
from pricelake.llm.words import ALPHANUMERIC, hashed_words

#: A broadcast part of the benchmark holds about so many bytes of text.
PART_BYTES = 16 << 20
MATCHES = "array<struct<item_id: long, start: long, item_start: long, length: long>>"
_MATCH_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "start", "item_start", "length")])
)


class Passages:
    """The windows of benchmark items, ready to be looked up in suffix arrays."""

    def __init__(self, ids: list[int], texts: list[str | None], window: int) -> None:
        words, offsets = hashed_words(texts, ALPHANUMERIC)
        self.window = window
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        lengths = np.diff(offsets)
        windows = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), windows)
        self.start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(lengths, window)[self.item]
        self.ids = np.array(ids, dtype=np.int64)
        self.shortest = int(self.length.min(initial=window))
        self.low = self._keys(codes + 1, offsets[self.item] + self.start, self.length, 0)
        self.high = self._keys(codes + 1, offsets[self.item] + self.start, self.length, 2**32 - 1)

    def _keys(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filler: int) -> np.ndarray:
        """The next ``window`` codes from each start, as bytes in sort order."""
        steps = np.arange(self.window)
        inside = steps < lengths[:, None]
        places = np.minimum(starts[:, None] + steps, max(len(codes) - 1, 0))
        rows = np.where(inside, codes[places] if len(codes) else 0, filler).astype(">u4")
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def occurrences(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a shard's words where a window stands, and the window's number."""
        none = np.empty(0, dtype=np.int64)
        if len(self.vocabulary) == 0 or len(words) == 0:
            return none, none
        codes = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[codes] == words, codes + 1, 0)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        foreign = np.append(np.flatnonzero(codes == 0), len(codes))
        places = np.arange(len(codes))
        run = np.minimum(ends, foreign[np.searchsorted(foreign, places)]) - places
        suffixes = np.flatnonzero(run >= self.shortest)
        keys = self._keys(codes, suffixes, run[suffixes], 0)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.searchsorted(keys, self.low, "left")
        counts = np.searchsorted(keys, self.high, "right") - first
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffixes[order[np.repeat(first, counts) + steps]], np.repeat(np.arange(len(counts)), counts)

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """For each document of a shard, its longest matches with each item."""
        places, windows = self.occurrences(words, offsets)
        owner = np.searchsorted(offsets, places, "right") - 1
        item, start = self.item[windows], self.start[windows]
        order = np.lexsort((places, places - start, item, owner))
        owner, item, start, places, length = (
            x[order] for x in (owner, item, start, places, self.length[windows])
        )
        opens = np.ones(len(owner), dtype=bool)
        opens[1:] = (np.diff(owner) != 0) | (np.diff(item) != 0) | (np.diff(places) != 1) | (np.diff(start) != 1)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(opens)) - 1 if len(first) else first
        found = pa.StructArray.from_arrays(
            [
                pa.array(self.ids[item[first]]),
                pa.array(places[first] - offsets[owner[first]]),
                pa.array(start[first]),
                pa.array(places[last] + length[last] - places[first]),
            ],
            fields=list(_MATCH_TYPE.value_type),
        )
        counts = np.bincount(owner[first], minlength=len(offsets) - 1)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, counts)), pa.int32()), found)


def _matcher(passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = hashed_words(batch.column(1).to_pylist(), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), passages.value.matches(words, offsets)],
                names=["id", "n_words", "matches"],
            )

    return match


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """Verbatim passages of benchmark items in every document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A match is at least ``window`` consecutive words of an item, or
    all words of a shorter item, and as long as the texts agree. Returns one row
    per document: the id, ``n_words`` and ``matches``, each with ``item_id``,
    the first word in either text (from 0) and the length in words.

    Null, empty and wordless texts have no words and match nothing, on either
    side; items without an id are left out, repeated items count once per row.
    Empty tables give no rows or no matches. Other columns are not read.

    The benchmark (columns ``item_id`` and ``text``) is broadcast in parts of
    bounded size. If one part does not hold it, the documents are written with a
    key for each row and read once for each part. Rows that repeat an id or have
    none are returned like all others.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    key = F.col(id_column).cast("long").alias("id")
    if parts > 1:
        key = F.struct(key, F.monotonically_increasing_id().alias("row")).alias("id")
    texts = documents.select(key, F.col(text_column).alias("text"))
    if parts > 1:
        texts = written(texts, "texts")
    id_type = texts.schema["id"].dataType.simpleString()
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        passages = spark.sparkContext.broadcast(Passages([r[0] for r in rows], [r[1] for r in rows], window))
        matched = texts.mapInArrow(_matcher(passages), f"id {id_type}, n_words long, matches {MATCHES}")
        found.append(written(matched, "matches") if parts > 1 else matched)
    result = found[0]
    if parts > 1:
        for more in found[1:]:
            result = result.union(more)
        result = result.groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        ).withColumn("id", F.col("id.id"))
    return result.withColumnRenamed("id", id_column)


def words_hit(matches) -> F.Column:
    """How many different words of a document lie in any of its matches."""
    words = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")
