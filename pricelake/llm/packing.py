"""Token sequences of one length, packed by multiway differencing.

A document's tokens are cut into pieces of the full sequence length and a few
shorter ones. Full pieces are sequences of their own. The others are packed in bundles
of documents: differencing (after Karmarkar and Karp) starts with a partial
partition for each piece and merges the two with the largest imbalances, the
fullest windows of one with the emptiest of the other. That makes windows nearly
equal; if the fullest still exceeds the capacity, more windows are tried, enough
to make room for what it exceeds the mean by.
"""

from __future__ import annotations

import heapq
import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from pricelake.llm.words import CHUNK_BYTES

BUNDLE_DOCUMENTS = 1024
CACHED_WORDS = 300_000


#: How a byte-level vocabulary splits a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class SubwordEncoder:
    """Token ids of whole texts, remembering the ids of words already seen.

    The vocabulary never joins characters across the space before a word, so a
    text's ids are those of its words with that space. Texts with other white
    space around a space, or with the special token, are encoded whole.
    """

    def __init__(self, ranks: bytes) -> None:
        merges = {b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.size = len(merges) + 1
        self._encoding = Encoding(
            "subwords", pat_str=SPLITS, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
        )
        self._words: dict[str, bytes] = {}

    def pieces(self) -> list[bytes]:
        """The text of every token id."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self.size)]

    def whole(self, text: str) -> bytes:
        """The ids of ``text``, encoded at once."""
        return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()

    def _word(self, word: str) -> bytes:
        if len(self._words) >= CACHED_WORDS:
            self._words.clear()
        found = self.whole(" " + word)
        if len(word) < 64:
            self._words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        first, *words = text.split(" ")
        known, found = self._words, [self.whole(first)]
        if END_OF_TEXT in text or first != first.strip():
            return self.whole(text)
        for word in words:
            ids = known.get(word)
            if ids is None:
                if not word or word != word.strip():
                    return self.whole(text)
                ids = self._word(word)
            found.append(ids)
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> SubwordEncoder:
    """One encoder for each vocabulary and Python process."""
    return SubwordEncoder(ranks)


def vocabulary(path: str | None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file (base64 piece and rank on each line), by default ``name`` in $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def piece_starts(tokens: int, capacity: int) -> list[int]:
    """Where a document's pieces start, and its end.

    Full pieces come first. The rest is cut evenly into pieces of a third of the
    capacity at most: with more and smaller pieces, windows come out more equal.
    """
    full = tokens - tokens % capacity
    parts = -(-(tokens % capacity) // (capacity // 3))
    rest = [full + (tokens - full) * i // parts for i in range(parts)]
    return [*range(0, full, capacity), *rest, tokens]


def token_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's tokens, cut into pieces of at most ``capacity``.

    A document is the ids of its whole text and then ``end_id``; a null text
    counts as empty. Returns one row per piece: the document's id, ``start``
    (the ids before the piece), ``length``, ``doc_tokens`` (the ids of the
    document) and ``ids`` (little-endian unsigned 32-bit numbers). Null and
    repeated document ids are kept as they are; other columns are not read. The
    vocabulary file is read here and sent to the workers.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_file))
    closing = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode
        names = ["id", "start", "length", "doc_tokens", "ids"]
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + closing
                cuts = piece_starts(len(ids) // 4, capacity)
                for at, end in zip(cuts, cuts[1:], strict=False):
                    rows.append((doc, at, end - at, len(ids) // 4, ids[4 * at : 4 * end]))
                size += len(ids)
                if size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_arrays([*map(_column, zip(*rows, strict=True), names)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([*map(_column, zip(*rows, strict=True), names)], names=names)

    return (
        documents.select(F.col(id_column).cast("long"), F.col(text_column))
        .mapInArrow(cut, "id long, start long, length long, doc_tokens long, ids binary")
        .withColumnRenamed("id", id_column)
    )


def _column(values: tuple, name: str) -> pa.Array:
    return pa.array(values, pa.binary() if name == "ids" else pa.int64())


def differenced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window (from 0) for every size, so that the windows' sums are near equal."""
    parents = np.arange(len(sizes))
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, held = np.zeros(windows, dtype=np.int64), np.full(windows, -1)
        sums[0], held[0] = size, i
        heap.append((-size, i, sums, held))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, number, sums, held = heapq.heappop(heap)
        _, _, more, also = heapq.heappop(heap)
        sums, also = sums + more[::-1], also[::-1]
        both = (held >= 0) & (also >= 0)
        parents[also[both]] = held[both]
        order = np.argsort(-sums, kind="stable")
        sums, held = sums[order] - sums.min(), np.maximum(held, np.where(both, -1, also))[order]
        heapq.heappush(heap, (-int(sums[0]), number, sums, held))
    while (parents != parents[parents]).any():
        parents = parents[parents]
    window = np.zeros(len(sizes), dtype=np.int64)
    held = heap[0][3]
    window[held[held >= 0]] = np.flatnonzero(held >= 0)
    return window[parents]


def placed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence (from 0) and an offset in it for every piece of one bundle."""
    rests = np.flatnonzero(lengths < capacity)
    sequence = np.zeros(len(lengths), dtype=np.int64)
    windows = 0
    if len(rests):
        total = int(lengths[rests].sum())
        windows = -(-total // capacity)
        while True:
            sequence[rests] = differenced(lengths[rests], windows)
            most = np.bincount(sequence[rests], lengths[rests]).max()
            if most <= capacity:
                break
            room = capacity - (most - total / windows)
            windows = max(windows + 1, int(total / max(room, capacity / 2)))
    full = np.flatnonzero(lengths == capacity)
    sequence[full] = windows + np.arange(len(full))
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    _, first, counts = np.unique(sequence[order], return_index=True, return_counts=True)
    offset = np.empty(len(lengths), dtype=np.int64)
    offset[order] = before - np.repeat(before[first], counts)
    return sequence, offset


def packed(
    pieces: DataFrame, documents: int, capacity: int = 2048, id_column: str = "doc_id"
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every piece of ``token_pieces``.

    ``documents`` is their number, which sets how many bundles are packed apart.
    The pieces of a sequence follow each other from offset 0 without gaps.
    Columns that aren't needed downstream are best dropped before, as the pieces
    are shuffled. No pieces give no rows.
    """

    def pack(bundle: pa.Table) -> pa.Table:
        sequence, offset = placed(bundle.column("length").to_numpy(), capacity)
        first = bundle.column("bundle")[0].as_py() << 32
        return (
            bundle.drop_columns(["bundle"])
            .append_column("sequence_id", pa.array(first + sequence))
            .append_column("offset", pa.array(offset))
        )

    bundles = documents // BUNDLE_DOCUMENTS + 1
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return (
        pieces.withColumn("bundle", F.pmod(F.xxhash64(id_column), F.lit(bundles)))
        .groupBy("bundle")
        .applyInArrow(pack, schema)
    )
