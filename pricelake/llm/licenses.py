"""License texts in documents, by winnowed fingerprints and banded alignment.

Of the runs of three words of each license text, winnowing keeps the one with
the least hash in every three neighbours. An inverted index of these
fingerprints says which license may stand where in a document. There, the
license is aligned with the document's words within a band of shifts, which
gives the words that agree and the span they cover.

A span that agrees in nine tenths of its words has five words in a row without a
change, and any five words hold a fingerprint, so none is overlooked. Passages
of a license are reported too, from a minimum number of agreeing words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.license_texts import LICENSE_TEXTS
from pricelake.llm.words import ALPHANUMERIC, hashed_words, mixed

GRAM_WORDS, NEIGHBOURS = 3, 3
#: A passage of a license counts from so many agreeing words.
PASSAGE_WORDS = 20
#: So many places are aligned at once.
BLOCK = 2048
#: Every task holds all license texts; more than this is refused.
MOST_TEXT_BYTES = 32 << 20

MATCHES = "array<struct<license: string, coverage: double, start: long, length: long, whole: boolean>>"
_MATCH_FIELDS = [
    pa.field("license", pa.string()),
    pa.field("coverage", pa.float64()),
    pa.field("start", pa.int64()),
    pa.field("length", pa.int64()),
    pa.field("whole", pa.bool_()),
]

# An alignment's value is one integer: its score, the words that agree, and the
# cell it starts in. The greatest value thereby carries its own count and start.
_START_BITS, _AGREED_BITS = 24, 18
_POINT = 1 << (_START_BITS + _AGREED_BITS)
_AGREE = 2 * _POINT + (1 << _START_BITS)
_ERROR = 3 * _POINT
_NOTHING = -(1 << 61)


def grams(words: np.ndarray) -> np.ndarray:
    """A hash for each run of three words."""
    count = max(len(words) - GRAM_WORDS + 1, 0)
    run = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM_WORDS):
        run = mixed(run + words[k : k + count])
    return run


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Places of the least hash of every three neighbours."""
    width = min(NEIGHBOURS, len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    license_words: np.ndarray, words: np.ndarray, shifts: np.ndarray, low: np.ndarray, high: np.ndarray, half: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best local alignment of a license around each of several shifts.

    Alignment ``c`` pairs license word i with words ``i + shifts[c] - half`` to
    ``i + shifts[c] + half`` that lie from ``low[c]`` to before ``high[c]``.
    Returns scores, words that agree, and the first and last word's place.
    """
    width = 2 * half + 1
    cells = np.arange(width)
    gaps = cells * _ERROR
    begin = shifts - half
    places = begin[:, None] + cells
    values = np.full((len(shifts), width + 1), _NOTHING)
    best, ends = np.full(len(shifts), _NOTHING), np.zeros(len(shifts), dtype=np.int64)
    rows = np.arange(len(shifts))
    for i, word in enumerate(license_words):
        inside = (places >= low[:, None]) & (places < high[:, None])
        agree = inside & (words[np.clip(places, 0, len(words) - 1)] == word)
        paired = np.maximum(values[:, :-1], i * width + cells) + np.where(agree, _AGREE, -_ERROR)
        reached = np.maximum(paired, values[:, 1:] - _ERROR)
        values[:, :-1] = np.maximum.accumulate(reached + gaps, axis=1) - gaps
        last = values[:, :-1].argmax(axis=1)
        better = values[rows, last] > best
        best = np.where(better, values[rows, last], best)
        ends = np.where(better, begin + i + last, ends)
        places += 1
    start = best & ((1 << _START_BITS) - 1)
    agreed = (best >> _START_BITS) & ((1 << _AGREED_BITS) - 1)
    return best // _POINT, agreed, begin + start // width + start % width, ends


class LicenseIndex:
    """License texts with an inverted index of their fingerprints."""

    def __init__(self, texts: Sequence[tuple[str, str]], coverage: float) -> None:
        if sum(len(text.encode()) for _, text in texts) > MOST_TEXT_BYTES:
            raise ValueError(f"license texts hold more than {MOST_TEXT_BYTES} bytes")
        words, offsets = hashed_words([text for _, text in texts], ALPHANUMERIC)
        if len(texts) and np.diff(offsets).min() < GRAM_WORDS:
            raise ValueError(f"a license text has fewer than {GRAM_WORDS} words")
        self.names = [name for name, _ in texts]
        self.coverage = coverage
        self.words = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        # Shifts in the same step share an alignment. Its band is narrower than
        # the text, so that it never holds two copies that follow each other.
        self.steps = np.maximum(np.diff(offsets) // 8, 1)
        found = [(grams(own), winnowed(grams(own))) for own in self.words]
        empty = [np.empty(0, dtype=np.int64)]
        keys = np.concatenate([hashes[kept] for hashes, kept in found] or [np.empty(0, dtype=np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.place = np.concatenate([kept for _, kept in found] or empty)[order]
        self.text = np.repeat(np.arange(len(texts)), [len(kept) for _, kept in found])[order]

    def candidates(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct rows of license text, document and shift (in steps) that share a fingerprint."""
        hashes = grams(words)
        first = np.searchsorted(self.keys, hashes, "left")
        known = np.flatnonzero(np.append(self.keys, np.uint64(0))[first] == hashes)
        first = first[known]
        counts = np.searchsorted(self.keys, hashes[known], "right") - first
        entry = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = np.repeat(known, counts)
        owner = np.searchsorted(offsets, places, "right") - 1
        return np.unique(
            np.stack([self.text[entry], owner, (places - self.place[entry]) // self.steps[self.text[entry]]], axis=1),
            axis=0,
        )

    def aligned(self, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Licenses and passages at ``places``, and the words around each that its alignment could reach.

        A place is a license text, a document, a shift and the first and last
        word to look at. The former are rows of what is not whole, the negative
        score, text, document, span and coverage.
        """
        found, reach = [np.empty((0, 7))], [np.empty((0, 5), dtype=np.int64)]
        for number in np.unique(places[:, 0]):
            own = places[places[:, 0] == number]
            length, step = len(self.words[number]), self.steps[number]
            half = int(step) // 2 + int(np.ceil(length * (1 / self.coverage - 1)))
            for block in (own[i : i + BLOCK] for i in range(0, len(own), BLOCK)):
                _, owner, shifts, low, high = block.T
                score, agreed, start, end = align(self.words[number], words, shifts, low, high, half)
                share = agreed / np.maximum(length, end - start + 1)
                part = share < self.coverage
                rows = np.stack([part, -score, np.full(len(owner), number), owner, start, end + 1, share], axis=1)
                kept = ~part | (agreed >= PASSAGE_WORDS)
                found.append(rows[kept])
                near = np.stack(
                    [block[:, 0], owner, shifts, np.maximum(low, shifts - half), np.minimum(high, shifts + length + half)], axis=1
                )
                reach.append(near[kept])
        return np.concatenate(found), np.concatenate(reach)

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The licenses and passages of each document, in order.

        Of those that overlap, whole licenses come first, then the best score.
        What they leave free is aligned again.
        """
        candidates = self.candidates(words, offsets) if len(self.keys) else np.empty((0, 3), dtype=np.int64)
        number, owner, shifts = candidates.T
        steps = self.steps[number]
        places = np.stack([number, owner, shifts * steps + steps // 2, offsets[owner], offsets[owner + 1]], axis=1)
        taken, kept = np.zeros(len(words), dtype=bool), []
        while len(places):
            rows, reach = self.aligned(words, places)
            for row in rows[np.lexsort((rows[:, 4], rows[:, 2], rows[:, 1], rows[:, 0]))]:
                span = slice(int(row[4]), int(row[5]))
                if not taken[span].any():
                    taken[span] = True
                    kept.append(row)
            free = []
            for *place, low, high in np.unique(reach[reach[:, 4] - reach[:, 3] >= PASSAGE_WORDS], axis=0).tolist():
                edges = np.flatnonzero(np.diff(np.concatenate([[True], taken[low:high], [True]]))) + low
                free += [[*place, a, b] for a, b in edges.reshape(-1, 2).tolist() if b - a >= PASSAGE_WORDS]
            places = np.array(free, dtype=np.int64).reshape(-1, 5)
        rows = np.array(sorted(kept, key=lambda row: row[4])).reshape(-1, 7)
        owner, start, end = rows[:, 3:6].astype(np.int64).T
        columns = [
            pa.array([self.names[int(number)] for number in rows[:, 2]], pa.string()),
            pa.array(rows[:, 6]),
            pa.array(start - offsets[owner]),
            pa.array(end - start),
            pa.array(rows[:, 0] == 0),
        ]
        counts = np.bincount(owner, minlength=len(offsets) - 1)
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.append(0, counts)), pa.int32()), pa.StructArray.from_arrays(columns, fields=_MATCH_FIELDS)
        )


def _scanner(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = hashed_words(batch.column(1).to_pylist(), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), index.value.matches(words, offsets)],
                names=["id", "n_words", "matches"],
            )

    return scan


def license_matches(
    documents: DataFrame,
    texts: Sequence[tuple[str, str]] = LICENSE_TEXTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    coverage: float = 0.9,
) -> DataFrame:
    """Which licenses every document states, and where.

    ``texts`` pairs license names with texts of at least three words; a license
    may have several. Words are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case. Returns one row per document: the id,
    ``n_words`` and ``matches``, each with the license, its first word's place in
    the document (from 0), the length in words, and ``coverage``: the words that
    agree, as a share of the license text or of the span, whichever is longer.
    Matches of at least the share ``coverage``, which should not be below 0.9, are
    ``whole``; others are passages of at least 20 agreeing words. Where matches
    overlap, whole ones come first, then those with more agreeing words and fewer
    changes; among equals, the earlier of ``texts``.

    Null, empty and wordless documents have no words and no matches. Rows that
    repeat an id or have none are returned like all others. An empty table gives
    no rows. Other columns are not read.
    """
    index = documents.sparkSession.sparkContext.broadcast(LicenseIndex(texts, coverage))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column))
    return rows.mapInArrow(_scanner(index), f"id long, n_words long, matches {MATCHES}").withColumnRenamed("id", id_column)
