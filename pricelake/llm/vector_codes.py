"""Short codes for vectors: product quantisation with exact whole-number codebooks.

Vectors are cut into parts, and each part position has a codebook that is moved
to the means of its members round by round. Most parts keep their entry, and a
bound shows it without looking at the other entries: at its last full scan, a
part was so far from every entry but its own; since then, none of them can have
come closer than the net way it moved. All codebooks are kept, so that way is
taken between the scan's round and now, which is never longer than the sum of
the steps between. Only parts whose own entry is not surely nearest are scanned
again.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.scratch import Turns

#: Room for rounding when distances in floating point are compared.
SLACK = 1 + 1e-6
STATE = "id {id}, vector array<long>, codes array<int>, scanned array<int>, others array<double>, error long, sums array<decimal(38,0)>"


def exact_type(largest: int, terms: int) -> type:
    """The fastest type that adds ``terms`` whole numbers of up to ``largest`` without error."""
    return np.float64 if largest * terms < 2**53 else np.int64 if largest * terms < 2**63 else object


def _largest(*arrays: np.ndarray) -> int:
    return max((max(int(a.max()), -int(a.min())) for a in arrays if a.size), default=0)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry; both hold whole numbers."""
    kind = exact_type(_largest(points, entries) ** 2, 4 * points.shape[1])
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def own_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the entry in its row."""
    kind = exact_type(_largest(points, entries) ** 2, 4 * points.shape[1])
    return ((points.astype(kind) - entries.astype(kind)) ** 2).sum(axis=1)


class Codebook:
    """The entries of one part position in all rounds so far."""

    def __init__(self, entries: np.ndarray):
        self.history = [entries]
        self._measure()

    def _measure(self) -> None:
        """``drift[round, i]``: the longest net way of an entry other than i since that round."""
        now = self.history[-1]
        ways = np.array([np.sqrt(own_distances(then, now).astype(np.float64)) for then in self.history])
        self.drift = np.zeros_like(ways)
        for i in range(len(now)):
            self.drift[:, i] = np.delete(ways, i, axis=1).max(axis=1, initial=0.0)

    def move(self, counts: list[int], sums: list[list[int]]) -> None:
        """Moves every entry with members to their mean, rounded down."""
        rows = [[s // n for s in own] if n else old for n, own, old in zip(counts, sums, self.history[-1].tolist(), strict=True)]
        self.history.append(np.array(rows, dtype=np.int64).reshape(self.history[-1].shape))
        self._measure()

    def assign(
        self, points: np.ndarray, codes: np.ndarray, scanned: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each point (the first of several), given that of the round before.

        ``scanned`` is the round of a point's last full scan, and ``others`` its
        distance then to the nearest entry but its own. Returns these three anew
        and the squared distances.
        """
        entries = self.history[-1]
        error = own_distances(points, entries[codes])
        reach = (np.sqrt(error.astype(np.float64)) + self.drift[scanned, codes]) * SLACK
        again = np.flatnonzero(~(reach < others))
        if len(again):
            found = squared_distances(points[again], entries)
            codes, scanned, others = codes.copy(), scanned.copy(), others.copy()
            best = codes[again] = found.argmin(axis=1)
            scanned[again] = len(self.history) - 1
            error = error.astype(np.result_type(error, found))
            error[again] = found[np.arange(len(again)), best]
            second = np.sort(found, axis=1)[:, 1] if len(entries) > 1 else np.full(len(again), np.inf)
            others[again] = np.sqrt(second.astype(np.float64)) / SLACK
        return codes, scanned, others, error

    def sums(self, points: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """For each entry the number of its members and their sum, as whole numbers of any size."""
        members = codes == np.arange(len(self.history[-1]))[:, None]
        kind = exact_type(_largest(points), len(points))
        found = members.astype(kind) @ points.astype(kind)
        found = found if kind is object else found.astype(np.int64).astype(object)
        return np.column_stack([members.sum(axis=1).astype(object), found])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _assign_all(batches: Iterator[pa.RecordBatch], books: list[Codebook], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Assigns every part; the last row of a task has the sums of its members instead of a vector."""
    names = ["id", "vector", "codes", "scanned", "others", "error", "sums"]
    total, ids = 0, None
    for batch in batches:
        ids = batch.column(0)
        if not len(batch):
            continue
        points = _matrix(batch.column(1), np.int64)
        state = [_matrix(batch.column(i), kind) for i, kind in ((2, np.int64), (3, np.int64), (4, np.float64))]
        found = [
            book.assign(points[:, a:b], *[s[:, i] for s in state])
            for i, (book, a, b) in enumerate(zip(books, bounds, bounds[1:]))
        ]
        own = [book.sums(points[:, a:b], f[0]).ravel() for book, f, a, b in zip(books, found, bounds, bounds[1:])]
        total = total + np.concatenate(own)
        error = sum(f[3].astype(object) if f[3].dtype == object else f[3].astype(np.int64) for f in found)
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                batch.column(1),
                _lists(np.column_stack([f[0] for f in found]).astype(np.int32)),
                _lists(np.column_stack([f[1] for f in found]).astype(np.int32)),
                _lists(np.column_stack([f[2] for f in found])),
                pa.array([int(e) if e < 2**63 else None for e in error], pa.int64()) if error.dtype == object else pa.array(error),
                pa.nulls(len(batch), pa.list_(pa.decimal128(38, 0))),
            ],
            names=names,
        )
    if ids is not None and not isinstance(total, int):
        row = [pa.nulls(1, kind) for kind in (ids.type, pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.int64())]
        yield pa.RecordBatch.from_arrays([*row, pa.array([[Decimal(int(n)) for n in total]], pa.list_(pa.decimal128(38, 0)))], names=names)


def vector_codes(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of vectors of whole numbers, and the codebook of each part position.

    Codebooks start as the parts of the vectors with the ``entries`` smallest ids
    and are moved ``rounds`` times. Returns one row per vector: the id, ``codes``
    (an entry's number for each part) and ``error``, the squared distance to the
    entries, or null if that is beyond 64 bits. A length that ``parts`` does not
    divide gives parts that differ by one.

    Vectors that are null, empty, hold a null or are of another length than most
    take no part. Rows that repeat an id are coded each; those without one come
    after all others. With fewer vectors than ``entries`` the codebooks are
    shorter, and an empty table gives none. Other columns are not read.
    """
    spark, vector = vectors.sparkSession, F.col(vector_column)
    whole = vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull())).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda x: x.cast("long")).alias("vector")
    )
    width = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    schema = STATE.format(id=whole.schema["id"].dataType.simpleString())
    if width is None:
        return spark.createDataFrame([], schema).select(F.col("id").alias(id_column), "codes", "error"), []
    whole = whole.where(F.size("vector") == width["n"])
    first = whole.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    bounds = np.linspace(0, width["n"], parts + 1).astype(int)
    start = np.array([row["vector"] for row in first], dtype=np.int64)
    books = [Codebook(start[:, a:b]) for a, b in zip(bounds, bounds[1:])]
    repeated = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), parts)
    state = whole.select("*", repeated(0, "int").alias("codes"), repeated(0, "int").alias("scanned"), repeated(-1, "double").alias("others"))
    turns = Turns(spark, "codes")
    for turn in range(rounds + 1):
        shared = spark.sparkContext.broadcast(books)
        assigned = state.mapInArrow(lambda rows, shared=shared: _assign_all(rows, shared.value, bounds), schema)
        table = turns.written(assigned)
        state = table.where("sums is null").drop("error", "sums")
        if turn < rounds:
            totals = table.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
            numbers = [int(row["n"]) for row in totals.orderBy("at").collect()]
            for book, a, b in zip(books, bounds, bounds[1:]):
                own, numbers = numbers[: len(first) * (1 + b - a)], numbers[len(first) * (1 + b - a) :]
                rows = [own[i : i + 1 + b - a] for i in range(0, len(own), 1 + b - a)]
                book.move([row[0] for row in rows], [row[1:] for row in rows])
    coded = table.where("sums is null").select(F.col("id").alias(id_column), "codes", "error")
    return coded, [book.history[-1] for book in books]
