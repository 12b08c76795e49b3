"""Exact top-k search by inner product, with pivot tables.

Every vector's distances to a few pivots are computed once. For a query and a
candidate, the largest difference of their distances to one pivot is a lower
bound of their own distance, by the triangle inequality, and so an upper bound
of their inner product. Candidates are scored in the order of their bounds until
no bound reaches the k-th best score; the rest cannot be in the result.

Queries and candidates are dealt out in blocks, and each task compares one block
of queries with one of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.vector_codes import exact_type

PIVOTS = 16
SAMPLE_ROWS = 512
BLOCK_ROWS = 2048


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors, each as far as possible from those before it."""
    chosen = [0]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranked(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order by falling score, then by id."""
    if scores.dtype == object:
        return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i])), dtype=np.int64)
    return np.lexsort((ids, -scores))


def best(
    query: np.ndarray, distances: np.ndarray, vectors: np.ndarray, table: np.ndarray, squares: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` candidates with the highest inner products.

    ``distances`` and ``table`` are the query's and the candidates' distances to
    the pivots, ``squares`` the candidates' squared lengths. Ties go to the
    smaller id. Scores are exact if ``query`` and ``vectors`` have a type that
    adds up without error.
    """
    apart = np.abs(table - distances).max(axis=1, initial=0.0)
    length = float((query.astype(np.float64) ** 2).sum())
    bounds = (length + squares - apart**2) / 2
    bounds += 1e-9 * (np.abs(bounds) + squares + length) + 1e-6
    order = np.argsort(-bounds)
    top_ids, top_scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=vectors.dtype)
    at, step = 0, 4 * k
    while at < len(order) and (len(top_ids) < k or bounds[order[at]] >= top_scores[-1]):
        some = order[at : at + step]
        scores = vectors[some] @ query
        if len(top_ids) == k:
            good = scores >= top_scores[-1]
            some, scores = some[good], scores[good]
        top_ids, top_scores = np.concatenate([top_ids, ids[some]]), np.concatenate([top_scores, scores])
        keep = _ranked(top_scores, top_ids)[:k]
        top_ids, top_scores = top_ids[keep], top_scores[keep]
        at, step = at + step, 4 * step
    return top_ids, top_scores


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each query, the ``k`` other rows with the highest inner products.

    ``vectors`` holds whole numbers in ``vector_column``; rows for which
    ``is_query`` holds are searched for among all rows. Returns ``query_id``,
    ``rank`` (from 1), the id and ``score``. Ties go to the smaller id, and
    fewer rows than ``k`` are all returned.

    Vectors that are null, empty or hold a null, and rows without an id, take no
    part. Scores are exact for components of any size; those beyond 64 bits count
    as the largest or least such number. Vectors are compared only with those of their own length. Rows
    that repeat an id are candidates each, but never for their own id. An empty
    table gives no rows. Other columns are not read.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.where(usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: x.cast("long")).alias("vector"),
        F.size(vector).alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    blocks = vectors.count() // BLOCK_ROWS + 1
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").collect()
    pivots = {}
    for width in {len(row[0]) for row in sample}:
        pivots[width] = spread_pivots(np.array([r[0] for r in sample if len(r[0]) == width], dtype=np.float64), PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = []
            for vector in batch.column("vector"):
                point = vector.values.to_numpy().astype(np.float64)
                own = pivots.get(len(point), np.empty((0, len(point))))
                table.append(np.sqrt(((own - point) ** 2).sum(axis=1)))
            yield batch.append_column("distances", pa.array(table, pa.list_(pa.float64())))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if len(queries) and len(candidates):
            ids, points, table = (f(candidates.column(c)) for f, c in ((_ids, "id"), (_matrix, "vector"), (_matrix, "distances")))
            squares = (points.astype(np.float64) ** 2).sum(axis=1)
            asking = _matrix(queries.column("vector"))
            largest = max(abs(int(edge)) for own in (points, asking) for edge in (own.min(), own.max()))
            kind = exact_type(largest**2, points.shape[1])
            points = points.astype(kind)
            asked = zip(_ids(queries.column("id")), asking.astype(kind), _matrix(queries.column("distances")), strict=True)
            for number, query, distances in asked:
                own = int(np.count_nonzero(ids == number))
                top, scores = best(query, distances, points, table, squares, ids, k + own)
                rest = top != number
                found["id"].append(top[rest][:k])
                found["score"].append(np.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in scores[rest][:k]], dtype=np.int64))
                found["query_id"].append(np.full(len(found["id"][-1]), number))
        return pa.table({name: np.concatenate(x) if x else np.empty(0, dtype=np.int64) for name, x in found.items()})

    measured = rows.mapInArrow(measure, "id long, vector array<long>, width int, asks boolean, distances array<double>")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asking = vectors.where(is_query).count() // BLOCK_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    queries = measured.where("asks").withColumn("row", F.pmod(F.xxhash64("id"), F.lit(asking))).withColumn("column", every(blocks))
    candidates = measured.withColumn("column", block).withColumn("row", every(asking))
    keys = ["width", "row", "column"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy()
