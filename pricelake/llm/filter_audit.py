"""How document filters interact: what each one removes in every order of use.

A document's failures form a mask with one bit for each filter. Counting the
documents of each mask is all that the corpus is read for. The counts are then
walked through all subsets of filters in Gray-code order, which switches one
filter at a time, and what survives each subset is kept. What a filter removes
at any place of any order is the difference of two such states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails"]


def text_failures(text: Column) -> dict[str, Column]:
    """Signs of a poor text: A too few words, B too many repeated words, C too
    many capital letters, D symbols of markup or code. A null text is empty."""
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, WHITE_SPACE), "")
    capitals = F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(whole) * 2,
        "D": whole.rlike("[#$%&*|]"),
    }


def repeats_earlier(rows: DataFrame, digest: str, id_column: str) -> DataFrame:
    """Adds ``repeats``: whether a row with a smaller id has the same digest.

    The least id of each digest is found by aggregation and joined by digest and
    id, so the copies of one text never meet in a task. Rows without an id come
    after all others.
    """
    first = rows.groupBy(F.col(digest).alias("_digest")).agg(F.min(id_column).alias("_first"))
    is_first = (F.col(digest) == F.col("_digest")) & F.col(id_column).eqNullSafe(F.col("_first"))
    return rows.join(first, is_first, "left").withColumn("repeats", F.col("_digest").isNull()).drop("_digest", "_first")


def surviving(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of filters.

    ``cells[part, mask, measure]`` counts the documents that fail exactly the
    filters in ``mask``; the result has the subset in place of the mask.
    """
    masks = np.arange(cells.shape[1])
    failing = np.zeros(len(masks), dtype=np.int64)
    states = np.empty_like(cells)
    left = states[:, 0] = cells.sum(axis=1)
    subset = 0
    for step in range(1, len(masks)):
        switched = step & -step
        subset ^= switched
        fails = masks & switched != 0
        if subset & switched:
            left = left - cells[:, fails & (failing == 0)].sum(axis=1)
            failing += fails
        else:
            failing -= fails
            left = left + cells[:, fails & (failing == 0)].sum(axis=1)
        states[:, subset] = left
    return states


def interactions(cells: np.ndarray) -> dict[str, np.ndarray]:
    """Counts by part, order (as ``permutations`` gives them) and place in the order.

    ``lost`` has one more dimension, for the measures after the first.
    """
    states = surviving(cells)
    filters = states.shape[1].bit_length() - 1
    orders = np.array(list(permutations(range(filters))), dtype=np.int64).reshape(-1, filters)
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    removed = states[:, before] - states[:, after]
    alone = states[:, [0]] - states[:, 1 << np.arange(filters)]
    every = states.shape[1] - 1
    unique = states[:, every ^ (1 << np.arange(filters))] - states[:, [every]]
    total = np.stack([removed[:, orders == f, 0].sum(axis=1) for f in range(filters)], axis=1)
    return {
        "kept": states[:, after, 0],
        "removed": removed[..., 0],
        "redundant": alone[:, orders, 0] - removed[..., 0],
        "unique_fails": unique[:, orders, 0],
        "lost": removed[..., 1:],
        "shapley": total[:, orders],
    }


def filter_interactions(rows: DataFrame, part: str, failures: list[str], losses: list[str]) -> DataFrame:
    """Every order of the filters, step by step, for each part of the corpus.

    ``failures`` names boolean columns, true where a document fails the filter
    of that name; null counts as passed. ``losses`` names boolean columns of
    documents whose removal is counted apart, as ``<name>_lost``. Returns for
    each part, ``filter_order`` (the names in a row) and ``step`` (from 1):
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (they fail its
    filter but had gone before), ``unique_fails`` (they fail only its filter) and
    ``shapley``, its filter's removals over all orders. Rows with a null part form
    a part of their own; an empty table has no parts.
    """
    mask = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(failures)), F.lit(0))
    counts = [F.count("*").alias("n"), *[F.count_if(name).alias(f"n{i}") for i, name in enumerate(losses)]]
    masks = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(*counts)
    names = ["mask", "n", *[f"n{i}" for i in range(len(losses))]]
    # A part has at most one row for each mask.
    cells = masks.groupBy("part").agg(F.collect_list(F.array(*[F.col(c).cast("long") for c in names])).alias("cells"))
    orders = ["".join(order) for order in permutations(failures)]
    steps = len(failures)
    columns = [*COUNTS, *[f"{name}_lost" for name in losses], "shapley"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                cell = np.zeros((1, 1 << steps, 1 + len(losses)), dtype=np.int64)
                for mask, *numbers in batch.column(1)[at].as_py():
                    cell[0, mask] = numbers
                found = interactions(cell)
                found |= {f"{name}_lost": found["lost"][..., i] for i, name in enumerate(losses)}
                size = len(orders) * steps
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.full(size, at))),
                        pa.array(np.repeat(orders, steps).tolist(), pa.string()),
                        pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
                        *[pa.array(found[name].ravel()) for name in columns],
                    ],
                    names=["part", "filter_order", "step", *columns],
                )

    kind = cells.schema["part"].dataType.simpleString()
    return cells.mapInArrow(walk, f"part {kind}, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns))
