"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Signatures need two permutations only: the first deals shingles out to places,
the second gives each place a value, and coordinate k of a signature is the
least value among the places shifted by k. Equal bands of coordinates pick the
documents to compare; the comparison uses their full shingle sets.

Documents with equal sets count as one throughout, so thousands of copies cost
as much as one text. Documents that bands connect form clumps; a large clump is
cut into blocks that are compared pairwise, each pair of blocks in a task of its
own, so no task holds a whole clump.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.scratch import split_join, written
from pricelake.llm.words import hashed_words, mixed, shingles

BANDS, BAND_ROWS = 40, 6
PLACES = 1 << 20
#: A cell of documents compared in one task holds about so many documents and shingles.
CELL_DOCUMENTS, CELL_SHINGLES = 256, 1 << 20


@lru_cache(maxsize=1)
def _place_values() -> np.ndarray:
    """Row p holds the second permutation's values from place p on, circularly."""
    values = np.random.default_rng(7).permutation(PLACES).astype(np.uint32)
    width = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.append(values, values[: width - 1]), width)


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One hash for each band of a shingle set's signature."""
    places = (mixed(grams) >> np.uint64(44)).astype(np.int64)
    signature = np.min(
        [_place_values()[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0
    )
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        keys = mixed(keys) + column
    return mixed(keys)


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: id, set size, digest of the set, and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = hashed_words(batch.column(1).to_pylist())
            sizes, digests, keys = [], [], []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                grams = shingles(hashes[start:end], shingle_words)
                sizes.append(len(grams))
                digests.append(blake2b(grams, digest_size=16).digest())
                keys.append(band_keys(grams).view(np.int64) if len(grams) else np.empty(0, dtype=np.int64))
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0] + [len(k) for k in keys]), pa.int32()), pa.array(np.concatenate(keys))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                names=["id", "n_shingles", "digest", "bands"],
            )

    return documents.mapInArrow(sketch, "id long, n_shingles long, digest binary, bands array<long>")


def _candidates(classes: DataFrame) -> DataFrame:
    """Links from each class to the least class that shares one of its bands."""
    keyed = classes.select("class_id", F.explode("bands").alias("band"))
    leads = (
        keyed.groupBy("band")
        .agg(F.min("class_id").alias("lead"), F.max("class_id").alias("last"))
        .where("lead < last")
        .select("band", "lead")
    )
    return split_join(keyed, leads, "band").where("class_id > lead").select("class_id", "lead").distinct()


def _cells(clumps: DataFrame, classes: DataFrame) -> DataFrame:
    """Where each clumped class is compared: rows of class id and cell.

    Small clumps share a cell. A class of a larger clump is in one of its blocks
    and goes to a cell for each pair of its block with another.
    """
    members = written(
        clumps.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node"), "clumps"
    )
    sizes = members.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count("*") / CELL_DOCUMENTS, F.sum("n_shingles") / CELL_SHINGLES)
        ).alias("blocks")
    )
    shared = members.count() // CELL_DOCUMENTS + 1
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        split_join(members, sizes, "component")
        .select("node", "component", "blocks", block.alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 or block <> other")
        .select(
            "node",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(shared)))
            .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
            .alias("cell"),
        )
    )


def connecting_pairs(ids: np.ndarray, offsets: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """Links that connect all sets which share ``percent`` of their union.

    Each set is compared with every earlier one, through lists of the sets that
    hold a shingle. Of its links, one to each group found so far is returned.
    """
    sizes = np.diff(offsets)
    _, codes, held = np.unique(grams, return_inverse=True, return_counts=True)
    lists = np.repeat(np.arange(len(ids)), sizes)[np.argsort(codes, kind="stable")]
    begins = np.cumsum(held) - held
    groups, pairs = np.arange(len(ids)), []
    for i in range(1, len(ids)):
        own = codes[offsets[i] : offsets[i + 1]]
        own = own[held[own] > 1]
        counts = held[own]
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        common = np.bincount(lists[np.repeat(begins[own], counts) + steps], minlength=len(ids))[:i]
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[:i] - common))
        joined, which = np.unique(groups[near], return_index=True)
        if len(joined):
            pairs.extend((ids[i], ids[j]) for j in near[which])
            groups[np.isin(groups, joined)] = joined[0]
            groups[i] = joined[0]
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def _links(documents: DataFrame, cells: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links between the documents of each cell."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = hashed_words(batch.column(1).to_pylist())
            grams = [shingles(hashes[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0] + [len(g) for g in grams]), pa.int32()),
                pa.array(np.concatenate([g.view(np.int64) for g in grams])),
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "grams"])

    def compare(cell: pa.Table) -> pa.Table:
        ids = cell.column("id").to_numpy()
        _, first = np.unique(ids, return_index=True)
        grams = cell.column("grams").combine_chunks().take(pa.array(first))
        found = connecting_pairs(ids[first], grams.offsets.to_numpy(), grams.flatten().to_numpy(), percent)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    wanted = cells.select(F.col("node").alias("id")).distinct()
    texts = documents.join(wanted, "id", "left_semi").select("id", "text")
    return (
        texts.mapInArrow(sets, "id long, grams array<long>")
        .join(cells.withColumnRenamed("node", "id"), "id")
        .groupBy("cell")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The group of near-duplicates of every document.

    Words are runs of anything but white space, with A-Z in lower case; a
    document's set holds its distinct runs of ``shingle_words`` words, or the
    whole text if that is shorter. Documents are linked if ``percent`` of the
    union of their sets is common to both. Returns one row per document: the
    id, ``n_shingles``, ``component_id`` (the least id that links lead to) and
    ``kept`` (whether that is the document's own id).

    Null, empty and blank texts have an empty set and stay alone, and so does a
    document with a null id, whose ``component_id`` is null and ``kept`` true.
    Rows that repeat an id are returned as often as they come; they should hold
    the same text. An empty table gives no rows. Other columns are not read.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = written(_sketches(rows, shingle_words), "sketches")
    classes = written(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("class_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes",
    )
    clumps = connected_components(_candidates(classes))
    links = _links(rows, written(_cells(clumps, classes), "cells"), shingle_words, percent)
    groups = classes.select("digest", F.col("class_id").alias("node")).join(
        connected_components(links), "node", "left"
    )
    groups = groups.select("digest", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component_id", "id"))
    return (
        split_join(sketches.select("id", "n_shingles", "digest"), groups, "digest", "left")
        .select(F.col("id").alias(id_column), "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
