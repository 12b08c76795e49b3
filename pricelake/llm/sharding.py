"""Shards of equal size that keep documents with like metadata together.

A k-d tree over metadata: the cell of all documents is cut in two along its
widest dimension, at the weighted median if both sides get the same number of
shards, and so on until every cell is one shard. Medians come from weighted
histograms that Spark sums up; the driver sees only their bins. As a cut can't
split a document, a few documents then move from the fullest shards to the
emptiest, which matters where shards hold few documents.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.scratch import written

#: A dimension has 2**BITS steps; documents of one step are ordered by as many bits of a hash.
BITS = 12
SLOT_ROWS = 1024


#: Documents that may move at the end, in all, and so many moves for each shard.
MOVABLE, MOVES = 1 << 14, 64


@dataclass
class Cell:
    """Shards ``first`` to ``first + shards - 1``; once cut, the cells on both sides."""

    first: int
    shards: int
    axis: int = 0
    cut: int = 0
    sides: tuple[Cell, ...] = ()

    def leaves(self) -> list[Cell]:
        return [leaf for side in self.sides for leaf in side.leaves()] if self.sides else [self]

    def of_leaf(self, value: Callable[[Cell], Column]) -> Column:
        """``value`` of the leaf that a document lies in."""
        if not self.sides:
            return value(self)
        below, beyond = (side.of_leaf(value) for side in self.sides)
        return F.when(_key(self.axis) < self.cut, below).otherwise(beyond)

    def split(self) -> None:
        left = self.shards // 2
        self.sides = Cell(self.first, left), Cell(self.first + left, self.shards - left)


def _number(cell: Cell) -> Column:
    return F.lit(cell.first)


def _choose_axes(points: DataFrame, tree: Cell, dimensions: int) -> None:
    """Gives each leaf the dimension in which its documents lie farthest apart."""
    widths = [(F.max(f"x{i}") - F.min(f"x{i}")).alias(f"x{i}") for i in range(dimensions)]
    found = {row[0]: list(row[1:]) for row in points.groupBy(tree.of_leaf(_number).alias("cell")).agg(*widths).collect()}
    for leaf in tree.leaves():
        own = found.get(leaf.first) or [0]
        leaf.axis = own.index(max(own))


def _scaled(column: Column, low: float, high: float) -> Column:
    """A dimension as whole steps from 0; null counts as the least value."""
    share = (column - F.lit(low)) / F.lit((high - low) or 1.0)
    return F.coalesce(F.floor(share * ((1 << BITS) - 1)), F.lit(0)).cast("long")


def _key(axis: int) -> Column:
    """A document's place along a dimension, ties told apart by hash bits."""
    return F.shiftleft(F.col(f"x{axis}"), BITS) + F.col("tie")


def _summed(keyed: DataFrame, at: Column) -> Iterator[tuple[int, int, int]]:
    """Cell, place and total size for every bin of a histogram."""
    table = keyed.groupBy("cell", at.alias("at")).agg(F.sum("size").alias("size")).toArrow()
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _cuts(points: DataFrame, tree: Cell) -> dict[int, int]:
    """For every leaf of several shards, the key below which its left shards' part of the bytes lies.

    A key is a step along the cell's widest dimension followed by hash bits.
    Two histograms find it: one over steps, then one over the hash bits of the
    step in which the cut falls.
    """
    cells = [leaf for leaf in tree.leaves() if leaf.shards > 1]
    key = tree.of_leaf(lambda leaf: _key(leaf.axis) if leaf.shards > 1 else F.lit(None).cast("long"))
    keyed = points.select(tree.of_leaf(_number).alias("cell"), "size", key.alias("key")).where("key is not null")
    step = F.shiftright("key", BITS)
    bins: dict[int, list[tuple[int, int]]] = {cell.first: [] for cell in cells}
    for cell, at, size in _summed(keyed, step):
        bins[cell].append((at, size))
    chosen, wanted = {}, {}
    for cell in cells:
        rest = sum(size for _, size in bins[cell.first]) * (cell.shards // 2) / cell.shards
        for at, size in sorted(bins[cell.first]):
            chosen[cell.first] = at
            if size >= rest:
                break
            rest -= size
        wanted[cell.first] = rest
    inside = F.lit(False)
    for first, at in chosen.items():
        inside = inside | ((F.col("cell") == first) & (step == at))
    fine: dict[int, list[tuple[int, int]]] = {first: [] for first in chosen}
    for cell, at, size in _summed(keyed.where(inside), F.col("key")):
        fine[cell].append((at, size))
    cuts = {}
    for first, rows in fine.items():
        rest = wanted[first]
        cuts[first] = min(rows)[0]
        for at, size in sorted(rows):
            if size / 2 > rest:
                break
            rest -= size
            cuts[first] = at + 1
    return cuts


def _best_move(full: list[tuple[int, int]], empty: list[tuple[int, int]], lead: int) -> tuple | None:
    """A document to give and one to take back, or None, whose sizes differ by about half the lead."""
    options = []
    for document in full:
        at = bisect(empty, (document[0] - lead / 2,))
        options += [(document[0] - (back[0] if back else 0), document, back) for back in (None, *empty[max(at - 1, 0) : at + 1])]
    return min((o for o in options if 0 < o[0] < lead), key=lambda o: abs(2 * o[0] - lead), default=None)


def balancing_moves(sizes: dict[int, int], movable: dict[int, list[tuple[int, int]]]) -> dict[tuple[int, int], int]:
    """New shards of a few documents, given as (size, id), that bring ``sizes`` together.

    Each turn takes a document from the fullest shard to the emptiest with which
    that works, and may take another back, so that both come out more equal. A
    shard where nothing helps is left as it is.
    """
    sizes, moves, mean = dict(sizes), {}, sum(sizes.values()) / len(sizes)
    held = {shard: sorted(movable.get(shard, [])) for shard in sizes}
    for _ in range(MOVES * len(sizes)):
        *others, full = sorted(sizes, key=sizes.get)
        if not others or sizes[full] - sizes[others[0]] <= mean / 1000:
            break
        tried = ((empty, _best_move(held[full], held[empty], sizes[full] - sizes[empty])) for empty in others)
        empty, best = next((found for found in tried if found[1]), (None, None))
        if best is None:
            del sizes[full]
            continue
        gain, given, back = best
        sizes[full] -= gain
        sizes[empty] += gain
        for document, old, new in ((given, full, empty), (back, empty, full)):
            if document:
                held[old].remove(document)
                insort(held[new], document)
                moves[document] = new
    return moves


def _balanced(dealt: DataFrame, documents: int, shards: int) -> DataFrame:
    """The same documents after the moves that make their shards more equal.

    Up to ``MOVABLE`` documents, chosen by a hash, may move: all of a small table.
    """
    sizes = dict.fromkeys(range(shards), 0) | {row[0]: row[1] for row in dealt.groupBy("shard").agg(F.sum("size")).collect()}
    chosen = F.pmod(F.xxhash64("size", "id"), F.lit(documents // MOVABLE + 1)) == 0
    # Rows that repeat id and size can't be told apart and stay.
    rows = dealt.where(chosen).groupBy("id", "size").agg(F.count("*").alias("n"), F.first("shard").alias("shard")).where("n = 1 and id is not null")
    movable: dict[int, list[tuple[int, int]]] = {}
    for row in rows.orderBy("id", "size").collect():
        movable.setdefault(row["shard"], []).append((row["size"], row["id"]))
    moves = [(*document, shard) for document, shard in balancing_moves(sizes, movable).items()]
    if not moves:
        return dealt
    moved = dealt.sparkSession.createDataFrame(moves, f"size long, id {dealt.schema['id'].dataType.simpleString()}, new int")
    # There are at most 2 * MOVES moves for each shard.
    return dealt.join(F.broadcast(moved), ["id", "size"], "left").withColumn("shard", F.coalesce("new", "shard")).drop("new")


def numbered(rows: DataFrame, parts: int) -> DataFrame:
    """Adds ``slot``, the place of each row in its shard, from 0 without gaps.

    Each shard is numbered in ``parts`` parts of its own, each from where the
    parts before it end.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(parts)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "size")) - 1
    return (
        rows.withColumn("place", place)
        .join(begins, ["shard", "part"])
        .withColumn("slot", (F.col("begin") + F.col("place")).cast("long"))
    )


def kd_shards(
    documents: DataFrame,
    dimensions: dict[str, Column],
    size: Column,
    shards: int = 24,
    id_column: str = "doc_id",
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """Deals all documents out to ``shards`` shards with near equal bytes.

    ``dimensions`` are numeric columns, ``size`` a document's bytes, ``keep``
    further columns for the result. Returns the id, ``size``, those columns,
    ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without
    gaps). To make shards of a target size, ask for total size / target.

    Null metadata counts as the least value, a null size as 0. Documents with
    equal metadata are told apart by a hash of id and size, so any number of
    them can be split; rows that repeat an id count each. With fewer documents
    than shards some shards are empty. An empty table gives no rows.
    """
    names = [f"x{i}" for i in range(len(dimensions))]
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.struct(*[column.alias(name) for name, column in (keep or {}).items()], F.lit(0).alias("_")).alias("keep"),
        *[column.cast("double").alias(name) for name, column in zip(names, dimensions.values(), strict=True)],
    )
    rows = written(rows, "metadata")
    ranges = rows.agg(*[f(name) for name in names for f in (F.min, F.max)], F.count("*")).first()
    limits = [(ranges[2 * i] or 0.0, ranges[2 * i + 1] or 0.0) for i in range(len(names))]
    points = rows.select(
        "id",
        "size",
        "keep",
        F.shiftrightunsigned(F.xxhash64("id", "size"), 64 - BITS).alias("tie"),
        *[_scaled(F.col(name), *limit).alias(name) for name, limit in zip(names, limits, strict=True)],
    )
    points = written(points, "points")
    tree = Cell(0, shards)
    while ranges[-1] and any(leaf.shards > 1 for leaf in tree.leaves()):
        _choose_axes(points, tree, len(names))
        cuts = _cuts(points, tree)
        for leaf in tree.leaves():
            if leaf.shards > 1:
                leaf.cut = cuts.get(leaf.first, 0)
                leaf.split()
    dealt = _balanced(points.select("id", "size", "keep", tree.of_leaf(_number).alias("shard")), ranges[-1], shards)
    return numbered(dealt, ranges[-1] // (shards * SLOT_ROWS) + 1).select(
        F.col("id").alias(id_column), "size", *[F.col("keep")[name].alias(name) for name in keep or {}], "shard", "slot"
    )
