"""Filter interactions, vector codes and line repeats against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from pricelake.llm import jobs, line_index
from pricelake.llm.cuckoo import CuckooFilter
from pricelake.llm.line_index import LineIndex
from pricelake.llm.vector_codes import vector_codes

SPACE = r"[\x20\x09-\x0D]"
DOCUMENTS = "doc_id long, text string, source string, mask string"


def store(spark, folder: str, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def made_up_documents() -> list[tuple]:
    """Texts that fail every mixture of filters, with copies, nulls and a very long one."""
    draw = np.random.default_rng(4)
    rows = [(0, None, None), (1, "", "b"), (2, "", "b"), (3, " \n\t", None), (4, "Ä|ß", "")]
    for i in range(5, 120):
        words = [f"{'W' if draw.random() < 0.1 else 'w'}{j % draw.integers(20, 400)}" for j in range(draw.integers(1, 420))]
        rows.append((i, " ".join(words) + "#" * (i % 3 == 0), "abc"[i % 3]))
    rows += [(200 + i, rows[10 + i % 4][1], "c") for i in range(20)]
    return [(i, text, source, "clash") for i, text, source in rows + [(300, "one two\n" * 200_000, "a")]]


@pytest.mark.parametrize("rows", [made_up_documents(), []])
def test_filter_interactions_equal_running_every_order(spark, scratch, rows):
    store(spark, scratch, "documents", rows, DOCUMENTS)
    labels = [(i, i % 2 if i % 5 else None, int(i % 7 == 0)) for i in range(0, 230, 2)]
    store(spark, scratch, "labels", labels, "doc_id long, quality int, toxic int")
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    found = {(r.part, r.filter_order, r.step): r for r in jobs.interacting_filters(spark, scratch).collect()}
    first, fails, parts = {}, {}, defaultdict(list)
    for i, text, source, _ in rows:
        text = text or ""
        words = [w for w in re.split(SPACE, text) if w]
        fails[i] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                    "E": first.setdefault(text, i) < i}
        parts[source or ""].append(i)
    assert len(found) == len(parts) * 600
    for part, ids in parts.items():
        totals = defaultdict(int)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, start=1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                totals[name] += len(gone)
                row = found[part, "".join(order), step]
                failing = [i for i in ids if fails[i][name]]
                assert (row.kept, row.removed, row.redundant) == (len(left), len(gone), len(failing) - len(gone))
                assert row.unique_fails == sum(sum(fails[i].values()) == 1 for i in failing)
                assert row.good_lost == sum(marks.get(i, (0, 0))[0] for i in gone)
                assert row.toxic_lost == sum(marks.get(i, (0, 0))[1] for i in gone)
        assert all(r.shapley == totals[r.filter_order[r.step - 1]] for r in found.values() if r.part == part)


def plain_codes(points: dict[int, list[int]], parts: int = 8, entries: int = 16, rounds: int = 6):
    """Codebooks and codes by comparing every part with every entry, in whole numbers."""
    width = len(next(iter(points.values()))) // parts
    cut = lambda i, p: points[i][p * width : (p + 1) * width]
    books = [[cut(i, p) for i in sorted(points)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        codes = {i: [min(range(len(book)), key=lambda e: (apart(cut(i, p), book[e]), e)) for p, book in enumerate(books)] for i in points}
        for p, book in enumerate(books if turn < rounds else []):
            for e in range(len(book)):
                own = [cut(i, p) for i in points if codes[i][p] == e]
                if own:
                    book[e] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return codes, {i: sum(apart(cut(i, p), books[p][c]) for p, c in enumerate(codes[i])) for i in points}, books


@pytest.mark.parametrize("scale", [0.2, 3000.0, 2.0**30])
def test_codes_equal_a_comparison_with_every_entry(spark, scratch, scale):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(9, 16))
    rows = [(i, (scale * (centres[i % 9] + draw.normal(size=16) / 5)).astype(np.float32).tolist(), i % 3 or None) for i in range(250)]
    rows += [(900 + i, rows[i][1], 5) for i in range(40)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [float("nan")] * 16, None), (-4, [float("inf")] * 16, 2)]
    store(spark, scratch, "embeddings", rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in jobs.coded_embeddings(spark, scratch).collect()}
    points = {i: [int(np.floor(np.float64(x) * 4096)) for x in vector] for i, vector, _ in rows}
    codes, errors, books = plain_codes(points)
    assert {i: r.code for i, r in found.items()} == {i: "".join(f"{c:02x}" for c in own) for i, own in codes.items()}
    short = lambda n: n if n < 2**63 else None
    assert {i: r.error for i, r in found.items()} == {i: short(e) for i, e in errors.items()}
    digest = hashlib.sha256(",".join(str(n) for book in books for entry in book for n in entry).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found.values()} == {digest}
    if scale < 2**30:
        for i, _, label in rows:
            assert found[i].label_error == sum(errors[j] for j, _, other in rows if other == label)


def test_codes_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(2, [1, 2, 3]), (2, [5, 5, 5]), (None, [1, 2, 3]), (1, [])], "vec_id long, embedding array<long>")
    codes, books = vector_codes(rows, parts=2, entries=4, rounds=2)
    assert sorted((str(r.vec_id), r.codes, r.error) for r in codes.collect()) == [("2", [0, 0], 0), ("2", [1, 1], 0), ("None", [0, 0], 0)]
    assert [book.shape for book in books] == [(3, 1), (3, 2)]
    none, books = vector_codes(rows.limit(0))
    assert none.count() == 0 and books == []


def plain_lines(texts: dict[int, str | None]) -> dict[int, tuple[int, str]]:
    """Dropped lines and text left, by comparing all lines of all documents."""
    lower = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[lower(line)].add(i)
    found = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(lower(x)) < 10 or min(holders[lower(x)]) == i]
        found[i] = len(lines) - len(kept), "\n".join(kept)
    return found


def made_up_lines(seed: int, ids: range) -> dict[int, str | None]:
    draw = np.random.default_rng(seed)
    pool = [f"line number {i}" for i in range(60)] + ["short", "", "ÄÖÜ äöü é", "ÄÖÜ äöü éé", "\tLINE Number 7 ", "line number 7"]
    return {i: "\n".join([*draw.choice(pool, draw.integers(0, 9)), f"only in {seed} {i}"]) for i in ids}


def test_repeated_lines_equal_a_comparison_of_all_lines(spark, scratch):
    texts = made_up_lines(1, range(80)) | {100: None, 101: "", 102: "\n\n", 103: "line number 3\n" * 100_000 + "end"}
    store(spark, scratch, "documents", [(i, text, "a", "b") for i, text in texts.items()], DOCUMENTS)
    found = {r.doc_id: r for r in jobs.documents_without_repeated_lines(spark, scratch).collect()}
    for i, (dropped, text) in plain_lines(texts).items():
        assert (found[i].n_lines, found[i].n_dropped) == (len((texts[i] or "").split("\n")), dropped)
        assert found[i].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == len(texts)


def test_deleted_documents_leave_no_trace(spark, scratch, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_LINES", 50)
    texts = made_up_lines(1, range(60)) | made_up_lines(2, range(200, 240))
    frame = lambda ids: spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string")
    left = lambda ids: {r.doc_id: (r.n_dropped, r.text) for r in LineIndex(spark, scratch).cleaned(frame(ids)).collect()}
    old, new = [i for i in texts if i % 3], [i for i in texts if i % 3 == 0]
    index = LineIndex(spark, scratch)
    assert index.cleaned(frame(old[:2])).count() == 2
    index.insert(frame(old))
    alone = left(old)
    assert alone == plain_lines({i: texts[i] for i in old})
    index.insert(frame([*new, new[0]]))
    index.insert(frame(new[:5]))
    assert left(texts) == plain_lines(texts)
    index.delete(frame([*new, 0]).union(spark.createDataFrame([(999, "never seen"), (None, None)], "doc_id long, text string")))
    assert left(old) == alone and index.change == 4


def test_filters_count_copies_and_forget_them():
    keys = [hashlib.blake2b(str(i).encode(), digest_size=16).digest() for i in range(40_000)]
    held = CuckooFilter()
    held.add(keys[:30_000])
    held.add(keys[:10_000])
    held = CuckooFilter(bytes(held))
    counts = held.copies(keys)
    assert counts[:10_000].min() == 2 and counts[10_000:30_000].min() == 1 and (counts[30_000:] > 0).mean() < 0.01
    held.remove(keys[:30_000])
    assert held.copies(keys[:10_000]).min() == 1 and (held.copies(keys[10_000:]) > 0).mean() < 0.01
    held.remove(keys[:10_000])
    assert not any(bytes(held))
