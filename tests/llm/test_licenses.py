"""License matches against planted texts and an alignment without a band."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm.license_texts import APACHE_HEADER, MIT
from pricelake.llm.licenses import LicenseIndex, align, license_matches


def filler(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def test_planted_licenses_are_found_with_their_spans(spark):
    # Made-up documents around real license texts.
    mit = MIT.split()
    changed = [*mit[:40], "really", *mit[40:80], *mit[82:]]
    texts = [
        " ".join([*filler(1, 50), *mit, *filler(2, 9)]),
        " ".join([*filler(3, 7), *changed]),
        "Released under the MIT License. " * 3000,
        "Licensed under CC BY-NC 4.0.\nAlso under the GNU Affero General Public License, version 3!",
        " ".join([*filler(4, 3), APACHE_HEADER]),
        " ".join(mit[:60]),
        "under the MIT",
        "Licensed under CC BY-XX 4.0",
        None,
        "",
        " ?! ",
    ]
    rows = spark.createDataFrame([*enumerate(texts), (None, "under the ISC License")], "doc_id long, text string")
    found = {r.doc_id: r for r in license_matches(rows.withColumn("matches", F.lit("clash"))).collect()}
    spans = {i: [(m.license, m.start) for m in r.matches] for i, r in found.items()}
    assert spans[0] == [("MIT", 50)] and found[0].matches[0].coverage == 1
    assert found[0].matches[0].length == found[0].n_words - 59
    assert spans[1] == [("MIT", 7)] and 0.95 < found[1].matches[0].coverage < 1
    assert spans[2] == [("MIT", 5 * i + 1) for i in range(3000)]
    assert spans[3] == [("CC-BY-NC-4.0", 1), ("AGPL-3.0", 8)]
    assert spans[4] == [("Apache-2.0", 3)]
    assert spans[None] == [("ISC", 0)]
    assert all(m.whole for i in range(5) for m in found[i].matches)
    assert spans[5] == [("MIT", 0)] and not found[5].matches[0].whole
    assert found[5].matches[0].length == found[5].n_words
    assert found[5].matches[0].coverage == found[5].n_words / found[0].matches[0].length
    assert all(spans[i] == [] for i in range(6, 11)) and found[8].n_words == found[10].n_words == 0
    assert license_matches(rows.limit(0)).count() == 0
    assert license_matches(rows, []).where(F.size("matches") > 0).count() == 0


def test_passages_are_found_on_either_side_of_a_gap(spark):
    # Made-up documents around passages of real license texts.
    mit = MIT.split()
    texts = [
        " ".join([*filler(1, 5), *mit[:50], *filler(2, 60), *mit[50:90], *filler(3, 200), *mit[-30:]]),
        " ".join([*mit[20:60], *APACHE_HEADER.split()[20:60], "under the ISC License"]),
    ]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(m.license, m.start, m.whole) for m in r.matches] for r in license_matches(rows).collect()}
    assert [name for name, _, _ in found[0]] == ["MIT"] * 3 and [name for name, _, _ in found[1]] == ["MIT", "Apache-2.0", "ISC"]
    assert found[0][0][1] == 5 and [whole for _, _, whole in found[1]] == [False, False, True]


def test_texts_too_short_for_a_fingerprint_are_refused():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseIndex([("X", "two words")], 0.9)


def test_banded_alignment_scores_like_a_full_table():
    draw = np.random.default_rng(5)
    for _ in range(60):
        text = draw.integers(0, 6, 25).astype(np.uint64)
        words = draw.integers(0, 6, 30).astype(np.uint64)
        table = np.zeros((26, 31), dtype=int)
        for i in range(1, 26):
            for j in range(1, 31):
                step = 2 if text[i - 1] == words[j - 1] else -3
                table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] - 3, table[i, j - 1] - 3)
        whole = np.array([0]), np.array([0]), np.array([30])
        score, agreed, start, end = align(text, words, *whole, half=40)
        assert score[0] == table.max()
        assert 0 <= start[0] <= end[0] < 30 and agreed[0] <= end[0] - start[0] + 1
