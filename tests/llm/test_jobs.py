"""The corpus jobs and the whole pipeline on small tables with odd rows.

All texts, insults and personal values are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricelake.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"
PAGES = "page_id long, url string, html string, record_type string"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


def store(spark, folder: str, tables: dict) -> None:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def documents(texts: list[tuple]) -> tuple[list, str]:
    """Rows of documents, with columns whose names clash with those of results."""
    return [(i, text, "en", "web", len(text or ""), "clash", "clash") for i, text in texts], DOCUMENTS


TEXTS = [(i, sentence(i, 40)) for i in range(30)] + [
    (30, None), (31, ""), (32, " \n"), (33, sentence(3, 40)), (34, sentence(90, 12) + " grumblor"), (34, sentence(90, 12) + " grumblor"),
    (35, "word " * 150_000 + sentence(50, 15)), (36, sentence(51, 5)), (37, sentence(50, 9)),
]
ITEMS = [(1, sentence(50, 15)), (2, sentence(51, 5).upper()), (3, None), (4, "")]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """A folder with odd tables and one with empty tables."""
    labels = [(i, 1, int(i == 34)) for i in range(36)] + [(99, None, None)]
    pages = [(1, "u", "a" * 100, "x"), (2, "u", "a" * 100, "x"), (3, None, None, "x"), (4, "u", "a", "x"), (5, "u", "a", "x"), (6, "u", "ü\r\n" * 60_000, "x")]
    tables = {
        "documents": documents(TEXTS), "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id long, text string"), "pages": (pages, PAGES),
        "embeddings": ([(i, [i / 9, -i / 7], None) for i in range(9)], "vec_id long, embedding array<float>, label int"),
    }
    found = {name: str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")}
    store(spark, found["odd"], tables)
    store(spark, found["empty"], {name: ([], schema) for name, (_, schema) in tables.items()})
    return found


@pytest.mark.parametrize("name", [
    "nearest_embeddings", "pseudonymised_documents", "stated_licenses", "document_shards", "archived_pages", "toxicity_scores",
    "document_probabilities", "packed_documents", "benchmark_contamination", "near_duplicate_groups", "coded_embeddings",
    "documents_without_repeated_lines",
])
def test_empty_tables_give_empty_results(spark, folders, name):
    assert getattr(jobs, name)(spark, folders["empty"]).count() == 0


def test_every_document_gets_a_score_and_its_place(spark, folders):
    ids = Counter(i for i, _ in TEXTS)
    toxicity = jobs.toxicity_scores(spark, folders["odd"]).collect()
    assert Counter(r.doc_id for r in toxicity) == ids and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in toxicity)
    tokens = Counter()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in jobs.packed_documents(spark, folders["odd"]).collect():
        tokens[r.doc_id] += r.length
    assert tokens == Counter({i: ids[i] * (len(reference.encode(text or "", add_special_tokens=False).ids) + 1) for i, text in TEXTS})


def test_benchmark_words_equal_a_search_for_every_window(spark, folders):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folders["odd"]).collect()}
    for i, text in TEXTS:
        own, hit, items = split(text), set(), []
        places = defaultdict(list)
        for at, word in enumerate(own):
            places[word].append(at)
        for item, words in ((item, split(text)) for item, text in ITEMS):
            size = min(10, len(words))
            windows = [words[at : at + size] for at in range(len(words) - size + 1)] if words else []
            starts = [at for window in windows for at in places[window[0]] if own[at : at + size] == window]
            hit |= {at + k for at in starts for k in range(size)}
            items += [str(item)] if starts else []
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(own), len(hit), len(items), digest, bool(hit))


def test_archived_pages_equal_their_payloads(spark, folders):
    found = {r.page_id: r for r in jobs.archived_pages(spark, folders["odd"]).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {1: 100, 2: 100, 3: 0, 4: 1, 5: 1, 6: 240_000}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type != "response"} == {2: ("revisit", 1)}
    assert found[6].payload_digest == hashlib.sha256(("ü\r\n" * 60_000).encode()).hexdigest()


def test_pipeline_keeps_clean_documents_and_hides_personal_values(spark, scratch):
    texts = [(i, sentence(i, 60)) for i in range(200)]
    toxic = {i for i in range(200) if i % 4 == 1}
    texts = [(i, f"{text} grumblor {text}" if i in toxic else text) for i, text in texts]
    item, mail = sentence(900, 30), "anna.berg@mail.example.com"
    texts += [(300, texts[0][1]), (301, texts[2][1] + " more"), (302, f"{sentence(7000, 20)} {item}"), (303, f"write to {mail} {sentence(7001, 9)}"), (304, None), (305, "")]
    labels = [(i, 1, int(i in toxic)) for i in range(160)]
    store(spark, scratch, {
        "documents": documents(texts), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": ([(1, item)], "item_id long, text string"),
    })
    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {i for i, _ in texts} - toxic - {300, 301, 302}
    assert {r.doc_id for r in pieces} == kept
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = lambda i: reference.decode(np.concatenate([np.frombuffer(r.ids, dtype="<u4")[: r.length] for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == i])[:-1].tolist())
    assert read(0) == texts[0][1]
    hidden = read(303)
    assert mail not in hidden and "@mail.example.com" in hidden
