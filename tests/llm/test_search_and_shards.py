"""Top-k search, shards, packing and archives against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import jobs, packing, sharding, top_k, warc


def test_top_k_equals_all_inner_products(spark):
    draw = np.random.default_rng(1)
    points = {i: draw.integers(-9, 9, 6).tolist() for i in range(120)}
    points |= {200 + i: points[0] for i in range(8)}
    odd = [(300, None), (301, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (302, [])]
    rows = spark.createDataFrame([*points.items(), *odd], "vec_id long, embedding array<long>")
    found = top_k.top_k(rows.withColumn("score", F.lit("clash")), F.col("vec_id") % 20 == 0, k=5).collect()
    for query in (i for i in points if i % 20 == 0):
        scores = sorted((-int(np.dot(points[query], p)), i) for i, p in points.items() if i != query)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(n, i, -s) for n, (s, i) in enumerate(scores, start=1)]


def test_scores_of_large_components_are_exact(spark, scratch):
    draw = np.random.default_rng(3)
    vectors = [(i, (draw.normal(size=8) * 10.0 ** (i % 7)).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(7, vectors[20][1]), (400, [40000.0] * 8), (401, None), (402, [float("nan")] * 8), (403, [1e30] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.nearest_embeddings(spark, scratch).collect()
    whole = [(i, [min(int(np.floor(np.float64(x) * 64)), 2**63 - 1) for x in v]) for i, v in vectors if v and np.isfinite(v).all()]
    for query, own in [(i, v) for i, v in whole if i % 20 == 0 and i != 400]:
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, v in whole if i != query)[:20]
        rows = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert rows == [(n, i, min(-s, 2**63 - 1)) for n, (s, i) in enumerate(scores, start=1)]


def test_few_documents_are_shared_out_evenly(spark, scratch):
    draw = np.random.default_rng(6)
    rows = [(i, "é" * int(draw.integers(0, 3000)), "de" if i % 3 else None, "ab"[i % 2]) for i in range(240)]
    rows += [(500, None, "fr", "a"), (500, None, "fr", "a"), (501, "x" * 60_000, "fr", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.document_shards(spark, scratch).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted(
        (i, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for i, text, _, _ in rows
    )
    totals, slots = Counter(), {}
    for r in found:
        totals[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # One document is larger than a shard should be; the others share what is left.
    rest = sorted(totals.values())[:-1]
    assert len(totals) == 24 and max(rest) - min(rest) < 100


def test_cells_are_cut_where_their_documents_differ(spark):
    rows = spark.range(4000).select("id", F.lit(1).alias("size"), (F.col("id") % 2 * 100).alias("x"), (F.col("id") / 40).alias("y"))
    shards = sharding.kd_shards(rows, {"x": F.col("x"), "y": F.col("y")}, F.col("size"), shards=8, id_column="id")
    spans = shards.groupBy("shard").agg(F.countDistinct(F.col("id") % 2), F.max("id") - F.min("id")).collect()
    assert all(sides == 1 and span < 1100 for _, sides, span in spans)


def test_shards_have_equal_bytes_even_if_metadata_is_equal(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 50 + 1).alias("size"), F.when(F.col("id") < 2000, 7).alias("x"))
    shards = sharding.kd_shards(rows, {"x": F.col("x")}, F.col("size"), shards=6, id_column="id")
    sizes = {}
    for row in shards.collect():
        sizes.setdefault(row["shard"], []).append((row["slot"], row["size"]))
    totals = [sum(size for _, size in own) for own in sizes.values()]
    assert len(sizes) == 6 and max(totals) - min(totals) <= 150
    assert all(sorted(slot for slot, _ in own) == list(range(len(own))) for own in sizes.values())
    assert sharding.kd_shards(rows.limit(0), {"x": F.col("x")}, F.col("size"), id_column="id").count() == 0


def test_packed_pieces_are_whole_documents(spark):
    texts = ["", None, " ", "two  spaces and\n lines ", "it's a <|endoftext|> sign", "süß señor 123 !?", "word " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.packed(packing.token_pieces(rows, capacity=256), len(texts), capacity=256).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for number, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 256


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é\r\n\r\n</p>" * 900
    pages = [(1, "http://a", long), (2, None, long), (3, "x\ny", ""), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_pages(rows, f"{scratch}/archive", segment_bytes=1000)
    records = warc.read_records(spark, f"{scratch}/archive")
    found = {r.record_id: r for r in warc.reassembled(records).collect()}
    assert len(found) == 6
    for number, _, html in pages:
        record, payload = found[f"<urn:page:{number}>"], (html or "").encode()
        assert record.complete and record.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        assert record.record_type == ("revisit" if number == 2 else "response")
        assert record.payload is None if number == 2 else bytes(record.payload) == payload
    cut = warc.reassembled(records.where("segment_number is null or segment_number <> '3'"))
    assert [r.record_id for r in cut.where("not complete").collect()] == ["<urn:page:1>"]


def test_broken_transfer_framing_is_recognised():
    assert warc.unchunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    assert warc.unchunked(b"5\r\nab\r\n0\r\n\r\n") is None
    assert warc.unchunked(b"zz\r\n") is None
