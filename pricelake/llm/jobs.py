"""Each operator applied to the tables of a folder.

The folder holds the Parquet tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Every job reads its
whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import near_duplicates, packing, sharding, top_k, toxicity, warc
from pricelake.llm.decontamination import benchmark_matches, words_hit
from pricelake.llm.filter_audit import filter_interactions, repeats_earlier, text_failures
from pricelake.llm.language_model import score_texts
from pricelake.llm.licenses import license_matches
from pricelake.llm.line_index import LineIndex
from pricelake.llm.pseudonyms import pseudonymised
from pricelake.llm.scratch import new_folder, split_join, written
from pricelake.llm.vector_codes import vector_codes
from pricelake.storage import ship_package

#: Session setting with the secret key of pseudonyms.
KEY_SETTING = "spark.pricelake.pseudonymKey"


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A table of the folder ``source``, whose tasks can import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The part of the data that an id belongs to, from 0, by its checksum."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session's settings. Without one, anybody can undo the pseudonyms."""
    return spark.conf.get(KEY_SETTING, "public key for trials")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The 20 embeddings with the highest inner products for every twentieth embedding.

    Components are taken as whole 64ths, rounded down, which makes scores exact.
    """
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64)))
    vectors = table(spark, source, "embeddings").select("vec_id", steps.alias("embedding"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0)


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    changed = pseudonymised(F.col("text"), pseudonym_key(spark))
    return table(spark, source, "documents").select("doc_id", changed.alias("changed")).select("doc_id", "changed.*")


def stated_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The licenses that every document states, with their places."""
    return license_matches(table(spark, source, "documents"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, alike in length, language and source."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    dimensions = {
        "length": F.log2(size.cast("double")),
        "language": F.crc32(F.col("lang").cast("binary")),
        "source": F.crc32(F.col("source").cast("binary")),
    }
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    shards = sharding.kd_shards(table(spark, source, "documents"), dimensions, size, keep={"text_crc32": text_crc32})
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """What web archives written from all pages hold, read back record by record."""
    archive = new_folder(spark, "archive")
    warc.write_pages(table(spark, source, "pages"), archive, segment_bytes=1 << 14)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = warc.reassembled(warc.read_records(spark, archive))
    payload = F.col("payload")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length(payload), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    documents = table(spark, source, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, source, "labels").where(fold("doc_id", 5) != 0))
    score = toxicity.toxicity_score(model, F.col("text"), spark)
    return (
        documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def document_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """log10 probabilities of all documents; a seventh of them is held out."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(table(spark, source, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where the tokens of all documents lie in packed sequences of 2048."""
    documents = table(spark, source, "documents")
    pieces = packing.token_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.packed(pieces, documents.count())


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words they cover."""
    found = benchmark_matches(table(spark, source, "documents"), table(spark, source, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-duplicates of every document, by runs of four words."""
    return near_duplicates.near_duplicates(table(spark, source, "documents"), shingle_words=4)


def interacting_filters(spark: SparkSession, source: str) -> DataFrame:
    """What five filters remove in every order, for each source of the documents.

    Filters A to D look at one text, E at texts that a smaller id has too. Labels
    tell how many good and toxic documents each step loses.
    """
    documents, labels = table(spark, source, "documents"), table(spark, source, "labels")
    text = F.col("text")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        *[fails.alias(name) for name, fails in text_failures(text).items()],
        F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256).alias("digest"),
    )
    marked = written(rows, "failures").join(marks, "doc_id", "left")
    failing = repeats_earlier(marked, "digest", "doc_id").withColumnRenamed("repeats", "E")
    return filter_interactions(failing, "part", list("ABCDE"), ["good", "toxic"])


def coded_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Codes of all embeddings in eight parts of 16 entries, with their errors.

    Components are taken as whole 4096ths, rounded down. Errors are also added up
    over the embeddings of a label.
    """
    embeddings = table(spark, source, "embeddings")
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 4096)))
    key = F.struct("vec_id", F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label"))
    codes, books = vector_codes(embeddings.select(key.alias("vec_id"), steps.alias("embedding")))
    numbers = ",".join(str(n) for book in books for n in book.ravel().tolist())
    errors = codes.groupBy("vec_id.label").agg(F.try_sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = codes.select("vec_id.*", code.alias("code"), "error")
    return split_join(rows, errors, "label").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256")
    )


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document after the loss of lines that one with a smaller id holds."""
    documents = table(spark, source, "documents")
    index = LineIndex(spark, new_folder(spark, "line-index"))
    index.insert(documents)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return index.cleaned(documents).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
