"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
documents that repeat a benchmark go, personal values get pseudonyms, and the
rest is packed into token sequences. Each stage is written and read again by the
next, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.decontamination import benchmark_matches
from pricelake.llm.jobs import pseudonym_key, table
from pricelake.llm.near_duplicates import near_duplicates
from pricelake.llm.packing import packed, token_pieces
from pricelake.llm.pseudonyms import pseudonymised
from pricelake.llm.scratch import written
from pricelake.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a toxicity score below one half; null and empty texts stay."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, docs["text"], spark) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near-duplicates.

    Documents without words or without an id stay. Rows that repeat an id stay or
    go together.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that repeat no ten words in a row of a benchmark item."""
    found = benchmark_matches(docs, table(spark, sf_dir, "benchmark"))
    dropped = found.where(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal values in the texts and counts characters anew where a text changed."""
    changed = docs.select(F.struct("*").alias("row"), pseudonymised(docs["text"], pseudonym_key(spark)).alias("changed"))
    columns = {name: F.col("row")[name] for name in docs.columns} | {"text": F.col("changed.text")}
    if "n_chars" in columns:
        size = F.length("changed.text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("changed.values") > 0, size).otherwise(columns["n_chars"])
    return changed.select([column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048: one row per piece of a document, with its ids and place."""
    return packed(token_pieces(docs), docs.count())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_values", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
