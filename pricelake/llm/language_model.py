"""Log probabilities of whole texts under a language model of the corpus.

A text is spelled in the subwords of a public tokenizer, and a small causal
self-attention model gives each subword's probability after those before it. The
weights start from a bounded number of windows; then every partition learns from all
windows of its texts with a copy of the model, and the copies are joined. Plain word counts give a second score to compare with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.attention import BATCH, STRIDE, WINDOW, Attention, Learner, untrained, windows_of
from pricelake.llm.packing import encoder, vocabulary
from pricelake.llm.scratch import written
from pricelake.llm.words import CHUNK_BYTES, SPACED

#: So many frequent words are sent to all tasks with their counts; others are joined.
LEXICON_WORDS = 1 << 18
CACHED_WORDS = 200_000
#: Texts are cut into runs of at most so many words.
RUN_WORDS = 512
#: The starting weights come from at most so many windows of one in so many runs, in so many batches.
FIRST_WINDOWS, FIRST_SHARE, FIRST_BATCHES = 60_000, 4, 2500
FIRST_RATE, LATER_RATE = 0.015, 0.002


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, and an empty one for its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(SPACED).split(), b""]


class Speller:
    """Subword ids of words, as 32-bit numbers; the empty word is the end of a text."""

    def __init__(self, ranks: bytes) -> None:
        self._encoder = encoder(ranks)
        self.end = self._encoder.size - 1
        self._known: dict[bytes, bytes] = {}

    def word(self, word: bytes) -> bytes:
        found = self._known.get(word)
        if found is None:
            found = self._encoder.whole(" " + word.decode("utf-8", "replace")) if word else np.int32(self.end).tobytes()
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            if len(word) < 64:
                self._known[word] = found
        return found

    def text(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.word, words)), dtype=np.int32)


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each word (``word``, ``n``) stands in the texts; a text's end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, size = Counter(), 0
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                size += len(text.as_py() or "")
                if size > 8 * CHUNK_BYTES:
                    yield _counted(counts)
                    counts, size = Counter(), 0
            yield _counted(counts)

    return (
        documents.select(text_column).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
    )


def count_subwords(counts: DataFrame, ranks: bytes) -> np.ndarray:
    """How often each subword id stands in all texts, from the counts of their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, held = Speller(ranks), np.zeros(encoder(ranks).size, dtype=np.int64)
        for batch in batches:
            spelled = [speller.word(word) for word in batch.column(0).to_pylist()]
            times = np.repeat(batch.column(1).to_numpy(), [len(ids) // 4 for ids in spelled])
            np.add.at(held, np.frombuffer(b"".join(spelled), dtype=np.int32), times)
        ids = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(held[ids])], names=["id", "n"])

    found = counts.select("word", "n").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(encoder(ranks).size)
    sums[found["id"].to_numpy()] = found["n"].to_numpy()
    return sums


def training_windows(texts: DataFrame, ranks: bytes, share: int = 1) -> DataFrame:
    """Windows of all texts (``ids``), and how many ids each is to predict (``n``).

    With a ``share``, only those of one in so many runs of words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, number, rows, sizes = Speller(ranks), 0, [], []
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                for at in range(0, len(words), RUN_WORDS):
                    number += 1
                    if number % share == 1 % share:
                        units, known = windows_of(speller.text(words[at : at + RUN_WORDS]), speller.end)
                        rows += [row.tobytes() for row in units]
                        sizes += known.sum(axis=1).tolist()
                    if len(rows) >= 1 << 14:
                        yield _windows(rows, sizes)
                        rows, sizes = [], []
        yield _windows(rows, sizes)

    return texts.mapInArrow(cut, "ids binary, n long")


def _windows(rows: list[bytes], sizes: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(sizes, pa.int64())], names=["ids", "n"])


def _batch(ids: pa.Array, sizes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    units = np.frombuffer(b"".join(ids.to_pylist()), dtype=np.int32).reshape(-1, WINDOW)
    return units, np.arange(STRIDE) < sizes.to_numpy()[:, None]


def first_model(windows: DataFrame, overall: np.ndarray) -> Attention:
    """A model to start from, learned from a bounded number of windows, chosen by hash."""
    rows = windows.orderBy(F.xxhash64("ids"), "ids", "n").limit(FIRST_WINDOWS).toArrow()
    learner = Learner(untrained(overall), FIRST_RATE)
    if len(rows):
        units, known = _batch(rows["ids"], rows["n"])
        draw = np.random.default_rng(5)
        for step in range(FIRST_BATCHES):
            chosen = draw.integers(0, len(units), BATCH)
            learner.learn(units[chosen], known[chosen], 1 - step / FIRST_BATCHES)
    return learner.model()


def improved(model: Attention, windows: DataFrame) -> Attention:
    """Every partition improves a copy of the model on all its windows; the copies are joined.

    What topics explained is summed over all windows, and replaces what the model held. Weights are averaged: an id's own by how many
    batches had the id, the others by the number of batches.
    """
    start = windows.sparkSession.sparkContext.broadcast(model)
    shared = [name for name in model.weights if name != "embed"]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(start.value, LATER_RATE)
        for batch in batches:
            units, known = _batch(batch.column(0), batch.column(1))
            for at in range(0, len(units), BATCH):
                learner.learn(units[at : at + BATCH], known[at : at + BATCH])
        ids = np.flatnonzero(learner.used)
        if len(ids):
            own = np.concatenate([learner.weights["embed"][ids] * learner.used[ids, None], learner.held[ids]], axis=1)
            rest = np.concatenate([learner.weights[name].ravel() for name in shared]) * learner.step
            rows = [row.astype(np.float32).tobytes() for row in [*own, rest]]
            yield _rows([*ids.tolist(), -1], [*learner.used[ids].tolist(), learner.step], rows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, times = {}, Counter()
        for batch in batches:
            for key, n, row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                times[key] += n
                sums[key] = sums.get(key, 0) + np.frombuffer(row, dtype=np.float32)
        yield _rows(list(sums), [times[key] for key in sums], [row.tobytes() for row in sums.values()])

    schema = "id long, n long, row binary"
    found = windows.mapInArrow(learn, schema).repartition("id").mapInArrow(add, schema).toArrow()
    if not len(found):
        return model
    weights, held = {name: w.copy() for name, w in model.weights.items()}, np.zeros_like(model.held)
    width = weights["embed"].shape[1]
    for key, n, row in zip(*(found[name].to_pylist() for name in ("id", "n", "row")), strict=True):
        values = np.frombuffer(row, dtype=np.float32)
        if key >= 0:
            weights["embed"][key] = values[:width] / n
            held[key] += values[width:]
            continue
        for name in shared:
            size = weights[name].size
            weights[name] = (values[:size] / np.float32(n)).reshape(weights[name].shape)
            values = values[size:]
    return Attention(weights, model.overall, held)


def _rows(ids: list[int], times: list[int], rows: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(times, pa.int64()), pa.array(rows, pa.binary())], names=["id", "n", "row"]
    )


def fit_language_model(texts: DataFrame, counts: DataFrame, ranks: bytes) -> Attention:
    """Learns the attention model from texts (one column) and the counts of their words.

    Null texts count as empty. Without any text the model still gives every text a
    probability.
    """
    overall = count_subwords(counts, ranks) + 0.5
    start = first_model(training_windows(texts, ranks, FIRST_SHARE), (overall / overall.sum()).astype(np.float32))
    return improved(start, training_windows(texts, ranks))


def score_texts(
    documents: DataFrame, is_training: Column, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Scores every whole text under a model learned from the rows that ``is_training`` marks.

    Returns one row per document: the id, ``n_tokens`` (words and one end),
    ``n_known`` (those that training texts hold), ``train_tokens`` (all tokens of
    the training texts), ``base_score`` (log10 of the text's probability by
    add-one word counts) and ``score`` (by the attention model).

    A null text counts as empty and has one token, its end. Rows that repeat an
    id are scored each. An empty table gives no rows; without training rows
    ``train_tokens`` is 0. Other columns are not read.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(is_training, F.lit(False)).alias("learn")
    )
    training = rows.where("learn")
    counts = written(count_words(training), "words")
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = totals[0] or 0, totals[1]
    ranks = vocabulary(tokenizer_file)
    context = documents.sparkSession.sparkContext
    model = context.broadcast(fit_language_model(training.select("text"), counts, ranks))
    common = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(LEXICON_WORDS).toArrow()
    lexicon = context.broadcast(dict(zip(common["word"].to_pylist(), np.log10(common["n"].to_numpy() + 1.0).tolist(), strict=True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(ranks)
        for batch in batches:
            found, size, start = [], 0, 0
            for i, text in enumerate(batch.column(1), start=1):
                found.append(words_of(text.as_py()))
                size += len(found[-1])
                if size > CHUNK_BYTES // 8 or i == len(batch):
                    scores = model.value.log_probabilities([speller.text(words) for words in found], speller.end)
                    yield _scored(batch.column(0).slice(start, i - start), found, lexicon.value, scores)
                    found, size, start = [], 0, i

    scored = written(
        rows.select("id", "text")
        .mapInArrow(score, "id long, n_tokens long, n_common long, common double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    )
    norm = float(np.log10(tokens + distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        "score",
    )


def _scored(ids: pa.Array, texts: list[list[bytes]], lexicon: dict[bytes, float], scores: np.ndarray) -> pa.RecordBatch:
    rare = [[word for word in words if word not in lexicon] for words in texts]
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array([len(words) for words in texts], pa.int64()),
            pa.array([len(words) - len(r) for words, r in zip(texts, rare, strict=True)], pa.int64()),
            pa.array([sum([lexicon.get(word, 0.0) for word in words]) for words in texts], pa.float64()),
            pa.array(scores, pa.float64()),
            pa.array(rare, pa.list_(pa.binary())),
        ],
        names=["id", "n_tokens", "n_common", "common", "score", "rare"],
    )
