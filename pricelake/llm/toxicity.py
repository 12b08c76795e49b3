"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are similar if they share subsequences of three characters, also with
a few others in between, so an insult stays close to its inflected, gapped and
padded forms. The machine works on the kernel's similarities to landmark words
(the Nyström method). Its decision function is linear in the subsequences, so it
becomes one table of weights, and a word's margin is a sum over that table.

A document is as toxic as its most toxic word. Words learn from the labels of
the documents that hold them: a word counts as toxic by the share of toxic
documents it is in, and as clean by the share of clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.scratch import written
from pricelake.llm.words import SPACED, pieces

SYMBOLS = 40
#: Distances of the second and third character from the first, and the weight of such a subsequence.
SPANS = [(a, b, 0.6 ** (b - 2)) for b in (2, 3, 4) for a in range(1, b)]
#: A word's subsequences are divided by their total weight to this power.
POWER = 0.5
LANDMARKS = 160
#: At most so many labelled documents of either class, and so many of their words, are learned from.
TRAINING_DOCUMENTS, TRAINING_WORDS = 3000, 20_000
#: A clean share taken for toxic weighs so many times as much as an equal toxic share taken for clean.
FALSE_ALARM_COST = 3.0


def _symbols() -> np.ndarray:
    """Space 0, letters 1-26, digits 27, bytes of other letters 28-39, punctuation -1."""
    table = np.full(256, -1, dtype=np.int64)
    table[0x20] = 0
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = 27
    table[0x80:] = 28 + np.arange(0x80) % 12
    return table


_SYMBOLS = _symbols()


def subsequences(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Word, number and weight of every subsequence in a text, and the number of words.

    Words lie between spaces, which count as their first and last characters.
    Punctuation is passed over, single characters in a row are one word, and a
    character counts at most twice in a row.
    """
    codes = _SYMBOLS[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    space = codes == 0
    around = np.concatenate([[True] * 2, space, [True] * 2])
    near = np.concatenate([[True], space, [True]])
    spelled = space & around[:-4] & around[4:] & ~near[:-2] & ~near[2:]
    codes = codes[~spelled & (codes >= 0)]
    codes = codes[np.append([True] * 2, (codes[2:] != codes[1:-1]) | (codes[1:-1] != codes[:-2]))]
    gaps = np.flatnonzero(codes == 0)
    word = np.cumsum(codes == 0) - 1
    end = np.append(gaps[1:], len(codes) - 1)[word]
    words, numbers, weights = [], [], []
    for a, b, weight in SPANS:
        first = np.flatnonzero(np.arange(len(codes)) + b <= end)
        words.append(word[first])
        numbers.append((codes[first] * SYMBOLS + codes[first + a]) * SYMBOLS + codes[first + b])
        weights.append(np.full(len(first), weight))
    return np.concatenate(words), np.concatenate(numbers), np.concatenate(weights), len(gaps)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of subsequences, and the logistic curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: bytes) -> float:
        """The largest margin of a word of ``text``."""
        words, numbers, weights, n = subsequences(text)
        sums = np.bincount(words, self.weights[numbers] * weights, n)
        norms = np.maximum(np.bincount(words, weights, n), 1e-9) ** POWER
        return float((sums / norms).max() + self.bias)

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """The margin of each whole text."""
        found = np.full(len(texts), -np.inf)
        for number, piece in pieces(texts, SPACED):
            found[number] = max(found[number], self.margin(piece))
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -50, 50)))


def _columns(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the subsequences that occur in some words, one column for each word.

    Also returns the row of every subsequence; all that do not occur share the
    last row, which is zero.
    """
    found = [subsequences(word.encode("utf-8", "surrogatepass"))[1:3] for word in words]
    used = np.unique(np.concatenate([numbers for numbers, _ in found]))
    places = np.full(SYMBOLS**3, len(used))
    places[used] = np.arange(len(used))
    columns = np.zeros((len(used) + 1, len(words)), dtype=np.float32)
    for i, (numbers, weights) in enumerate(found):
        np.add.at(columns[:, i], places[numbers], weights / max(weights.sum(), 1e-9) ** POWER)
    return columns, places


def _kernel_rows(words: list[str], columns: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Similarities of words to the words of some columns."""
    rows = np.zeros((len(words), columns.shape[1]))
    for i, word in enumerate(words):
        _, numbers, weights, _ = subsequences(word.encode("utf-8", "surrogatepass"))
        rows[i] = weights @ columns[places[numbers]] / max(weights.sum(), 1e-9) ** POWER
    return rows


def _landmarks(columns: np.ndarray, count: int) -> list[int]:
    """Columns that span the others best: each is the one explained least so far."""
    left = (columns.T @ columns).astype(np.float64)
    chosen = []
    while len(chosen) < min(count, len(left)):
        spread = np.diag(left).copy()
        best = int(spread.argmax())
        if spread[best] < 1e-3:
            break
        chosen.append(best)
        left -= np.outer(left[:, best], left[best]) / spread[best]
    return chosen


def _support_vector_machine(rows: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights that minimise squared hinge losses, by Newton steps; the last is the bias.

    Each row counts as toxic and as clean, at a cost of its own for either.
    """
    rows = np.column_stack([rows, np.ones(len(rows))])
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        margins = rows @ weights
        low, high = toxic * (margins < 1), clean * (margins > -1)
        new = np.linalg.solve(ridge + (rows * (low + high)[:, None]).T @ rows, (low - high) @ rows)
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def fit_words(words: list[str], toxic: np.ndarray, clean: np.ndarray, cost: float = 400.0) -> ToxicityModel:
    """Learns from words and the shares of toxic and clean documents they are in."""
    lead = np.argsort(clean - toxic, kind="stable")
    columns, places = _columns([words[i] for i in dict.fromkeys([*lead[: 3 * LANDMARKS], *lead[-LANDMARKS:]])])
    columns = columns[:, _landmarks(columns, LANDMARKS)]
    own = (columns.T @ columns).astype(np.float64)
    values, vectors = np.linalg.eigh(own + 1e-6 * np.eye(len(own)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    found = _support_vector_machine(_kernel_rows(words, columns, places) @ whiten, cost * toxic, cost * clean)
    return ToxicityModel((columns @ (whiten @ found[:-1]))[places], float(found[-1]))


def _calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fits the logistic curve; the classes count by their costs, whatever their sizes."""
    costs = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 * FALSE_ALARM_COST / max((~toxic).sum(), 1))
    rows = np.column_stack([margins, np.ones(len(margins))])
    found = np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(rows @ found, -50, 50)))
        slope = rows.T @ (costs * (toxic - share)) - 1e-3 * found * [1, 0]
        curve = (rows * (costs * share * (1 - share))[:, None]).T @ rows + np.diag([1e-3, 1e-6])
        found = found + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return ToxicityModel(model.weights, model.bias, max(float(found[0]), 0.0), float(found[1]))


def _word_shares(texts: DataFrame, documents: dict[int, int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of a sample that most documents of a class hold, and their shares of both."""
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[ \t\n\x0B\f\r]+"))).alias("word")
    shares = [
        (F.count_if(F.col("toxic") == label) / max(documents.get(label, 0), 1)).alias(name)
        for label, name in ((1, "toxic_share"), (0, "clean_share"))
    ]
    rows = (
        texts.select("toxic", words)
        .where("word <> '' and length(word) < 64")
        .groupBy("word")
        .agg(*shares)
        .orderBy(F.desc(F.greatest("toxic_share", "clean_share")), "word")
        .limit(TRAINING_WORDS)
        .toArrow()
    )
    return rows["word"].to_pylist(), rows["toxic_share"].to_numpy(), rows["clean_share"].to_numpy()


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learns from documents whose ``labels`` (id and ``toxic``, 1 or 0) are known.

    Of either class at most ``TRAINING_DOCUMENTS``, chosen by a hash of their id,
    are learned from, so the model costs the same for any corpus; other labels
    and documents without a label are left out. If a class is missing, the model
    gives every text the same score: 0, or 1 if all labels are toxic.
    """
    known = labels.where("toxic in (0, 1)").select(F.col(id_column).alias("id"), "toxic").distinct()
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS) for label in (0, 1)]
    sample = written(chosen[0].union(chosen[1]), "labels")
    counts = {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(SYMBOLS**3), 0.0, 0.0, 50.0 if 1 in counts else -50.0)
    # The sample has a fixed bound, so it is small enough to send everywhere.
    own = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = written(own.join(F.broadcast(sample), "id"), "labelled")
    model = fit_words(*_word_shares(texts, counts))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.margins(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["toxic", "margin"])

    rows = texts.select("toxic", "text").mapInArrow(margins, "toxic int, margin double").toArrow()
    return _calibrated(model, rows["margin"].to_numpy(), rows["toxic"].to_numpy() == 1)


def toxicity_score(model: ToxicityModel, text: Column, spark: SparkSession) -> Column:
    """The score of a text from 0 to 1; higher means more likely toxic.

    Whole texts are scored, whatever their length. A null, empty or blank text
    gets the score of a text in which nothing is toxic.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()))

    return score(text)
