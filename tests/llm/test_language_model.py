"""The attention model against plain loops, and its scores of texts it has not seen."""

import math

import numpy as np
from pyspark.sql import functions as F

from pricelake.llm import attention
from pricelake.llm.language_model import count_subwords, count_words, fit_language_model, score_texts
from pricelake.llm.packing import vocabulary


def plain_chance(model, before, following):
    """The probability of one id after those of its window, one position at a time."""
    w = {name: value.astype(np.float64) for name, value in model.weights.items()}
    x = [w["embed"][unit] + w["place"][i] for i, unit in enumerate(before)]
    heed = np.array([math.exp(x[-1] @ w["match"] @ other / attention.WIDTH**0.5) for other in x])
    seen = sum(h * other for h, other in zip(heed / heed.sum(), x, strict=True))
    hidden = np.tanh(x[-1] @ w["own"] + x[-2] @ w["last"] + seen @ w["seen"])
    gates = np.exp(hidden @ w["gate"] + w["bias"])
    return float(gates @ model.chances()[following] / gates.sum())


def test_batches_of_windows_equal_plain_attention():
    size, end = 50, 49
    draw = np.random.default_rng(0)
    model = attention.untrained(np.full(size, 1 / size, dtype=np.float32))
    texts = [draw.integers(0, size, n).astype(np.int32) for n in (1, 47, 48, 49, 130)] + [np.empty(0, dtype=np.int32)]
    found = model.log_probabilities(texts, end)
    for text, score in zip(texts, found, strict=True):
        padded, expected = [end] * attention.OVERLAP + text.tolist(), 0.0
        for i in range(len(text)):
            begin = i - i % attention.STRIDE
            expected += math.log10(plain_chance(model, padded[begin : attention.OVERLAP + i], int(text[i])))
        assert abs(score - expected) < 1e-3 * max(1, len(text))
    assert np.allclose(model.chances().sum(axis=0), 1, atol=1e-4)


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    weights = {name: value.astype(np.float64) for name, value in attention.initial(20).items()}
    units = draw.integers(0, 20, (2, attention.WINDOW))
    slope = draw.normal(size=(2, attention.STRIDE, attention.TOPICS))

    def loss():
        gates, found = attention.topic_weights(weights, units)
        return float((np.log(gates) * slope).sum()), gates, found

    _, gates, found = loss()
    changes = attention.gradients(weights, found, slope - gates * slope.sum(axis=-1, keepdims=True))
    embed = np.zeros_like(weights["embed"])
    np.add.at(embed, units, changes["embed"])
    for name, change in (changes | {"embed": embed}).items():
        at = np.unravel_index(np.abs(change).argmax(), change.shape)
        kept = weights[name][at]
        weights[name][at] = kept + 1e-5
        above = loss()[0]
        weights[name][at] = kept - 1e-5
        below = loss()[0]
        weights[name][at] = kept
        assert abs((above - below) / 2e-5 - change[at]) < 1e-3 * abs(change[at]) + 1e-4


def test_texts_in_a_known_order_are_likelier(spark):
    # Made-up sentences: each word has one follower, which word counts cannot tell.
    ring = ["red", "cat", "runs", "home", "and", "then", "sleeps", "well"]
    run = lambda start, n: " ".join(ring[(start + i) % 8] for i in range(n))
    rows = [(i, run(i, 40 + i % 9)) for i in range(300)]
    rows += [(1000, run(3, 64)), (1001, " ".join(sorted(run(3, 64).split()))), (1002, None), (1003, ""), (1003, ""), (1004, "new " * 5000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    found = score_texts(table, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()
    scores = {r.doc_id: r.score for r in found}
    known = next(r for r in found if r.doc_id == 1000)
    assert len(found) == 6 and all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert scores[1000] > known.base_score / 2 and scores[1000] > scores[1001] + 20
    assert scores[1002] == scores[1003] and scores[1004] < scores[1000]


def test_the_model_learns_from_every_subword(spark):
    texts = [(" ".join(f"item{i * k % 89}" for i in range(3000)),) for k in range(1, 9)] + [("short one",), (None,)]
    table, ranks = spark.createDataFrame(texts, "text string"), vocabulary(None)
    counts = count_words(table)
    learned = fit_language_model(table, counts, ranks).held.sum(dtype=np.float64)
    assert math.isclose(learned, count_subwords(counts, ranks).sum(), rel_tol=1e-4)


def test_an_empty_table_gives_no_scores(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(table, F.lit(True)).count() == 0
