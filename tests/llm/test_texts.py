"""Near-duplicates, benchmark passages, pseudonyms, toxicity and language model on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import hide_personal_values
from pricelake.llm import components, decontamination, pseudonyms, toxicity
from pricelake.llm.decontamination import benchmark_matches, words_hit
from pricelake.llm.language_model import score_texts
from pricelake.llm.near_duplicates import near_duplicates


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}
    assert {r.node: r.component for r in found.collect()} == expected


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    texts = [None, "", "  ", "one two", "One\ttwo", "one three"]
    for seed in range(4):
        base = words(seed, 90)
        for change in range(12):
            own = list(base)
            for place in random.Random(change).sample(range(90), change % 5):
                own[place] = f"new{change}"
            texts.append(" ".join(own))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(rows.withColumn("digest", F.lit(1))).collect()}
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_their_places(spark):
    item = words(1, 30)
    texts = [" ".join(words(2, 7) + item[5:17] + words(3, 4)), " ".join(item[:9]), None, "Tiny-ITEM!", ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, " ".join(item)), (2, "tiny item"), (3, None), (None, "x")]
    found = benchmark_matches(documents, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in found.withColumn("hit", words_hit(F.col("matches"))).collect()}
    assert [tuple(m) for m in rows[0].matches] == [(1, 7, 5, 12)] and rows[0].hit == 12
    assert [tuple(m) for m in rows[3].matches] == [(2, 0, 0, 2)]
    assert not rows[1].matches and not rows[2].matches and rows[2].n_words == 0


def test_rows_stay_apart_when_the_benchmark_comes_in_parts(spark, monkeypatch):
    items = [(i, " ".join(words(i, 12))) for i in range(6)]
    texts = [(1, items[0][1]), (1, items[3][1]), (None, items[5][1]), (None, None), (2, f"{items[1][1]} {items[4][1]}")]
    tables = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted((str(r.doc_id), r.n_words, sorted(map(tuple, r.matches))) for r in benchmark_matches(*tables).collect())
    at_once = found()
    monkeypatch.setattr(decontamination, "PART_BYTES", 100)
    assert found() == at_once and len(at_once) == len(texts)


def test_characters_are_counted_anew_where_a_text_changes(spark):
    # Made-up addresses.
    texts = [f"host {i}.{i}.{i}.{i} is up" for i in range(1, 20)] + ["nothing here", None]
    rows = [(i, text, len(text) if text else 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = hide_personal_values(spark, docs, "")
    assert found.dtypes == docs.dtypes
    assert all(r.n_chars == len(r.text or "") for r in found.collect())


def test_pseudonyms_keep_the_format_and_can_be_undone(spark):
    # Made-up personal values.
    values = ["a.b12@mail.example.com", "+1 (212) 555-0188", "4111 1111 1111 1111", "DE89370400440532013000",
              "2021-03-04", "123-45-6789", "10.20.30.40"]
    text = "see " + ", ".join(values) + " and 4111111111111111 but not 4111111111111112 or 2021-02-30."
    rows = spark.createDataFrame([(text,), (None,), ("",), ("nothing here",)], "text string")
    changed = rows.select("text", pseudonyms.pseudonymised(F.col("text"), "key").alias("new"))
    found = changed.select("text", "new.*").toDF("old", "text", "values").collect()
    assert found[0]["values"] == 8 and not any(value in found[0].text for value in values)
    assert "4111111111111112" in found[0].text and "2021-02-30" in found[0].text
    cards = re.findall(r"\b(?:\d{4} \d{4} \d{4} \d{4}|\d{16})\b", found[0].text)
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    assert [(r.text, r["values"]) for r in found[1:]] == [(None, 0), ("", 0), ("nothing here", 0)]
    back = spark.createDataFrame([(found[0].text,)], "text string").select(
        pseudonyms.pseudonymised(F.col("text"), "key", undo=True)["text"]
    )
    assert back.first()[0] == text


def test_card_and_account_numbers_are_found_beside_other_numbers(spark):
    # Made-up personal values.
    card, account = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    texts = [f"{card} 12/27", f"{card} 123", f"12 {card}", f"2027 {card} 2027 {card}.", f"{card} {card}", "3782 822463 10005 1234",
             f"12-{card.replace(' ', '-')}-12/27", f"{account} BIC", f"{account} {card}", f"+33 1 42 68 53 00 {card}"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select("text", pseudonyms.pseudonymised(F.col("text"), "key").alias("new")).select("text", "new.*").toDF("old", "text", "n").collect()
    assert [r.n for r in found] == [1, 1, 1, 2, 2, 1, 1, 1, 2, 2]
    for r in found:
        assert not any(value in r.text for value in (card, card.replace(" ", "-"), account, "822463", "42 68 53"))
        assert re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", r.old)
    new = found[0].text.removesuffix(" 12/27")
    assert [found[i].text for i in (1, 2, 3, 4)] == [f"{new} 123", f"12 {new}", f"2027 {new} 2027 {new}.", f"{new} {new}"]
    table = " ".join(str(2000 + i % 4000) for i in range(20000))
    long = spark.createDataFrame([(table,)], "text string").select(pseudonyms.pseudonymised(F.col("text"), "key")["text"])
    assert len(long.first()[0]) == len(table)


def test_phone_numbers_of_all_countries_are_found(spark):
    # Made-up phone numbers.
    texts = ["+44 20 7946 0958", "+33 1 42 68 53 00", "+12125550188", "+49 (0)30 1234567", "+358401234567", "+1 212-555-0188", "+331 42685300"]
    rows = spark.createDataFrame([(f"call {text}, now",) for text in texts], "text string")
    found = rows.select(pseudonyms.pseudonymised(F.col("text"), "key").alias("new")).select("new.*").toDF("text", "n")
    new = [r.text for r in found.collect()]
    assert [r.n for r in found.collect()] == [1] * len(texts) and not any(old in text for old, text in zip(texts, new, strict=True))
    codes = ["+44 ", "+33 ", "+1", "+49 (0)", "+358", "+1 ", "+33"]
    assert all(text.startswith("call " + code) for text, code in zip(new, codes, strict=True))
    digits = [re.sub(r"\D", "", text) for text in new]
    assert digits[1] == digits[6] and digits[2] == digits[5]
    back = found.select(pseudonyms.pseudonymised(F.col("text"), "key", undo=True)["text"]).collect()
    assert [r[0] for r in back] == [f"call {text}, now" for text in texts]


def test_service_tokens_and_names_with_other_letters_are_found(spark):
    # Made-up secrets and addresses.
    values = ["ghp_" + "a1B2c3D4e5F6" * 3, "xoxb-123456789012-AbCdEf", "sk-" + "Zz9" * 8, "jörg.müller@mail.example.com", "émile@example.org"]
    rows = spark.createDataFrame([(f"see {value}, then",) for value in values], "text string")
    found = rows.select(pseudonyms.pseudonymised(F.col("text"), "key").alias("new")).select("new.*").toDF("text", "n")
    new = [r.text for r in found.collect()]
    assert [r.n for r in found.collect()] == [1] * len(values)
    for value, text in zip(values, new, strict=True):
        shape = lambda x: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", x)))
        assert value not in text and shape(text) == shape(f"see {value}, then")
    assert "müller" not in new[3] and new[3].endswith("@mail.example.com, then")
    back = found.select(pseudonyms.pseudonymised(F.col("text"), "key", undo=True)["text"]).collect()
    assert [r[0] for r in back] == [f"see {value}, then" for value in values]


def test_values_in_rarer_formats_are_found(spark):
    # Made-up personal values.
    values = ["030 1234567", "020 7946 0958", "(089) 123-4567", "0171/1234567", "2001:db8::1", "fe80:0:0:0:202:b3ff:fe1e:8329", "2001:0db8::00ff:10",
              "de89370400440532013000", "gb82 west 1234 5698 7654 32", "4.3.2021", "3/4/2021"]
    others = ["12:30:45", "std::add", "0:1", "3.14.2021", "de89370400440532013001", "00:1b:44:11:3a:b7"]
    rows = spark.createDataFrame([(f"see {value}, then",) for value in [*values, *others]], "text string")
    found = rows.select(pseudonyms.pseudonymised(F.col("text"), "key").alias("new")).select("new.*").toDF("text", "n")
    new = found.collect()
    assert [r.n for r in new] == [1] * len(values) + [0] * len(others)
    assert not any(value in r.text for value, r in zip(values, new))
    back = [r[0] for r in found.select(pseudonyms.pseudonymised(F.col("text"), "key", undo=True)["text"]).collect()]
    written = {"4.3.2021": "04.03.2021", "3/4/2021": "03/04/2021"}
    assert back == [f"see {written.get(value, value)}, then" for value in [*values, *others]]


def test_toxicity_is_learned_from_labelled_texts(spark):
    # Made-up sentences with made-up insults.
    rows = []
    for i in range(400):
        own = words(i, 25)
        if i % 4 == 0:
            own[i % 25] = ("grumblor", "snarkwit")[i % 8 // 4]
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = model.scores([text for _, text, _ in rows[300:]])
    assert sum((s >= 0.5) == (y == 1) for s, (_, _, y) in zip(scores, rows[300:], strict=True)) >= 97
    assert min(model.scores(["g-r-u-m-b-l-o-r", "s n a r k w i t"])) >= 0.5 > max(model.scores([None, "", "abcd"]))


def test_base_scores_are_add_one_word_counts(spark):
    texts = [" ".join(words(i % 7, 30)) for i in range(40)] + [None, "", "never seen"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") < 40).collect()}
    counts = Counter(w for text in texts[:40] for w in [*text.split(), ""])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own = [*(text or "").split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert math.isfinite(found[i].score) and found[i].score < 0
