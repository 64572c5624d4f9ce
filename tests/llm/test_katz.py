"""Katz scores against a direct evaluation of the model over small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from coffer.llm import katz
from pyspark.sql import functions as F


def direct_model(texts):
    """P(word | up to two words before) as a function, built with plain dictionaries."""
    words, pairs, triples = Counter(), Counter(), Counter()
    for text in texts:
        tokens = ["", *(text or "").lower().split(), ""]
        words.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
        triples.update(zip(tokens, tokens[1:], tokens[2:]))

    def discounts(counts):
        of = Counter(counts.values())
        d = katz.good_turing([of[r] for r in range(katz.RARE + 2)])
        return lambda c: c * d[c - 1] if c <= katz.RARE else c

    total, dw, dp, dt = sum(words.values()), discounts(words), discounts(pairs), discounts(triples)
    taken = sum(c - dw(c) for c in words.values())
    unknown = max(taken, 1.0) / (total + (taken < 1))
    scale = (1 - unknown) / (total - taken)

    def single(w):
        return dw(words[w]) * scale if w in words else unknown

    after_word = {(h,): {} for h in words}
    for (h, w), c in pairs.items():
        after_word[h,][w] = dp(c)
    after_pair = {pair: {} for pair in pairs if pair[1]}
    for (g, h, w), c in triples.items():
        if c > 1:  # the model leaves out triples that occur once
            after_pair[g, h][w] = dt(c)

    def follow(count, kept, lower, w):
        left = count - sum(kept.values())
        size = count + (left <= 1e-9)
        if w in kept:
            return kept[w] / size
        return (left if left > 1e-9 else 1) / size / (1 - sum(map(lower, kept))) * lower(w)

    def probability(before, w):
        """``before`` holds the words before ``w``, an empty one for the start."""
        if not before:
            return single(w)
        def lower(x):
            return probability(before[1:], x)

        count, kept = (words[before[0]], after_word) if len(before) == 1 else (pairs[before], after_pair)
        return follow(count, kept[before], lower, w) if before in kept else lower(w)

    return words, probability


@pytest.fixture
def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    common = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 40))) for _ in range(200)]
    return [*common, None, "", "Never SEEN words", "only only only only only only only"]


def test_scores_equal_a_direct_evaluation(spark, texts, monkeypatch):
    monkeypatch.setattr(katz, "PART_TOKENS", 500)  # so that several parts answer
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    held = F.col("doc_id") % 7 == 3
    rows = {r["doc_id"]: r for r in katz.score_texts(docs, held).collect()}
    assert sorted(rows) == list(range(len(texts)))
    words, probability = direct_model([t for i, t in enumerate(texts) if i % 7 != 3])
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), ""]
        assert rows[i]["held_out"] == (i % 7 == 3)
        assert rows[i]["n_tokens"] == len(tokens)
        assert rows[i]["n_known"] == sum(t in words for t in tokens)
        assert rows[i]["train_tokens"] == sum(words.values())
        base = sum(math.log10((words[t] + 1) / (sum(words.values()) + len(words) + 1)) for t in tokens)
        assert rows[i]["base_score"] == pytest.approx(base)
        padded = ["", *tokens]
        score = sum(math.log10(probability(tuple(padded[max(k - 1, 0) : k + 1]), t)) for k, t in enumerate(tokens))
        assert rows[i]["score"] == pytest.approx(score, rel=1e-7)


def test_probabilities_after_any_words_sum_to_one(texts):
    words, probability = direct_model(texts)
    for before in [("",), ("w0",), ("w59",), ("unheard",), ("", "w0"), ("w0", "w1"), ("only", "only"), ("unheard", "w0")]:
        assert sum(probability(before, w) for w in [*words, "unheard"]) == pytest.approx(1)


def test_no_documents_give_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert katz.score_texts(docs, F.lit(True)).count() == 0


def test_texts_without_any_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None), (None, "")], "doc_id long, text string")
    rows = katz.score_texts(docs, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 1, 4]
    assert all(r["n_known"] == r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in rows)


def test_only_empty_texts(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    rows = katz.score_texts(docs, F.lit(False)).collect()
    assert [r["n_known"] for r in rows] == [1, 1]
    assert all(math.isfinite(r["score"]) and r["score"] <= 0 for r in rows)
