"""The language model against plain probabilities, on texts made up for the test."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfeatures.llm import language_model as model


def _states(symbols, count=3, seed=1):
    draw = np.random.default_rng(seed)
    start, following, emit = draw.random((2, count)), draw.random((count, count)), draw.random((symbols, count))
    return model.States(
        start / start.sum(axis=1, keepdims=True), following / following.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
    )


def _plain_likelihood(sequence, states):
    """Unscaled sum over all paths."""
    ahead = states.start[0]
    for i, symbol in enumerate(sequence):
        ahead = (ahead @ states.next if i else ahead) * states.emit[symbol]
    return ahead.sum()


def test_scaled_recursion_equals_the_sum_over_paths(monkeypatch):
    states, draw = _states(7), np.random.default_rng(2)
    sequences = [draw.integers(0, 7, n) for n in (1, 5, 5, 30, 2, 100)]
    for cells in (1, 64, 1 << 19):
        monkeypatch.setattr(model, "CELLS", cells)
        found = model.log_likelihoods(sequences, states)
        assert np.allclose(found, [math.log(_plain_likelihood(s, states)) for s in sequences])
    assert np.isfinite(model.log_likelihoods([draw.integers(0, 7, 50_000)], states)).all()


def test_expected_counts_match_small_changes_of_each_probability(monkeypatch):
    # The derivative of the log-likelihood by log p is the expected count of p.
    states, draw = _states(4), np.random.default_rng(3)
    sequences = [draw.integers(0, 4, n) for n in (1, 6, 9)]
    for cells in (1, 1 << 19):
        monkeypatch.setattr(model, "CELLS", cells)
        total = model.expected_counts(sequences, np.zeros(3, bool), states)
        for table, counts in zip(states, total):
            for place in np.ndindex(table.shape):
                kept = table[place]
                table[place] = kept * (1 + 1e-6)
                more = model.log_likelihoods(sequences, states).sum()
                table[place] = kept
                assert counts[place] == pytest.approx((more - model.log_likelihoods(sequences, states).sum()) / 1e-6, abs=1e-3)


#: Invented texts: a common word, words seen once, an empty and a null text, a very long one.
TEXTS = ["the cat the dog", "The bird", "", None, "the unseen ünseen THE", "a\u00a0b c\x1cd", "the " * 60_000 + "end"]


def test_scores_are_the_words_probabilities(spark, monkeypatch):
    monkeypatch.setattr(model, "COMMON", 3)
    monkeypatch.setattr(model, "SHARED", 4)
    states = _states(3 + 4)
    monkeypatch.setattr(model, "learn_states", lambda *_: states)
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "the", 0), (1, "The bird", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    found = model.text_likelihoods(docs, F.col("doc_id") != 4).collect()
    assert len(found) == len(rows)

    counts = Counter(w for i, t, _ in rows if i not in (4, None) for w in model.tokens((t or "").encode()))
    total, distinct = sum(counts.values()), len(counts)
    common = {w: i for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w))[:3])}
    weight = Counter()
    for word, n in counts.items():
        if word not in common:
            weight[crc32(word) % 4] += n + 0.1
    for row in found:
        words = model.tokens(("the" if row.doc_id is None else TEXTS[row.doc_id] or "").encode())
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(w in counts for w in words)
        own = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert row.base_score == pytest.approx(own)
        symbols = [common.get(w, 3 + crc32(w) % 4) for w in words]
        within = sum(math.log10((counts[w] + 0.1) / (weight[crc32(w) % 4] + 0.1)) for w in words if w not in common)
        states_part = model.log_likelihoods([np.array(symbols)], states)[0] / math.log(10)
        assert row.score == pytest.approx(states_part + within)


def test_states_learn_what_single_words_do_not_tell(spark):
    # Invented texts that alternate between two kinds of words.
    draw = np.random.default_rng(4)
    texts = [" ".join(f"{'xy'[j % 2]}{draw.integers(20)}" for j in range(30)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = model.text_likelihoods(docs, F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0").agg(F.sum("score"), F.sum("base_score"))
    score, base = held.first()
    assert score > base + 0.2 * 30 * 100


def test_tables_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert model.text_likelihoods(docs.where("doc_id = 2"), F.lit(True)).count() == 0
    row = model.text_likelihoods(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and math.isfinite(row.score)
