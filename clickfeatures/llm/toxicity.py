"""Toxicity scores from a sparse logistic regression over hashed words.

The features of a text are its words, their stems, pairs of neighbouring words
and pairs with one word between them, hashed to a fixed number of slots. Stems
catch the inflected forms that labelled texts don't show. FTRL-proximal
learning gives each slot its own rate and sets weights without evidence to
exactly zero, so the model is a short list that travels to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickfeatures.llm.tables import id_and_text, stored

SLOTS = 1 << 20
#: Labelled texts to learn from at most; a wider choice changes the weights little.
TRAINING_ROWS = 20_000
#: Texts that one learner sees; more texts are shared out and the learners' weights averaged.
LEARNER_ROWS = 5_000
PASSES, RATE, SMOOTHING, L1, L2 = 4, 1.0, 1.0, 8.0, 1.0

#: Letters of a word that make its stem.
STEM = 4

_WORDS = re.compile(r"\w+")


def _codes(words: list[str]) -> np.ndarray:
    return np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))


def slots(text: str) -> np.ndarray:
    """The slots of all words, stems and word pairs of a text, with repeats."""
    words = _WORDS.findall(text.lower())
    codes, stems = _codes(words), _codes([w[:STEM] for w in words]) + np.uint64(1 << 40)
    first, second = codes * np.uint64(0x9E3779B97F4A7C15), codes * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs = (first[:-1] ^ (second[1:] + np.uint64(1)), first[:-2] ^ (second[2:] + np.uint64(2)))
    mixed = np.concatenate((first, stems * np.uint64(0x9E3779B97F4A7C15), *pairs)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(44)).astype(np.int64)


def learn(texts: list[str], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights after `PASSES` passes of FTRL-proximal over the texts; slot `SLOTS` is the constant."""
    seen = [np.append(np.unique(slots(text)), SLOTS) for text in texts]
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        free = np.where(i == SLOTS, 0, L1)
        kept = np.sign(z[i]) * np.maximum(np.abs(z[i]) - free, 0)
        return -kept / ((SMOOTHING + np.sqrt(n[i])) / RATE + L2)

    for _ in range(PASSES):
        for i, label in zip(seen, labels):
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = np.sqrt(n[i] + error * error) - np.sqrt(n[i])
            z[i] += error - grown / RATE * w
            n[i] += error * error
    w = weights(np.arange(SLOTS + 1))
    used = np.flatnonzero(w)
    return used, w[used]


def train(labelled: DataFrame) -> pd.DataFrame:
    """Weights by slot from rows of (text, label), ordered by column `place`.

    Learners work side by side on about `LEARNER_ROWS` rows each; the mean of
    their weights comes back, at most one row a slot.
    """
    learners = max(1, round(labelled.count() / LEARNER_ROWS))

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "text"])
        used, w = learn(rows["text"].tolist(), rows["label"].tolist())
        return pd.DataFrame({"slot": used, "weight": w})

    return (
        labelled.withColumn("learner", F.pmod("place", F.lit(learners)))
        .groupBy("learner")
        .applyInPandas(one, "slot long, weight double")
        .groupBy("slot")
        .agg((F.sum("weight") / learners).alias("weight"))
        .toPandas()
    )


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS
) -> DataFrame:
    """The probability that each document is toxic.

    `labels` has the id column and `label` (0, 1 or null, which is skipped);
    at most `max_rows` of them, chosen by a hash of the id, are learnt from.
    Returns a row per input row: the id column and score (0 to 1), from the
    whole text. A null text scores as an empty one, which gets the constant
    alone. Without any label every score is 0.5.
    """
    chosen = (
        labels.where("label is not null")
        .select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
        .withColumn("place", F.xxhash64("id"))
        .orderBy("place", "label")
        .limit(max_rows)
    )
    texts = id_and_text(docs, id_col, text_col)
    model = train(stored(texts.join(F.broadcast(chosen), "id").select("text", "label", "place"), "labelled-texts"))
    used, found = model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float32)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(SLOTS + 1, np.float32)
        weights[used] = found

        def total(text: str) -> float:
            i = slots(text)
            return weights[np.unique(i[weights[i] != 0])].sum(dtype=float) + weights[SLOTS]

        for batch in batches:
            sums = np.fromiter(map(total, batch), float, len(batch))
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return texts.select(F.col("id").alias(id_col), score("text").alias("score"))
