"""Log-likelihood of texts under a hidden Markov language model.

A hidden state emits symbols, and a symbol stands for words. The commonest
words of the training texts have a symbol each; all others share some symbols
by their hash, and within a symbol a word has its share of the training
tokens. So the states' tables keep one size and travel to every task, while
word counts cover the whole vocabulary and stay a table that grows with the
corpus. Baum-Welch learns the states from all training texts: each task sums
its expected counts, and Spark adds them up. The forward recursion, scaled at
each token, then gives the exact likelihood of a whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.llm.tables import stored

STATES = 8
#: Passes over all training texts, after passes over `SAMPLE` of them that give the states a start.
PASSES, FIRST_PASSES, SAMPLE = 3, 8, 4000
#: Words with a symbol of their own, and symbols that the other words share.
COMMON, SHARED = 1 << 15, 1 << 10
#: Weight, in tokens, of a symbol's overall share in the emissions of each state.
PRIOR = 50.0
#: Count given to every word on top, and to an unseen one.
EXTRA = 0.1
#: Tokens of a piece; training takes longer texts in pieces.
PIECE = 512
#: Symbols in flight in one recursion.
CELLS = 1 << 19
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 200_000

#: The end of a text counts as a token; no word is empty.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case, then the end."""
    return [*text.lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def passed_on() -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > COUNTED:
                yield passed_on()
                counts.clear()
    yield passed_on()


class Lexicon(NamedTuple):
    """What tasks know of words: symbols and counts of the common ones, and each symbol's total weight."""

    symbol: dict[bytes, int]
    count: np.ndarray
    weight: np.ndarray

    def symbols(self, words: list[bytes]) -> np.ndarray:
        own, first = self.symbol.get, len(self.symbol)
        shared = len(self.weight) - first
        return np.fromiter(
            (s if (s := own(w)) is not None else first + crc32(w) % shared for w in words), np.int64, len(words)
        )


def lexicon(vocabulary: DataFrame) -> Lexicon:
    """The lexicon of a table of all words and their counts `n`; bounded, whatever the table's size."""
    top = vocabulary.orderBy(F.desc("n"), "word").limit(COMMON)
    common = [(bytes(r.word), r.n) for r in top.collect()]
    words = {w: i for i, (w, _) in enumerate(common)}
    others = vocabulary.groupBy(F.pmod(F.crc32("word"), F.lit(SHARED)).cast("int").alias("symbol")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")
    )
    shared = np.zeros(SHARED)
    for r in others.collect():
        shared[r.symbol] = r.n + EXTRA * r.words
    for w, n in common:
        shared[crc32(w) % SHARED] -= n + EXTRA
    count = np.array([n for _, n in common], float)
    return Lexicon(words, count, np.concatenate((count + EXTRA, np.maximum(shared, 0) + EXTRA)))


def _encoder(known: Lexicon):
    """Batches of (row, id, learn, text) to symbols, sums over common words, and the other words with their counts."""
    names = ["row", "id", "learn", "symbols", "n_tokens", "n_common", "log_common", "log_shared", "words", "times"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, log_count, log_weight = len(known.symbol), np.log10(known.count + EXTRA), np.log10(known.weight)
        log_weight[:own] = log_count
        for batch in batches:
            made: list[list] = [[] for _ in names[3:]]
            for text in batch.column(3):
                words = tokens(text.as_py())
                symbols = known.symbols(words)
                rare = np.flatnonzero(symbols >= own)
                common = log_count[symbols[symbols < own]].sum()
                others = Counter([words[i] for i in rare.tolist()])
                row = (
                    symbols.astype("<u2").tobytes(), len(words), len(words) - len(rare), common,
                    log_weight[symbols[rare]].sum(), list(others.keys()), list(others.values()),
                )
                for column, value in zip(made, row):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            columns = [*batch.columns[:3], *(pa.array(c, k) for c, k in zip(made, kinds))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return encode


class States(NamedTuple):
    """Probabilities of first states (of a text; of a later piece), of next states, and of symbols by state."""

    start: np.ndarray
    next: np.ndarray
    emit: np.ndarray


def _groups(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length side by side: their places, their symbols by step, and how many go on at each step."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    order = np.argsort(-lengths, kind="stable")
    begin = 0
    while begin < len(order):
        steps = lengths[order[begin]]
        rows = order[begin : begin + max(1, CELLS // steps)]
        table = np.zeros((steps, len(rows)), np.int64)
        for i, row in enumerate(rows):
            table[: lengths[row], i] = sequences[row]
        active = np.searchsorted(-lengths[rows], -np.arange(steps), side="left")
        yield rows, table, active
        begin += len(rows)


def log_likelihoods(sequences: list[np.ndarray], states: States) -> np.ndarray:
    """Natural log of the likelihood of each sequence of symbols, by the scaled forward recursion."""
    total = np.zeros(len(sequences))
    for rows, table, active in _groups(sequences):
        ahead, sums = np.broadcast_to(states.start[0], (len(rows), len(states.next))), np.zeros(len(rows))
        for symbols, n in zip(table, active):
            here = ahead[:n] * states.emit[symbols[:n]]
            scale = here.sum(axis=1)
            sums[:n] += np.log(scale)
            ahead = (here / scale[:, None]) @ states.next
        total[rows] = sums
    return total


class Expected(NamedTuple):
    """Expected counts of first states, of steps between states, and of symbols by state."""

    start: np.ndarray
    next: np.ndarray
    emit: np.ndarray


def expected_counts(sequences: list[np.ndarray], later: np.ndarray, states: States) -> Expected:
    """Expected counts over all sequences; `later` marks pieces that don't begin a text."""
    count = len(states.next)
    total = Expected(*(np.zeros_like(x) for x in states))
    for rows, table, active in _groups(sequences):
        begins = later[rows].astype(int)
        steps = len(table)
        here, scales = np.zeros((steps, len(rows), count)), np.ones((steps, len(rows)))
        ahead = states.start[begins]
        for t, n in enumerate(active):
            now = ahead[:n] * states.emit[table[t, :n]]
            scales[t, :n] = now.sum(axis=1)
            here[t, :n] = now / scales[t, :n, None]
            ahead = here[t, :n] @ states.next
        back = np.ones((len(rows), count))
        for t in range(steps - 2, -1, -1):
            n = active[t + 1]
            after = states.emit[table[t + 1, :n]] * back[:n] / scales[t + 1, :n, None]
            total.next[:] += here[t, :n].T @ after
            here[t + 1, :n] *= back[:n]
            back[:n] = after @ states.next.T
        here[0] *= back
        np.add.at(total.start, begins, here[0])
        symbols, weights = table.ravel(), here.reshape(-1, count)
        for s in range(count):
            total.emit[:, s] += np.bincount(symbols, weights[:, s], len(total.emit))
    total.next[:] *= states.next
    return total


def _first_states(weight: np.ndarray) -> list[States]:
    """Two ways to begin: states that last and differ in how common their words are, and states that change at random."""
    share, draw = weight / weight.sum(), np.random.default_rng(0)
    order = np.argsort(-share, kind="stable")
    band = np.empty(len(share))
    band[order] = np.cumsum(share[order]) - share[order] / 2
    near = np.exp(-np.abs(band[:, None] - (np.arange(STATES) + 0.5) / STATES) * STATES) + 0.05
    even = np.full((STATES, STATES), 1 / STATES)
    begun = []
    for following, preference in (
        (even * 0.5 + np.eye(STATES) * 0.5, near * (draw.gamma(0.3, size=near.shape) + 0.02)),
        (draw.dirichlet(np.ones(STATES), STATES), draw.exponential(size=near.shape) + 0.02),
    ):
        emit = share[:, None] * preference
        begun.append(States(even[:2], following, emit / emit.sum(axis=0)))
    return begun


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u2") for x in column]


def _relearnt(texts: DataFrame, states: States, share: np.ndarray) -> States:
    """States after one pass of Baum-Welch over the column `symbols`."""
    names = ["kind", "place", *(f"s{i}" for i in range(STATES))]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Expected(*(np.zeros_like(x) for x in states))
        for batch in batches:
            pieces = [(x[i : i + PIECE], i > 0) for x in _sequences(batch.column(0)) for i in range(0, len(x), PIECE)]
            found = expected_counts([p for p, _ in pieces], np.array([late for _, late in pieces], bool), states)
            for sums, more in zip(total, found):
                sums += more
        for kind, sums in enumerate(total):
            used = np.flatnonzero(sums.sum(axis=1))
            columns = [np.full(len(used), kind, np.int32), used, *sums[used].T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    schema = "kind int, place long, " + ", ".join(f"{n} double" for n in names[2:])
    parts = texts.select("symbols").mapInArrow(expect, schema)
    sums = parts.groupBy("kind", "place").agg(*[F.sum(n).alias(n) for n in names[2:]]).toPandas().to_numpy(float)
    total = Expected(*(np.zeros_like(x) for x in states))
    for kind, table in enumerate(total):
        rows = sums[sums[:, 0] == kind]
        table[rows[:, 1].astype(int)] = rows[:, 2:]
    start, following, emit = total.start + 1, total.next + 1, total.emit + PRIOR * share[:, None]
    return States(
        start / start.sum(axis=1, keepdims=True), following / following.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
    )


def _fit(texts: DataFrame, states: States) -> float:
    """The log-likelihood of all texts together."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = log_likelihoods(_sequences(batch.column(0)), states).sum()
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    return texts.select("symbols").mapInArrow(add, "total double").agg(F.sum("total")).first()[0] or 0.0


def learn_states(encoded: DataFrame, weight: np.ndarray, passes: int = PASSES) -> States:
    """Baum-Welch over the column `symbols` of all texts; the better of two beginnings on a few texts gives the start."""
    some = encoded.orderBy(F.xxhash64("id"), "row").limit(SAMPLE).select("symbols").repartition(4)
    some, share, begun = stored(some, "first-texts"), weight / weight.sum(), []
    for states in _first_states(weight):
        for _ in range(FIRST_PASSES):
            states = _relearnt(some, states, share)
        begun.append(states)
    states = max(begun, key=lambda states: _fit(some, states))
    for _ in range(passes):
        states = _relearnt(encoded, states, share)
    return states


def text_likelihoods(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", passes: int = PASSES
) -> DataFrame:
    """The log10 probability of each whole text under a model learnt from the rows where `learn` is true.

    Tokens are runs without ASCII white space, A-Z in lower case, then the end
    of the text. Returns a row per input row: the id column, n_tokens, n_known
    (tokens that the training texts hold), train_tokens, base_score (each
    token by its own frequency, 0.1 added to every count) and score (the
    hidden Markov model). A null text counts as empty, of which the end alone
    is scored; rows where `learn` is null are scored, not learnt from. Without
    training texts every word counts as unseen.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    counted = texts.where("learn").select("text").mapInArrow(_count_words, "word binary, n long")
    vocabulary = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = lexicon(vocabulary)

    kind = texts.schema["id"].dataType.simpleString()
    schema = (
        f"row long, id {kind}, learn boolean, symbols binary, n_tokens long, n_common long, log_common double, "
        "log_shared double, words array<binary>, times array<long>"
    )
    encoded = stored(texts.mapInArrow(_encoder(known), schema), "encoded-texts")
    states = learn_states(encoded.where("learn"), known.weight, passes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_likelihoods(_sequences(batch.column(0)), states)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found / np.log(10))], names)

    names = ["row", "id", "n_tokens", "n_common", "log_common", "log_shared", "log_symbols"]
    scored = encoded.select("symbols", *names[:-1]).mapInArrow(
        score, f"row long, id {kind}, n_tokens long, n_common long, log_common double, log_shared double, log_symbols double"
    )
    seen = F.coalesce("n", F.lit(0))
    others = (
        encoded.select("row", F.explode(F.arrays_zip("words", "times")).alias("x"))
        .select("row", "x.words", "x.times")
        .join(vocabulary, F.col("words") == F.col("word"), "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(seen + EXTRA)).alias("log_others"),
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_others"),
        )
    )
    log_others = F.coalesce("log_others", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("log_common") + log_others - F.col("n_tokens") * F.lit(float(np.log10(total + EXTRA * (distinct + 1))))
        ).alias("base_score"),
        (F.col("log_symbols") + log_others - F.col("log_shared")).alias("score"),
    )
