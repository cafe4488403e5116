"""Quality scores from document statistics, by a kernel ridge regression that scales.

Random Fourier features turn a Gaussian kernel over a dozen statistics into a
linear model. Each partition adds up its share of the normal equations, their
sum has a fixed size, and an isotonic fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clickfeatures.llm.tables import id_and_text, stored

FEATURES = 256
#: Kernel width in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-3
STATISTICS = 13

_KINDS = np.zeros((256, 5))
_KINDS[ord("A") : ord("Z") + 1, 0] = 1
_KINDS[[ord(c) for c in "#$%&*+<=>@\\^_`{}~!?"], 1] = 1
_KINDS[ord("|"), 2] = 1
_KINDS[ord("0") : ord("9") + 1, 3] = 1
_KINDS[128:, 4] = 1


def statistics(text: str) -> np.ndarray:
    """Length, character kinds, word and line repetition of a text; zeros for an empty one."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    words = text.split()
    if not words:
        return np.zeros(STATISTICS)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    n = len(words)
    return np.concatenate(
        (
            np.sqrt(np.bincount(data, minlength=256) @ _KINDS / len(data)),
            [
                np.log1p(n),
                np.log1p(len(text) / n),
                len(counts) / n,
                counts.most_common(1)[0][1] / n,
                sum(map(str.__eq__, words, words[1:])) / n,
                np.log1p(n / len(lines)),
                len(set(lines)) / len(lines),
                text.count("�") / len(text),
            ],
        )
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(text) for text in texts])


class Kernel:
    """Random Fourier features of standardized statistics, with a constant; the same on every machine."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        draw = np.random.default_rng(7)
        self.mean, self.deviation = mean, deviation
        self.turns = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
        self.starts = draw.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.deviation, -6, 6)
        waves = np.cos(x @ self.turns + self.starts) * np.sqrt(2 / FEATURES)
        return np.hstack((waves, np.ones((len(rows), 1))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def ridge_weights(labelled: DataFrame, kernel: Kernel) -> np.ndarray:
    """Solves the ridge regression of `label` on the kernel features of `statistics`.

    Each partition returns its sum of the normal equations, row by row; rows
    of equal number are summed across partitions, and one small system is
    solved here.
    """
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = kernel(_matrix(batch.column(0)))
            total += x.T @ np.column_stack((x, batch.column(1).to_numpy()))
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size)), "sums": pa.array(list(total))})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"][:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = "row long, sums array<double>"
    rows = (
        labelled.select("statistics", "label").mapInArrow(sums, schema).groupBy("row").applyInPandas(add, schema).toPandas()
    )
    if rows.empty:
        return np.zeros(size)
    total = np.stack(rows.sort_values("row")["sums"])
    seen = max(total[-1, -2], 1)
    return np.linalg.solve(total[:, :-1] / seen + RIDGE * np.eye(size), total[:, -1] / seen)


def fitted_score(table: DataFrame, labels: DataFrame, id_col: str) -> Callable[[str], Column]:
    """The score as a function of a column of statistics, learnt from the labelled rows of `table` (id, statistics)."""
    known = stored(
        table.join(
            labels.where("label is not null").select(F.col(id_col).alias("id"), F.col("label").cast("double")), "id"
        ).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(5))),
        "labelled-statistics",
    )
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = known.agg(F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    share, moments = 0.5 if moments[0] is None else moments[0], np.array(moments[1:], float)
    mean, deviation = np.nan_to_num(moments[:STATISTICS]), np.nan_to_num(moments[STATISTICS:])
    kernel = Kernel(mean, np.maximum(deviation, 1e-3))
    weights = ridge_weights(known.where("fold != 0"), kernel)

    @F.pandas_udf(DoubleType())
    def raw(rows: pd.Series) -> pd.Series:
        return pd.Series(kernel(np.stack(rows)) @ weights if len(rows) else [], dtype=float)

    # Raw scores are rounded, so that the calibration sees a few thousand points at any size.
    points = (
        known.where("fold = 0")
        .select(F.round(raw("statistics"), 3).alias("features"), "label")
        .groupBy("features")
        .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    )
    if points.isEmpty():
        edges, values = np.zeros(1), np.array([share])
    else:
        fitted = IsotonicRegression(weightCol="weight").fit(points)
        edges, values = fitted.boundaries.toArray(), fitted.predictions.toArray()

    @F.pandas_udf(DoubleType())
    def score(rows: pd.Series) -> pd.Series:
        found = kernel(np.stack(rows)) @ weights if len(rows) else np.zeros(0)
        return pd.Series(np.clip(np.interp(found, edges, values), 0, 1))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each document is of good quality.

    `labels` has the id column and `label` (0, 1 or null, which is skipped).
    Four fifths of the labelled documents, by a hash of the id, fit the
    regression, the rest the calibration. Returns a row per input row: the id
    column and score (0 to 1), from the whole text. Null and empty texts have
    statistics of zero. Without labels, or with too few to calibrate, every
    score is the share of good labels, or 0.5.
    """
    table = stored(
        id_and_text(docs, id_col, text_col).select("id", _statistics("text").alias("statistics")), "statistics"
    )
    score = fitted_score(table, labels, id_col)
    return table.select(F.col("id").alias(id_col), score("statistics").alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`docs`, all columns, without documents that score below `threshold`.

    Statistics are stored beside their row, so each row is judged by its own
    text, also where ids repeat or are null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.struct("*").alias("doc"), _statistics(text).alias("statistics")), "rated")
    score = fitted_score(rows.select(F.col("doc")[id_col].alias("id"), "statistics"), labels, id_col)
    return rows.where(score("statistics") >= threshold).select("doc.*")
