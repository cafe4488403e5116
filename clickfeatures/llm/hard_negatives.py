"""Hard negatives for contrastive training, found in length buckets with sorted coordinate lists.

For an anchor and each of its positives, the hard negatives are the rows of
other labels that score highest while staying clearly below the positive.
Rows are kept in buckets of one label and similar length. A bucket holds, for
each coordinate, its rows in order of their value there. The score that a row
must reach bounds its angle to the anchor, and so the range in which its value
may lie at the anchor's largest coordinates, the focus. Only rows within all
these ranges are scored, exactly; the score to reach rises with each find.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.llm.tables import stored
from clickfeatures.llm.vectors import as_matrix, whole_number_vectors

#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 3
#: Rows of a bucket; rows and anchors that one task compares at a time.
BUCKET_ROWS, PART_ROWS, PART_ANCHORS = 2048, 1 << 16, 1 << 13

_FOUND = "anchor long, place int, id long, score long"


class Bucket:
    """Rows of similar length, and their places in order of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = float(lengths.max())
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists = np.argsort(self.directions, axis=0).T
        self.values = np.take_along_axis(self.directions.T, self.lists, axis=1)

    def candidates(self, direction: np.ndarray, length: float, focus: list[int], least: float) -> np.ndarray | slice:
        """All rows that may score `least` or more with the anchor of this direction and length."""
        if least <= 0:
            return slice(None)
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + 1e-9:
            return slice(0)
        cosine = min(cosine, 1.0)
        ranges = []
        for f in focus:
            own = float(direction[f])
            spread = math.sqrt(max(0.0, (1 - cosine**2) * (1 - own**2))) + 1e-9
            low = -math.inf if own <= -cosine else own * cosine - spread
            high = math.inf if own >= cosine else own * cosine + spread
            begin, end = np.searchsorted(self.values[f], (low, high + 1e-12))
            ranges.append((end - begin, begin, end, f, low, high))
        _, begin, end, first, _, _ = shortest = min(ranges)
        rows = self.lists[first, begin:end]
        for other in ranges:
            if other is not shortest:
                value = self.directions[rows, other[3]]
                rows = rows[(value >= other[4]) & (value <= other[5])]
        return rows


def best_in_windows(
    anchor: int, vector: np.ndarray, buckets: list[Bucket], low: np.ndarray, high: np.ndarray, count: int
) -> list[tuple[int, int, int]]:
    """Window, id and score of the `count` best rows, the anchor's own excepted, in each window of scores.

    Windows include their bounds; higher scores are better, then smaller ids.
    """
    length = math.sqrt(float(vector @ vector))
    direction = vector / max(length, 1e-300)
    focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS].tolist()
    ids, scores = np.empty(0, np.int64), np.empty(0)
    least, hits = low.copy(), [np.empty(0, np.int64)] * len(low)
    for bucket in buckets:
        bound = least.min()
        rows = bucket.candidates(direction, length, focus, bound)
        found = bucket.vectors[rows] @ vector
        good = np.flatnonzero((found >= bound) & (found <= high.max()) & (bucket.ids[rows] != anchor))
        if not len(good):
            continue
        ids = np.concatenate((ids, bucket.ids[rows][good]))
        scores = np.concatenate((scores, found[good]))
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        hits = [np.flatnonzero((scores >= a) & (scores <= b))[:count] for a, b in zip(low, high)]
        for i, hit in enumerate(hits):
            if len(hit) == count:
                least[i] = scores[hit[-1]]
        kept = np.unique(np.concatenate(hits))
        ids, scores, hits = ids[kept], scores[kept], [np.searchsorted(kept, hit) for hit in hits]
    return [(i, int(ids[j]), int(scores[j])) for i, hit in enumerate(hits) for j in hit]


def _compare(size: int, count: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("length", "descending")])
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        vectors = as_matrix(rows["vector"], size)
        ends = np.flatnonzero(np.append(labels[1:] != labels[:-1], True)) + 1 if len(labels) else []
        buckets: list[tuple[int, Bucket]] = []
        begin = 0
        for end in ends:
            for i in range(begin, end, BUCKET_ROWS):
                part = slice(i, min(i + BUCKET_ROWS, end))
                buckets.append((labels[i], Bucket(ids[part], vectors[part])))
            begin = end
        found = []
        lows, highs = anchors["low"].to_pylist(), anchors["high"].to_pylist()
        own = zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), as_matrix(anchors["vector"], size))
        for (anchor, label, vector), low, high in zip(own, lows, highs):
            near = [b for other, b in buckets if (other == label) == same_label]
            for hit in best_in_windows(anchor, vector, near, np.array(low, float), np.array(high, float), count):
                found.append((anchor, *hit))
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "place", "id", "score"])

    return compare


def _best(anchors: DataFrame, rows: DataFrame, size: int, count: int, same_label: bool, name: str) -> DataFrame:
    """The `count` best rows in each window of each anchor: anchor, place (of the window), id, score, rank.

    Parts of the rows meet blocks of anchors, one pair a task; each task sends
    on at most `count` rows an anchor and window.
    """
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    blocks = max(1, math.ceil(anchors.count() / PART_ANCHORS))
    left = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    right = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (
        left.groupBy("part", "block")
        .cogroup(right.groupBy("part", "block"))
        .applyInArrow(_compare(size, count, same_label), _FOUND)
    )
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), name)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    size: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    `anchors` has the ids, in `id_col`, of the rows to mine for. A score is the
    inner product of two vectors whose components are taken as
    floor(scale * x); higher is better, then the smaller id. An anchor's
    positives are its best `positives` other rows of the same label. For each,
    the best `negatives` rows of other labels are returned whose score is
    between the two percentages of the positive's score in `window`:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Ids and labels are whole numbers. Rows without an id or a label, and
    vectors with null or non-finite components or another number of them than
    `size`, take no part. Of rows that repeat an id the least counts. An anchor
    without positives, or a positive without negatives, gives no row.
    """
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    numbers = whole_number_vectors(
        known.withColumn(label_col, F.col(label_col).cast("long")), scale, size, id_col, vector_col, label_col
    )
    once = (
        numbers.groupBy("id")
        .agg(F.min(F.struct(F.col(label_col).alias("label"), "vector")).alias("row"))
        .select("id", "row.*")
        .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    )
    once = stored(once, "vectors")
    table = stored(
        once.repartitionByRange(math.ceil(once.count() / PART_ROWS) or 1, "label", "length", "id").withColumn(
            "part", F.spark_partition_id()
        ),
        "vector-parts",
    )
    asked = anchors.select(F.col(id_col).alias("id")).distinct()
    chosen = stored(table.join(asked, "id", "left_semi").select("id", "label", "vector"), "anchors")
    everything = chosen.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    near = _best(everything, table, size, positives, True, "positives")

    low, high = window
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    wanted = chosen.join(windows, chosen.id == windows.anchor).select(
        "id",
        "label",
        "vector",
        F.transform("near", lambda x: F.ceil(x["score"] * low / 100).cast("double")).alias("low"),
        F.transform("near", lambda x: F.floor(x["score"] * high / 100).cast("double")).alias("high"),
    )
    found = _best(wanted, table, size, negatives, False, "negatives").withColumn("place", F.col("place") + 1)
    pairs = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
