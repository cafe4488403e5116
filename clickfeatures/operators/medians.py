"""What a running median needs to know of earlier rows, for users with too many rows for one task.

A user's numbered rows are cut into blocks. While the n rows of a block come
in, the median moves by at most n / 2 places, so a block needs only about n
values from the middle of all earlier ones, however many those are. All
values are sorted once, over all tasks; counts by stretch of that order and
by block tell which stretches hold the middle for which block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.sources.storage import new_output_dir

#: Pieces of a stretch, as one stretch can hold the middle for every block of a user.
PIECES = 16


def middle_ranks(count: int, added: int) -> tuple[int, int]:
    """First and last rank (from 0, last excluded) among ``count`` values that medians meet as ``added`` more come."""
    return max(0, (count - added) // 2 - 1), min(count, (count + added) // 2 + 2)


def _stretches_in_use(counts: pd.DataFrame) -> pd.DataFrame:
    """Which stretches hold the middle of what came before each block, for one user and column."""
    grid = counts.pivot_table(index="stretch", columns="block", values="n", aggfunc="sum", fill_value=0)
    earlier = grid.cumsum(axis=1).to_numpy() - grid.to_numpy()
    below = earlier.cumsum(axis=0) - earlier
    found = []
    for i, block in enumerate(grid.columns):
        count = int(earlier[:, i].sum())
        first, last = middle_ranks(count, int(grid.iloc[:, i].sum()))
        for j in np.flatnonzero((earlier[:, i] > 0) & (below[:, i] < last) & (below[:, i] + earlier[:, i] > first)):
            found.append((grid.index[j], block, below[j, i], count))
    out = pd.DataFrame(found, columns=["stretch", "for_block", "below", "count"], dtype="int64")
    return out.assign(userid=counts["userid"].iloc[0], which=counts["which"].iloc[0])


def middle_values(rows: DataFrame, columns: list[str], block_rows: int) -> DataFrame:
    """For each user, block and column, the middle of the column's values in the user's earlier blocks.

    ``rows`` has userid, block (from 0) and the columns. Returns userid,
    block, which (the column's place in ``columns``), value, n (how often),
    below (how many earlier values are smaller than the smallest one given)
    and count (all earlier values). Nulls don't count.
    """
    spark = rows.sparkSession
    values = F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("which", "value")
    counted = (
        rows.select("userid", "block", values)
        .where(F.col("value").isNotNull())
        .groupBy("userid", "which", "value", "block")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Stored, because the stretches are partitions, which another run may cut elsewhere.
    path = new_output_dir(spark, "sorted-values")
    stretches = 1 + rows.count() * len(columns) // block_rows
    counted.repartitionByRange(stretches, "userid", "which", "value").withColumn(
        "stretch", F.spark_partition_id().cast("long")
    ).write.parquet(path)
    table = spark.read.parquet(path)
    used = (
        table.groupBy("userid", "which", "stretch", "block")
        .agg(F.sum("n").alias("n"))
        .groupBy("userid", "which")
        .applyInPandas(_stretches_in_use, "userid string, which int, stretch long, for_block long, below long, count long")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    )
    piece = F.pmod(F.xxhash64("value"), F.lit(PIECES)).cast("int")
    return (
        table.withColumn("piece", piece)
        .join(used, ["userid", "which", "stretch", "piece"])
        .where(F.col("block") < F.col("for_block"))
        .groupBy("userid", F.col("for_block").alias("block"), "which", "value")
        .agg(F.sum("n").alias("n"), F.min("below").alias("below"), F.max("count").alias("count"))
    )


def trimmed_middle(found: Iterator[tuple[float, int]], below: int, count: int, added: int) -> tuple[list[float], int]:
    """The given values in ascending order, each as often as it is in the middle, and how many lie below them."""
    first, last = middle_ranks(count, added)
    out, rank, start = [], below, None
    for value, n in sorted(found):
        inside = min(last, rank + n) - max(first, rank)
        if inside > 0:
            start = max(first, rank) if start is None else start
            out.extend([value] * inside)
        rank += n
    return out, below if start is None else start
