"""Exact de-duplication of texts that keeps frequent copies out of the shuffle.

A text with very many copies would send them all to one task. Misra-Gries
summaries, one per partition, find every digest that can be that frequent; an
exact count then verifies them, and the few verified digests are broadcast, so
that their copies are settled where they lie. All other digests are grouped by
an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.llm.tables import id_and_text, numbered, stored

#: Digests a summary holds. One that is not among them has at most 2 / COUNTERS of all rows.
COUNTERS = 1024


def shrink(counts: Counter, size: int) -> Counter:
    """At most `size` counters: all are lowered by the largest count that has no room."""
    if len(counts) <= size:
        return counts
    cut = nlargest(size + 1, counts.values())[-1]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, size: int = COUNTERS) -> DataFrame:
    """At most `size` values of column `digest`, among them each with over 2 / `size` of the rows."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = shrink(counts, size)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(counts), pa.binary()), "seen": pa.array(list(counts.values()), pa.int64())}
        )

    summaries = digests.select("digest").mapInArrow(summarize, "digest binary, seen long")
    return (
        summaries.groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "digest")
        .limit(size)
        .select("digest")
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """Which document stays of each group of identical texts: that with the largest id.

    Returns a row per input row: the id column, keep_id, group_size, kept and
    text_sha256 (lowercase hex). A null text equals the empty text. Rows that
    repeat an id are counted one by one and decided alike; a null id never
    stays beside another id. An empty table gives an empty result. Texts are
    read once; what follows moves 32-byte digests only.
    """
    spark = docs.sparkSession
    digests = stored(
        id_and_text(docs, id_col, text_col).select("id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests"
    )
    grouped = lambda rows: rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))

    # At most `counters` rows come to the driver and go out again with the broadcast.
    found = grouped(digests.join(F.broadcast(frequent_digests(digests, counters)), "digest"))
    copied = found.where("group_size > 1")
    winners = F.broadcast(spark.createDataFrame(copied.collect(), copied.schema))

    frequent = digests.join(winners, "digest")
    others = digests.join(winners, "digest", "left_anti")
    ordinary = others.join(grouped(others).where("group_size > 1"), "digest", "left").select(
        "digest", "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    return frequent.unionByName(ordinary).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs`, all columns, with one row of each group of identical texts.

    The row with the largest id stays, a null id only if there is no other;
    of rows that share this id, the last one.
    """
    rows = numbered(docs)
    doc = F.col("doc")
    # A struct compares by id first, with null below all ids, and is unique by its row number.
    ranked = rows.select(F.struct(doc[id_col].alias("id"), "row").alias("place"), doc[text_col].alias("text"))
    dropped = exact_duplicates(ranked, "place", "text").where("not kept").select("place.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
