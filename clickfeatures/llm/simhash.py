"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint's 64 bits form a ring of five segments. If two fingerprints
differ in at most four bits, some chain of consecutive segments keeps within
its share of them at every length: no difference in its first segment, at most
one in the first two, two in three, three in four. Candidates are therefore
fingerprints that agree in one segment and in half of the next; the chain is
then followed, and only pairs that pass it get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickfeatures.llm.components import connected_components
from clickfeatures.llm.tables import id_and_text, numbered, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = (13, 13, 13, 13, 12)
STARTS = (0, 13, 26, 39, 52)
#: Fingerprints of one bucket that are compared in one go; larger buckets are dealt out in pairs of blocks.
BLOCK = 1000

_EACH_BYTE = np.uint64(0x0101010101010101)


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; zero without words.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set
    if over half the shingles' XXH64 hashes (seed 42) have it; repeated
    shingles count each time.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[i:j], 42) for i, j in zip(begins.tolist(), last.tolist())), np.uint64, len(last)
    )
    # Eight bit positions are counted at once, one in each byte; 255 hashes fill a byte.
    blocks = np.arange(0, len(hashes), 255)
    bits = np.empty((8, 8), np.int64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _EACH_BYTE, blocks)
        bits[:, shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits.ravel() > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.fromiter(map(simhash, texts), np.int64, len(texts)))


def bucket_keys(column: str) -> F.Column:
    """Ten bucket keys: each segment with either half of the segment after it."""
    keys = []
    for i, (start, width) in enumerate(zip(STARTS, SEGMENTS)):
        follows, size = STARTS[(i + 1) % 5], SEGMENTS[(i + 1) % 5]
        first = F.shiftrightunsigned(column, start).bitwiseAND(F.lit((1 << width) - 1))
        for half, (low, bits) in enumerate(((0, size // 2), (size // 2, size - size // 2))):
            second = F.shiftrightunsigned(column, follows + low).bitwiseAND(F.lit((1 << bits) - 1))
            keys.append(F.lit((2 * i + half) << 20) + first * 128 + second)
    return F.array(*keys)


def near_pairs(chain: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of fingerprints are near, of those whose chain from segment `chain` keeps its budgets."""
    shift = np.array(STARTS, np.uint64)[chain]
    ring = a ^ b
    ring = (ring >> shift) | (ring << ((np.uint64(64) - shift) & np.uint64(63)))
    good = np.ones(len(a), bool)
    for length in range(1, 6):
        widths = [sum(SEGMENTS[(i + k) % 5] for k in range(length)) for i in range(5)]
        mask = np.array([(1 << w) - 1 for w in widths], np.uint64)[chain]
        good &= np.bitwise_count(ring & mask) <= length * MAX_BITS // 5
    return good


def bucket_links(group: np.ndarray, chain: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each row, a row of the same group that it is linked to, directly or by others.

    Rows of a group are adjacent. Rows that are linked already are not
    compared again, so a dense group costs little and returns one link a row.
    """
    n = len(group)
    root = np.arange(n)
    ends = np.searchsorted(group, group, side="right") if n else root
    rows, apart = root, 1
    while len(rows := rows[rows + apart < ends[rows]]):
        a = rows[root[rows] != root[rows + apart]]
        a = a[near_pairs(chain[a], prints[a], prints[a + apart])]
        b = a + apart
        while len(open_ := np.flatnonzero(root[a] != root[b])):
            x, y = root[a[open_]], root[b[open_]]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != (higher := root[root])).any():
                root = higher
        apart += 1
    return root


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a sorted partition; the last bucket of a batch waits for the next."""
    left = [np.empty(0, np.int64)] * 4

    def links(key: np.ndarray, pair: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])
        root = bucket_links(np.cumsum(new), key >> 21, prints.view(np.uint64))
        found = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(prints[root[found]])], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate((old, c.to_numpy(zero_copy_only=False))) for old, c in zip(left, batch.columns)]
        if not len(rows[0]):
            continue
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        left = [x[cut:] for x in rows]
        yield links(*(x[:cut] for x in rows[:3]))
    yield links(*left[:3])


def near_fingerprints(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links a, b between distinct values of column `fingerprint` that join all within four bits of each other.

    Each bucket gives at most one link a row, never all its pairs. A bucket of
    more than `block` fingerprints is split into blocks, and each pair of
    blocks is compared by a task of its own choosing.
    """
    keyed = prints.select(F.explode(bucket_keys("fingerprint")).alias("key"), "fingerprint")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block).cast("int")
    dealt = (
        keyed.join(sizes, "key")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "key",
            (F.least("own", "other").cast("long") * (1 << 31) + F.greatest("own", "other")).alias("pair"),
            "fingerprint",
        )
    )
    return (
        dealt.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(_link_batches, "a long, b long")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates of each document.

    Returns a row per input row: the id column, fingerprint (16 hex digits)
    and component_id, the smallest id that links of at most four differing
    bits lead to. Texts without words, null ones included, share fingerprint
    zero and are linked like any other. Copies of one fingerprint are joined
    before any comparison. A null id gets its group's component_id as well.
    """
    prints = stored(
        id_and_text(docs, id_col, text_col).select("id", _fingerprints("text").alias("fingerprint")), "fingerprints"
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct))
    members = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs`, all columns, with one row of each group of near-duplicates.

    The row with the smallest id stays, a null id only if there is no other;
    of rows that share this id, the first one.
    """
    rows = numbered(docs)
    doc = F.col("doc")
    # A struct compares field by field: null ids come last, and the row number makes it unique.
    place = F.struct(doc[id_col].isNull().alias("unnamed"), doc[id_col].alias("id"), "row").alias("place")
    groups = near_duplicates(rows.select(place, doc[text_col].alias("text")), "place", "text")
    dropped = groups.where("place != component_id").select("place.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
