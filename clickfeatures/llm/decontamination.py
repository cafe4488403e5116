"""Documents that contain benchmark items, also with their passages reordered.

A document and an item that share a run of five words are compared by greedy
string tiling: the longest common run of unused words is marked as a tile,
again and again, until none of five words is left. Tiles can lie in any order,
so moved sentences still count. An item leaks if its tiles cover at least
four fifths of its words. Items of fewer than five words leak as a whole: all
their words in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from clickfeatures.llm.tables import id_and_text

SEED_WORDS = 5
COVERAGE = 0.8
#: Characters of benchmark text that are sent to the tasks at once; a longer benchmark takes several passes.
BLOCK_CHARS = 1 << 25

_WORDS = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of `length` words, each from the hashes of two half runs that overlap."""
    done, hashes = 1, (codes.astype(np.uint64) + np.uint64(2)) * _BASE
    hashes ^= hashes >> np.uint64(29)
    while done < length:
        step = min(done, length - done)
        hashes = hashes[: len(hashes) - step] * _BASE + (hashes[step:] ^ (hashes[step:] >> np.uint64(31)))
        done += step
    return hashes


def _free_runs(used: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of `length` words has no used word."""
    total = np.concatenate(([0], np.cumsum(used)))
    return total[length:] == total[: len(total) - length]


def common_runs(item: np.ndarray, text: np.ndarray, in_item: np.ndarray, in_text: np.ndarray, length: int) -> list:
    """Maximal common runs of at least `length` unused words: (length, place in item, place in text), longest first."""
    if length > min(len(item), len(text)):
        return []
    places = np.flatnonzero(_free_runs(in_item, length))
    spots = np.flatnonzero(_free_runs(in_text, length))
    a, b = run_hashes(item, length)[places], run_hashes(text, length)[spots]
    order = np.argsort(b, kind="stable")
    low, high = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
    runs = []
    for place, first, last in zip(places.tolist(), low.tolist(), high.tolist()):
        for spot in spots[order[first:last]].tolist():
            if place and spot and item[place - 1] == text[spot - 1] and not (in_item[place - 1] or in_text[spot - 1]):
                continue  # part of a run that began earlier
            n = 0
            while (
                place + n < len(item)
                and spot + n < len(text)
                and item[place + n] == text[spot + n]
                and not (in_item[place + n] or in_text[spot + n])
            ):
                n += 1
            if n >= length:
                runs.append((n, place, spot))
    return sorted(runs, key=lambda run: (-run[0], run[1], run[2]))


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word-code arrays; negative codes match nothing."""
    in_item, in_text = item < 0, text < 0
    found, length = [], max(least, len(item))
    while True:
        marked = False
        for n, place, spot in common_runs(item, text, in_item, in_text, length):
            if not (in_item[place : place + n].any() or in_text[spot : spot + n].any()):
                in_item[place : place + n] = in_text[spot : spot + n] = True
                found.append((n, place, spot))
                marked = True
        if not marked:
            if length == least:
                return found
            length = max(least, length // 2)


class Benchmark:
    """Items as word codes, with an index from the hash of each five-word run to its items, and short items whole."""

    def __init__(self, items: list[tuple[object, str]]):
        words = [(item, _WORDS.findall(text.lower())) for item, text in items]
        self.code = {w: i for i, w in enumerate(dict.fromkeys(w for _, found in words for w in found))}
        coded = [(item, np.array([self.code[w] for w in found], np.int64)) for item, found in words]
        self.items = [(item, codes) for item, codes in coded if len(codes) >= SEED_WORDS]
        self.short: dict[int, dict[int, list[tuple[object, np.ndarray]]]] = {}
        for item, codes in coded:
            if 0 < len(codes) < SEED_WORDS:
                key = int(run_hashes(codes, len(codes))[0])
                self.short.setdefault(len(codes), {}).setdefault(key, []).append((item, codes))
        seeds = [run_hashes(codes, SEED_WORDS) for _, codes in self.items]
        hashes = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item_of = np.repeat(np.arange(len(seeds)), list(map(len, seeds)))[order]
        self.place_of = np.concatenate([np.arange(len(s)) for s in seeds])[order] if seeds else order

    def short_leaks(self, codes: np.ndarray) -> Iterator[tuple[object, float, int, int]]:
        """Items of fewer than five words that stand in the text in a row."""
        for length, known in self.short.items():
            if len(codes) < length:
                continue
            hashes = run_hashes(codes, length)
            places = np.flatnonzero(np.isin(hashes, np.fromiter(known, np.uint64, len(known))))
            _, first = np.unique(hashes[places], return_index=True)
            for place in places[first].tolist():
                for name, own in known[int(hashes[place])]:
                    if (codes[place : place + length] == own).all():
                        yield name, 1.0, 1, length

    def leaks(self, text: str, coverage: float) -> Iterator[tuple[object, float, int, int]]:
        """Items that the text covers: id, share of words covered, tiles, words in the longest tile."""
        words = _WORDS.findall(text.lower())
        codes = np.fromiter((self.code.get(w, -1) for w in words), np.int64, len(words))
        yield from self.short_leaks(codes)
        if len(codes) < SEED_WORDS or not len(self.hashes):
            return
        seeds = np.unique(run_hashes(codes, SEED_WORDS)[_free_runs(codes < 0, SEED_WORDS)])
        low, high = np.searchsorted(self.hashes, seeds, "left"), np.searchsorted(self.hashes, seeds, "right")
        shared = [np.arange(i, j) for i, j in zip(low[low < high], high[low < high])]
        if not shared:
            return
        rows = np.concatenate(shared)
        for item in np.unique(self.item_of[rows]):
            name, own = self.items[item]
            # Tiles lie within shared runs, so these bound what tiles can cover.
            reach = np.zeros(len(own), bool)
            for place in self.place_of[rows[self.item_of[rows] == item]]:
                reach[place : place + SEED_WORDS] = True
            if reach.sum() >= coverage * len(own):
                found = [n for n, _, _ in tiles(own, codes)]
                if sum(found) >= coverage * len(own):
                    yield name, sum(found) / len(own), len(found), max(found)


def _benchmark_blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[object, str]]]:
    held, total = [], 0
    for item, text in benchmark.toLocalIterator():
        held.append((item, text))
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    coverage: float = COVERAGE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the id column, item_id, coverage (share of the item's words),
    n_tiles and longest_tile, a row for each leak; clean documents have none.
    Case and punctuation don't count. Null and empty texts leak nothing, nor do
    items without words. Where `id_col` is "item_id" itself, the item's column
    is called benchmark_item_id.
    The benchmark goes to all tasks in blocks of bounded size; documents are
    read once for each block and never shuffled.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    items = id_and_text(benchmark, item_col, item_text_col)
    names = ["id", "item_id", "coverage", "n_tiles", "longest_tile"]
    doc_type, item_type = rows.schema["id"].dataType, items.schema["id"].dataType
    schema = (
        f"id {doc_type.simpleString()}, item_id {item_type.simpleString()}, "
        "coverage double, n_tiles long, longest_tile long"
    )

    def search(block: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(shared.value)
            for batch in batches:
                ids, texts = (column.to_pylist() for column in batch.columns)
                found = [(i, *leak) for i, text in zip(ids, texts) for leak in known.leaks(text, coverage)]
                if found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)

        return rows.mapInArrow(run, schema)

    result = spark.createDataFrame([], schema)
    for block in _benchmark_blocks(items, block_chars):
        result = result.union(search(block))
    if id_col == "item_id":
        result = result.withColumnRenamed("item_id", "benchmark_item_id")
    return result.withColumnRenamed("id", id_col)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """`docs`, all columns, without documents that contain a benchmark item.

    Each row is judged by its own text where it lies, so ids play no part.
    """
    spark = docs.sparkSession

    def clean(block: list[tuple[object, str]]) -> Column:
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf(BooleanType())
        def is_clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = Benchmark(shared.value)
            for texts in batches:
                yield pd.Series([next(known.leaks(text, COVERAGE), None) is None for text in texts], dtype=bool)

        return is_clean(F.coalesce(F.col(text_col), F.lit("")))

    for block in _benchmark_blocks(id_and_text(benchmark, "item_id", "text"), block_chars):
        docs = docs.where(clean(block))
    return docs
