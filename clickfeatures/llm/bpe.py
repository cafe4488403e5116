"""Byte-level BPE encoding and decoding that works each shared prefix out once.

The encoding of a word's prefix is fixed by its last token and the encoding of
what comes before that token. So each prefix needs one remembered token. The
distinct words of a batch, sorted, are the branches of a trie in depth-first
order: going from one word to the next keeps the tokens of the prefix they
share and adds those of the new letters.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickfeatures.llm.tables import id_and_text

#: How byte-level vocabularies cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters handled together, and encoded words remembered by a worker at most.
SLICE, REMEMBERED = 1 << 20, 200_000


def byte_characters() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves, the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE file in the tokenizers library's format."""

    def __init__(self, text: str):
        file = json.loads(text)
        byte = byte_characters()
        ids = file["model"]["vocab"]
        as_bytes = lambda token: bytes(byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.text_of = {i: as_bytes(t) for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (ids[left], ids[right]))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[int, bool] = {}
        # A token whose own text encodes otherwise never appears; the rest can end a prefix.
        whole: dict[int, bool] = {}
        for token in sorted(ids.values(), key=lambda i: self.made(i)):
            parts = self.parts.get(token)
            whole[token] = parts is None or whole[parts[0]] and whole[parts[1]] and self.meeting(*parts) == parts
        self.token = {self.text_of[i]: i for i in ids.values() if whole[i]}
        self.longest = max(map(len, self.token))
        self.words: dict[str, tuple[int, ...]] = {}

    def made(self, token: int) -> int:
        """When merging in order of rank makes the token; single bytes are there from the start."""
        parts = self.parts.get(token)
        return -1 if parts is None else self.rank[parts]

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of a token while it is built, each with the rank that ends its time."""
        if token not in self.edges[side]:
            parts = self.parts.get(token)
            before = [] if parts is None else self.edge(parts[side], side)
            ended = [] if parts is None else [*before[:-1], (parts[side], self.rank[parts])]
            self.edges[side][token] = [*ended, (token, float("inf"))]
        return self.edges[side][token]

    def meeting(self, left: int, right: int) -> tuple[int, int] | None:
        """The first two tokens that merge across the border when both tokens' texts stand side by side."""
        ends, begins = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], begins[j]
            rank = self.rank.get((a, b))
            # Of equal merges the leftmost goes first.
            if rank is not None and rank < a_ends and rank <= b_ends:
                return a, b
            if a_ends == b_ends == float("inf"):
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart next to each other."""
        pair = left << 32 | right
        if pair not in self.apart:
            if len(self.apart) > 2 * REMEMBERED:
                self.apart.clear()
            self.apart[pair] = self.meeting(left, right) is None
        return self.apart[pair]

    def encode_words(self, words: Iterable[str]) -> None:
        """Encodes words into `self.words`, in depth-first order of their trie."""
        token, follows, longest = self.token, self.follows, self.longest
        before, last = b"", [-1]  # last[n]: the last token of the first n bytes
        for data, word in sorted((w.encode("utf-8", "surrogatepass"), w) for w in words):
            shared = len(os.path.commonprefix((before, data)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(max(0, end - longest), end):
                    found = token.get(data[start:end])
                    if found is not None and (start == 0 or follows(last[start], found)):
                        last.append(found)
                        break
            end, ids = len(data), []
            while end:
                ids.append(last[end])
                end -= len(self.text_of[last[end]])
            self.words[word] = tuple(reversed(ids))
            before = data

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; special tokens' strings become their ids."""
        split = [self._words(text) for text in texts]
        new = set().union(*split) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words = {}
            new = set().union(*split)
        self.encode_words(new - self.special.keys())
        self.words.update((word, (i,)) for word, i in self.special.items())
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]

    def forget(self) -> None:
        """Drops remembered words, so that an idle worker holds the vocabulary alone."""
        self.words.clear()
        self.apart.clear()

    def _words(self, text: str) -> list[str]:
        if self.cut is None or not any(word in text for word in self.special):
            return WORDS.findall(text)
        pieces = self.cut.split(text)
        return [w for i, piece in enumerate(pieces) for w in ([piece] if i % 2 else WORDS.findall(piece))]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content, read once by the driver; by default that of $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def slices(texts: Iterable[str], size: int = SLICE) -> Iterator[list[str]]:
    """Runs of texts of about `size` characters; a longer text is a run of its own."""
    held, total = [], 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held


def encode_texts(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Token ids of each whole text, as the tokenizers library gives them without adding special tokens.

    `vocabulary` is the path of a byte-level BPE file. Returns a row per input
    row: the id column and token_ids, an empty list for null and empty texts;
    with `decoded` also decoded_text, what the ids stand for, to check them
    without moving them to another worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    rows = id_and_text(docs, id_col, text_col)
    names = ["id", "token_ids"] + ["decoded_text"] * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(shared.value)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist()):
                ids = bpe.encode(texts)
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                columns = [batch.column(0)[at : at + len(texts)], lists]
                if decoded:
                    columns.append(pa.array(map(bpe.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(texts)
        bpe.forget()

    schema = f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>"
    return rows.mapInArrow(run, schema + ", decoded_text string" * decoded).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """`encoded` with column decoded_text: the text that the ids stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _vocabulary(shared.value)
        for batch in batches:
            yield pd.Series([None if ids is None else bpe.decode(ids.tolist()) for ids in batch], dtype=object)

    return encoded.withColumn("decoded_text", decode(ids_col))
