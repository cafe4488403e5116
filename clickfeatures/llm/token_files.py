"""Token ids in compact binary files, by a range asymmetric numeral system (rANS).

One frequency table, counted over all texts, serves every file. A file is a
row of blocks of whole documents; each block is coded by itself, with its
tokens dealt in turn to many coder states that share one stream of words, so
that numpy works on all states at once. At checkpoints a block keeps the
states, the place in the stream and a checksum: any stretch between two of
them can be decoded alone, and any damage shows.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickfeatures.llm.blobs import Ranges, new_file, write_file
from clickfeatures.llm.bpe import byte_characters
from clickfeatures.llm.tables import id_and_text, stored

#: Coder states of a block, steps between checkpoints, and tokens after which a block ends.
STATES, CHECKPOINT_STEPS, BLOCK_TOKENS = 1024, 256, 1 << 20
#: Frequencies add up to 2 ** SCALE. States stay at 2 ** 31 or more and give off 32 bits at a time.
SCALE, LOWEST = 20, 1 << 31
#: Blocks that a task reads, where there are more than the cores can share.
BLOCKS_A_TASK = 64
END_ID = 1
#: Encoded words that a worker remembers at most.
REMEMBERED = 700_000

_HEAD = struct.Struct("<4sIIQI")
_MAGIC = b"RTK1"


class Frequencies:
    """Counts of token ids scaled to add up to 2 ** SCALE; every id that occurs keeps at least one share."""

    def __init__(self, counts: np.ndarray):
        used = counts > 0
        shares = np.where(used, np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum())), 0).astype(np.int64)
        while extra := shares.sum() - (1 << SCALE) if used.any() else 0:
            # Rounding leaves a small rest; the most frequent ids give or take it.
            most = np.argsort(-shares, kind="stable")[: max(1, min(abs(extra), used.sum() // 2))]
            step = max(1, abs(extra) // len(most))
            shares[most] -= np.sign(extra) * np.minimum(step, shares[most] - 1 if extra > 0 else step)
        self.share = shares.astype(np.uint64)
        self.before = (np.cumsum(shares) - shares).astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)


def encode_block(tokens: np.ndarray, table: Frequencies) -> bytes:
    """The tokens' checkpoints and word stream."""
    states, words, marks = np.full(STATES, LOWEST, np.uint64), [], []
    for step in reversed(range(-(-len(tokens) // STATES))):
        now = tokens[step * STATES : (step + 1) * STATES]
        share, x = table.share[now], states[: len(now)]
        full = x >= share << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        turns = x // share
        states[: len(now)] = (turns << np.uint64(SCALE)) + (x - turns * share) + table.before[now]
        if step % CHECKPOINT_STEPS == 0:
            stretch = tokens[step * STATES : (step + CHECKPOINT_STEPS) * STATES]
            marks.append((crc32(stretch.astype("<u4")), len(words), states.astype("<u8").tobytes()))
    sizes = np.cumsum([0, *map(len, words)])
    total = sizes[-1]
    heads = b"".join(struct.pack("<IQ", crc, total - sizes[n]) + state for crc, n, state in reversed(marks))
    return heads + b"".join(w.tobytes() for w in reversed(words))


def decode_stretch(data: bytes, n_tokens: int, stretch: int, table: Frequencies) -> np.ndarray:
    """The tokens between one checkpoint and the next, or the end; raises ValueError if their checksum is wrong."""
    steps = -(-n_tokens // STATES)
    mark, marks = 12 + 8 * STATES, -(-steps // CHECKPOINT_STEPS)
    checksum, at = struct.unpack_from("<IQ", data, stretch * mark)
    states = np.frombuffer(data, "<u8", STATES, stretch * mark + 12).copy()
    words = np.frombuffer(data, "<u4", offset=marks * mark)
    out = []
    for step in range(stretch * CHECKPOINT_STEPS, min(steps, (stretch + 1) * CHECKPOINT_STEPS)):
        x = states[: min(STATES, n_tokens - step * STATES)]
        slot = x & np.uint64((1 << SCALE) - 1)
        ids = table.id_at[slot]
        x = table.share[ids] * (x >> np.uint64(SCALE)) + slot - table.before[ids]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << np.uint64(32)) | words[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
        out.append(ids)
    tokens = np.concatenate(out)
    if crc32(tokens.astype("<u4")) != checksum:
        raise ValueError("a stretch of tokens does not match its checksum")
    return tokens


def pack(ids: list, lengths: list[int], tokens: np.ndarray, table: Frequencies) -> bytes:
    """A block: header, document ids and lengths, coded tokens."""
    names, sizes = json.dumps(ids).encode(), np.array(lengths, "<u4").tobytes()
    head = _HEAD.pack(_MAGIC, len(ids), len(names), len(tokens), crc32(names + sizes))
    return head + names + sizes + encode_block(tokens, table)


def unpack(data: bytes, table: Frequencies) -> tuple[list, list[int], np.ndarray]:
    magic, n_docs, n_names, n_tokens, checksum = _HEAD.unpack_from(data)
    coded = _HEAD.size + n_names + 4 * n_docs
    if magic != _MAGIC or crc32(data[_HEAD.size : coded]) != checksum:
        raise ValueError("not a block of tokens, or a damaged one")
    ids = json.loads(data[_HEAD.size : _HEAD.size + n_names])
    lengths = np.frombuffer(data, "<u4", n_docs, _HEAD.size + n_names).tolist()
    stretches = -(-n_tokens // (STATES * CHECKPOINT_STEPS))
    parts = [decode_stretch(data[coded:], n_tokens, i, table) for i in range(stretches)]
    return ids, lengths, np.concatenate(parts) if parts else np.zeros(0, np.uint32)


@lru_cache(maxsize=1)
def _tokenizer(file: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Words(dict):
    """Encodes texts word by word with the tokenizers library, and remembers each word's ids in packed form.

    For tokenizers that drop white space and ignore case: no token then spans
    two words, and a plain word needs only the library's merging step.
    """

    def __init__(self, file: str):
        super().__init__()
        self.tokenizer = _tokenizer(file)
        self.merge = self.tokenizer.model.tokenize
        self.format = "I" if self.tokenizer.get_vocab_size() > 1 << 16 else "H"
        self.end = struct.pack(f"<{self.format}", END_ID)
        self.as_written = {byte: char for char, byte in byte_characters().items()}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        # This one letter lowers to a letter and a mark, which the library joins to what follows.
        if text[-1] in ",." and text[:-1].isalpha() and "İ" not in text:
            return self[word[:-1]] + self[word[-1:]]
        lowered = normalize("NFC", text).lower()
        if text.isalpha() and lowered.isalpha() and "Σ" not in text:  # the library lowers this letter alike everywhere
            letters = lowered.encode().decode("latin-1").translate(self.as_written)
            ids = [token.id for token in self.merge(letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = struct.pack(f"<{len(ids)}{self.format}", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """The text's token ids and the end id, packed as unsigned 16-bit integers if the vocabulary allows, else 32."""
        return b"".join((*map(self.__getitem__, text.encode().split()), self.end))


@lru_cache(maxsize=1)
def _table(counts: bytes) -> Frequencies:
    return Frequencies(np.frombuffer(counts, np.int64))


def token_table(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Columns id and tokens: each text's ids as `Words` packs them, stored, so that texts are encoded once."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(shared.value)  # for this task only, so that idle workers hold no words
        for batch in batches:
            tokens = pa.array([words.encode(text.as_py()) for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["id", "tokens"])
        words.clear()
        pa.default_memory_pool().release_unused()

    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.mapInArrow(encode, f"id {kind}, tokens binary"), "token-ids", "zstd")


def token_counts(table: DataFrame, size: int, packed: str) -> np.ndarray:
    """How often each of `size` token ids occurs in column `tokens`, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), packed), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    rows = table.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["token"]] = found["n"]
    return counts


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, np.ndarray]:
    """Writes each text's token ids and an end id below `folder`, in ascending order of the id column.

    `tokenizer_path` is a tokenizers file whose tokenizer drops white space,
    by default the word-level one in $TOKENIZER_DIR. A null text is empty and
    has the end id alone. Returns the blocks (file, offset, length and start,
    the number of ids in all blocks before) and the token counts that reading
    needs, which `folder`/counts.json keeps too.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    size = Tokenizer.from_str(tokenizer).get_vocab_size()
    packed = "<u4" if size > 1 << 16 else "<u2"
    table = token_table(id_and_text(docs, id_col, text_col), tokenizer)
    counts = token_counts(table, size, packed)
    write_file(f"{folder}/counts.json", json.dumps(counts.tolist()).encode())
    shared = docs.sparkSession.sparkContext.broadcast(counts.tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = _table(shared.value)
        part, offset, before = TaskContext.get().partitionId(), 0, 0
        path, file = "", None
        ids, lengths, held, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal offset, before, size
            tokens = np.frombuffer(b"".join(held), packed)
            data = pack(ids, lengths, tokens, frequencies)
            file.write(data)
            row = {"part": part, "file": path, "offset": offset, "length": len(data), "before": before, "n": len(tokens)}
            offset, before = offset + len(data), before + len(tokens)
            size = 0
            for kept in (ids, lengths, held):
                kept.clear()
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            if batch.num_rows and file is None:
                path, file = new_file(folder, ".tokens")
            for name, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(name)
                lengths.append(len(tokens) // np.dtype(packed).itemsize)
                held.append(tokens)
                size += lengths[-1]
                if size >= BLOCK_TOKENS:
                    yield flush()
        if file is not None:
            if ids:
                yield flush()
            file.close()
        pa.default_memory_pool().release_unused()

    blocks = stored(
        table.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, "part long, file string, offset long, length long, before long, n long"),
        "token-blocks",
    )
    # One row a task: the running sum over them is short at any size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = blocks.join(F.broadcast(parts), "part")
    return placed.select("file", "offset", "length", (F.col("start") + F.col("before")).alias("start")), counts


def read_tokens(blocks: DataFrame, counts: np.ndarray, id_type: str = "bigint") -> DataFrame:
    """Reads blocks back, each by whatever task gets it: id, start (ids before the document), tokens.

    `tokens` holds the ids as little-endian 32-bit integers.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(counts.tobytes())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ranges = _table(shared.value), Ranges()
        for batch in batches:
            for file, offset, length, start in zip(*(column.to_pylist() for column in batch.columns)):
                ids, sizes, tokens = unpack(ranges.read(file, offset, length), table)
                ends = np.cumsum([0, *sizes])
                # One array over all tokens: slices given to pyarrow one by one would stay in memory.
                places = [None, pa.py_buffer((4 * ends).astype("<i4")), pa.py_buffer(tokens.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if i is None else str(i) for i in ids], pa.string()),
                        pa.array(start + ends[:-1]),
                        pa.Array.from_buffers(pa.binary(), len(ids), places),
                    ],
                    ["id", "start", "tokens"],
                )

    # The rows are tiny but stand for much work: a stated number of tasks keeps Spark from merging them into one.
    n_blocks, cores = blocks.count(), blocks.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(n_blocks, max(2 * cores, n_blocks // BLOCKS_A_TASK)))
    spread = blocks.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    rows = spread.mapInArrow(read, "id string, start long, tokens binary")
    return rows.withColumn("id", F.col("id").cast(id_type))
