"""Web archives with a two-level capture index.

Pages become gzip members of WARC files, one file a task. The index sorts
captures by address with the host reversed (com,example)/path), so that a
site's pages lie together, and packs the lines into compressed blocks. Each
index file ends with a directory of its blocks' first keys. A lookup finds the
file among the files' key ranges, the block by binary search in its directory,
and reads just that block and then just the records.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from hashlib import sha1
from itertools import batched
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickfeatures.llm.blobs import Ranges, new_file
from clickfeatures.llm.tables import id_and_text, stored

#: Index lines in a compressed block.
BLOCK_LINES = 3000
#: Captures that a lookup hands on at once; one address may have any number.
BATCH_CAPTURES = 10_000
GZIP = 31

_ADDRESS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:\d*)?([^#]*)", re.I | re.S)
_CAPTURES = "key string, page string, file string, offset long, length long"


def sort_key(url: str | None) -> str:
    """The address with its host reversed, without scheme, user and fragment; a null address has an empty key."""
    host, port, rest = _ADDRESS.match(url or "").groups()
    return f"{','.join(reversed(host.lower().split('.')))}{port or ''}){rest or '/'}" if url else ""


@F.pandas_udf(StringType())
def _sort_keys(urls: pd.Series) -> pd.Series:
    return urls.map(sort_key, na_action=None)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(5, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that keeps the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(page)}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or "") or "urn:unknown",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{quote(refers_to)}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"".join((b"WARC/1.1\r\n", lines.encode("utf-8", "replace"), b"\r\n", http, payload, b"\r\n\r\n"))


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split("\r\n")[1:])


def parse(data: bytes) -> tuple[str, int, str, str, str | None]:
    """Page, payload size, digest, type and target page of a record; a response's payload is measured and hashed."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: unquote(fields[name][len("<urn:page:") : -1]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        size, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To")


def _digest() -> Column:
    return F.unhex(F.sha1(F.col("text")))


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (id, digest, refers_to) whose payload of at least `least_bytes` also belongs to a page with a larger id."""
    digests = stored(
        pages.select("id", _digest().alias("digest"), F.octet_length("text").alias("bytes")),
        "payload-digests",
    ).where(F.col("bytes") >= least_bytes)
    groups = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(groups, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Writes a WARC record for each page below `folder` and returns where each lies.

    Of equal payloads the page with the largest id is a response, the others
    revisit it. A null page text is an empty payload, a null address an
    unknown one. Pages may share an id: each is judged by its own payload, and
    a payload's pages of the largest id are all responses. Returns key, page,
    file, offset, length.
    """
    texts = id_and_text(pages, id_col, html_col)
    rows = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("text"))
        .withColumn("digest", _digest())
        .join(revisits(texts, least_bytes), ["id", "digest"], "left")
        .select(F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "text", F.col("refers_to").cast("string"))
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, offset = None, 0
        for batch in batches:
            if file is None:
                path, file = new_file(folder, ".warc.gz")
            found = []
            for page, url, text, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                payload = text.encode("utf-8", "surrogatepass")
                digest = b32encode(sha1(payload).digest()).decode()
                data = _gzip(record(page, url, payload, digest, refers_to, date))
                file.write(data)
                found.append((sort_key(url), page, path, offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, zip(*found))) if found else [pa.array([])] * 5, ["key", "page", "file", "offset", "length"]
            )
        if file is not None:
            file.close()

    return stored(rows.mapInArrow(write, _CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sorts captures by key into index files below `folder`; returns each file's key range and directory place."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []
        file, path, offset, last = None, "", 0, ""

        def flush() -> None:
            nonlocal offset
            data = _gzip("\n".join(lines).encode())
            directory.append((json.loads(lines[0])[0], offset, len(data)))
            file.write(data)
            offset += len(data)
            lines.clear()

        for batch in batches:
            if batch.num_rows and file is None:
                path, file = new_file(folder, ".index")
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(json.dumps(row))
                last = row[0]
                if len(lines) == block_lines:
                    flush()
        if file is None:
            return
        if lines:
            flush()
        data = _gzip(json.dumps(directory).encode())
        file.write(data)
        file.close()
        yield pa.RecordBatch.from_pylist(
            [{"first": directory[0][0], "last": last, "file": path, "offset": offset, "length": len(data)}]
        )

    order = ("key", "page")
    rows = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.mapInArrow(write, "first string, last string, file string, offset long, length long"), "index")


@lru_cache(maxsize=16)
def _directory(file: str, offset: int, length: int) -> list[tuple[str, int, int]]:
    return json.loads(zlib.decompress(Ranges(0).read(file, offset, length), GZIP))


@lru_cache(maxsize=4)
def _block(file: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(Ranges(0).read(file, offset, length), GZIP).split(b"\n")]


def lookup(index: DataFrame, urls: DataFrame) -> DataFrame:
    """The captures of the addresses in the one column of `urls`, each capture once.

    Keys are dealt out in sorted order, so a task reads neighbouring blocks.
    The list of index files, one row for each, is all that every task gets.
    """
    parts = [tuple(row) for row in index.orderBy("first", "last").collect()]
    lasts = [part[1] for part in parts]

    def found(key: str) -> Iterator[list]:
        for first, _, *place in parts[bisect_left(lasts, key) :]:
            if first > key:
                return
            blocks = _directory(*place)
            for first_key, offset, length in blocks[max(0, bisect_left(blocks, [key]) - 1) :]:
                if first_key > key:
                    break
                lines = _block(place[0], offset, length)
                for line in lines[bisect_left(lines, [key]) :]:
                    if line[0] != key:
                        break
                    yield line

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "page", "file", "offset", "length"]
        for batch in batches:
            lines = (line for key in batch.column(0).to_pylist() for line in found(key))
            for rows in batched(lines, BATCH_CAPTURES):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    keys = urls.select(_sort_keys(urls.columns[0]).alias("key")).distinct()
    # The rows are tiny but stand for much work: a stated number of tasks keeps Spark from merging them into one.
    tasks = max(2 * urls.sparkSession.sparkContext.defaultParallelism, len(parts))
    return keys.repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(search, _CAPTURES)


def read_records(captures: DataFrame) -> DataFrame:
    """Reads the captures' records, each file in order: page, payload_bytes, payload_digest, record_type, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = Ranges()
        for batch in batches:
            places = zip(*(column.to_pylist() for column in batch.columns))
            rows = [parse(zlib.decompress(ranges.read(*place), GZIP)) for place in places]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                ["page", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

    places = captures.select("file", "offset", "length")
    return (
        places.repartitionByRange("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, "page string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    )
