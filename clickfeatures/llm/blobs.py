"""Binary files that tasks write and read in pieces, in any store that pyarrow opens by its address."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyarrow import NativeFile, fs

#: Bytes fetched at once when records are read in order.
AHEAD = 1 << 22


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A file of a name of its own, opened for writing.

    A task that runs again writes another file; readers go by the paths that
    successful tasks return, so what a lost task left behind is never read.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, place = _located(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(place, compression=None)


def write_file(path: str, data: bytes) -> None:
    store, place = _located(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place, compression=None) as file:
        file.write(data)


@lru_cache(maxsize=8)
def _opened(path: str) -> NativeFile:
    store, place = _located(path)
    return store.open_input_file(place)


class Ranges:
    """Reads byte ranges of files; ranges that follow one another share a fetch."""

    def __init__(self, ahead: int = AHEAD):
        self.ahead, self.path, self.start, self.data = ahead, "", 0, b""

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path or not self.start <= offset <= offset + length <= self.start + len(self.data):
            self.path, self.start = path, offset
            self.data = _opened(path).read_at(max(length, self.ahead), offset)
        return self.data[offset - self.start : offset - self.start + length]
