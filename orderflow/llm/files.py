"""Files that tasks write to and read from the storage that the whole cluster shares."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file address, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))


def new_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses, so that a repeated task never overwrites a file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def read_range(storage: fs.FileSystem, path: str, offset: int, size: int) -> bytes:
    """Some bytes of a file."""
    with storage.open_input_file(path) as file:
        return file.read_at(size, offset)
