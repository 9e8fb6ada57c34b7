"""Binary files in the shared folder, written and range-read by Spark tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, suffix: str):
    """Create a file of a new unique name in ``folder``; returns its URI and the open stream.

    A task that runs twice writes two files. Only the names that the finished attempt returned are
    ever read, so an abandoned file does no harm.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(inner)


def open_range_reader(path: str):
    """A seekable reader that fetches only the ranges asked for."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def read_at(reader, start: int, size: int) -> bytes:
    reader.seek(start)
    data = reader.read(size)
    if len(data) != size:
        raise EOFError(f"wanted {size} bytes at {start}, got {len(data)}")
    return data
