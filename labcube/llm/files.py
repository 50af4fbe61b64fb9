"""Byte files in the shared folder, read and written from Spark tasks.

Goes through ``pyarrow.fs``, which knows local and mounted folders, HDFS, S3 and
Google Cloud Storage by their address.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def _located(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


@contextmanager
def written(address: str) -> Iterator[BinaryIO]:
    """A file to write, which gets its name only once it is whole.

    A task that is run again writes the same file anew, so a reader never sees a part.
    """
    system, path = _located(address)
    folder, _, name = path.rpartition("/")
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(part := f"{folder}/.{name}.{uuid.uuid4().hex}", compression=None) as out:
        yield out
    system.move(part, path)


def opened(address: str) -> BinaryIO:
    """A file to read from any position."""
    system, path = _located(address)
    return system.open_input_file(path)
