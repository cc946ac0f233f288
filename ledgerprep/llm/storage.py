"""Binary files written and read by tasks in storage that all executors share."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed.path)
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, parts: Iterable[bytes | pa.Buffer]) -> int:
    """Write a file whole or not at all and return its size.

    A retried or speculative task writes its own temporary file and puts it in place, so
    readers never see half a file and the last complete copy wins.
    """
    store, path = resolve(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.tmp"
    size = 0
    with store.open_output_stream(attempt) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    store.move(attempt, path)
    return size


def files_in(uri: str) -> list[tuple[str, int]]:
    """Paths and sizes of the data files in a folder (or of one file), in name order."""
    store, path = resolve(uri)
    found = store.get_file_info(path)
    if found.type == fs.FileType.Directory:
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
    else:
        found = [found]
    prefix = uri[: len(uri) - len(path)] if uri.endswith(path) else ""
    names = [(prefix + f.path, f.size) for f in found if f.type == fs.FileType.File and f.base_name[0] not in "._"]
    return sorted(names)


@lru_cache(maxsize=1)
def _scratch() -> tempfile.TemporaryDirectory:
    folder = tempfile.TemporaryDirectory(prefix="mapped-")
    atexit.register(folder.cleanup)
    return folder


@lru_cache(maxsize=4096)
def mappable_path(uri: str) -> str:
    """A local path for memory-mapping: the file itself, or a copy fetched once per worker."""
    store, path = resolve(uri)
    if isinstance(store, fs.LocalFileSystem):
        return path
    target = os.path.join(_scratch().name, uuid.uuid4().hex)
    fs.copy_files(path, target, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
    return target
