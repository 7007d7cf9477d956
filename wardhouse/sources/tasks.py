"""Executor-side Python functions for file operations that have no Spark built-in.

The module is pickled by value with the tasks, so executors need pyarrow but not this package.
"""

import gzip
import hashlib
import io
import os
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_COLUMNS = (
    "path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)
ALIAS_COLUMNS = "stored_path string, path string, modified_micros bigint"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
    }
)
_ALIAS_SCHEMA = pa.schema(
    {"stored_path": pa.string(), "path": pa.string(), "modified_micros": pa.int64()}
)

_ENTRIES_PER_BATCH = 10_000
_CHUNK_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_NAME_BYTES = 255


def expand_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with a listing of its contents."""
    filesystem, root = resolve_filesystem(root_uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_SCHEMA)
        for folder in batch.filter(batch["is_folder"])["path"].to_pylist():
            selector = fs.FileSelector(
                posixpath.join(root, folder), allow_not_found=True, recursive=recursive
            )
            entries = (
                {
                    "path": posixpath.relpath(entry.path, root),
                    "is_folder": not entry.is_file,
                    "size_bytes": entry.size,
                    "modified_micros": (
                        entry.mtime_ns // 1_000 if entry.is_file else None
                    ),
                }
                for entry in filesystem.get_file_info(selector)
                if entry.is_file or not recursive
            )
            while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def check_files(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Add a `reason` column with the error for files that fail to open or fully decompress."""
    filesystem, root = resolve_filesystem(root_uri)

    def get_read_error(path: str) -> str | None:
        try:
            with _open(filesystem, f"{root}/{path}") as file:
                while path.endswith(".gz") and file.read(_CHUNK_BYTES):
                    pass
        except (EOFError, zlib.error, gzip.BadGzipFile, PermissionError) as error:
            return f"{type(error).__name__}: {error}"
        return None

    for batch in batches:
        reasons = [get_read_error(path) for path in batch["stored_path"].to_pylist()]
        yield batch.append_column("reason", pa.array(reasons, pa.string()))


def read_blocks(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start in each block's byte range `(block_start, block_end]`.

    A file's first block also includes the line at byte 0.
    """
    filesystem, root = resolve_filesystem(root_uri)
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(filesystem, f"{root}/{block['stored_path']}") as file:
            if block["block_start"]:
                file.seek(block["block_start"])
                file.readline()
            lines_before = 0
            while (remaining_bytes := block["block_end"] - file.tell()) >= 0:
                chunk = file.read(min(remaining_bytes, _CHUNK_BYTES)) + file.readline()
                if not chunk:
                    break
                text = (
                    chunk.replace(b"\r\n", b"\n")
                    .removesuffix(b"\n")
                    .decode(errors="replace")
                )
                metadata = {
                    name: [block[name]]
                    for name in ("path", "modified_micros", "block_start")
                }
                lines = pc.split_pattern(pa.array([text]), "\n")
                yield pa.record_batch(
                    {**metadata, "lines_before": [lines_before], "lines": lines}
                )
                lines_before += len(lines.values)


def _open(filesystem: fs.FileSystem, path: str) -> BinaryIO:
    file = io.BufferedReader(filesystem.open_input_file(path))
    if path.endswith(".gz") and file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        return gzip.GzipFile(fileobj=file, mode="rb")
    return file


def write_files(
    batches: Iterator[pa.RecordBatch], root_uri: str, subfolder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` to its `path`.

    Yields alias records for files whose path or modification time could not be preserved.
    """
    filesystem, root = resolve_filesystem(root_uri)
    can_set_mtime = isinstance(filesystem, fs.LocalFileSystem)
    for batch in batches:
        aliases = []
        paths = batch["path"].to_pylist()
        mtimes = batch["modified_micros"].to_pylist()
        for path, mtime_micros, content in zip(paths, mtimes, batch["content"]):
            stored_path = _sanitize_path(path)
            staging_path = f"{root}/{uuid4().hex}"
            target_path = f"{root}/{subfolder}/{stored_path}"
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(staging_path) as stream:
                stream.write(content.as_buffer())
            preserve_mtime = can_set_mtime and 0 < mtime_micros < 2**32 * 10**6
            if preserve_mtime:
                os.utime(staging_path, ns=(mtime_micros * 1_000, mtime_micros * 1_000))
            filesystem.move(staging_path, target_path)
            if stored_path != path or not preserve_mtime:
                aliases.append(
                    {
                        "stored_path": stored_path,
                        "path": path,
                        "modified_micros": mtime_micros,
                    }
                )
        yield pa.RecordBatch.from_pylist(aliases, _ALIAS_SCHEMA)


def _sanitize_path(path: str) -> str:
    """Return `path`, or a hashed replacement if it is invalid or allows path traversal."""
    segments = path.split("/")
    if "\0" in path or any(
        segment in ("", ".", "..") or len(segment.encode()) > _MAX_NAME_BYTES
        for segment in segments
    ):
        feed_folder = re.match(r"([a-z]{1,99}/)?", path).group()
        return feed_folder + hashlib.sha256(path.encode()).hexdigest()
    return path


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
