"""List directories and fetch files inside Spark tasks, on any file system that Arrow supports.

Spark's built-in scans skip names that start with '_' or '.', and list files on the driver. This module imports
nothing from the rest of the package, so that it can be pickled by value and sent to the executors with the task.
"""

import io
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import cache
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

# ``path`` is relative to the root, whose own path is ''.
ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)
LINES_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "content": pa.binary(),
        "fault": pa.string(),
    }
)

_ENTRIES_PER_BATCH = 10_000
_LARGEST_VALUE = 2**31 - 2**16
_BUFFER_BYTES = 1 << 20
_LINE_BUFFER_BYTES = 1 << 16


def list_directories(
    batches: Batches, root_uri: str, pattern: Sequence[str]
) -> Batches:
    """List the entries of each ``path``, filtered by the ``pattern`` segment for their depth if there is one."""
    file_system, root = connect(root_uri)
    for directory in (path for batch in batches for path in batch["path"].to_pylist()):
        depth = len(directory.split("/")) if directory else 0
        entries = (
            (
                posixpath.join(directory, info.base_name),
                info.is_file,
                info.size,
                info.mtime,
            )
            for info in file_system.get_file_info(
                fs.FileSelector(posixpath.join(root, directory))
            )
            if info.type in (fs.FileType.File, fs.FileType.Directory)
            and (depth >= len(pattern) or fnmatchcase(info.base_name, pattern[depth]))
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(ENTRY_SCHEMA))
            )


def fetch_files(batches: Batches) -> Batches:
    """Add each file's ``payload``, one file at a time. Raises if access is denied or a file is too large."""
    open_file = file_opener()
    for batch in batches:
        for index, file in enumerate(
            batch.select(["root_uri", "path", "size"]).to_pylist()
        ):
            if file["size"] > _LARGEST_VALUE:
                raise ValueError(
                    f"{file['path']} is too large for a Spark value; decode it from its path instead"
                )
            with open_file(file["root_uri"], file["path"]) as stream:
                payload = stream.read()
            yield batch.slice(index, 1).append_column(
                "payload", pa.array([payload], pa.binary())
            )


def fetch_lines(batches: Batches) -> Batches:
    """Read each byte range into ``LINES_SCHEMA`` columns, advancing ``start`` and ``end`` to line boundaries.

    Ranges that cover a file without gaps or overlaps still do so. If a file cannot be opened, ``fault`` is set instead.
    """
    open_file = file_opener(_LINE_BUFFER_BYTES)

    def fetch_range(root_uri: str, path: str, start: int, end: int) -> tuple:
        try:
            with open_file(root_uri, path) as stream:
                start, content = _read_whole_lines(stream, start, end)
        except (FileNotFoundError, PermissionError) as error:
            return start, end, None, f"{type(error).__name__}: {error}"
        return start, start + len(content), content, None

    for batch in batches:
        results, buffered_bytes = [], 0
        for rows_read, byte_range in enumerate(
            batch.select(["root_uri", "path", "start", "end"]).to_pylist(), 1
        ):
            results.append(fetch_range(**byte_range))
            buffered_bytes += results[-1][1] - results[-1][0]
            if buffered_bytes >= _BUFFER_BYTES or rows_read == len(batch):
                passthrough = batch[rows_read - len(results) : rows_read].drop_columns(
                    ["start", "end"]
                )
                line_columns = pa.array(results, pa.struct(LINES_SCHEMA)).flatten()
                yield pa.record_batch(
                    [*passthrough.columns, *line_columns],
                    [*passthrough.schema.names, *LINES_SCHEMA.names],
                )
                results, buffered_bytes = [], 0


def unpack_files(batches: Batches, root_uri: str) -> Batches:
    """Write each ``payload`` to a new file and replace it with the file's ``path``. Task retries write new files."""
    file_system, root = connect(root_uri)
    for batch in batches:
        paths = [uuid4().hex for _ in range(len(batch))]
        for path, payload in zip(paths, batch["payload"]):
            with file_system.open_output_stream(posixpath.join(root, path)) as stream:
                stream.write(payload.as_buffer())
        yield batch.drop_columns("payload").append_column(
            "path", pa.array(paths, pa.string())
        )


def connect(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root_uri))


def file_opener(
    buffer_bytes: int = _BUFFER_BYTES,
) -> Callable[[str, str], io.BufferedReader]:
    """Return a function that opens a path under a root URI as a seekable stream, caching one connection per root."""
    cached_connect = cache(connect)

    def open_file(root_uri: str, path: str) -> io.BufferedReader:
        file_system, root = cached_connect(root_uri)
        return io.BufferedReader(
            _ArrowFileReader(file_system.open_input_file(posixpath.join(root, path))),
            buffer_bytes,
        )

    return open_file


def _read_whole_lines(
    stream: io.BufferedReader, start: int, end: int
) -> tuple[int, bytes]:
    """Read the lines that start within a byte range, returning their start offset and content."""
    if start:
        stream.seek(start - 1)
        start += len(stream.readline(end - start + 1)) - 1
    content = stream.read(end - start)
    return start, (
        content + stream.readline()
        if content and not content.endswith(b"\n")
        else content
    )


class StorageReadError(Exception):
    """Raised when storage fails mid-read. The task must be retried, and the file must not be treated as corrupt."""


class _ArrowFileReader(io.RawIOBase):
    """Arrow file wrapper that distinguishes storage read errors from corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageReadError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        io.RawIOBase.close(self)
