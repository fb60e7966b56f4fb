"""Convert compressed or non-UTF-8 text files into splittable UTF-8 files.

Compressed streams are not splittable, so a single task streams each such file to the shared scratch folder in
chunks, leaving all parsing to the tasks that read the staged copy. Plain UTF-8 files are not copied. The format
is detected from a file's magic bytes, never from its name.
"""

import codecs
import io
import posixpath
import re
import sys
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quaybook.errors import ConfigError
from quaybook.relational.packing import repartition_by_bytes
from quaybook.sources import listing
from quaybook.sources.listing import Batches, connect, file_opener
from quaybook.storage.files import Location
from quaybook.storage.scratch import materialize, create_scratch_folder

cloudpickle.register_pickle_by_value(listing)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8 = "utf-8"

# Magic bytes for each compression format.
_COMPRESSION_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
# Byte-order marks by encoding. UTF-32 comes first because the UTF-16 LE mark is a prefix of the UTF-32 LE mark.
_BYTE_ORDER_MARKS = {
    "utf-32": rb"\xff\xfe\x00\x00|\x00\x00\xfe\xff",
    "utf-16": rb"\xff\xfe|\xfe\xff",
    UTF8: rb"\xef\xbb\xbf",
}

_SNIFF_BYTES = 16
_BUFFER_BYTES = 1 << 20
_STAGED_FILE_SCHEMA = pa.schema(
    {"root_uri": pa.string(), "size": pa.int64(), "problem": pa.string()}
)


def as_plain_text(files: DataFrame, encoding: str = UTF8) -> DataFrame:
    """Convert files from ``inbox.list_files`` to plain UTF-8, updating their ``root_uri`` and ``size``.

    Decompresses gzip, bzip2, Zstandard and LZ4. Text is decoded with ``encoding`` unless it starts with a
    byte-order mark. ``problem`` is set for truncated, corrupt or incorrectly encoded files. Files that cannot be
    opened pass through unchanged, for the downstream reader to report.
    """
    try:
        "text".encode(encoding)
    except LookupError as error:
        raise ConfigError(f"{encoding!r} is not a text encoding") from error
    spark = files.sparkSession
    copies_uri = Location(spark, create_scratch_folder(spark).path).uri()
    stage_files = partial(
        _stage_text_files, copies_uri=copies_uri, encoding=codecs.lookup(encoding).name
    )
    schema = f"{files.drop('root_uri', 'size').schema.toNullable().toDDL()}, {from_arrow_schema(_STAGED_FILE_SCHEMA).toDDL()}"
    return materialize(
        repartition_by_bytes(files, "size", ["file_id"]).mapInArrow(stage_files, schema)
    )


def _stage_text_files(batches: Batches, copies_uri: str, encoding: str) -> Batches:
    """Stage UTF-8 copies. Each keeps its relative path under a unique root, so task retries write new files."""
    open_for_sniffing = file_opener(_SNIFF_BYTES)
    open_file = file_opener()
    file_system, staging_root = connect(copies_uri)

    def stage_file(root_uri: str, path: str, size: int) -> tuple[str, int, str | None]:
        try:
            with open_for_sniffing(root_uri, path) as stream:
                prefix = stream.read(_SNIFF_BYTES)
        except (FileNotFoundError, PermissionError):
            return root_uri, size, None
        compression = _match_signature(prefix, _COMPRESSION_SIGNATURES)
        if (
            not compression
            and (_match_signature(prefix, _BYTE_ORDER_MARKS) or encoding) == UTF8
        ):
            return root_uri, size, None
        unique_dir = uuid4().hex
        target = posixpath.join(staging_root, unique_dir, path)
        file_system.create_dir(posixpath.dirname(target))
        with open_file(root_uri, path) as stream, file_system.open_output_stream(
            target, compression=None
        ) as output:
            try:
                bytes_written = sum(
                    map(
                        output.write,
                        _transcode_to_utf8(_decompress(stream, compression), encoding),
                    )
                )
            except ValueError as error:
                return root_uri, size, str(error)
        return posixpath.join(copies_uri, unique_dir), bytes_written, None

    for batch in batches:
        results = [
            stage_file(**file)
            for file in batch.select(["root_uri", "path", "size"]).to_pylist()
        ]
        passthrough = batch.drop_columns(["root_uri", "size"])
        staged_columns = pa.array(results, pa.struct(_STAGED_FILE_SCHEMA)).flatten()
        yield pa.record_batch(
            [*passthrough.columns, *staged_columns],
            [*passthrough.schema.names, *_STAGED_FILE_SCHEMA.names],
        )


def _match_signature(prefix: bytes, patterns: dict[str, bytes]) -> str | None:
    return next(
        (name for name, pattern in patterns.items() if re.match(pattern, prefix)), None
    )


def _decompress(stream: io.BufferedReader, compression: str | None) -> Iterator[bytes]:
    """Yield decompressed chunks. Storage failures raise ``listing.StorageReadError``, so other errors mean corrupt data."""
    source = pa.CompressedInputStream(stream, compression) if compression else stream
    try:
        yield from iter(partial(source.read, _BUFFER_BYTES), b"")
    except OSError as error:
        raise ValueError(f"the {compression} data is damaged: {error}") from error


def _transcode_to_utf8(chunks: Iterator[bytes], encoding: str) -> Iterator[bytes]:
    first_chunk = next(chunks, b"")
    encoding = _match_signature(first_chunk, _BYTE_ORDER_MARKS) or encoding
    decoder = codecs.getincrementaldecoder(encoding)()
    try:
        yield decoder.decode(first_chunk).encode()
        yield from (decoder.decode(chunk).encode() for chunk in chunks)
        yield decoder.decode(b"", final=True).encode()
    except UnicodeError as error:
        raise ValueError(f"the file is not valid {encoding.upper()}") from error
