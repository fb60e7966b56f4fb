"""Load delimited exports into a single DataFrame of string columns named after the file headers.

A path can be a file, a directory, a glob pattern or a list of these. All matching files are read regardless of
name, except lock files and Hadoop checksum and marker files.
"""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.errors import InputError
from quaybook.functions.sql import literal, quoted
from quaybook.functions.text import regex_matches, trim
from quaybook.relational.frames import (
    with_columns,
    resolve_name_collision,
    union_by_name,
)
from quaybook.sources import inbox
from quaybook.sources.decoding import NO_CELLS_MESSAGE
from quaybook.sources.delimited import DelimitedFiles, Dialect
from quaybook.sources.plain_text import UTF8, as_plain_text
from quaybook.storage.scratch import materialize

Paths = str | PathLike | Sequence[str]

# Columns added to each record: its source location, and any fields beyond the last header.
ORIGIN_COLUMNS = ("file_path", "file_name", "row_no")
SURPLUS = "surplus_cells"

_METADATA_FILE_PATTERN = r"\A(?:_SUCCESS|\..+\.crc)\z"
_FILE_ORDER = "given, path"


def load_delimited(
    spark: SparkSession,
    path: Paths,
    separator: str | None = None,
    multiline: bool = True,
    encoding: str = UTF8,
) -> DataFrame:
    """Load one row per record with field values unchanged, skipping headers and empty lines.

    The output has ``file_path`` (relative to the input path), ``file_name``, ``row_no``, one column per header, and
    ``surplus_cells``. Row numbers start at 1 in each file and count the header and empty lines. Files may have
    different headers, in any order and case; missing columns and empty fields are null. Blank or duplicate headers
    are suffixed with their position, and headers that collide with an added column are prefixed with 'own_'.

    The separator is detected per file unless specified; see ``delimited.Dialect``. Files may be compressed, and a
    byte-order mark overrides ``encoding``; see ``plain_text``. Files with no cells yield no rows. Raises
    ``InputError`` if a file cannot be fetched, is corrupt or does not match its encoding.
    """
    records, columns = _read_records(
        spark, path, Dialect(separator, multiline), encoding, [*ORIGIN_COLUMNS, SURPLUS]
    )
    surplus_expr = f"IF(size(cells) > width, slice(cells, width + 1, size(cells)), NULL) AS {SURPLUS}"
    return records.selectExpr(
        "path AS file_path", "file_name", "row_no", *columns, surplus_expr
    )


def read_delimited(
    spark: SparkSession,
    path: Paths,
    separator: str | None = None,
    multiline: bool = True,
    encoding: str = UTF8,
) -> DataFrame:
    """Like ``load_delimited``, but return only the source columns and ``row_id``.

    If the source has no ``row_id`` column, one is generated in path and row order.
    """
    records, columns = _read_records(
        spark, path, Dialect(separator, multiline), encoding, []
    )
    if "row_id" in map(str.lower, records.selectExpr(*columns).columns):
        return with_columns(records.selectExpr(*columns), row_id="bigint(row_id)")
    return records.selectExpr("rows_before + row_no - 1 AS row_id", *columns)


def _read_records(
    spark: SparkSession,
    path: Paths,
    dialect: Dialect,
    encoding: str,
    reserved_names: list[str],
) -> tuple[DataFrame, list[str]]:
    """Return the data records and one SQL expression per column that extracts its value from ``cells``."""
    text_files = as_plain_text(_list_input_files(spark, path), encoding)
    _raise_if_unreadable(text_files, path)
    reader = DelimitedFiles(text_files.drop("problem"), dialect)
    _raise_if_unreadable(reader.problems(), path)
    headers = materialize(
        reader.headers()
        .withColumn("names", F.expr(_deduplicate_headers("cells")))
        .drop("cells")
    )
    header_names = headers.selectExpr(
        "given", "path", "posexplode(names) AS (position, name)"
    )
    first_seen = header_names.groupBy(F.lower("name")).agg(
        F.expr(f"min(struct({_FILE_ORDER}, position, name)) AS first")
    )
    names = [row.first.name for row in first_seen.orderBy("first").collect()]

    output_names = f"CAST({literal(names)} AS array<string>)"
    lowercase_names = "transform(names, own -> lower(own))"
    column_mappings = headers.selectExpr(
        "file_id",
        f"transform({output_names}, name -> int(array_position({lowercase_names}, lower(name))) - 1) AS positions",
        "size(names) AS width",
        f"sum(records - 1) OVER (ORDER BY {_FILE_ORDER}) - (records - 1) AS rows_before",
    )
    columns = []
    for index, name in enumerate(names):
        reserved_names = [*reserved_names, resolve_name_collision(name, reserved_names)]
        columns.append(
            f"get(cells, positions[{index}]) AS {quoted(reserved_names[-1])}"
        )
    return (
        reader.records(materialize(column_mappings)).filter(
            "row_no > 1 AND NOT is_empty"
        ),
        columns,
    )


def _raise_if_unreadable(files: DataFrame, path: Paths) -> None:
    if (
        unreadable := files.filter(f"problem <> {literal(NO_CELLS_MESSAGE)}")
        .orderBy("given", "path")
        .head()
    ):
        raise InputError(
            f"Cannot read {unreadable.path} in {path}: {unreadable.problem}"
        )


def _list_input_files(spark: SparkSession, path: Paths) -> DataFrame:
    paths = [str(path)] if isinstance(path, str | PathLike) else sorted(map(str, path))
    all_files = union_by_name(
        *(
            with_columns(inbox.list_files(spark, input_path), given=str(index))
            for index, input_path in enumerate(paths)
        )
    )
    files = inbox.filter_by_extension(all_files, [""]).filter(
        f"NOT {regex_matches('file_name', _METADATA_FILE_PATTERN)}"
    )
    return files.selectExpr(
        "xxhash64(given, file_id) AS file_id",
        "given",
        "file_name",
        "root_uri",
        "path",
        "size",
    )


def _deduplicate_headers(headers: str) -> str:
    is_duplicate = f"array_position(transform({headers}, other -> lower(other)), lower(header)) <= at"
    name_expr = f"""CASE WHEN coalesce({trim("header")}, '') = '' THEN 'column_' || (at + 1)
        WHEN {is_duplicate} THEN header || '_' || (at + 1) ELSE header END"""
    return f"transform({headers}, (header, at) -> {name_expr})"
