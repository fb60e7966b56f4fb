"""Discover input files and decode them in parallel into rows and cells.

An inbox is a DataFrame with ``INBOX_SCHEMA``: a stored table of files, a stream, or the output of
``read_inbox``. Source files are never modified.
"""

import glob
import posixpath
import re
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quaybook.functions.sql import any_of, literal
from quaybook.functions.text import starts_with_any
from quaybook.relational.frames import (
    with_columns,
    join,
    project,
    repartition_small_input,
    union_by_name,
)
from quaybook.relational.packing import repartition_by_bytes
from quaybook.relational.ranking import top
from quaybook.sources import decoding, listing
from quaybook.sources.delimited import DelimitedFiles
from quaybook.storage.files import Location
from quaybook.storage.scratch import materialize, create_scratch_folder

cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(listing)

INBOX_SCHEMA = "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz, payload binary"
_FILE_FIELDS = "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz, file_bytes bigint"

CSV_EXTENSIONS = (".csv",)
WORKBOOK_EXTENSIONS = (".xlsx", ".xlsm")
DATA_FILE_EXTENSIONS = (*CSV_EXTENSIONS, *WORKBOOK_EXTENSIONS, ".xls")

# CSV files above this size are split across multiple tasks.
MAX_UNSPLIT_CSV_BYTES = 16 << 20

_FILE_METADATA_COLUMNS = ("file_id", "folder", "file_name", "arrived_at")
_LOCK_FILE_PREFIX = "~$"
_WILDCARD_PATTERN = r"[*?\[]"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, a directory tree, or the matches of a glob such as 'in/*/*.xlsx', including hidden files.

    Returns an inbox without payloads. ``folder`` is the file's directory relative to ``path``, or to the glob's
    base directory, and is '.' for that directory itself. ``file_id`` is a hash of the folder and file name, so it
    is stable across runs. Directories are listed on the executors, breadth-first.
    """
    root, pattern = _split_glob_path(spark, str(path))
    list_level = partial(listing.list_directories, root_uri=root.uri(), pattern=pattern)
    levels = []
    directories = spark.range(0, 1, 1, 1).selectExpr("'' AS path")
    while not levels or not directories.isEmpty():
        partitioned = (
            directories.repartition(spark.sparkContext.defaultParallelism, "path")
            if levels
            else directories
        )
        levels.append(
            materialize(
                partitioned.mapInArrow(
                    list_level, from_arrow_schema(listing.ENTRY_SCHEMA)
                )
            )
        )
        directories = levels[-1].where("NOT is_file").select("path")
    files = union_by_name(*levels).where(
        f"is_file AND size(split(path, '/')) >= {len(pattern)}"
    )
    if pattern and files.isEmpty():
        raise FileNotFoundError(f"{path} does not exist")
    file_metadata = with_columns(
        files,
        file_name="substring_index(path, '/', -1)",
        folder="IF(path = file_name, '.', left(path, length(path) - length(file_name) - 1))",
    )
    return file_metadata.selectExpr(
        "xxhash64(folder, file_name) AS file_id",
        *("folder", "file_name", "CAST(modified AS timestamp_ntz) AS arrived_at"),
        *(f"{literal(root.uri())} AS root_uri", "path", "size"),
    )


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """List files and load their payloads, each of which must fit in a Spark value. Not required for ``decode``."""
    files = list_files(spark, path)
    schema = f"{files.schema.toNullable().toDDL()}, payload binary"
    fetched = repartition_by_bytes(files, "size", ["file_id"]).mapInArrow(
        listing.fetch_files, schema
    )
    return fetched.drop("root_uri", "path", "size")


def as_inbox(spark: SparkSession, files: DataFrame | str) -> DataFrame:
    """Return an inbox for a DataFrame or a path. Files under a path are only fetched when they are decoded."""
    return files if isinstance(files, DataFrame) else list_files(spark, files)


def decode(
    inbox: DataFrame,
    extensions: Sequence[str] = DATA_FILE_EXTENSIONS,
    headers_only: bool = False,
    sheet: str = "",
    whole_csv_bytes: int = MAX_UNSPLIT_CSV_BYTES,
) -> DataFrame:
    """Decode each sheet's non-empty rows into ``cells`` arrays. A CSV file is a single sheet named 'csv'.

    Rows include the file metadata, ``sheet_pos``, ``sheet``, ``row_no`` and the sheet's ``data_rows`` count.
    Every non-empty sheet has a header row (row 1), and ``headers_only`` returns just that row. An unreadable
    file yields a single row with the error in ``problem``. Lock files are skipped. If ``sheet`` is set, all
    other rows are filtered out inside the task.

    CSV files larger than ``whole_csv_bytes`` are split across tasks with identical results, except when streaming.
    """
    files = filter_by_extension(inbox, extensions)
    size = "coalesce(length(payload), 0)" if "payload" in files.columns else "size"
    is_large = f"{_has_extension(CSV_EXTENSIONS)} AND {size} > {whole_csv_bytes}"
    if files.isStreaming or sheet not in ("", "csv") or files.where(is_large).isEmpty():
        return _decode_whole_files(files, headers_only, sheet)
    unsplit_rows = _decode_whole_files(
        files.where(f"NOT ({is_large})"), headers_only, sheet
    )
    return unsplit_rows.unionByName(
        _decode_in_splits(files.where(is_large), headers_only)
    )


def filter_by_extension(inbox: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Keep files with one of the given extensions (case-insensitive), excluding lock files."""
    return inbox.where(
        f"{_has_extension(extensions)} AND NOT startswith(file_name, {literal(_LOCK_FILE_PREFIX)})"
    )


def unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the files that produced no cells, with the reason for each."""
    return project(rows.where("problem IS NOT NULL"), "file_id", "file_name", "problem")


def unfetched_files(rows: DataFrame) -> DataFrame:
    """Return the unreadable files that failed to open, whose contents are therefore unknown."""
    return unreadable_files(rows).where(
        f"startswith(problem, {literal(decoding.FETCH_FAILED_MESSAGE)})"
    )


def cells(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per non-empty cell, with its 1-based coordinates and any ``extra_columns``."""
    exploded = rows.selectExpr(
        "file_id",
        "sheet_pos",
        *extra_columns,
        "row_no",
        "posexplode(cells) AS (col_no, cell_text)",
    )
    return with_columns(exploded.where("cell_text IS NOT NULL"), col_no="col_no + 1")


def filter_sheets_by_prefix(rows: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Keep rows whose sheet name starts with one of the prefixes (case-insensitive)."""
    return rows.where(starts_with_any("sheet", prefixes))


def select_sheet_per_file(rows: DataFrame, name: str | None = None) -> DataFrame:
    """Select one sheet per file, preferring an exact name match, then a substring match, then the first sheet."""
    target_name = literal(name or "")
    distance = f"CASE WHEN sheet = {target_name} THEN 0 WHEN contains(upper(sheet), upper({target_name})) THEN 1 ELSE 2 END"
    sheets = project(
        rows.where("row_no = 1"), "file_id", "sheet_pos", distance=distance
    )
    return join(
        rows,
        top(sheets, 1, ["distance", "sheet_pos"], ["file_id"]),
        ["file_id", "sheet_pos"],
        "left_semi",
    )


def _has_extension(extensions: Sequence[str]) -> str:
    return any_of(
        f"endswith(lower(file_name), {literal(extension)})" for extension in extensions
    )


def _decode_whole_files(files: DataFrame, headers_only: bool, sheet: str) -> DataFrame:
    schema = f"{_FILE_FIELDS}, {decoding.DECODED_FIELDS}"
    if "payload" not in files.columns:
        decode_paths = partial(
            decoding.decode_listed,
            opener=listing.file_opener,
            headers_only=headers_only,
            sheet=sheet,
        )
        file_paths = files.selectExpr(
            *_FILE_METADATA_COLUMNS, "size AS file_bytes", "root_uri", "path"
        )
        return repartition_by_bytes(file_paths, "file_bytes", ["file_id"]).mapInArrow(
            decode_paths, schema
        )
    payloads = files.selectExpr(
        *_FILE_METADATA_COLUMNS, "bigint(length(payload)) AS file_bytes", "payload"
    )
    decode_payloads = partial(
        decoding.decode_batches, headers_only=headers_only, sheet=sheet
    )
    return repartition_small_input(
        payloads, "file_id", kilobytes_per_task=100
    ).mapInArrow(decode_payloads, schema)


def _decode_in_splits(files: DataFrame, headers_only: bool) -> DataFrame:
    file_paths = _stage_payloads(files) if "payload" in files.columns else files
    reader = DelimitedFiles(
        file_paths.selectExpr(
            *_FILE_METADATA_COLUMNS, "size AS file_bytes", "root_uri", "path", "size"
        )
    )
    has_cell = "exists(cells, cell -> cell IS NOT NULL)"
    records = (reader.headers() if headers_only else reader.records()).where(
        f"row_no = 1 OR {has_cell}"
    )
    rows = with_columns(
        records,
        sheet_pos="1",
        sheet="'csv'",
        row_no="int(row_no)",
        cells=f"IF({has_cell}, cells, array())",
    )
    return union_by_name(rows, reader.problems()).drop("path", "records", "is_empty")


def _stage_payloads(files: DataFrame) -> DataFrame:
    """Write payloads to the shared scratch folder so that any task can read them by byte range."""
    spark = files.sparkSession
    root_uri = Location(spark, create_scratch_folder(spark).path).uri()
    payloads = files.selectExpr(
        *_FILE_METADATA_COLUMNS,
        f"{literal(root_uri)} AS root_uri",
        "bigint(length(payload)) AS size",
        "payload",
    )
    schema = f"{payloads.drop('payload').schema.toNullable().toDDL()}, path string"
    return materialize(
        payloads.mapInArrow(partial(listing.unpack_files, root_uri=root_uri), schema)
    )


def _split_glob_path(spark: SparkSession, path: str) -> tuple[Location, list[str]]:
    """Split a path into the root directory to list and one glob pattern per level below it."""
    location = Location(spark, path)
    if location.exists():
        if location.is_folder():
            return location, []
        base = posixpath.dirname(path)
        pattern = [glob.escape(posixpath.basename(path))]
    else:
        base = posixpath.dirname(re.split(_WILDCARD_PATTERN, path)[0])
        pattern = path[len(base) :].strip("/").split("/")
    root = Location(spark, base or ".")
    if not root.exists():
        raise FileNotFoundError(f"{path} does not exist")
    return root, pattern
