"""Read an input in any supported format and conform its columns to a known layout."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from quaybook.config import Config, ConfigSource
from quaybook.errors import InputError
from quaybook.functions.keys import cast_to_text
from quaybook.functions.sql import quoted, named_struct
from quaybook.functions.text import clean_text
from quaybook.layouts import OTHER_COLUMNS, TEXT, Field, header_key
from quaybook.relational.frames import (
    with_columns,
    non_desk_columns,
    project,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number
from quaybook.sources import inbox
from quaybook.sources.exports import read_delimited
from quaybook.sources.landing import parse_cell
from quaybook.sources.plain_text import UTF8
from quaybook.storage.files import Location
from quaybook.storage.scratch import materialize

# Lineage columns, preserved alongside the layout's columns.
_ORIGIN_COLUMNS = ("row_id", "file_rank", "sheet")

_CSV_PATH_PATTERN = re.compile(r".*\.csv(?:\.(?:gz|bz2|zst|lz4))?", re.IGNORECASE)
_WORKBOOK_PATH_PATTERN = re.compile(r"(.+\.xls[xm]?)(?::(.+))?", re.IGNORECASE)


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` without conforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def input_table(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Read the stored table named after ``layout`` and conform it to that layout."""
    return conform(read_stored_table(spark, data_dir, layout), layout)


def read_optional_table(
    spark: SparkSession, data_dir: str, layout: str
) -> DataFrame | None:
    """Read a table like ``input_table``, or return None if it does not exist."""
    return (
        input_table(spark, data_dir, layout)
        if Location(spark, f"{data_dir}/{layout}.parquet").exists()
        else None
    )


def conform(
    table: DataFrame,
    layout: str,
    config: ConfigSource = None,
    keep_others: bool = False,
) -> DataFrame:
    """Conform a table to a layout's schema, raising ``InputError`` if a required column is missing.

    Columns are resolved by ``Layout.locate``. Strings are parsed where the layout expects an amount or a date.
    Missing optional columns are logged and filled with nulls. Unmapped columns are dropped, or collected in the
    ``other_columns`` struct if ``keep_others`` is set. A missing ``row_id`` is generated by ``with_row_id``.
    """
    target_layout = Config.load(config).layouts[layout]
    column_mapping = target_layout.locate(table.columns)
    source_fields = {
        name: table.schema[header] for name, header in column_mapping.items()
    }
    missing_required = [
        column.name
        for column in target_layout.fields
        if column.required and column.name not in source_fields
    ]
    if missing_required:
        raise InputError(
            f"{layout} lacks the required columns {missing_required}; it has {table.columns}"
        )
    if missing_optional := absent_columns(table, layout, config):
        logging.getLogger(__name__).warning(
            "%s has no column for %s, which read as null",
            layout,
            ", ".join(missing_optional),
        )
    column_exprs = {
        column.name: _cast_column(
            source_fields.get(column.name)
            or source_fields.get(target_layout.stand_ins.get(column.name)),
            column,
        )
        for column in target_layout.fields
    }
    unmapped_columns = [
        name
        for name in non_desk_columns(table)
        if name not in (*column_mapping.values(), *_ORIGIN_COLUMNS)
    ]
    if keep_others and unmapped_columns:
        column_exprs[OTHER_COLUMNS] = named_struct(
            **{name: quoted(name) for name in unmapped_columns}
        )
    origin_columns = [
        name for name in _ORIGIN_COLUMNS if name == "row_id" or name in table.columns
    ]
    return project(with_row_id(table), *origin_columns, **column_exprs)


def absent_columns(
    table: DataFrame, layout: str, config: ConfigSource = None
) -> list[str]:
    """Return the layout columns that have no matching header in the table."""
    target_layout = Config.load(config).layouts[layout]
    column_mapping = target_layout.locate(table.columns)
    return [
        column.name
        for column in target_layout.fields
        if column.name not in column_mapping
    ]


def with_row_id(table: DataFrame) -> DataFrame:
    """Add a ``row_id`` unless the table has one, materializing the result to keep the ids stable.

    Multi-file scans are numbered by file path, then by position in the file, because Spark reads the largest file
    first. Other tables are numbered in read order, including joins that have two ``row_id`` columns.
    """
    if table.columns.count("row_id") == 1:
        return table
    table = table.drop("row_id")
    split = _get_file_split(table)
    if split is None:
        return materialize(with_columns(table, row_id="monotonically_increasing_id()"))
    scanned = materialize(
        table.select(
            "*", split.alias("_split"), F.monotonically_increasing_id().alias("row_id")
        )
    )
    splits = with_row_number(
        scanned.groupBy("_split").agg(F.min("row_id").alias("_first")),
        ["_split"],
        name="_place",
    )
    renumbered = with_columns(
        scanned.join(splits, "_split"),
        row_id="shiftleft(_place - 1, 33) + row_id - _first",
    )
    return renumbered.drop("_split", "_first", "_place")


def read_any(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    separator: str | None = None,
    encoding: str = UTF8,
) -> DataFrame:
    """Read CSV (see ``read_delimited``), a ``book.xlsx[:sheet]`` or Parquet, keeping the source column names."""
    if workbook_match := _WORKBOOK_PATH_PATTERN.fullmatch(str(path)):
        return read_sheet(spark, workbook_match[1], workbook_match[2])
    if _CSV_PATH_PATTERN.fullmatch(str(path)):
        return read_delimited(spark, str(path), separator, multiline, encoding)
    return spark.read.parquet(str(path))


def read_sheet(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a sheet as string columns, preferring an exact name match, then a substring match, then the first sheet."""
    (table,) = _build_sheet_tables(
        inbox.select_sheet_per_file(_decode_workbook(spark, path), name)
    )
    return table


def read_tracker(
    spark: SparkSession,
    path: str,
    prefixes: tuple[str, ...],
    config: ConfigSource = None,
    multiline: bool = True,
    separator: str | None = None,
    encoding: str = UTF8,
) -> DataFrame:
    """Read and conform a claim tracker. For a workbook, union all sheets whose name starts with one of ``prefixes``."""
    if not str(path).lower().endswith(inbox.WORKBOOK_EXTENSIONS):
        return conform(
            read_any(spark, path, multiline, separator, encoding),
            "claim_tracker",
            config,
        )
    sheets = _build_sheet_tables(
        inbox.filter_sheets_by_prefix(_decode_workbook(spark, path), prefixes)
    )
    if not sheets:
        raise InputError(f"No sheet of {path} starts with one of {list(prefixes)}")
    return union_by_name(*(conform(sheet, "claim_tracker", config) for sheet in sheets))


def _get_file_split(table: DataFrame) -> Column | None:
    """Return a struct of each row's file path and split offset, or None unless the table is a plain multi-file scan."""
    plan = table._jdf.queryExecution().analyzed()
    is_scan = (
        plan.collectLeaves().size() == 1
        and plan.getMetadataAttributeByNameOpt("_metadata").isDefined()
    )
    if not is_scan or len(table._jdf.inputFiles()) < 2:
        return None
    metadata = table.metadataColumn("_metadata")
    path = F.url_decode(F.replace(metadata["file_path"], F.lit("+"), F.lit("%2B")))
    return F.struct(path.alias("path"), metadata["file_block_start"].alias("offset"))


def _cast_column(source: StructField | None, column: Field) -> str:
    if source is None:
        return f"CAST(NULL AS {column.data_type})"
    value = quoted(source.name)
    if source.dataType.simpleString() == column.data_type:
        return value
    if column.data_type == TEXT:
        return cast_to_text(value, source.dataType)
    if isinstance(source.dataType, StringType):
        return parse_cell(clean_text(value), column.data_type)
    return f"try_cast({value} AS {column.data_type})"


def _decode_workbook(spark: SparkSession, path: str) -> DataFrame:
    rows = materialize(inbox.decode(inbox.list_files(spark, path)))
    if unreadable := inbox.unreadable_files(rows).head():
        raise InputError(f"Cannot read {path}: {unreadable.problem}")
    return rows


def _build_sheet_tables(rows: DataFrame) -> list[DataFrame]:
    """Build one table per sheet of a single workbook, using headers as column names and dropping unnamed columns."""
    tables = []
    for sheet in (
        rows.filter("row_no = 1")
        .select("sheet_pos", "cells")
        .orderBy("sheet_pos")
        .collect()
    ):
        row_id = "shiftleft(bigint(sheet_pos), 32) + row_no AS row_id"
        columns = _alias_cells_by_header(sheet.cells, ROW_ID=row_id, SHEET="sheet")
        tables.append(
            rows.filter(f"sheet_pos = {sheet.sheet_pos} AND row_no > 1").selectExpr(
                *columns
            )
        )
    return tables


def _alias_cells_by_header(headers: list[str | None], **columns: str) -> list[str]:
    """Return select expressions for ``columns`` and then each header, keeping the first per normalized header."""
    for position, header in enumerate(headers):
        if header and header_key(header):
            columns.setdefault(
                header_key(header), f"get(cells, {position}) AS {quoted(header)}"
            )
    return list(columns.values())
