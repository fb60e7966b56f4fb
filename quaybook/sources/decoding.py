"""Decode the bytes of a CSV file or workbook into rows of string cells. Runs inside Spark tasks.

Header mapping, type casting and layout detection happen downstream in Spark. This module imports nothing
from the rest of the package, so it can be serialized and shipped to the executors with the task.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa

# Re-iterable (row number, cells) pairs for a sheet's non-empty rows. Empty cells are None.
Rows = Iterable[tuple[int, list[str | None]]]

# Candidate CSV separators, in tie-break order.
SEPARATORS = ",;\t|"

# IDs of the built-in date and time number formats (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}

_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    ElementTree.ParseError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
)

_ROWS_PER_BATCH = 10_000
_MAX_CELL_SIZE = 2**31 - 1

# Prefix of ``problem`` when a file could not be opened, in which case nothing is known about its content.
FETCH_FAILED_MESSAGE = "cannot be fetched"
NO_CELLS_MESSAGE = "the file has no cells"

DECODED_FIELDS = "sheet_pos int, sheet string, data_rows bigint, row_no int, cells array<string>, problem string"
_DECODED_TYPES = {
    "sheet_pos": pa.int32(),
    "sheet": pa.string(),
    "data_rows": pa.int64(),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
    "problem": pa.string(),
}


def decode_batches(
    batches: Iterator[pa.RecordBatch], headers_only: bool, sheet: str = ""
) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``payload`` into rows, optionally for a single sheet, passing the other columns through."""
    for batch in batches:
        files = zip(batch["file_name"].to_pylist(), batch["payload"])
        decoded = (
            decode_file(name, payload.as_py(), headers_only) for name, payload in files
        )
        yield from _iter_record_batches(batch.drop_columns("payload"), decoded, sheet)


def decode_listed(
    batches: Iterator[pa.RecordBatch],
    opener: Callable,
    headers_only: bool,
    sheet: str = "",
) -> Iterator[pa.RecordBatch]:
    """Like ``decode_batches``, but stream each file from its ``root_uri`` and ``path`` to support any file size."""
    open_file = opener()

    def read_rows(file_name: str, root_uri: str, path: str) -> Iterator[tuple]:
        try:
            stream = open_file(root_uri, path)
        except (FileNotFoundError, PermissionError) as error:
            yield None, None, None, None, None, f"{FETCH_FAILED_MESSAGE}: {type(error).__name__}: {error}"
            return
        with stream:
            yield from decode_file(file_name, stream, headers_only)

    for batch in batches:
        decoded = (
            read_rows(**file)
            for file in batch.select(["file_name", "root_uri", "path"]).to_pylist()
        )
        yield from _iter_record_batches(
            batch.drop_columns(["root_uri", "path"]), decoded, sheet
        )


def decode_file(
    name: str, payload: bytes | BinaryIO, headers_only: bool = False
) -> Iterator[tuple]:
    """Yield a file's rows as ``DECODED_FIELDS`` tuples.

    Every non-empty sheet yields a row 1. An empty or corrupt file yields a single row with ``problem`` set.
    """
    try:
        sheets = [
            (sheet, rows, *_summarize_sheet(rows))
            for sheet, rows in _read_sheets(name.lower(), payload)
        ]
        if not any(headers or row_count for _, _, headers, row_count in sheets):
            raise ValueError(NO_CELLS_MESSAGE)
    except _CORRUPT_FILE_ERRORS as error:
        yield None, None, None, None, None, f"{type(error).__name__}: {error}"
        return
    for sheet_pos, (sheet, rows, headers, row_count) in enumerate(sheets, 1):
        if headers or row_count:
            yield sheet_pos, sheet, row_count, 1, headers, None
        if not headers_only:
            yield from (
                (sheet_pos, sheet, row_count, row_no, cells, None)
                for row_no, cells in rows
                if row_no > 1
            )


def _iter_record_batches(
    files: pa.RecordBatch, decoded: Iterable[Iterator[tuple]], sheet: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        (index, *row)
        for index, file_rows in enumerate(decoded)
        for row in file_rows
        if sheet in ("", row[1])
    )
    return (_to_record_batch(files, chunk) for chunk in batched(rows, _ROWS_PER_BATCH))


def _to_record_batch(files: pa.RecordBatch, rows: Iterable[tuple]) -> pa.RecordBatch:
    indices, *columns = zip(*rows)
    batch = files.take(pa.array(indices))
    for (name, data_type), values in zip(_DECODED_TYPES.items(), columns):
        batch = batch.append_column(name, pa.array(values, data_type))
    return batch


def _summarize_sheet(rows: Rows) -> tuple[list[str | None], int]:
    """Return a sheet's headers and data row count."""
    headers, row_count = [], 0
    for row_no, cells in rows:
        if row_no == 1:
            headers = cells
        else:
            row_count += 1
    return headers, row_count


def _read_sheets(name: str, payload: bytes | BinaryIO) -> list[tuple[str, Rows]]:
    is_stream = isinstance(payload, io.IOBase)
    if name.endswith(".csv"):
        return [
            ("csv", _CsvRows(payload if is_stream else payload.decode("utf-8-sig")))
        ]
    if name.endswith(".xls"):
        raise ValueError("binary .xls workbooks are not read; save the file as .xlsx")
    with zipfile.ZipFile(payload if is_stream else io.BytesIO(payload)) as archive:
        return _Workbook(archive).sheets()


class _CsvRows:
    """Records of a CSV string or stream, parsed lazily to avoid holding all cells of a large export in memory."""

    # A carriage return without a line feed is data, but the csv module treats it as a record terminator.
    # Replace it during parsing with a lone surrogate, which cannot occur in decoded UTF-8 text.
    _STAND_IN = "\ud800"

    def __init__(self, source: str | BinaryIO):
        self._source, self._lone_returns = source, False
        self._separator = max(SEPARATORS, key=next(self._lines(), "").count)
        csv.field_size_limit(_MAX_CELL_SIZE)

    def _lines(self) -> Iterator[str]:
        if isinstance(self._source, str):
            lines = (match[0] for match in re.finditer(".*\n|.+", self._source))
        else:
            self._source.seek(0)
            lines = (
                line.decode("utf-8" if index else "utf-8-sig")
                for index, line in enumerate(self._source)
            )
        for line in lines:
            if bare_cr_count := line.count("\r") - line.endswith("\r\n"):
                line, self._lone_returns = (
                    line.replace("\r", self._STAND_IN, bare_cr_count),
                    True,
                )
            yield line

    def __iter__(self) -> Iterator[tuple[int, list[str | None]]]:
        for row_no, cells in enumerate(
            csv.reader(self._lines(), delimiter=self._separator), 1
        ):
            if self._lone_returns:
                cells = [cell.replace(self._STAND_IN, "\r") for cell in cells]
            if any(cells):
                yield row_no, [cell or None for cell in cells]


class _Workbook:
    """Reader for the cell values of an Office Open XML workbook."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        self._book = self._part("xl/workbook.xml")
        self._prefix = self._book.tag.removesuffix("workbook")
        (
            self._cell_tag,
            self._value_tag,
            self._inline_tag,
            self._run_tag,
            self._text_tag,
        ) = (self._prefix + name for name in ("c", "v", "is", "r", "t"))
        self._parts, self._columns = {}, {}
        for rel in self._part("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            self._parts[rel.get("Id")] = self._parts[
                rel.attrib["Type"].rpartition("/")[2]
            ] = target
        self._strings = [
            self._rich_text(item) for item in self._optional_part("sharedStrings")
        ]
        self._date_styles = self._read_date_styles()
        properties = self._book.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def sheets(self) -> list[tuple[str, Rows]]:
        """Return each sheet's name and rows, in tab order."""
        sheets = []
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            sheets.append(
                (attributes["name"], self._rows(self._parts[attributes["id"]]))
            )
        return sheets

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(name))

    def _optional_part(self, kind: str) -> ElementTree.Element:
        return (
            self._part(self._parts[kind])
            if kind in self._parts
            else ElementTree.Element(kind)
        )

    def _read_date_styles(self) -> set[str]:
        styles = self._optional_part("styles")
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = re.sub(
                r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
            )
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", placeholders, re.IGNORECASE)
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _rows(self, part: str) -> Rows:
        rows = {}
        row_no = 0
        row_tag = self._prefix + "row"
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == row_tag:
                    row_no = int(element.get("r", row_no + 1))
                    if not 0 < row_no < 2**31:
                        raise ValueError(f"impossible row number {row_no}")
                    if cells := self._cells(element):
                        rows[row_no] = cells
                    element.clear()
        return rows.items()

    def _cells(self, row: ElementTree.Element) -> list[str | None]:
        cells, col_no, column_cache = {}, 0, self._columns
        for cell in row.iter(self._cell_tag):
            letters = cell.get("r", "").rstrip("0123456789")
            col_no = column_cache.get(letters) or self._column(letters) or col_no + 1
            if text := self._cell_text(cell):
                cells[col_no] = text
        return list(map(cells.get, range(1, max(cells, default=0) + 1)))

    def _column(self, letters: str) -> int:
        """Convert column letters to a 1-based index and cache it. Return 0 for an empty string."""
        if len(letters) > 3:
            raise ValueError(f"impossible column {letters}")
        self._columns[letters] = reduce(
            lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0
        )
        return self._columns[letters]

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._inline_tag)))
        if not (value := cell.findtext(self._value_tag)):
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._date_text(value)
        return value

    def _rich_text(self, item: ElementTree.Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic hints."""
        text = item.findtext(self._text_tag, "")
        runs = item.findall(self._run_tag)
        return (
            text + "".join(run.findtext(self._text_tag, "") for run in runs)
            if runs
            else text
        )

    def _date_text(self, serial: str) -> str:
        days = float(serial)
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        try:
            timestamp = epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1)
        except OverflowError:
            return serial
        return timestamp.isoformat(" ").removesuffix(" 00:00:00")
