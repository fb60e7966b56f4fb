"""Convert classified sheets into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaybook.functions.dates import parse_date, parse_timestamp
from quaybook.functions.lists import joined
from quaybook.functions.money import MONEY_TYPE, QUANTITY_TYPE, parse_amount
from quaybook.functions.sql import is_in, map_lookup
from quaybook.functions.text import clean_text
from quaybook.layouts import DATE, LAYOUTS, OTHER, TEXT, TIMESTAMP, Layout
from quaybook.relational.frames import aggregate, with_columns, null_safe_join, project

SHEET_KEY = ["file_id", "sheet_pos"]


def parse_cell(text: str, data_type: str) -> str:
    """Build a SQL expression that parses a cleaned cell as a layout data type, or yields null on failure."""
    if data_type == TEXT:
        return text
    if data_type in (DATE, TIMESTAMP):
        return parse_date(text) if data_type == DATE else parse_timestamp(text)
    return parse_amount(text, data_type)


def refused_sheets(catalog: DataFrame) -> DataFrame:
    """The recognised sheets that cannot be loaded, with the required columns that they lack."""
    rejected = catalog.filter("missing_columns <> ''")
    return project(
        rejected,
        "file_id",
        "file_name",
        "sheet_pos",
        "sheet",
        "layout",
        "missing_columns",
    )


def align_to_layout(
    rows: DataFrame,
    sheets: DataFrame,
    *extra_columns: str,
    annotated: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of the loadable catalog ``sheets``, with ``cells`` cleaned and in layout column order.

    Each row gets its sheet's ``layout`` and any ``extra_columns`` from the catalog. Header rows are kept. Rows of
    the ``annotated`` layouts also get ``other_cells``, which holds the raw values of unmapped columns.
    """
    loadable = sheets.filter(f"layout <> '{OTHER}' AND missing_columns = ''")
    is_mapped = "array_contains(array_compact(columns.col_no), place + 1)"
    unmapped_headers = (
        f"transform(headers, (header, place) -> IF({is_mapped}, NULL, header))"
    )
    other_headers = f"IF({is_in('layout', annotated)}, {unmapped_headers}, NULL)"
    positions = project(
        loadable,
        *SHEET_KEY,
        "layout",
        *extra_columns,
        positions="columns.col_no",
        other_headers=other_headers,
    )
    other_cells = joined(
        "zip_with(other_headers, cells, (header, cell) -> concat(header, '=', cell))"
    )
    return project(
        null_safe_join(rows, positions, SHEET_KEY, "inner"),
        *(
            "file_id",
            "file_name",
            "sheet_pos",
            "sheet",
            "row_no",
            "layout",
            *extra_columns,
        ),
        **({"other_cells": other_cells} if annotated else {}),
        cells=f"transform(positions, col_no -> {clean_text('get(cells, col_no - 1)')})",
    )


def build_typed_table(aligned: DataFrame, layout: Layout) -> DataFrame:
    """Parse one layout's data rows into typed columns, preserving folder, file, sheet and row lineage."""
    rows = aligned.filter(f"layout = '{layout.name}' AND row_no > 1")
    column_exprs = {
        column.name: parse_cell(f"cells[{i}]", column.data_type)
        for i, column in enumerate(layout.fields)
    }
    return with_columns(rows, **column_exprs).drop("cells", "layout")


def build_landing_report(aligned: DataFrame) -> DataFrame:
    """Report non-null counts, parse failures and control totals per sheet and mapped column."""
    cells = aligned.selectExpr(
        *SHEET_KEY, "layout", "row_no", "posexplode(cells) AS (field_no, cell)"
    )
    cells_with_metadata = with_columns(
        cells.filter("cell IS NOT NULL"),
        column_name=_field_property("name"),
        data_type=_field_property("data_type"),
        cell="IF(row_no > 1, cell, NULL)",
    )
    parsed = with_columns(
        cells_with_metadata,
        number=_parse_by_type(MONEY_TYPE, QUANTITY_TYPE),
        moment=f"CAST({_parse_by_type(DATE, TIMESTAMP)} AS {TIMESTAMP})",
    )
    return aggregate(
        parsed,
        [*SHEET_KEY, "layout", "column_name"],
        filled="count(cell)",
        unparsed=f"count(IF(data_type = '{TEXT}', NULL, cell)) - count(number) - count(moment)",
        total="CAST(sum(number) AS decimal(28,4))",
        earliest="min(moment)",
        latest="max(moment)",
    )


def _field_property(name: str) -> str:
    """Build a SQL expression that looks up a field attribute by ``layout`` and ``field_no``."""
    by_layout = {
        layout.name: [getattr(column, name) for column in layout.fields]
        for layout in LAYOUTS.values()
    }
    return f"{map_lookup('layout', by_layout)}[field_no]"


def _parse_by_type(*data_types: str) -> str:
    branches = (
        f"WHEN '{data_type}' THEN {parse_cell('cell', data_type)}"
        for data_type in data_types
    )
    return f"CASE data_type {' '.join(branches)} END"
