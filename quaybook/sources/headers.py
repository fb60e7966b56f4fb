"""Detect a sheet's layout by matching its headers against known header names."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame

from quaybook.functions.lists import joined
from quaybook.functions.sql import literal
from quaybook.functions.text import normalize_text
from quaybook.layouts import LAYOUTS, OTHER, Layout, header_key
from quaybook.relational.frames import with_columns

_CATALOG_TYPE = (
    "array<struct<name: string, min_named: int, first_field: int, last_field: int,"
    " fields: array<struct<name: string, required: boolean, headers: array<string>>>>>"
)

# IDs of the fields matched by any header. Fields are numbered consecutively across all layouts.
_MATCHED_FIELDS_SQL = """array_distinct(flatten(
    transform(coalesce(header_keys, array()), key -> coalesce(try_element_at({fields_by_header}, key), array()))
))"""

# Index of the layout with the most matches in ``named_fields``. Ties go to the earlier layout.
_BEST_LAYOUT_INDEX_SQL = """-array_max(filter(
    transform({layouts}, (layout, rank) -> struct(
        size(filter(named_fields, number -> number BETWEEN layout.first_field AND layout.last_field)) AS named,
        -rank AS priority,
        layout.min_named AS min_named
    )),
    candidate -> candidate.named >= candidate.min_named
)).priority"""

# Resolve column positions in ``header_keys`` for the best-matching layout only.
_BEST_MATCH_SQL = """IF(best_place IS NULL, NULL, struct(
    get({layouts}, best_place).name AS name,
    transform(get({layouts}, best_place).fields, field -> struct(
        field.name AS name,
        field.required AS required,
        int(get(array_remove(transform(field.headers, h -> array_position(header_keys, h)), 0), 0)) AS col_no
    )) AS columns
))"""


def map_headers(
    rows: DataFrame, layouts: Iterable[Layout] = LAYOUTS.values()
) -> DataFrame:
    """Catalog decoded files: one row per sheet with its ``layout``, and one per unreadable file with a null layout.

    The layout with the most columns matching ``headers`` is selected. ``columns`` holds the ``col_no`` of each
    layout column, or null if it is not found. ``mapped_columns`` lists the matched columns, ``missing_columns``
    the unmatched required columns, and ``absent_columns`` the unmatched optional columns.
    No shuffle is needed, so this also works on streaming DataFrames.
    """
    literals = _build_layout_literals(layouts)
    sheets = extract_header_rows(rows, normalize_text("cell"))
    for name, template in {
        "named_fields": _MATCHED_FIELDS_SQL,
        "best_place": _BEST_LAYOUT_INDEX_SQL,
        "best": _BEST_MATCH_SQL,
    }.items():
        sheets = with_non_inlined_column(sheets, name, template.format(**literals))
    return build_sheet_catalog(sheets.drop("named_fields", "best_place"))


def build_sheet_catalog(sheets: DataFrame) -> DataFrame:
    """Build the sheet catalog from the output of ``extract_header_rows``.

    Requires a ``best`` struct with the matched layout's ``name`` and ``columns``, or null if no layout matched.
    """
    return with_columns(
        sheets,
        layout=f"IF(problem IS NULL, coalesce(best.name, '{OTHER}'), NULL)",
        headers="cells",
        columns="best.columns",
        mapped_columns=joined(
            "transform(best.columns, c -> concat(c.name, '=', c.col_no))"
        ),
        missing_columns=joined(
            "filter(best.columns, c -> c.required AND c.col_no IS NULL).name"
        ),
        absent_columns=joined(
            "filter(best.columns, c -> NOT c.required AND c.col_no IS NULL).name"
        ),
    ).drop("best", "header_keys", "row_no", "cells")


def extract_header_rows(rows: DataFrame, key_expr: str) -> DataFrame:
    """Return header rows and unreadable files, adding ``header_keys`` by applying ``key_expr`` to each ``cell``."""
    headers = rows.filter("row_no = 1 OR problem IS NOT NULL")
    return with_non_inlined_column(
        headers, "header_keys", f"transform(cells, cell -> {key_expr})"
    )


def with_non_inlined_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator so the optimizer cannot inline it into downstream expressions."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _build_layout_literals(layouts: Iterable[Layout]) -> dict[str, str]:
    """Build the ``layouts`` and ``fields_by_header`` literals as JSON, which parses much faster than equivalent SQL."""
    entries, fields_by_header, offset = [], {}, 0
    for layout in layouts:
        fields = [
            {
                "name": column.name,
                "required": column.required,
                "headers": list(map(header_key, column.headers)),
            }
            for column in layout.fields
        ]
        for field_id, field in enumerate(fields, offset):
            for header in field["headers"]:
                fields_by_header.setdefault(header, []).append(field_id)
        field_range = {"first_field": offset, "last_field": offset + len(fields) - 1}
        entries.append(
            {
                "name": layout.name,
                "min_named": layout.min_named,
                **field_range,
                "fields": fields,
            }
        )
        offset += len(fields)
    return {
        "layouts": f"from_json({literal(json.dumps(entries))}, {literal(_CATALOG_TYPE)})",
        "fields_by_header": f"from_json({literal(json.dumps(fields_by_header))}, 'map<string, array<int>>')",
    }
