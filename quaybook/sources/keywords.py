"""Classify sheets with non-standard headers, such as 'Amount USD' or '03. Ship', by keyword matching.

Every sheet is scored against every layout. A header matches the longest layout column name that it contains as
whole words, and each column maps to the matching header with the fewest extra characters. The sheet is assigned
the highest-scoring layout. All keywords are derived from the layouts, so configured header aliases apply too.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable
from math import log

from pyspark.sql import DataFrame

from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import normalize_words
from quaybook.layouts import LAYOUTS, Layout, header_words
from quaybook.relational.frames import with_columns
from quaybook.sources.headers import (
    build_sheet_catalog,
    with_non_inlined_column,
    extract_header_rows,
)

# Penalties are calibrated against name weights, which range from 1 (used by all layouts) to about 3.5 (used by one).
_MISSING_REQUIRED_PENALTY = 1.5
_MISSING_OPTIONAL_PENALTY = 0.15

# A candidate layout needs three matched columns, or two if no required column is missing or the sheet name matches.
_MIN_MATCHED_COLUMNS = 3
_DISTINCTIVE_NAME_THRESHOLD = 0.5
_STEM_LENGTH = 5

_CATALOG_TYPE = """array<struct<
    name: string,
    fields: array<struct<name: string, required: boolean>>,
    names: array<struct<words: string, field: int, rank: int, rarity: double>>,
    stems: array<struct<stem: string, weight: double>>
>>"""

# For each header, find the first layout column name that it contains. Names are sorted longest first.
_HEADER_MATCHES_SQL = """filter(
    transform(header_keys, (header, place) -> struct(
        get(filter(layout.names, name -> contains(header, name.words)), 0) AS name,
        length(header) AS size,
        place + 1 AS col_no
    )),
    meaning -> meaning.name IS NOT NULL
)"""

_COLUMN_MATCHES_SQL = """transform(
    transform(layout.fields, (field, place) -> struct(field AS field, array_min(transform(
        filter(meanings, meaning -> meaning.name.field = place),
        m -> struct(
            m.size - length(m.name.words) AS extra,
            m.name.rank AS rank,
            m.col_no AS col_no,
            m.name.rarity * (1 + length(m.name.words) / m.size) / 2 AS evidence
        )
    )) AS hit)),
    c -> struct(
        c.field.name AS name,
        c.field.required AS required,
        c.hit.col_no AS col_no,
        c.hit.extra AS extra,
        c.hit.evidence AS evidence
    )
)"""

_LAYOUT_MATCHES_SQL = f"""transform({{layouts}}, layout -> struct(
    layout.name AS name,
    transform(array({_HEADER_MATCHES_SQL}), meanings -> {_COLUMN_MATCHES_SQL})[0] AS columns,
    coalesce(array_max(filter(layout.stems, known -> array_contains(name_stems, known.stem)).weight), 0) AS by_name
))"""

_BEST_MATCH_SQL = f"""array_max(filter(
    transform({_LAYOUT_MATCHES_SQL}, (fit, rank) -> struct(
        round(aggregate(fit.columns, fit.by_name, (score, c) ->
            score + coalesce(c.evidence, -IF(c.required, {_MISSING_REQUIRED_PENALTY}D, {_MISSING_OPTIONAL_PENALTY}D))
        ), 3) AS score,
        -rank AS priority,
        fit.name AS name,
        fit.columns AS columns,
        size(array_compact(fit.columns.col_no))
            + int(forall(fit.columns, c -> NOT c.required OR c.col_no IS NOT NULL)) >= {_MIN_MATCHED_COLUMNS} AS by_headers,
        size(array_compact(fit.columns.col_no)) + int(fit.by_name >= {_DISTINCTIVE_NAME_THRESHOLD}) >= {_MIN_MATCHED_COLUMNS} AS with_name
    )),
    fit -> fit.by_headers OR fit.with_name
))"""


def classify_by_keywords(
    rows: DataFrame, layouts: Iterable[Layout] = LAYOUTS.values()
) -> DataFrame:
    """Build a sheet catalog like ``headers.map_headers``, with additional ``score`` and ``decided_by`` columns.

    A matched column scores higher when fewer layouts use its name and when that name covers more of the header.
    Missing columns incur a penalty, and a layout keyword in the sheet name adds a small bonus. No shuffle is
    needed, so this also works on streaming DataFrames.
    """
    stems = f"transform(split({normalize_words('sheet')}, ' '), word -> left(word, {_STEM_LENGTH}))"
    sheets = with_non_inlined_column(
        extract_header_rows(rows, f"concat(' ', {normalize_words('cell')}, ' ')"),
        "name_stems",
        stems,
    )
    best_matches = with_non_inlined_column(
        sheets,
        "best",
        _BEST_MATCH_SQL.format(layouts=_build_layouts_literal(list(layouts))),
    )
    decided_by = first_matching_label(
        {"HEADERS": "best.by_headers", "SHEET_NAME": "best.with_name"}
    )
    return build_sheet_catalog(
        with_columns(best_matches, score="best.score", decided_by=decided_by).drop(
            "name_stems"
        )
    )


def build_column_mapping(catalog: DataFrame) -> DataFrame:
    """Return one row per classified sheet and layout column, with its header and match type (``found_by``)."""
    return with_columns(
        catalog.selectExpr("*", "explode(columns) AS found"),
        column_name="found.name",
        is_required="found.required",
        col_no="found.col_no",
        header="get(headers, found.col_no - 1)",
        found_by=first_matching_label(
            {"NAME": "found.extra = 0", "KEYWORD": "found.extra > 0"},
            otherwise="MISSING",
        ),
    ).drop("found")


def _build_layouts_literal(layouts: list[Layout]) -> str:
    """Serialize the layouts to a SQL constant, weighting names and stems by inverse frequency across layouts."""
    name_counts = Counter(
        name for layout in layouts for name in _normalized_names(layout)
    )
    stem_counts = Counter(stem for layout in layouts for stem in _word_stems(layout))

    def serialize_layout(layout: Layout) -> dict:
        aliases = [
            {
                "words": f" {words} ",
                "field": field_index,
                "rank": rank,
                "rarity": 1 + log(len(layouts) / name_counts[words]),
            }
            for field_index, column in enumerate(layout.fields)
            for rank, words in enumerate(map(header_words, column.names))
            if words
        ]
        return {
            "name": layout.name,
            "fields": [
                {"name": column.name, "required": column.required}
                for column in layout.fields
            ],
            "names": sorted(aliases, key=lambda alias: -len(alias["words"])),
            "stems": [
                {"stem": stem, "weight": 1 / stem_counts[stem]}
                for stem in sorted(_word_stems(layout))
            ],
        }

    return f"from_json({literal(json.dumps(list(map(serialize_layout, layouts))))}, {literal(_CATALOG_TYPE)})"


def _normalized_names(layout: Layout) -> set[str]:
    return {header_words(name) for column in layout.fields for name in column.names}


def _word_stems(layout: Layout) -> set[str]:
    return set(
        re.findall(
            rf"\b[A-Z]{{2,{_STEM_LENGTH}}}",
            " ".join([header_words(layout.name), *_normalized_names(layout)]),
        )
    )
