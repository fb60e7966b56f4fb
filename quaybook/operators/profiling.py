"""Column-level profiling of tables and sheets, without sampling.

Values are unpivoted and counted first. That single shuffle gives exact distinct counts, avoids skew by
aggregating frequent values map-side, and lets regexes run once per distinct value.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quaybook.errors import InputError
from quaybook.functions.dates import DAY_FIRST_PATTERN, extract_leading_iso_date
from quaybook.functions.money import percentage
from quaybook.functions.sql import array, first_matching_label, literal, quoted
from quaybook.functions.text import (
    WHITESPACE_PATTERN,
    is_padded,
    regex_matches,
    regex_replace,
    trim,
)
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    over,
    project,
    union_by_name,
)
from quaybook.relational.ranking import top
from quaybook.relational.summaries import build_fixed_report, ensure_groups
from quaybook.sources.inbox import cells
from quaybook.sources.tables import with_row_id

SHEET_COLUMN_KEY = ["file_id", "sheet_pos", "col_no"]

# Flat list of (table name, field) pairs across several tables, indexed by ``col_no``.
_TableColumns = list[tuple[str, StructField]]

# Conditions that detect formatting issues in text values.
_FORMAT_ISSUE_CONDITIONS = {
    "text_dates": regex_matches("cell_text", DAY_FIRST_PATTERN),
    "text_numbers": regex_matches(trim("cell_text"), r"^-?\d[\d \x{202F}]*[,.]\d+\z"),
    "padded": is_padded("cell_text"),
    "date_ranges": regex_matches(
        "cell_text", rf"\d{{4}}{WHITESPACE_PATTERN}*-{WHITESPACE_PATTERN}*\d{{1,2}}/"
    ),
}

# Metrics that apply to each column kind.
_METRICS_BY_KIND = {
    "NUMBER": ("min_number", "max_number", "total", "negatives"),
    "DATE": ("min_date", "max_date"),
    "TEXT": tuple(_FORMAT_ISSUE_CONDITIONS),
}

# With 2^14 registers a sketch takes at most 16 KB, and its standard error is 0.8%.
_SKETCH_PRECISION = 14


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact metrics for every column of the tables: completeness, distinct count, range and formatting issues."""
    columns = [
        (name, column) for name, table in tables.items() for column in table.schema
    ]
    value_counts = aggregate(
        _unpivot(tables), ["col_no", "cell_text"], frequency="count(*)"
    )
    typed_values = with_columns(
        ensure_groups(
            value_counts, [{"col_no": index} for index in range(len(columns))]
        ),
        column_kind=_column_property_expr(
            _get_column_kind(column.dataType) for _, column in columns
        ),
        number="IF(column_kind = 'NUMBER', double(cell_text), NULL)",
        exact=f"IF({_column_property_expr(_is_exact_numeric(column.dataType) for _, column in columns)}, cell_text, NULL)",
        day="IF(column_kind = 'DATE', date(cell_text), NULL)",
        is_text="column_kind = 'TEXT'",
    )
    exact_total = "double(try_sum(CAST(exact AS decimal(38,6)) * frequency))"
    profile = aggregate(
        typed_values,
        ["col_no", "column_kind"],
        **_aggregate_exprs(),
        total=f"coalesce({exact_total}, sum(number * frequency))",
    )
    return project(
        profile, **_column_name_exprs(columns), **_output_metric_exprs("row_count")
    )


def estimate_distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's non-null count and HyperLogLog distinct count estimate; only sketches are shuffled."""

    def estimate_table(name: str, table: DataFrame) -> DataFrame:
        hashed_df = table.selectExpr(
            *(
                f"{_to_hash_expr(column)} AS c{index}"
                for index, column in enumerate(table.schema)
            )
        )
        report_rows = (
            {
                "table_name": literal(name),
                "column_name": literal(column),
                "row_count": "count(*)",
                "filled": f"count({hash_column})",
                "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_column}, {_SKETCH_PRECISION}))",
            }
            for column, hash_column in zip(table.columns, hashed_df.columns)
        )
        return build_fixed_report(hashed_df, report_rows)

    profile = union_by_name(
        *(estimate_table(name, table) for name, table in tables.items())
    )
    return with_columns(profile, distinct_estimate="least(distinct_estimate, filled)")


def profile_values(
    tables: Mapping[str, DataFrame], max_distinct: int = 12, examples: int = 4
) -> DataFrame:
    """Return value counts per text column: all values up to ``max_distinct``, otherwise only the first ``examples``."""
    text_tables = {}
    for name, table in tables.items():
        if text_columns := [
            column.name
            for column in table.schema
            if isinstance(column.dataType, StringType)
        ]:
            text_tables[name] = with_row_id(table).selectExpr(
                *map(quoted, text_columns), "row_id AS _position"
            )
    if not text_tables:
        raise InputError("The tables have no text column")
    columns = [
        (name, column)
        for name, table in text_tables.items()
        for column in table.schema[:-1]
    ]
    values = _unpivot(text_tables, "_position")
    example_values = _select_example_values(
        values, ["col_no"], "_position", max_distinct, examples
    )
    return with_columns(example_values, **_column_name_exprs(columns)).select(
        "table_name", "column_name", *example_values.columns[1:]
    )


def profile_sheets(rows: DataFrame) -> DataFrame:
    """Profile every column of decoded sheets. Cells are text, so each column's kind is inferred from all its values."""
    is_number = regex_matches("cell_text", r"^-?\d+(\.\d+)?\z")
    sheet_cells = with_columns(
        cells(rows, "data_rows"),
        header="IF(row_no = 1, cell_text, NULL)",
        cell_text="IF(row_no = 1, NULL, cell_text)",
    )
    # Sum integer and fractional parts separately: no single decimal type has enough precision for both.
    integer_part = "try_cast(substring_index(cell_text, '.', 1) AS decimal(38,0))"
    fractional_part = (
        "CAST("
        + regex_replace("cell_text", r"^(-?)\d+", r"$1\0")
        + " AS decimal(28,27))"
    )
    value_counts = aggregate(
        sheet_cells,
        [*SHEET_COLUMN_KEY, "data_rows", "header", "cell_text"],
        frequency="count(*)",
        wholes=f"try_sum(IF({is_number}, {integer_part}, NULL))",
        fractions=f"sum(IF({is_number}, {fractional_part}, NULL))",
    )
    typed_values = with_columns(
        value_counts,
        number=f"IF({is_number}, double(cell_text), NULL)",
        day=extract_leading_iso_date("cell_text"),
        is_text="true",
    )
    kind_conditions = {
        "EMPTY": "count(cell_text) = 0",
        "NUMBER": "count(number) = count(cell_text)",
        "DATE": "count(day) = count(cell_text)",
    }
    profile = aggregate(
        typed_values,
        [*SHEET_COLUMN_KEY, "data_rows"],
        header="max(header)",
        column_kind=first_matching_label(kind_conditions, otherwise="TEXT"),
        **_aggregate_exprs(),
        wholes="IF(count(wholes) = count(number), try_cast(try_sum(wholes) AS decimal(25,0)), NULL)",
        fractions="sum(fractions)",
    )
    # Truncating the sum towards zero at five decimal places does not change how it rounds to four.
    truncated_fractions = (
        "IF(fractions >= -wholes, floor(fractions, 5), ceil(fractions, 5))"
    )
    profile_with_total = with_columns(
        profile, total=f"try_cast(wholes + {truncated_fractions} AS decimal(28,4))"
    )
    return project(
        profile_with_total,
        *SHEET_COLUMN_KEY,
        "header",
        **_output_metric_exprs("data_rows"),
    )


def profile_sheet_values(
    rows: DataFrame, max_distinct: int = 12, examples: int = 4
) -> DataFrame:
    """Return value counts like ``profile_values``, for every column of decoded sheets."""
    return _select_example_values(
        cells(rows.filter("row_no > 1")),
        SHEET_COLUMN_KEY,
        "row_no",
        max_distinct,
        examples,
    )


def _aggregate_exprs() -> dict[str, str]:
    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(frequency) FILTER (WHERE {condition}), 0)"

    return {
        "row_count": count_rows_where("true"),
        "filled": count_rows_where("cell_text IS NOT NULL"),
        "distinct_values": "count(cell_text)",
        "min_number": "min(number)",
        "max_number": "max(number)",
        "negatives": count_rows_where("number < 0"),
        "min_date": "min(day)",
        "max_date": "max(day)",
        **{
            issue: count_rows_where(f"is_text AND {condition}")
            for issue, condition in _FORMAT_ISSUE_CONDITIONS.items()
        },
    }


def _output_metric_exprs(row_count: str) -> dict[str, str]:
    return {
        **{name: name for name in ("column_kind", "filled", "distinct_values")},
        "null_pct": percentage(f"{row_count} - filled", row_count, otherwise="100"),
        **{
            name: f"IF(column_kind = '{kind}', {name}, NULL)"
            for kind, names in _METRICS_BY_KIND.items()
            for name in names
        },
    }


def _select_example_values(
    values: DataFrame,
    group_keys: list[str],
    order_column: str,
    max_distinct: int,
    examples: int,
) -> DataFrame:
    non_null_values = values.filter("cell_text IS NOT NULL")
    value_counts = aggregate(
        non_null_values,
        [*group_keys, "cell_text"],
        frequency="count(*)",
        first_row=f"min({order_column})",
    )
    first_values = top(
        value_counts,
        max(max_distinct + 1, examples),
        ["first_row"],
        group_keys,
        "first_seen",
    )
    is_complete = f"count(*) {over(first_values, group_keys)} <= {max_distinct}"
    flagged_values = with_columns(
        first_values, first_seen="int(first_seen)", is_complete=is_complete
    )
    example_values = flagged_values.filter(f"is_complete OR first_seen <= {examples}")
    return example_values.select(
        *group_keys, "first_seen", "cell_text", "frequency", "is_complete"
    )


def _unpivot(tables: Mapping[str, DataFrame], *id_columns: str) -> DataFrame:
    """Unpivot the tables to one ``cell_text`` row per value, with ``col_no`` indexing columns across all tables."""
    unpivoted_tables, offset = [], 0
    for table in tables.values():
        value_exprs = [
            _to_text_expr(column)
            for column in table.schema
            if column.name not in id_columns
        ]
        unpivoted = table.selectExpr(
            *id_columns, f"posexplode({array(value_exprs)}) AS (col_no, cell_text)"
        )
        unpivoted_tables.append(with_columns(unpivoted, col_no=f"col_no + {offset}"))
        offset += len(value_exprs)
    return union_by_name(*unpivoted_tables)


def _column_property_expr(properties: Iterable[object]) -> str:
    return f"{literal(list(properties))}[col_no]"


def _column_name_exprs(columns: _TableColumns) -> dict[str, str]:
    return {
        "table_name": _column_property_expr(table for table, _ in columns),
        "column_name": _column_property_expr(column.name for _, column in columns),
    }


def _to_text_expr(column: StructField) -> str:
    return f"{'hex' if isinstance(column.dataType, BinaryType) else 'string'}({quoted(column.name)})"


def _to_hash_expr(column: StructField) -> str:
    value = (
        quoted(column.name)
        if isinstance(column.dataType, AtomicType)
        else _to_text_expr(column)
    )
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def _get_column_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "NUMBER"
    return (
        "DATE"
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        else "TEXT"
    )


def _is_exact_numeric(data_type: DataType) -> bool:
    """Return whether values of this type can be summed as decimal(38,6) without loss of precision."""
    if isinstance(data_type, DecimalType):
        return data_type.scale <= 6 and data_type.precision - data_type.scale <= 20
    return isinstance(data_type, IntegralType)
