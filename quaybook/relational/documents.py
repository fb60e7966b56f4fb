"""Build JSON summary documents in Spark from small result tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from quaybook.functions.sql import literal, quoted, named_struct
from quaybook.relational.frames import (
    DESK_COLUMN,
    aggregate,
    desk_columns,
    project,
    union_by_name,
)


def build_summary_document(
    module: str,
    parameters: Mapping[str, object],
    object_tables: Mapping[str, DataFrame],
    array_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Build one ``document`` per desk as strict JSON, with ISO dates, explicit nulls and no NaN values.

    Each of ``object_tables`` must have a single row. Each of ``array_tables`` becomes an array sorted by its
    columns from left to right, and must stay small regardless of data volume (codes, buckets or a top-N list).
    """
    sections = union_by_name(
        *(
            project(table, **{name: _as_struct(table)})
            for name, table in {**object_tables, **array_tables}.items()
        )
    )
    document_expr = named_struct(
        module=literal(module),
        **{name: name for name in desk_columns(sections)},
        parameters=literal(parameters),
        **{name: f"any_value({quoted(name)}, true)" for name in object_tables},
        **{name: f"sort_array(collect_list({quoted(name)}))" for name in array_tables},
    )
    return aggregate(
        sections, document=f"to_json({document_expr}, map('ignoreNullFields', 'false'))"
    )


def _as_struct(table: DataFrame) -> str:
    field_exprs = {}
    for field in table.schema:
        column = quoted(field.name)
        if field.name != DESK_COLUMN:
            is_double = isinstance(field.dataType, DoubleType)
            field_exprs[field.name] = (
                f"IF(abs({column}) < double('inf'), {column}, NULL)"
                if is_double
                else column
            )
    return named_struct(**field_exprs)
