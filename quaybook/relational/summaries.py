"""Builders for summary tables, each computed in a single pass with partial aggregation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from quaybook.functions.sql import array, literal, named_struct
from quaybook.relational.frames import aggregate, desk_columns, project, union_by_name

TOTAL = "TOTAL"

_PLACEHOLDER_FLAG = "_is_filler"


def breakdown(
    table: DataFrame, dimensions: Mapping[str, str], /, **measures: str
) -> DataFrame:
    """Aggregate ``measures`` by each dimension separately, returning one row per ``dimension`` and ``group_value``.

    ``dimensions`` maps names to SQL expressions. Null values are grouped under ''.
    """
    return aggregate(
        _explode_dimensions(table, dimensions), ["dimension", "group_value"], **measures
    )


def breakdown_with_total(
    table: DataFrame, dimensions: Mapping[str, str], /, **measures: str
) -> DataFrame:
    """Return a ``breakdown`` plus a TOTAL row, which is present even if the table is empty.

    Measures must ignore nulls (see ``ensure_groups``): count a column rather than ``*``.
    """
    desks = (
        table.filter(_PLACEHOLDER_FLAG) if _PLACEHOLDER_FLAG in table.columns else None
    )
    exploded = _explode_dimensions(table, {**dimensions, TOTAL: "''"})
    padded = ensure_groups(exploded, [{"dimension": TOTAL, "group_value": ""}], desks)
    return aggregate(padded, ["dimension", "group_value"], **measures)


def get_total_row(summary: DataFrame) -> DataFrame:
    """Return the measures from a breakdown's TOTAL row."""
    return summary.filter(f"dimension = '{TOTAL}'").drop(
        "dimension", "group_value", "place"
    )


def ensure_groups(
    df: DataFrame, groups: list[dict[str, object]], desks: DataFrame | None = None
) -> DataFrame:
    """Add a placeholder row for each of ``groups``, null in all other columns, so the group appears in aggregations.

    For multi-desk tables, placeholders are added for each of ``desks``, which defaults to the desks in ``df``.
    """
    if desks is None:
        desks = desks_of(df) if desk_columns(df) else df.sparkSession.range(0, 1, 1, 1)
    return union_by_name(df, project(desks, f"inline({literal(groups)})"))


def desks_of(*tables: DataFrame) -> DataFrame | None:
    """Return the distinct desks across the tables, or None for single-desk tables."""
    return (
        union_by_name(*map(project, tables)).distinct()
        if desk_columns(tables[0])
        else None
    )


def ensure_desks(df: DataFrame, desks: DataFrame | None) -> DataFrame:
    """Add a null placeholder row for each of ``desks`` so that desks without data still get totals.

    Breakdowns exclude placeholders from every group. Other measures must ignore nulls: count a column rather than ``*``.
    """
    return (
        union_by_name(df, project(desks, **{_PLACEHOLDER_FLAG: "true"}))
        if desk_columns(df) and desks is not None
        else df
    )


def build_fixed_report(
    table: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Build a report with a fixed set of rows, where each cell is a constant or an aggregate over the table.

    Use conditional aggregates: filtering the table first could drop a desk from the report.
    """
    return project(
        aggregate(
            table, report=array(named_struct(**row_spec) for row_spec in row_specs)
        ),
        "inline(report)",
    )


def _explode_dimensions(table: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    dimension_structs = (
        named_struct(
            dimension=literal(name), group_value=f"coalesce(string({expression}), '')"
        )
        for name, expression in dimensions.items()
    )
    data_rows = (
        table.filter(f"{_PLACEHOLDER_FLAG} IS NULL")
        if _PLACEHOLDER_FLAG in table.columns
        else table
    )
    return data_rows.selectExpr("*", f"inline({array(dimension_structs)})")
