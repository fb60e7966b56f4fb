"""List aggregation and concatenation with deterministic ordering, independent of partitioning."""

from collections.abc import Mapping

from quaybook.functions.sql import literal
from quaybook.functions.text import clean_and_trim

SEPARATOR = " ; "


def joined(items: str, separator: str = SEPARATOR) -> str:
    """Join an array into a string, skipping nulls; '' for an empty or null array."""
    return f"concat_ws({literal(separator)}, {items})"


def collect_ordered(value: str, order_by: str, where: str | None = None) -> str:
    """Aggregate values into an array in ascending ``order_by`` order, optionally filtered by ``where``."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"sort_array(collect_list(struct({order_by} AS position, {value} AS item)){filter_clause}).item"


def concat_distinct_by_first_seen(
    columns: Mapping[str, str], order_by: str
) -> dict[str, str]:
    """Return named aggregates that concatenate each column's distinct, cleaned, non-blank values in first-seen order."""
    cleaned_fields = ", ".join(
        f"nullif({clean_and_trim(column)}, '') AS {name}"
        for name, column in columns.items()
    )
    sorted_rows = f"sort_array(collect_list(struct({order_by}, {cleaned_fields})))"
    return {name: joined(f"array_distinct({sorted_rows}.{name})") for name in columns}


def collect_sorted_set(value: str) -> str:
    """Aggregate distinct non-null values into an array, sorted by code point."""
    return f"sort_array(collect_set({value}))"
