"""Row numbering and top-N selection that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.sql import quoted
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    desk_columns,
    null_safe_join,
    over,
    project,
)
from quaybook.storage.scratch import checkpoint

SortOrder = Sequence[Column | str]


def with_row_number(
    table: DataFrame, order: SortOrder, within: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not produce ties.

    Rows are range-partitioned, so a large group spans multiple partitions. A row's number is its position
    among its group's rows in the partition plus the group's row count in all preceding partitions.
    """
    group_columns = [quoted(column) for column in within]
    sort_columns = [*desk_columns(table), *group_columns, *order]
    sorted_df = table.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        with_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )
    sizes = aggregate(
        partitioned, [*within, "_slice"], _size="count(*)", _last="max(_position)"
    )
    offsets = project(
        sizes,
        *group_columns,
        "_slice",
        _shift=f"sum(_size) {over(sizes, group_columns, 'ORDER BY _slice')} - _last",
    )
    numbered = with_columns(
        null_safe_join(partitioned, offsets, [*within, "_slice"]),
        **{name: "_position + _shift"},
    )
    return numbered.drop("_slice", "_position", "_shift")


def top(
    table: DataFrame,
    count: int,
    order: SortOrder,
    within: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows of each group with a 1-based row number.

    Spark applies the limit in each task before the shuffle, so this is safe for groups of any size.
    """
    group_columns = [*desk_columns(table), *within]
    candidates = table if group_columns else table.orderBy(*order).limit(count)
    ranked = candidates.withColumn(
        name, F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    )
    return with_columns(
        ranked.filter(f"{name} <= {count}"), **{name: f"bigint({name})"}
    )
