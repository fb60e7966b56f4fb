"""Select, aggregate and join helpers that take SQL expressions and support single-desk and multi-desk tables.

A table may have a ``folder`` column identifying the desk (tenant) of each row. Every helper preserves
that column and adds it to its grouping and join keys, so an operator built on these helpers can process
thousands of desks in a single Spark plan while keeping their rows isolated.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.errors import InputError
from quaybook.functions.sql import literal, quoted
from quaybook.storage.files import Location

DESK_COLUMN = "folder"

# Approximate size of a Parquet row group, the smallest unit a scan can be split into.
_KILOBYTES_PER_SPLIT = 16_000

# Inputs with at least this many files are treated as large without looking up file sizes.
_MANY_FILES_THRESHOLD = 32


def desk_columns(table: DataFrame) -> list[str]:
    """Return the desk key columns, or an empty list for a single-desk table."""
    return [DESK_COLUMN] if DESK_COLUMN in table.columns else []


def non_desk_columns(table: DataFrame) -> list[str]:
    """Return all column names except the desk column."""
    return [name for name in table.columns if name != DESK_COLUMN]


def resolve_name_collision(name: str, reserved_names: Iterable[str]) -> str:
    """Prefix a column name with 'own_' until it no longer collides with ``reserved_names`` (case-insensitive)."""
    reserved_lower = {reserved.lower() for reserved in reserved_names}
    while name.lower() in reserved_lower:
        name = f"own_{name}"
    return name


def project(table: DataFrame, /, *names: str, **expressions: str) -> DataFrame:
    """Select the named columns and add computed ones."""
    return table.selectExpr(
        *desk_columns(table), *names, *_alias_expressions(expressions)
    )


def with_columns(table: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined earlier in the same call."""
    return table.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate(
    table: DataFrame, keys: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Without keys, return one row of totals per desk."""
    return table.groupBy(*desk_columns(table), *map(quoted, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def over(table: DataFrame, keys: Sequence[str], clause: str = "") -> str:
    """Build a window's OVER clause. Each window partition runs in a single task, so use it only on bounded groups."""
    partition_by = ", ".join([*desk_columns(table), *keys])
    return f"OVER ({'PARTITION BY ' + partition_by if partition_by else ''} {clause})"


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables. Intended for join keys with few duplicates on either side."""
    return left.join(right, [*_shared_desk_columns(left, right), *keys], how)


def null_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table using null-safe equality.

    Null-safe keys also force a separate exchange for the lookup table when it has just been grouped by them.
    Adaptive query execution needs that exchange to split a hot key's rows across tasks.
    """
    key_aliases = {
        key: f"_lookup_{index}"
        for index, key in enumerate([*_shared_desk_columns(df, table), *keys])
    }
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals``, which has one row per desk, to every row of ``df``."""
    if desk_columns(totals):
        return null_safe_join(df, totals, [])
    totals_subquery = totals.selectExpr("struct(*)").scalar()
    return df.withColumn("_totals", totals_subquery).selectExpr(
        "* EXCEPT (_totals)", "_totals.*"
    )


def with_presence_flag(
    df: DataFrame, optional_input: DataFrame | None, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether an optional input was supplied, per desk for multi-desk inputs."""
    if optional_input is None or not desk_columns(optional_input):
        return with_columns(df, **{flag_column: literal(optional_input is not None)})
    return null_safe_join(
        df, project(optional_input, **{flag_column: "true"}).distinct(), []
    ).fillna(False, flag_column)


def merge_single_rows(*tables: DataFrame) -> DataFrame:
    """Merge tables with different columns into one row per desk. Each column must hold at most one value per desk."""
    unioned = union_by_name(*tables)
    return aggregate(
        unioned,
        **{
            name: f"any_value({quoted(name)}, true)"
            for name in non_desk_columns(unioned)
        },
    )


def repartition_small_input(
    table: DataFrame, unique_key: str, kilobytes_per_task: int
) -> DataFrame:
    """Repartition an input that is expensive to parse but too small for Spark to read in parallel.

    Large inputs are already split by the file scan and are returned unchanged.
    """
    spark = table.sparkSession
    # Keep the file list in the JVM, where counting it takes one call regardless of the number of files.
    num_cores = spark.sparkContext.defaultParallelism
    files = [] if table.isStreaming else table._jdf.inputFiles()
    if len(files) >= min(num_cores, _MANY_FILES_THRESHOLD):
        return table
    total_kilobytes = (
        sum(Location(spark, unquote(file)).size() for file in files) // 1024
    )
    num_partitions = min(num_cores, total_kilobytes // kilobytes_per_task)
    should_repartition = (
        num_partitions > len(files)
        and total_kilobytes < num_cores * _KILOBYTES_PER_SPLIT
    )
    return (
        table.repartition(num_partitions, unique_key) if should_repartition else table
    )


def _shared_desk_columns(left: DataFrame, right: DataFrame) -> list[str]:
    if desk_columns(left) != desk_columns(right):
        raise InputError(
            f"A column named {DESK_COLUMN!r} tells desks apart, so all inputs or none must have one"
        )
    return desk_columns(left)


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
