"""Reconcile two tables on configurable join keys, with date and amount tolerances."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from quaybook.errors import ConfigError, InputError
from quaybook.functions.keys import cast_to_text, normalize_match_key
from quaybook.functions.money import MONEY_TYPE, parse_amount, within_tolerance
from quaybook.functions.sql import any_of, first_matching_label, quoted
from quaybook.functions.text import clean_text
from quaybook.operators import day_pairing
from quaybook.relational.frames import (
    DESK_COLUMN,
    aggregate,
    with_columns,
    resolve_name_collision,
    join,
    null_safe_join,
    non_desk_columns,
    project,
    repartition_small_input,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number
from quaybook.sources.tables import with_row_id
from quaybook.storage.scratch import materialize

cloudpickle.register_pickle_by_value(day_pairing)

_SIDES = ("left", "right")

# Every row carries its source row count in ``rows``, so a null count means that side is missing.
_IS_MATCHED_PAIR = "left_rows IS NOT NULL AND right_rows IS NOT NULL"


@dataclass(frozen=True)
class ComparisonConfig:
    """Configuration for comparing two tables.

    ``keys`` and ``amounts`` map an output name to a (left, right) column pair. With ``collapse``, rows
    are aggregated by key before the join; otherwise the join is many-to-many within each key.
    ``absolute`` compares amounts by absolute value. Rows left unmatched by the join are paired one to
    one if their ``date_key`` values are at most ``date_tolerance`` days apart. ``date_key`` defaults to
    the first key that holds a date in most left rows. ``desk_column`` names a column in both tables
    whose exact values partition the data; each partition is compared and counted separately.
    """

    keys: Mapping[str, tuple[str, str]]
    amounts: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    collapse: bool = True
    absolute: bool = False
    tolerance: float = 1
    tolerance_pct: float = 0.5
    date_tolerance: int = 0
    date_key: str | None = None
    desk_column: str | None = None

    def __post_init__(self):
        if not self.keys:
            raise ConfigError("A comparison needs at least one key")
        if self.date_key is not None and self.date_key not in self.keys:
            raise ConfigError(
                f"date_key {self.date_key!r} is not among the keys {list(self.keys)}"
            )


def key_rows(
    table: DataFrame, keys: Mapping[str, str], amounts: Mapping[str, str]
) -> DataFrame:
    """Add normalised keys and decimal amounts under the given names, keeping the table's other columns."""
    _check_columns(table, [*keys.values(), *amounts.values()])
    column_types = {column.name: column.dataType for column in table.schema}
    expressions = {
        **{
            name: normalize_match_key(
                cast_to_text(quoted(column), column_types[column])
            )
            for name, column in keys.items()
        },
        **{
            name: _cast_to_amount(quoted(column), column_types[column])
            for name, column in amounts.items()
        },
        "rows": "1L",
    }
    df = repartition_small_input(with_row_id(table), "row_id", kilobytes_per_task=2000)
    replaced_columns = {name.lower() for name in expressions}
    return project(
        df,
        *(
            quoted(name)
            for name in non_desk_columns(df)
            if name.lower() not in replaced_columns
        ),
        **expressions,
    )


def collapse_by_key(
    table: DataFrame, keys: Mapping[str, str], amounts: Mapping[str, str]
) -> DataFrame:
    """Aggregate by normalised key: count ``rows``, sum amounts and take the first non-null value of other columns."""
    keyed = key_rows(table, keys, amounts)
    first_values = {
        name: f"min_by({quoted(name)}, struct(row_id IS NULL, row_id)) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        for name in non_desk_columns(keyed)
        if name not in keys
    }
    sums = {name: f"coalesce(sum({quoted(name)}), 0)" for name in amounts}
    return aggregate(
        keyed,
        list(keys),
        **{**first_values, **sums, "row_id": "min(row_id)", "rows": "count(*)"},
    )


def compare_tables(
    left: DataFrame, right: DataFrame, config: ComparisonConfig
) -> DataFrame:
    """Return one row per matched pair or unmatched row, with ``match_status`` and each amount's gap and check.

    The status is MATCHED, MATCHED_NEAR, LEFT_ONLY or RIGHT_ONLY. Non-key columns are prefixed with
    ``left_`` or ``right_``, plus a leading ``own_`` on a name collision, such as with ``left_rows``.
    Blank keys match each other. Input rows are processed in ``row_id`` order, nulls last; ``row_id``
    is generated if missing. No other input column name has special meaning.
    """
    # Use internal column aliases to avoid collisions with the caller's column names.
    keys = {f"key{index}": name for index, name in enumerate(config.keys)}
    amounts = {f"amount{index}": name for index, name in enumerate(config.amounts)}
    left, left_names = _side(left, "left", keys, amounts, config)
    right, right_names = _side(right, "right", keys, amounts, config)
    date_key = next(
        (key for key, name in keys.items() if name == config.date_key), None
    )
    date_key = date_key or (
        _detect_date_key(left, keys) if config.date_tolerance else None
    )
    matched = _match_equal_keys(left, right, list(keys), config.collapse)
    if date_key:
        matched = with_columns(
            matched,
            **{f"right_{date_key}": f"IF(right_rows IS NULL, NULL, {date_key})"},
        )
    if date_key and config.date_tolerance:
        matched = materialize(matched)
        near_matched = _match_near_dates(
            matched,
            {"left": left.columns, "right": right.columns},
            list(keys),
            date_key,
            config,
        )
        matched = union_by_name(matched.filter(_IS_MATCHED_PAIR), near_matched)
    return _restore_column_names(
        _check_amounts(matched, amounts, config),
        keys | amounts,
        left_names | right_names,
        config,
    )


def find_breaks(compared: DataFrame, config: ComparisonConfig) -> dict[str, DataFrame]:
    """Return the reconciliation breaks by type: unmatched rows, and pairs with an amount gap beyond tolerance."""
    return {
        name: compared.filter(condition)
        for name, condition in _break_conditions(config).items()
    }


def count_breaks(compared: DataFrame, config: ComparisonConfig) -> DataFrame:
    """Count matched pairs and each break type from ``find_breaks``, in a single row or one row per desk."""
    conditions = {
        "pairs": _IS_MATCHED_PAIR,
        "near_pairs": "match_status = 'MATCHED_NEAR'",
        **_break_conditions(config),
    }
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return compared.groupBy(
        *([quoted(config.desk_column)] if config.desk_column else [])
    ).agg(*counts)


def _break_conditions(config: ComparisonConfig) -> dict[str, str]:
    return {
        "left_only": "match_status = 'LEFT_ONLY'",
        "right_only": "match_status = 'RIGHT_ONLY'",
        "gaps": any_of(f"{quoted(name + '_check')} = 'GAP'" for name in config.amounts),
    }


def _cast_to_amount(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return parse_amount(clean_text(value))
    return (
        value
        if isinstance(data_type, DecimalType)
        else f"try_cast({value} AS {MONEY_TYPE})"
    )


def _is_date(key: str) -> str:
    return f"contains({key}, '-')"


def _check_columns(table: DataFrame, columns: list[str]) -> None:
    if missing := [column for column in columns if column not in table.columns]:
        raise InputError(f"Unknown columns {missing}; the table has {table.columns}")


def _side(
    table: DataFrame,
    side: str,
    keys: dict[str, str],
    amounts: dict[str, str],
    config: ComparisonConfig,
) -> tuple[DataFrame, dict[str, str]]:
    """Return one side's keyed rows under internal aliases, and an alias-to-output-name map for its other columns."""
    side_index = _SIDES.index(side)
    key_sources = {key: config.keys[name][side_index] for key, name in keys.items()}
    amount_sources = {
        amount: config.amounts[name][side_index] for amount, name in amounts.items()
    }
    _check_columns(
        table,
        [
            *key_sources.values(),
            *amount_sources.values(),
            *filter(None, [config.desk_column]),
        ],
    )

    table = with_row_id(table)
    data_aliases = {
        name: f"column{n}"
        for n, name in enumerate(table.columns)
        if name not in ("row_id", config.desk_column)
    }
    aliases = {config.desk_column: DESK_COLUMN, "row_id": "row_id", **data_aliases}
    keyed = (collapse_by_key if config.collapse else key_rows)(
        table.toDF(*map(aliases.get, table.columns)),
        {key: aliases[source] for key, source in key_sources.items()},
        {amount: aliases[source] for amount, source in amount_sources.items()},
    )
    # Drop a source column if the key or amount derived from it has the same name.
    replaced_columns = [
        data_aliases.get(name)
        for name, pair in (*config.keys.items(), *config.amounts.items())
        if name == pair[side_index]
    ]
    prefixed_columns = {
        f"{side}_{name}": name
        for name in non_desk_columns(keyed)
        if name not in (*keys, *replaced_columns)
    }
    return project(keyed, *keys, **prefixed_columns), {
        f"{side}_{alias}": f"{side}_{name}" for name, alias in data_aliases.items()
    }


def _restore_column_names(
    compared: DataFrame,
    configured_names: dict[str, str],
    other_names: dict[str, str],
    config: ComparisonConfig,
) -> DataFrame:
    """Rename internal aliases back to the caller's names for the keys, amounts and other input columns."""
    templates = ("{}", "left_{}", "right_{}", "{}_gap", "{}_check")
    renames = {
        template.format(alias): template.format(name)
        for alias, name in configured_names.items()
        for template in templates
    }
    renames[DESK_COLUMN] = config.desk_column
    output_names = {
        column: renames.get(column, column)
        for column in compared.columns
        if column not in other_names
    }
    if len({name.lower() for name in output_names.values()}) < len(output_names):
        raise ConfigError(
            f"Name the keys and amounts so that these columns differ: {list(output_names.values())}"
        )
    for column in filter(other_names.get, compared.columns):
        output_names[column] = resolve_name_collision(
            other_names[column], output_names.values()
        )
    return compared.toDF(*map(output_names.get, compared.columns))


def _detect_date_key(left: DataFrame, keys: dict[str, str]) -> str | None:
    """Return the first key that holds a date in most left rows, or None if the left table is empty."""
    counts = left.selectExpr(
        "sum(left_rows)", *(f"sum(IF({_is_date(key)}, left_rows, 0))" for key in keys)
    )
    row_count, *date_counts = counts.first()
    if not row_count:
        return None
    for key, date_count in zip(keys, date_counts):
        if 2 * date_count > row_count:
            return key
    raise InputError(
        f"None of {list(keys.values())} holds mostly dates; name the date_key that the tolerance is for"
    )


def _with_match_status(df: DataFrame, matched_status: str) -> DataFrame:
    unmatched_conditions = {
        "LEFT_ONLY": "right_rows IS NULL",
        "RIGHT_ONLY": "left_rows IS NULL",
    }
    return with_columns(
        df,
        match_status=first_matching_label(
            unmatched_conditions, otherwise=matched_status
        ),
    )


def _match_equal_keys(
    left: DataFrame, right: DataFrame, keys: list[str], collapsed: bool
) -> DataFrame:
    if collapsed:
        return _with_match_status(join(left, right, keys, "full"), "MATCHED")
    # Spark cannot split a skewed key in a full outer join, but it can in an inner join and two anti joins.
    sides = ((left, right), (right, left))
    unmatched = (
        null_safe_join(df, project(other_df, *keys).distinct(), keys, "left_anti")
        for df, other_df in sides
    )
    return _with_match_status(
        union_by_name(null_safe_join(left, right, keys, "inner"), *unmatched), "MATCHED"
    )


def _match_near_dates(
    matched: DataFrame,
    columns_by_side: dict[str, list[str]],
    keys: list[str],
    date_key: str,
    config: ComparisonConfig,
) -> DataFrame:
    """Pair unmatched rows within the date tolerance. Rows are identified by key and row number (``_turn``) within the key."""
    group_keys = [key for key in keys if key != date_key]
    right_date = f"right_{date_key}"

    def number_unmatched_rows(side: str) -> DataFrame:
        unmatched = matched.filter(f"match_status = '{side.upper()}_ONLY'").select(
            *columns_by_side[side]
        )
        if config.collapse:
            return with_columns(unmatched, _turn="1L")
        return with_row_number(
            unmatched, [F.asc_nulls_last(f"{side}_row_id")], keys, "_turn"
        )

    ranges = _compute_pairing_ranges(
        matched.filter(f"NOT ({_IS_MATCHED_PAIR}) AND {_is_date(date_key)}"),
        group_keys,
        date_key,
        config.date_tolerance,
    )
    containing_range = (
        "get(filter(_runs, run -> _turn - run.left_used BETWEEN 1 AND run.size), 0)"
    )
    # A left row with no match gets a negated row number, so its join key is unique and matches no right row.
    left_candidates = with_columns(
        with_columns(
            null_safe_join(number_unmatched_rows("left"), ranges, keys),
            _run=containing_range,
        ),
        **{
            right_date: f"coalesce(string(date_from_unix_date(int(_run.right_day))), {date_key})"
        },
        _turn="coalesce(_turn - _run.left_used + _run.right_used, -_turn)",
    ).drop("_runs", "_run")
    right_candidates = number_unmatched_rows("right").withColumnRenamed(
        date_key, right_date
    )
    date_columns = {
        date_key: f"coalesce({date_key}, {right_date})",
        right_date: f"IF(right_rows IS NULL, NULL, {right_date})",
    }
    joined = with_columns(
        join(
            left_candidates,
            right_candidates,
            [*group_keys, right_date, "_turn"],
            "full",
        ),
        **date_columns,
    )
    return _with_match_status(joined.drop("_turn"), "MATCHED_NEAR")


def _compute_pairing_ranges(
    unmatched: DataFrame, group_keys: list[str], date_key: str, tolerance: int
) -> DataFrame:
    """Compute the matching row number ranges per key and left date, at most one per right date within tolerance."""

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: bigint' for name in day_pairing.RUN_FIELDS)}>>"
    )
    def pair_groups_udf(groups: pa.Array) -> pa.Array:
        return day_pairing.pair_groups(groups, tolerance)

    daily_counts = aggregate(
        unmatched,
        [*group_keys, date_key],
        _lefts="count(left_rows)",
        _rights="count(right_rows)",
    )
    day_struct = f"struct(unix_date(try_cast({date_key} AS date)) AS day, _lefts AS lefts, _rights AS rights)"
    days_by_group = aggregate(
        daily_counts,
        group_keys,
        _days=f"sort_array(collect_list({day_struct}))",
        _two_sided="sum(_lefts) > 0 AND sum(_rights) > 0",
    )
    ranges = days_by_group.filter("_two_sided").withColumn(
        "_run", F.explode(pair_groups_udf("_days"))
    )
    dated_ranges = with_columns(
        ranges, **{date_key: "string(date_from_unix_date(int(_run.left_day)))"}
    )
    return aggregate(dated_ranges, [*group_keys, date_key], _runs="collect_list(_run)")


def _check_amounts(
    matched: DataFrame, amounts: Iterable[str], config: ComparisonConfig
) -> DataFrame:
    for name in amounts:
        left = f"left_{name}"
        right = f"right_{name}"
        gap = f"{name}_gap"
        if config.absolute:
            matched = with_columns(
                matched, **{left: f"abs({left})", right: f"abs({right})"}
            )
        is_within_tolerance = within_tolerance(
            gap, f"abs({left})", config.tolerance, config.tolerance_pct
        )
        checks = {
            gap: f"{left} - {right}",
            f"{name}_check": first_matching_label(
                {"OK": is_within_tolerance, "GAP": _IS_MATCHED_PAIR}
            ),
        }
        matched = with_columns(matched, **checks)
    return matched
