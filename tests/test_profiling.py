from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq

from quaybook.operators import profiling
from quaybook.queries import sql
from quaybook.queries.leakage import approximate_delay_percentiles
from quaybook.queries.tables import approximate_column_profile
from quaybook.sources import inbox
from tests.support import build
from tests.support.build import make_df
from tests.support.compare import collect_by_key, connect_duckdb, rows, values
from tests.support.rough import TABLES


def test_profiles_table_with_arbitrary_schema(spark):
    df = spark.sql("""SELECT * FROM VALUES
            (1.5D, ' 1 200,50', array(1), map('a', 1), X'FF', true, TIMESTAMP_NTZ '2026-01-02 23:59:00'),
            (-1e300D, '1/2/2024 - 3/2/2024', array(1), NULL, X'FE', NULL, NULL),
            (NULL, '', NULL, NULL, NULL, NULL, NULL)
        AS t(`a.b`, folder, items, pairs, bytes, flag, moment)""")
    profile = collect_by_key(profiling.profile_tables({"t": df}), "column_name")

    assert [profile[name]["distinct_values"] for name in df.columns] == [
        2,
        3,
        1,
        1,
        2,
        1,
        1,
    ]
    assert values([profile["a.b"]], "max_number", "total", "negatives", "padded") == [
        (1.5, -1e300, 1, None)
    ]
    assert values(
        [profile["folder"]], "text_dates", "text_numbers", "padded", "date_ranges"
    ) == [(1, 1, 1, 1)]
    assert (profile["moment"]["max_date"], float(profile["moment"]["null_pct"])) == (
        date(2026, 1, 2),
        66.7,
    )
    estimates = collect_by_key(
        profiling.estimate_distinct_values({"t": df}),
        "column_name",
        "distinct_estimate",
    )
    assert estimates == {
        name: stats["distinct_values"] for name, stats in profile.items()
    }


def test_empty_table_profile_includes_all_columns(spark):
    tables = {"t": make_df(spark, "n int, text string", [])}
    profile = collect_by_key(
        profiling.profile_tables(tables), "column_name", "filled", "total"
    )
    assert profile == {"n": (0, None), "text": (0, None)}
    assert values(
        profiling.estimate_distinct_values(tables), "row_count", "distinct_estimate"
    ) == [(0, 0), (0, 0)]


def test_value_profile_falls_back_to_examples_above_cardinality_limit(spark):
    df = spark.range(30).selectExpr(
        "30 - id AS row_id", "string(id % 12) AS twelve", "string(id % 13) AS thirteen"
    )
    profile_df = profiling.profile_values({"t": df})

    assert profile_df.filter("column_name = 'twelve' AND is_complete").count() == 12
    examples = values(
        profile_df.filter("NOT is_complete"), "first_seen", "cell_text", "frequency"
    )
    assert examples == [(1, "3", 3), (2, "2", 3), (3, "1", 3), (4, "0", 3)]


def test_distinct_estimates_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    tables = {name: pq.read_table(data_dir / f"{name}.parquet") for name in TABLES}
    estimates = rows(approximate_column_profile(spark, str(data_dir)))

    assert len(estimates) == sum(table.num_columns for table in tables.values())
    for row in estimates:
        column = tables[row["table_name"]][row["column_name"]]
        exact_count = pc.count_distinct(column).as_py()
        assert (row["row_count"], row["filled"]) == (
            len(column),
            len(column) - column.null_count,
        )
        assert abs(row["distinct_estimate"] - exact_count) <= max(2, 0.05 * exact_count)
        assert row["distinct_estimate"] <= row["filled"]


def test_delay_percentiles_are_within_rank_error_bound(spark, rough_dir):
    from_clause = f"({sql.load_statement('ledger_preparation')}) d JOIN ledger_notes USING (row_id)"
    cursor = connect_duckdb(rough_dir).execute(
        f"SELECT client_key, created - d.bl_date, paid_date - created FROM {from_clause}"
    )
    samples = defaultdict(list)
    for client, *delays in cursor.fetchall():
        for measure, days in zip(("days_to_issue", "days_to_pay"), delays):
            if days is not None:
                samples[client, measure].append(days)

    estimates = rows(approximate_delay_percentiles(spark, rough_dir))
    assert len(estimates) == len(samples)
    for row in estimates:
        sample = sorted(samples[row["client_key"], row["measure_name"]])
        size = len(sample)
        assert row["value_count"] == size
        for percentile in (50, 90, 99):
            allowed = [
                days
                for rank, days in enumerate(sample, 1)
                if abs(100 * rank - percentile * size) <= size + 100
            ]
            assert row[f"p{percentile}_days"] in allowed


def test_sheet_totals_are_exact_unless_they_overflow(spark):
    totals = {
        ("123456789012345678901", "1"): Decimal("123456789012345678902"),
        ("9" * 24, "-0.00005"): Decimal("9" * 24),
        ("1" + "0" * 36, "-" + "9" * 36 + ".5"): Decimal("0.5"),
        ("-1", "0.00005000000000000000001"): Decimal("-0.9999"),
        ("-0.00002", "-0.00003"): Decimal("-0.0001"),
        ("9" * 24, "1"): None,
    }
    content = "\n".join(["a", *map(",".join, zip(*totals))]).encode()
    profile = profiling.profile_sheets(
        inbox.decode(build.make_inbox(spark, {"d/a.csv": content}))
    )
    assert values(profile, "col_no", "total") == list(enumerate(totals.values(), 1))
