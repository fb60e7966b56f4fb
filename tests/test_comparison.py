import random
from datetime import date, timedelta

import pytest

from quaybook.errors import InputError
from quaybook.operators.comparison import ComparisonConfig, compare_tables
from quaybook.plans.comparison import run_comparison
from tests.support.build import make_df
from tests.support.compare import collect_by_key, single_row, values

SCHEMA = "row_id bigint, name string, day date"
NAME_AND_DAY_KEYS = {"name": ("name", "name"), "day": ("day", "day")}


def pair_by_brute_force(left, right, tolerance):
    pairs = [
        (left_row[0], right_row[0])
        for left_row in left
        for right_row in right
        if left_row[1:] == right_row[1:]
    ]
    unmatched = sorted(
        (row for row in right if row[0] not in {right_id for _, right_id in pairs}),
        key=lambda row: (str(row[2]), row[0]),
    )
    for row_id, name, day in sorted(left, key=lambda row: (str(row[2]), row[0])):
        if row_id not in {left_id for left_id, _ in pairs}:
            candidates = [
                row
                for row in unmatched
                if row[1] == name
                and day
                and row[2]
                and abs((row[2] - day).days) <= tolerance
            ]
            pairs.append((row_id, candidates[0][0] if candidates else None))
            unmatched = [row for row in unmatched if row not in candidates[:1]]
    return pairs + [(None, row[0]) for row in unmatched]


def test_matches_earliest_candidate_rather_than_nearest(spark):
    def make_march_df(*days):
        return make_df(spark, SCHEMA, [(day, "A", date(2026, 3, day)) for day in days])

    comparison_df = compare_tables(
        make_march_df(1, 10, 11),
        make_march_df(8, 9),
        ComparisonConfig(NAME_AND_DAY_KEYS, date_tolerance=3),
    )
    assert collect_by_key(comparison_df, "day", "match_status", "right_day") == {
        "2026-03-01": ("LEFT_ONLY", None),
        "2026-03-10": ("MATCHED_NEAR", "2026-03-08"),
        "2026-03-11": ("MATCHED_NEAR", "2026-03-09"),
    }


@pytest.mark.parametrize("tolerance", [1, 4])
def test_row_by_row_pairing_equals_brute_force(spark, tolerance):
    rng = random.Random(tolerance)

    def make_random_rows():
        days = [
            None,
            *(
                date(2026, 1, 1) + timedelta(offset)
                for offset in rng.sample(range(60), 20)
            ),
        ]
        return [
            (row_id, rng.choice(["A", "A", "B", None]), rng.choice(days))
            for row_id in range(200)
        ]

    left_rows = make_random_rows()
    right_rows = make_random_rows()
    config = ComparisonConfig(
        NAME_AND_DAY_KEYS, collapse=False, date_tolerance=tolerance
    )
    comparison_df = compare_tables(
        make_df(spark, SCHEMA, left_rows), make_df(spark, SCHEMA, right_rows), config
    )
    actual_pairs = values(comparison_df, "left_row_id", "right_row_id")
    assert sorted(actual_pairs, key=str) == sorted(
        pair_by_brute_force(left_rows, right_rows, tolerance), key=str
    )


def test_job_accepts_arbitrary_headers_and_writes_mismatches_separately(
    spark, tmp_path
):
    statement_rows = [(1.0, "10,00"), (1.0, "5"), (2.0, "500"), (3.0, "1")]
    bank_df = make_df(spark, "`Ref. no` double, `Amount (USD)` string", statement_rows)
    ledger_df = make_df(
        spark, "doc string, total int", [("1.0", -15), ("2", -503), ("4", -1)]
    )
    config = ComparisonConfig(
        {"Ref. no": ("Ref. no", "doc")},
        {"Amount (USD)": ("Amount (USD)", "total")},
        absolute=True,
    )
    out = run_comparison(bank_df, ledger_df, config, tmp_path)

    assert collect_by_key(
        out["comparison"],
        "Ref. no",
        "left_rows",
        "Amount (USD)_gap",
        "Amount (USD)_check",
    ) == {
        "1": (2, 0, "OK"),
        "2": (1, -3, "GAP"),
        "3": (1, None, None),
        "4": (None, None, None),
    }
    assert [
        single_row(out[name])["Ref. no"] for name in ("gaps", "left_only", "right_only")
    ] == ["2", "3", "4"]
    assert single_row(out["counts"]) == {
        "pairs": 2,
        "near_pairs": 0,
        "left_only": 1,
        "right_only": 1,
        "gaps": 1,
    }
    assert out.settings("parameters")["absolute"] is True


def test_unknown_join_key_error_lists_available_columns(spark, tmp_path):
    df = make_df(spark, SCHEMA, [])
    with pytest.raises(InputError, match=r"\['ship'\].*'name', 'day'"):
        run_comparison(df, df, ComparisonConfig({"name": ("name", "ship")}), tmp_path)
    assert not any(tmp_path.iterdir())


def test_date_only_join_key_keeps_first_non_null_value_of_other_columns(spark):
    left_df = make_df(
        spark,
        SCHEMA,
        [
            (2, "second", "2026-03-01"),
            (1, None, "2026-03-01"),
            (3, "third", "2026-03-01"),
        ],
    )
    right_df = make_df(spark, "stamp timestamp_ntz", [("2026-03-02 23:00",)])
    pair = single_row(
        compare_tables(
            left_df,
            right_df,
            ComparisonConfig({"day": ("day", "stamp")}, date_tolerance=1),
        )
    )
    assert (pair["match_status"], pair["left_rows"], pair["left_name"]) == (
        "MATCHED_NEAR",
        3,
        "second",
    )


def test_date_tolerance_requires_date_key(spark):
    df = make_df(spark, SCHEMA, [(1, "A", None)])
    with pytest.raises(InputError, match="date_key"):
        compare_tables(df, df, ComparisonConfig(NAME_AND_DAY_KEYS, date_tolerance=3))


def test_compares_each_desk_separately(spark):
    schema = f"{SCHEMA}, folder string"
    left_df = make_df(
        spark, schema, [(1, "A", "2026-03-01", "x"), (2, "A", "2026-03-01", "y")]
    )
    right_df = make_df(spark, schema, [(3, "A", "2026-03-02", "y")])
    config = ComparisonConfig(NAME_AND_DAY_KEYS, date_tolerance=1, desk_column="folder")

    assert collect_by_key(
        compare_tables(left_df, right_df, config), "folder", "right_row_id"
    ) == {"x": None, "y": 3}
    with pytest.raises(InputError, match="folder"):
        compare_tables(left_df, right_df.drop("folder"), config)


@pytest.mark.parametrize("collapse", [True, False])
def test_input_columns_do_not_collide_with_internal_columns(spark, collapse, tmp_path):
    schema = "name string, folder string, row_id bigint, rows string, key0 string"
    left_df = make_df(spark, schema, [("A", "x", None, "many", "k")])
    right_df = make_df(spark, schema, [("a", "y", 1, None, "k")])
    config = ComparisonConfig({"name": ("name", "name")}, collapse=collapse)

    pair = single_row(compare_tables(left_df, right_df, config))
    columns = (
        "match_status",
        "left_folder",
        "right_folder",
        "left_row_id",
        "left_rows",
        "own_left_rows",
        "left_key0",
    )
    assert [pair[name] for name in columns] == [
        "MATCHED",
        "x",
        "y",
        None,
        1,
        "many",
        "k",
    ]
    assert (
        single_row(compare_tables(left_df, right_df.drop("folder"), config))[
            "match_status"
        ]
        == "MATCHED"
    )
    by_folder = run_comparison(
        left_df,
        right_df,
        ComparisonConfig({"folder": ("folder", "folder")}, collapse=collapse),
        tmp_path,
    )
    assert single_row(by_folder["counts"]) == {
        "pairs": 0,
        "near_pairs": 0,
        "left_only": 1,
        "right_only": 1,
        "gaps": 0,
    }
