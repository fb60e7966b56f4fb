"""Tests for the SQL expressions that parse manually entered values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from quaybook.config import FAMILIES, STATUS_KEYWORDS, Config
from quaybook.functions import claims, dates, money, text
from quaybook.functions.keys import cast_to_text, normalize_match_key
from quaybook.functions.sql import literal, quoted
from tests.support.build import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` gives the expected value for each input."""

    def assert_expression(
        expression: str, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = make_df(spark, f"n int, x {data_type}", list(enumerate(cases)))
        results = input_df.selectExpr("n", expression).orderBy("n").collect()
        assert {
            input_value: row[1] for input_value, row in zip(cases, results)
        } == cases

    return assert_expression


def test_literals_round_trip_through_spark(spark):
    constants = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "é\n",
        True,
        None,
        -3,
        date(2024, 2, 29),
        ["a", "b"],
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
    assert spark.range(1).selectExpr(f"{literal(1e-7)} AS {quoted('a`.b')}").first()[
        "a`.b"
    ] == Decimal("0.0000001")


def test_clean_text_removes_only_export_artifacts(check):
    cases = {
        "a_x000D_b": "ab",
        "a\x00\x1f\rb": "ab",
        " a\t\n": " a\t\n",
        "_x00G0_ __x12": "_x00G0_ __x12",
        None: None,
    }
    check(text.clean_text("x"), {**cases, "\x01x000D_": "x000D_", "__x000d_": "_"})


def test_trim_handles_all_unicode_whitespace(check):
    assert set(text.WHITESPACE_CHARS) == {
        c for c in map(chr, range(0x3001)) if c.isspace()
    } - set("\x1c\x1d\x1e\x1f")
    check(
        text.trim("x"),
        {
            text.WHITESPACE_CHARS + "a b" + text.WHITESPACE_CHARS: "a b",
            "\u200ba": "\u200ba",
            " ": "",
        },
    )


def test_vessel_key(check):
    alpha_variants = dict.fromkeys(
        ["M/V Alpha-Star ", "mv. alpha\u00a0star", "ALPHA  STAR", "MV ALPHA STAR"],
        "ALPHA STAR",
    )
    edge_cases = {
        "AL_x000D_PHA": "ALPHA",
        "MVP 2": "MVP 2",
        "Étoile": "TOILE",
        "MVÉ": "MV",
        "M/V": "",
        None: "",
    }
    check(text.vessel_key("x"), {**alpha_variants, **edge_cases})


def test_normalize_party_name(check):
    check(
        text.normalize_party_name("x"),
        {" acme\t\u00a0négoce ": "ACME NÉGOCE", "A-B": "A-B", None: ""},
    )


def test_normalize_document_id_and_join_key(check):
    cases = {
        "90020837": "90020837",
        " 90020837.0\n": "90020837",
        "10.00": "10.00",
        "ab-1": "ab-1",
        None: None,
    }
    check(text.normalize_document_id("x"), {**cases, " ": ""})
    check(text.document_join_key("x"), {**cases, " ": None, "": None, ".0": None})


def test_parse_amount(check):
    valid_cases = {
        "1 234,50": 1234.5,
        "1\u202f000": 1000,
        "1,234": 1.23,
        "-0.005": -0.01,
        "+2.675": 2.68,
        ".5": 0.5,
    }
    invalid_inputs = ["1,234.56", "12 USD", "1e3", "NaN", "-", "", "9" * 17, None]
    check(
        money.parse_amount("x"),
        {raw: Decimal(str(value)) for raw, value in valid_cases.items()},
    )
    check(money.parse_amount("x"), dict.fromkeys(invalid_inputs))


def test_tolerance_is_the_greater_of_floor_and_percentage(check):
    check(
        money.within_tolerance("x", "1000"),
        {5: True, -5: True, 5.01: False, None: None},
        money.MONEY_TYPE,
    )
    check(
        money.within_tolerance("x", "-1000"), {1: True, 1.01: False}, money.MONEY_TYPE
    )


def test_percentage_rounds_half_up(check):
    check(
        money.percentage("1", "x"),
        {16: Decimal("6.3"), 3: Decimal("33.3"), 1: 100, 0: 0},
        "bigint",
    )


def test_parse_date(check):
    valid_cases = dict.fromkeys(
        ["4/3/2024", "BL 04/03/2024 or 5/3/2024", " 2024-03-04 10:00"], date(2024, 3, 4)
    )
    invalid_inputs = [
        "31/02/2024 or 1/3/2024",
        "2024-02-30",
        "on 2024-03-04",
        "4/3/24",
        "1/1/0000",
        "TBC",
        None,
    ]
    check(dates.parse_date("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_timestamp(check):
    cases = {
        "31/3/2024 2:30": datetime(2024, 3, 31, 2, 30),
        "2024-03-04T10:20:30": datetime(2024, 3, 4, 10, 20, 30),
        "2024-03-04 about noon": datetime(2024, 3, 4),
        "4/3/2024 25:00": None,
        "10:20": None,
    }
    check(dates.parse_timestamp("x"), cases)


def test_parse_date_range(check):
    start, end = date(2025, 6, 1), date(2025, 6, 3)
    cases = {
        "03/06/2025 - 1/6/2025": [start, end],
        "1/6/2025 - 32/01/2026 - 3/6/2025": [start, end],
        "2025-06-01 00:00:00": [start, start],
        "2025-06-01 (not 31/06/2025)": [start, start],
        "mid June": [None, None],
        None: [None, None],
    }
    check("array({}, {})".format(*dates.parse_date_range("x")), cases)


def test_bucket_upper_bounds_are_inclusive(check):
    assert list(dates.OVERDUE_COLUMNS) == list(dates.OVERDUE_BUCKETS)
    check(dates.bucket_days("x"), {None: None, -9: "NOT_DUE", 0: "NOT_DUE"}, "int")
    cases = {1: "1-30", 30: "1-30", 31: "31-60", 180: "91-180", 181: "OVER_180"}
    check(dates.bucket_days("x"), cases, "int")


def test_extract_note_numbers_requires_word_boundaries(check):
    cases = {
        "DN 90000002/90000001, again 90000002": ["90000002", "90000001"],
        "9000000001.0": ["9000000001"],
        "DN90000001 é90000001 90000001_ 80000001 9000001 90000000001": [],
        None: [],
    }
    check(claims.extract_note_numbers("x", Config().note_number_pattern), cases)


def test_parse_payment_status_uses_first_matching_keyword(check):
    cases = {
        "NOT YET PAID": "NOT_STARTED",
        "PAID, REST PENDING": "PENDING",
        "UNPAID": "PAID",
        "DISPUTED": "DISPUTED",
    }
    check(claims.parse_payment_status("x", STATUS_KEYWORDS), cases)


def test_claim_type_key_concatenates_all_matching_note_types(check):
    note_types = FAMILIES["demdesp"].note_types
    cases = {
        "DEMURRAGES": "ZDS",
        "DISPATCH / DEMURRAGE": "ZDP/ZDS",
        "DEM": "DEM",
        "": "",
    }
    check(claims.type_key("x", note_types), cases)
    check(
        claims.type_key("x", {**note_types, "*": ("ZL2", "ZG2")}),
        {"DESPATCH": "ZDP", "SHIFTING": "ZG2/ZL2"},
    )
    check(
        claims.is_note_type_key("x", note_types),
        {"ZDP/ZDS": True, "ZDS": True, "ZDS/X": False, "": False},
    )


def test_extract_incoterm_returns_leftmost_match(check):
    check(
        claims.extract_incoterm("x"),
        {"cif, was FOB": "CIF", "ex works": "?", None: "?"},
    )


def test_normalize_match_key(check, spark):
    date_cases = dict.fromkeys(
        ["2024-03-04 00:00", "BL 4/3/2024 - 5/3/2024"], "2024-03-04"
    )
    text_cases = {
        "123.0": "123",
        " 123.0": "123 0",
        "m/v alpha-1": "M V ALPHA 1",
        "31/2/2024": "31 2 2024",
        None: "",
    }
    check(normalize_match_key("x"), {**date_cases, **text_cases})
    double_type = make_df(spark, "x double", []).schema["x"].dataType
    check(
        normalize_match_key(cast_to_text("x", double_type)),
        {90020837.0: "90020837", 1.5: "1 5", None: ""},
        "double",
    )
