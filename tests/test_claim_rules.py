"""Tests for reconciliation and leakage rules, using one vessel per rule and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from quaybook.config import Config
from quaybook.operators.claims import anomalies
from quaybook.operators.claims.reconciliation import (
    build_claim_table,
    reconcile,
    tracker_detail,
    untracked_documents,
)
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.claims.tracker import (
    code_lines,
    combine_trackers,
    mark_secondary,
    merge_trackers,
)
from quaybook.operators.leakage.exposure import recovery_scenarios
from quaybook.plans.leakage import LeakageAnalysis
from tests.support import build
from tests.support.compare import collect_by_key, single_row, values

NOT_STARTED = {"status_text": "NOT YET STARTED"}

# Vessel -> (tracker lines, ledger notes, expected "match_method billing_status leakage_type").
CASES = {
    "SPELT": (
        [{"vessel": "M/V Spelt- ", "amount_text": "1 000,00"}],
        [{}],
        "EXACT SETTLED T0",
    ),
    "RANGE": (
        [{"bl_text": "03/06/2025 - 01/06/2025"}],
        [{"bl_date": "2025-06-02"}],
        "EXACT SETTLED T0",
    ),
    "AGES": (
        [{"bl_text": "1/6/2025 - 1/6/9025"}],
        [{"bl_date": "2026-02-02"}],
        "EXACT SETTLED T0",
    ),
    "THREE DAYS": ([{}], [{"bl_date": "2025-06-04"}], "NEAR SETTLED T0"),
    "FOUR DAYS": ([{}], [{"bl_date": "2025-06-05"}], "OTHER_VOYAGE NOT_BILLED T2"),
    "BOTH SIDES": (
        [{}],
        [{"bl_date": day, "amount": 500} for day in ("2025-05-29", "2025-06-02")],
        "NEAR SETTLED T0",
    ),
    "EXACT FIRST": ([{}], [{}, {"bl_date": "2025-06-02"}], "EXACT SETTLED T0"),
    "WRONG TYPE": (
        [{}],
        [{"doc_type": "ZDP", "amount": -1000}],
        "OTHER_TYPE NOT_BILLED T2",
    ),
    "SURPLUS": (
        [{"cited_text": "90000011"}],
        [{"doc_no": "90000011"}, {"doc_no": "90000022"}],
        "EXACT_CITED SETTLED T0",
    ),
    "NEAR CITED": (
        [{"cited_text": "90000033"}],
        [{"doc_no": "90000033", "bl_date": "2025-06-02"}],
        "NEAR SETTLED T0",
    ),
    "FAR CITED": (
        [{"cited_text": "90000044"}],
        [{"doc_no": "90000044", "bl_date": "2025-06-11"}],
        "CITED_ONLY SETTLED T0",
    ),
    "TWO VOYAGES": (
        [{"cited_text": "90000066 + 90000055"}],
        [
            {"doc_no": "90000055", "amount": 600},
            {"doc_no": "90000066", "amount": 400, "bl_date": "2025-06-08"},
        ],
        "KEY_PLUS_CITED SETTLED T0",
    ),
    "FOREIGN NUMBER": ([{"cited_text": "90000011"}], [], "VESSEL_ABSENT NOT_BILLED T2"),
    "TWO LINES": (
        [{"amount_text": "600"}, {"amount_text": "400"}],
        [{}],
        "EXACT SETTLED T0",
    ),
    "MIXED": (
        [{"claim_type": "Despatch / demurrage"}],
        [{"amount": 700}, {"doc_type": "zdp ", "amount": -300, "balance": -300}],
        "EXACT PARTIAL T5",
    ),
    "TOLERATED": ([{}], [{"amount": 995}], "EXACT SETTLED T0"),
    "SHORT": ([{}], [{"amount": 994.99}], "EXACT SETTLED T3"),
    "UNPAID": ([{}], [{"balance": 1000}], "EXACT UNCOLLECTED T4"),
    "OWED": ([{"delivery_mode": "fob"}], [{"balance": 400}], "EXACT PARTIAL T5"),
    "CENTS": ([{}], [{"balance": 0.5}], "EXACT PARTIAL T0"),
    "RECENT": (
        [{**NOT_STARTED, "bl_text": "2026-04-03"}],
        [],
        "VESSEL_ABSENT NOT_BILLED T1",
    ),
    "STALE": (
        [{**NOT_STARTED, "bl_text": "2026-04-02"}],
        [{"bl_date": "2023-12-31"}],
        "VESSEL_ABSENT NOT_BILLED T1b",
    ),
    "TYPO": (
        [{"cited_text": "90000001, 90027811"}],
        [{"doc_no": "90000001", "amount": 600}, {"doc_no": "90037811", "amount": 400}],
        "EXACT_CITED SETTLED T3",
    ),
}


@pytest.fixture(scope="module")
def analysis(spark):
    lines = [
        {"vessel": vessel, **line} for vessel, case in CASES.items() for line in case[0]
    ]
    lines += [
        {"vessel": "EARLY", "bl_text": "31/12/2023"},
        {"vessel": "UNDATED", "bl_text": "TBC"},
    ]
    ledger_df = build.ledger(
        spark,
        [
            {"vessel": vessel, **note}
            for vessel, case in CASES.items()
            for note in case[1]
        ],
    )
    return LeakageAnalysis(
        reconcile(ledger_df, build.tracker(spark, lines)).saved(), ledger_df
    )


@pytest.fixture(scope="module")
def claims(analysis):
    return collect_by_key(analysis.classified_claims(), "vessel_key")


@pytest.mark.parametrize("vessel", CASES)
def test_claim_classification(vessel, claims):
    claim = claims[vessel]
    assert (
        f"{claim['match_method']} {claim['billing_status']} {claim['leakage_type']}"
        == CASES[vessel][2]
    )


def test_separates_receivables_and_payables(claims, analysis):
    balances = {
        name: (claims[name]["receivable"], claims[name]["payable"])
        for name in ("UNPAID", "OWED", "MIXED")
    }
    assert balances == {"UNPAID": (1000, 0), "OWED": (0, 400), "MIXED": (0, 0)}
    assert collect_by_key(
        recovery_scenarios(analysis.classified_claims()), "scenario", "amount"
    ) == {
        "certain": 1000,
        "probable": Decimal("405.01"),
        "to_confirm": 3000,
        "in_progress": 1000,
        "time_bar_risk": 1000,
        "payable_undocumented": 0,
        "payable_to_settle": 400,
    }


def test_doc_numbers_follow_ledger_order_and_exclude_surplus(analysis):
    reconciled = analysis.reconciliation
    numbers = collect_by_key(build_claim_table(reconciled), "vessel_key", "doc_numbers")
    assert (numbers["TWO VOYAGES"], numbers["SURPLUS"], numbers["STALE"]) == (
        "90000055 ; 90000066",
        "90000011",
        "",
    )
    surplus_df = anomalies.surplus_alerts(reconciled.claims, reconciled.surplus_pairs)
    assert collect_by_key(surplus_df, "vessel_key", "surplus_numbers") == {
        "SURPLUS": "90000022",
        "TYPO": "90037811",
    }


def test_non_candidate_documents_are_untracked(analysis):
    reconciled = analysis.reconciliation
    untracked_df = untracked_documents(
        reconciled.flagged_documents, reconciled.tracked_vessels
    )
    assert set(collect_by_key(untracked_df, "vessel_key")) == {
        "FOUR DAYS",
        "EXACT FIRST",
        "WRONG TYPE",
    }


def test_attributes_billing_gap_to_probable_typo(analysis):
    reconciled = analysis.reconciliation
    typos_df = anomalies.find_probable_typos(
        reconciled.claims, reconciled.checked_citations, reconciled.documents
    )
    assert values(typos_df, "cited_no", "probable_no", "probable_amount") == [
        ("90027811", "90037811", 400)
    ]
    causes_df = anomalies.explain_gaps(reconciled.claims, typos_df)
    assert collect_by_key(causes_df, "vessel_key", "cause") == {
        "TYPO": "TYPO",
        "SHORT": "UNDER_BILLED",
    }


def test_tracker_detail_includes_out_of_scope_lines(analysis):
    out_of_scope_df = tracker_detail(analysis.reconciliation).filter("claim_id IS NULL")
    assert collect_by_key(
        out_of_scope_df, "vessel", "line_scope", "billing_status"
    ) == {
        "EARLY": ("BEFORE_START", "OUT_OF_SCOPE"),
        "UNDATED": ("BAD_DATE", "OUT_OF_SCOPE"),
    }


def test_merge_keeps_master_duplicates_and_deduplicates_secondary_lines(spark):
    master_df = build.tracker(spark, [{}, {}, {"vessel": "BETA"}])
    regional_df = build.tracker(
        spark,
        [{"vessel": "m/v alpha", "bl_text": "1/6/2025"}, *[{"amount_text": "TBC"}] * 2],
    )
    lines_df = code_lines(
        combine_trackers([master_df, regional_df, regional_df]), ClaimRules()
    )

    merged_df = mark_secondary(merge_trackers(lines_df), lines_df)
    actual = collect_by_key(merged_df, "row_id", "file_rank", "in_secondary")
    assert actual == {1: (1, True), 2: (1, True), 3: (1, False), 5: (2, True)}


def test_rules_configure_start_date_tolerance_and_note_codes(spark):
    rules = ClaimRules(
        date(2020, 1, 1), tolerance_days=20, config=Config(debit_code="dr")
    )
    ledger_df = build.ledger(spark, [{"doc_type": "DR", "bl_date": "2021-01-21"}])
    claim = single_row(
        reconcile(
            ledger_df, build.tracker(spark, [{"bl_text": "1/1/2021"}]), rules
        ).claims
    )
    assert (claim["match_method"], claim["billed"]) == ("NEAR", 1000)
