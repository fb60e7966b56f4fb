from dataclasses import replace
from datetime import date

from quaybook.operators.claims.ledger import (
    count_notes_by_vessel,
    prepare_documents,
    resolve_as_of_date,
)
from quaybook.operators.claims.reconciliation import reconcile
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.leakage import delays, reissues, vessels
from quaybook.operators.leakage.chain import with_flow_direction
from quaybook.operators.leakage.controls import integrity_controls
from quaybook.plans.leakage import LeakageAnalysis
from quaybook.relational.frames import with_columns
from tests.support import build
from tests.support.build import make_df
from tests.support.compare import (
    collect_by_key,
    executed_plan,
    single_row,
    rows,
    values,
)


def test_flow_direction_rules(spark):
    cases = [
        ("Demurrage", "ZDS", "CFR", 0, 0, "RECEIVABLE"),
        ("Demurrage", "ZDS", "?", 0, 0, "RECEIVABLE"),
        ("Demurrage claim", "ZDS", "FOB", 0, 0, "PAYABLE"),
        ("Dispatch", "ZDP", "FOB", 0, 0, "RECEIVABLE"),
        ("Despatch", "ZDP", "CIF", 0, 0, "PAYABLE"),
        ("Demurrage and dispatch", "ZDP/ZDS", "CFR", 0, 0, "MIXED"),
        ("dem/desp", "DEM/DESP", "CFR", 5, 0, "MIXED"),
        ("LC charge claim", "", "CFR", 0, 0, "PAYABLE"),
        ("Dead freight", "", "FOB", 0, 0, "RECEIVABLE"),
        ("Price adj. claim", "", "CFR", 5, 0, "RECEIVABLE"),
        ("Price adj.", "", "CFR", 5, -5, "UNDETERMINED"),
        ("Trop perçu", "", "CFR", 0, 0, "UNDETERMINED"),
        ("Shifting", "", "CFR", 0, -5, "PAYABLE"),
    ]
    schema = "claim_types string, type_key string, incoterm string, debits int, credits int, expected string"
    for claim in rows(with_flow_direction(make_df(spark, schema, cases))):
        assert claim["direction"] == claim["expected"], claim


def test_as_of_date_uses_explicit_value_or_falls_back_to_ledger(spark):
    notes_df = build.ledger(
        spark, [{"run_date": "2026-03-31", "bl_date": None}, {"run_date": "2026-02-28"}]
    )
    assert single_row(resolve_as_of_date(notes_df))["as_of"] == date(2026, 3, 31)
    assert single_row(resolve_as_of_date(notes_df, date(2025, 1, 1)))["as_of"] == date(
        2025, 1, 1
    )


def test_delay_statistics_round_half_to_even(spark):
    notes = [
        (1, "2024-05-01", 0, None),
        (1, "2024-05-01", 5, None),
        (None, "2024-05-01", 99, 99),
    ]
    notes += [(2, "2025-05-01", days, None) for days in (0, 0, 0, 0, 0, 5)]
    note_delays_df = make_df(
        spark, "claim_id int, bl_date date, days_to_issue int, days_to_pay int", notes
    )
    chain_df = make_df(
        spark,
        "leakage_type string, age_days int",
        [("T1", -4), ("T1b", -3), ("T2", 50)],
    )

    stats_df = delays.delay_statistics(note_delays_df, chain_df)
    assert values(stats_df, *stats_df.columns) == [
        ("days_to_issue", "2024", 2, 2, 2, 4),
        ("days_to_issue", "2025", 6, 1, 0, 2),
        ("days_to_issue", "ALL", 8, 1, 0, 5),
        ("days_to_pay", "2024", 0, None, None, None),
        ("days_to_pay", "2025", 0, None, None, None),
        ("days_to_pay", "ALL", 0, None, None, None),
        ("unstarted_age", "ALL", 2, -4, -4, -3),
    ]


def test_reissue_matches_any_earlier_batch_and_reports_the_previous_batch(spark):
    notes = [
        {"doc_no": "1", "created": "2025-07-01", "amount": 100},
        {"doc_no": "2", "created": "2025-07-01", "amount": 100},
        {"doc_no": "3", "created": "2025-07-02", "amount": 70, "balance": 70},
        {"doc_no": "5", "created": "2025-07-03", "amount": -100},
        {"doc_no": "4", "created": "2025-07-03", "amount": 5},
    ]
    documents_df = prepare_documents(build.ledger(spark, notes), ClaimRules())
    flagged_df = documents_df.selectExpr(
        "*", "IF(row_id > 1, 10 - row_id, NULL) AS claim_id"
    )
    batch = single_row(
        reissues.describe_reissues(reissues.find_reissues(documents_df), flagged_df)
    )

    assert (
        batch["doc_numbers"],
        batch["amount"],
        batch["repeated_amounts"],
        batch["claim_id"],
    ) == ("5 ; 4", -95, 1, 8)
    assert (
        batch["previous_numbers"],
        batch["previous_amount"],
        batch["previous_is_open"],
    ) == ("3", 70, True)


def test_vessel_identities_are_clustered_across_name_changes(spark):
    name_imo_pairs = [
        ("C", "1"),
        ("m/v b", "1.0"),
        ("B", "2"),
        ("A", " 2"),
        ("D", ""),
        ("E", ""),
        (None, "1"),
        ("E", None),
    ]
    vessel_counts_df = count_notes_by_vessel(
        build.ledger(
            spark, [{"vessel": vessel, "imo": imo} for vessel, imo in name_imo_pairs]
        )
    )

    clusters_df = vessels.cluster_vessel_identities(vessel_counts_df)
    assert collect_by_key(
        clusters_df, "vessel_key", "ship_key", "name_count", "imo_count", "doc_count"
    ) == {
        **dict.fromkeys("ABC", ("A", 3, 2, 4)),
        "D": ("D", 1, 0, 1),
        "E": ("E", 1, 0, 2),
    }
    assert collect_by_key(
        vessels.imo_conflicts(vessel_counts_df), "imo", "vessel_names"
    ) == {"1": "C | m/v b", "2": "A | B"}


def test_each_integrity_control_detects_its_violation(spark):
    lines = [
        {},
        {"vessel": "Alpha"},
        {"bl_text": "1/6/2025 - 2/6/2025", "amount_text": "-5"},
        {"vessel": "BETA", "amount_text": "0", "status_text": "PAID"},
        {"vessel": "GAMMA"},
    ]
    notes = [
        {"created": "2025-05-01", "balance": 9, "imo": "1"},
        {},
        {"vessel": "RENAMED", "imo": "1"},
        {"amount": 7},
    ]
    ledger_df = build.ledger(spark, notes)
    reconciled = reconcile(ledger_df, build.tracker(spark, lines)).saved()
    # Deliberately corrupt the saved reconciliation and the ledger to trigger violations.
    corrupted = replace(
        reconciled,
        claims=with_columns(
            reconciled.claims.filter("claim_id < 5"),
            billed="billed + int(claim_id = 1)",
        ),
    )
    chain_df = LeakageAnalysis(reconciled, ledger_df).classified_claims()

    findings = reissues.find_reissues(
        reconciled.flagged_documents
    ), vessels.imo_conflicts(count_notes_by_vessel(ledger_df))
    truncated_ledger_df = ledger_df.filter("row_id < 4")
    controls = rows(
        integrity_controls(
            corrupted,
            chain_df,
            reconciled.flagged_documents,
            truncated_ledger_df,
            None,
            *findings
        )
    )
    assert collect_by_key(controls, "control_no", "violations") == {
        **dict.fromkeys(range(1, 17), 1),
        3: 3,
    }
    assert [control["control_no"] for control in controls if control["passed"]] == [11]


def test_integrity_controls_count_lines_and_notes_without_joins(cluster_like):
    citing_line = {"vessel": "GAMMA", "status_text": "PAID", "cited_text": "90000009"}
    lines_df = build.tracker(
        cluster_like,
        [
            {},
            {"vessel": "BETA", "status_text": "PAID"},
            citing_line,
            *[{"vessel": "X"}] * 2,
        ],
    )
    ledger_df = build.ledger(
        cluster_like,
        [{"doc_no": "90000001"}, {"doc_no": "90000001"}, {"doc_no": "90000002"}],
    )
    reconciled = reconcile(ledger_df, lines_df).saved()
    reconciled = replace(
        reconciled, claims=reconciled.claims.filter("vessel_key <> 'X'")
    )
    chain_df = with_columns(reconciled.claims, leakage_type="'T0'")
    flagged_df = with_columns(reconciled.documents, retained_by="1")
    empty_df = make_df(cluster_like, "previous_is_open boolean", [])
    controls_df = integrity_controls(
        reconciled,
        chain_df,
        flagged_df,
        ledger_df.filter("row_id = 3"),
        None,
        empty_df,
        empty_df,
    )

    violations = dict(values(controls_df, "control_no", "violations"))
    assert [violations[control_no] for control_no in (3, 4, 5, 8)] == [1, 2, 2, 1]
    assert "Join" not in executed_plan(controls_df)


def test_find_reissues_prefilters_to_voyages_with_repeated_amounts(cluster_like):
    later_note = {"created": "2025-07-09"}
    notes = [
        {},
        {"created": "2025-07-05", "amount": 7},
        later_note,
        {"vessel": "B"},
        {"vessel": "B", "amount": 5, **later_note},
    ]
    reissues_df = reissues.find_reissues(
        prepare_documents(build.ledger(cluster_like, notes), ClaimRules())
    )

    assert values(reissues_df, "vessel_key", "created", "previous_amount") == [
        ("ALPHA", date(2025, 7, 9), 7)
    ]
    assert "LeftSemi" in executed_plan(reissues_df).rpartition("Window")[2]
