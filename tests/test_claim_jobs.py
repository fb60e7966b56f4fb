"""Tests for the reconciliation job and the downstream jobs that read its output."""

import json
from dataclasses import replace
from datetime import date

import pytest

from quaybook.config import Config
from quaybook.errors import ConfigError, InputError
from quaybook.operators.claims import tracker
from quaybook.operators.claims.reconciliation import build_claim_table, reconcile
from quaybook.operators.claims.rules import ClaimRules
from quaybook.plans.leakage import run_leakage
from quaybook.plans.reconciliation import (
    prepare_trackers,
    refresh_reconciliation,
    run_reconciliation,
    get_reconciliation_table,
)
from quaybook.plans.report_figures import run_report_figures
from quaybook.queries import sql
from quaybook.queries.claims import report_figures_json
from quaybook.queries.leakage import CHARGE_NOTES_CONFIG
from quaybook.storage.releases import get_latest_release, iter_published_releases
from tests.support import build
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    single_row,
    rows,
    run_sql,
    values,
)

TRACKER_LINES = [
    {"client": "Négoce A", "cited_text": "90000001"},
    {"claim_type": "Despatch", "amount_text": "200", "status_text": "PAID"},
    {
        "vessel": "BETA",
        "bl_text": "1/2/2024",
        "amount_text": "0",
        "status_text": "PAID",
    },
]
LEDGER_NOTES = [
    {"doc_no": "90000001", "balance": 400, "due_date": "2026-06-01"},
    {"vessel": "GAMMA"},
]


def documents(folder, name):
    return [
        json.loads(row["document"], parse_constant=pytest.fail)
        for row in rows(folder.documents(name))
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    return build.ledger(spark, LEDGER_NOTES)


@pytest.fixture(scope="module")
def reconciled(spark, ledger, tmp_path_factory):
    """Return the second of two ``demdesp`` releases, reloaded from storage after a run for another claim family."""
    out_dir = tmp_path_factory.mktemp("reconciliation")
    run_reconciliation(
        ledger, build.tracker(spark, TRACKER_LINES[:1]), out_dir, with_reports=False
    )
    run_reconciliation(
        ledger.withColumnRenamed("vessel", "NAVIRE").drop("imo"),
        build.tracker(spark, TRACKER_LINES),
        out_dir,
    )
    run_reconciliation(
        ledger,
        build.tracker(spark, TRACKER_LINES),
        out_dir,
        families="priceadj",
        with_reports=False,
    )
    return get_latest_release(spark, out_dir / "demdesp")


def test_reconciliation_writes_tables_and_rerun_replaces_them(reconciled):
    statuses = collect_by_key(
        reconciled["claim_reconciliation"], "claim_id", "billing_status"
    )
    assert statuses == {1: "PARTIAL", 2: "NOT_BILLED", 3: "NOT_BILLED"}
    assert (
        collect_by_key(reconciled["tracker_detail"], "row_id", "billing_status")
        == statuses
    )
    assert collect_by_key(
        reconciled["matched_documents"], "vessel_key", "is_matched"
    ) == {"ALPHA": True, "GAMMA": False}
    assert single_row(reconciled["untracked_documents"])["vessel_tracked"] is False
    assert (
        single_row(reconciled["reconciliation_kpis"].filter("dimension = 'TOTAL'"))[
            "collection_rate"
        ]
        == 0.6
    )
    assert single_row(reconciled["amount_controls"])["found_pct"] == 100


def test_invalid_inputs_fail_before_any_write(spark, ledger, tmp_path):
    lines = build.tracker(spark, TRACKER_LINES)
    with pytest.raises(InputError, match="balance"):
        run_reconciliation(ledger.drop("balance"), lines, tmp_path)
    with pytest.raises(InputError, match="bl_text"):
        run_reconciliation(ledger, [lines, lines.drop("bl_text")], tmp_path)
    with pytest.raises(ConfigError, match="demdesp"):
        run_reconciliation(ledger, lines, tmp_path, families="rebates")
    assert not any(tmp_path.iterdir())


def test_leakage_with_freight(spark, reconciled, ledger, tmp_path):
    freight = build.make_table(
        spark,
        "freight_invoices",
        [{}, {}],
        vessel="mv alpha",
        bl_date="2025-06-01",
        paid=450,
    )
    out = run_leakage(reconciled, ledger, tmp_path, freight=freight)

    assert collect_by_key(
        out["leakage_analysis"],
        "claim_id",
        "leakage_type",
        "freight_paid",
        "overdue_days",
    ) == {
        1: ("T5", 900, 121),
        2: ("T2", 900, None),
        3: ("T2", None, None),
    }
    assert collect_by_key(
        out["integrity_controls"].filter("NOT passed"), "control_no", "violations"
    ) == {8: 2, 10: 1}
    (summary,) = documents(out, "summary")
    assert summary["ledger"] == {"as_of": "2026-09-30"}
    assert [
        summary["figures"][name]
        for name in ("freight_paid", "certain", "days_to_issue", "days_to_pay")
    ] == [
        900,
        400,
        30,
        None,
    ]
    expected_counts = {
        "leakage_summary": 5,
        "recovery_scenarios": 7,
        "value_chain": 1,
        "exposure_ranking": 3,
        "document_delays": 2,
        "delay_statistics": 5,
        "note_aging": 6,
        "note_aging_by_client": 1,
        "unstarted_claims_by_age": 4,
        "vessel_registry": 2,
        "imo_conflicts": 0,
        "reissued_batches": 0,
        "audit_sample": 3,
        "action_plan": 9,
    }
    assert {
        name: get_latest_release(spark, tmp_path)[name].count()
        for name in expected_counts
    } == expected_counts


def test_leakage_without_freight_against_another_export(reconciled, ledger, tmp_path):
    other_export = ledger.filter("vessel = 'GAMMA'")
    out = run_leakage(
        reconciled,
        other_export,
        tmp_path,
        as_of=date(2025, 7, 1),
        tolerance=400,
        with_reports=False,
    )

    claims = collect_by_key(
        out["leakage_analysis"], "claim_id", "leakage_type", "is_stale", "freight_paid"
    )
    assert claims == {
        1: ("T0", False, None),
        2: ("T2", False, None),
        3: ("T2", True, None),
    }
    assert set(
        collect_by_key(out["integrity_controls"].filter("NOT passed"), "control_no")
    ) == {4, 8, 10, 16}


def test_report_includes_parameters_breakdowns_and_lists(reconciled, ledger, tmp_path):
    out = run_report_figures(reconciled, ledger, tmp_path)
    (report,) = documents(out, "figures")

    assert report["parameters"] == {
        "start": "2024-01-01",
        "tolerance_days": 3,
        "families": "demdesp",
    }
    assert (report["ledger"]["as_of"], report["total"]["claimed"]) == (
        "2026-09-30",
        1200,
    )
    group_count = sum(dimension["groups"] for dimension in report["breakdowns"])
    assert (
        group_count
        == len(documents(out, "breakdowns"))
        == reconciled["reconciliation_kpis"].count()
    )
    assert (len(report["unbilled_by_status"]), len(report["source_census"])) == (3, 8)
    assert [claim["claim_id"] for claim in documents(out, "undocumented_claims")] == [
        3,
        2,
    ]
    assert values(documents(out, "open_balances"), "client_names", "bl_start") == [
        ("Négoce A", "2025-06-01")
    ]
    assert documents(out, "vessels_to_review") == [
        {"finding": "ZERO_AMOUNT", "vessels": "BETA"}
    ]
    assert (
        documents(out, "gaps")
        == documents(out, "typos")
        == documents(out, "surplus_alerts")
        == []
    )


def test_report_does_not_truncate_high_cardinality_breakdowns(spark, ledger, tmp_path):
    lines = build.tracker(
        spark, [{"vessel": f"V{i}", "sales_region": f"R{i}"} for i in range(1200)]
    )
    out = run_report_figures(
        run_reconciliation(ledger, lines, tmp_path, with_reports=False),
        ledger,
        tmp_path,
    )
    (report,) = documents(out, "figures")
    summary = collect_by_key(report["breakdowns"], "dimension")["REGIONS"]
    region_amounts = [
        group["claimed"]
        for group in documents(out, summary["part"])
        if group["dimension"] == "REGIONS"
    ]

    assert len(region_amounts) == summary["groups"] == 1200
    assert (
        sum(region_amounts)
        == summary["claimed"]
        == report["total"]["claimed"]
        == 1_200_000
    )


def test_header_aliases_preserve_citations_and_statuses_and_unknown_columns_pass_through(
    spark, ledger, tmp_path
):
    export = ledger.withColumnRenamed("amount", "Net value").drop("imo")
    export = export.selectExpr("*", "7 AS `Cost centre.no`", "'own' AS is_matched")
    unstarted = {"status_text": "Not yet started", "vessel": "BETA"}
    lines = build.tracker(
        spark, [TRACKER_LINES[0], {**unstarted, "bl_text": "1/9/2026"}, unstarted]
    ).drop("remark")
    lines = lines.withColumnsRenamed(
        {"cited_text": "DN/CN", "status_text": "Status", "client": "Customer"}
    )
    out = run_reconciliation(export, lines, tmp_path)

    assert out.settings("absent_columns") == {
        "ledger_notes": ["imo"],
        "claim_tracker": [["remark"]],
    }
    document_rows = values(
        out["matched_documents"],
        "vessel",
        "balance",
        "is_matched",
        "own_is_matched",
        "Cost centre.no",
    )
    assert document_rows == [
        ("ALPHA", 400, True, "own", 7),
        ("GAMMA", 0, False, "own", 7),
    ]
    leakage_df = run_leakage(out, export, tmp_path, with_reports=False)[
        "leakage_analysis"
    ]
    assert collect_by_key(
        leakage_df, "claim_id", "match_method", "leakage_type", "client_names"
    ) == {
        1: ("EXACT_CITED", "T5", "Négoce A"),
        2: ("VESSEL_ABSENT", "T1", ""),
        3: ("VESSEL_ABSENT", "T1b", ""),
    }


@pytest.mark.parametrize(
    ("trusted", "spelled"), [(True, ("CITED_ONLY", 1)), (False, ("EXACT_CITED", 1))]
)
def test_claim_takes_expected_document_types_from_first_line(spark, trusted, spelled):
    types = [
        ("ALONE", "ZL2"),
        ("FIRST", "ZL2"),
        ("FIRST", "LC charge"),
        ("SECOND", "LC charge"),
        ("SECOND", "ZL2"),
    ]
    citations = {"FIRST": "90000001", "SECOND": "90000001"}
    lines = [
        {"vessel": vessel, "claim_type": text, "cited_text": citations.get(vessel)}
        for vessel, text in types
    ]
    notes = build.ledger(
        spark,
        [
            {"vessel": vessel, "doc_no": "90000001"}
            for vessel in ("ALONE", "FIRST", "SECOND")
        ],
    )
    rules = ClaimRules(
        families="all",
        config=replace(Config.load(CHARGE_NOTES_CONFIG), trust_spelled_types=trusted),
    )

    claims = reconcile(notes, build.tracker(spark, lines), rules).claims
    assert collect_by_key(claims, "vessel_key", "match_method", "doc_count") == {
        "ALONE": ("OTHER_TYPE", 0) if trusted else ("EXACT", 1),
        "FIRST": spelled,
        "SECOND": ("CITED_ONLY", 1),
    }
    assert not Config.load(CHARGE_NOTES_CONFIG).trust_spelled_types


def test_report_summary_figures_match_reference_sql(spark, rough_dir):
    queries_by_section = {
        "total": "reconciliation_kpis",
        "controls": "amount_controls",
        "vessels": "vessel_coverage",
        "quality": "tracker_quality",
        "untracked": "untracked_summary",
    }
    expected = [
        {"section": section, "field_name": field, "figure": float(figure)}
        for section, query_name in queries_by_section.items()
        for row in rows(
            run_sql(connect_duckdb(rough_dir), sql.load_statement(query_name))
        )
        if row.get("dimension", "TOTAL") == "TOTAL"
        for field, figure in row.items()
        if not isinstance(figure, str)
    ]
    assert_same_rows(report_figures_json(spark, rough_dir), expected)


def test_refresh_merges_and_reports_changes_and_is_idempotent(spark, tmp_path):
    lines = build.tracker(spark, [{}, {"vessel": "BETA"}, {"vessel": "GAMMA"}])
    near_match = {"bl_date": "2025-06-02", "amount": 1500}
    refresh_reconciliation(
        build.ledger(spark, [near_match, {"vessel": "BETA"}]), lines, tmp_path
    )

    ledger = build.ledger(spark, [near_match, {"vessel": "BETA"}, {}])
    lines = lines.filter("vessel <> 'GAMMA'")
    changes = refresh_reconciliation(ledger, lines, tmp_path)
    assert collect_by_key(
        changes, "claim_id", "old_billed", "new_billed", "old_method", "new_method"
    ) == {
        1: (1500, 1000, "NEAR", "EXACT"),
        3: (0, None, "VESSEL_ABSENT", None),
    }
    assert_same_rows(
        get_reconciliation_table(spark, tmp_path).read(),
        build_claim_table(reconcile(ledger, lines).saved()),
    )

    assert refresh_reconciliation(ledger, lines, tmp_path).isEmpty()
    assert len(list(iter_published_releases(spark, tmp_path))) == 2


def test_prepared_trackers_are_parsed_and_grouped_once_for_all_refreshes(
    spark, tmp_path, monkeypatch
):
    lines = build.tracker(spark, TRACKER_LINES)
    ledger = build.ledger(spark, LEDGER_NOTES)
    prepared = prepare_trackers(lines)
    with monkeypatch.context() as patch:
        for step in (
            "code_lines",
            "added_lines",
            "group_claims",
            "join_parties",
            "citations",
        ):
            patch.delattr(tracker, step)
        refresh_reconciliation(ledger.filter("vessel = 'GAMMA'"), prepared, tmp_path)
        changes = refresh_reconciliation(ledger, prepared, tmp_path)

    assert collect_by_key(changes, "claim_id", "old_method", "new_method") == {
        1: ("VESSEL_ABSENT", "EXACT_CITED"),
        2: ("VESSEL_ABSENT", "OTHER_TYPE"),
    }
    assert_same_rows(
        get_reconciliation_table(spark, tmp_path).read(),
        build_claim_table(reconcile(ledger, lines).saved()),
    )
    with pytest.raises(ConfigError, match="other rules"):
        refresh_reconciliation(
            ledger, prepared, tmp_path, ClaimRules(start=date(2025, 1, 1))
        )
