"""Tests for a single run over sample and malformed folders, compared with running each folder in isolation."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quaybook.layouts import LAYOUTS
from quaybook.plans.dashboard import get_kpi_history_table, merge_reported_kpis
from quaybook.plans.folder_run import run_folder_claims, run_folders
from quaybook.plans.report_figures import HEADLINE_SECTIONS
from quaybook.queries import sql
from quaybook.sources import inbox
from tests.support.build import AS_OF, make_workbook
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    single_row,
    rows,
    run_sql,
    values,
)
from tests.support.naive_files import NaiveInbox

COMPLAINTS = b"Customer,Date Received,Claimed Amount\nA,1/9/2026,5"
HEADERS = {
    name: [column.headers[0] for column in layout.fields]
    for name, layout in LAYOUTS.items()
}
EXTRA_FILES = {
    "broken/ledger.csv": b"Billing Document,Order Type,Vessel,BL Date,Created On\n9,ZDS,A,1/6/2025,1/7/2025",
    "broken/tracker.xlsx": make_workbook(
        {"DEM": [["Vessel", "B/L Date", "Claims Type", "Final Amount"]]}
    ),
    "broken/complaints.csv": COMPLAINTS,
    "sparse/complaints.csv": COMPLAINTS,
    "sparse/items.csv": b"Customer,Open Amount,Posting Date\nA,7,1/8/2026",
    "sparse/cycle.xlsx": make_workbook(
        {
            "Orders": [["Sales Document", "Sold-To Party", "Material"]],
            "Deliveries": [
                ["Sales Document", "Vessel", "Goods Issue Date"],
                [1, "A", "1/9/2026"],
            ],
            "Invoices": [
                ["Billing Document", "Sales Document", "Net Value"],
                [2, 1, 30],
            ],
        }
    ),
    "chatter/notes.txt": b"nothing to run",
    **{
        f"bare/{name}.xlsx": make_workbook({"DEM": [headers]})
        for name, headers in HEADERS.items()
    },
    "unpaid/payments.xlsx": make_workbook(
        {"Paid": [HEADERS["payments"]], "Sales": [HEADERS["monthly_sales"]]}
    ),
    "unpaid/tracker.xlsx": make_workbook({"DEM": [HEADERS["claim_tracker"]]}),
    "unpaid/ledger.xlsx": make_workbook(
        {
            "Notes": [
                HEADERS["ledger_notes"],
                [9, "ZDS", "A", "1/6/2025", 5, 5, "1/7/2025"],
            ]
        }
    ),
}
EXTRA_FILES |= {
    f"unpaid/{name}": EXTRA_FILES[f"sparse/{name}"]
    for name in ("cycle.xlsx", "items.csv")
}


@pytest.fixture(scope="module")
def naive(data_dir):
    files = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    for index, (path, payload) in enumerate(EXTRA_FILES.items(), 1):
        path_fields = dict(zip(("folder", "file_name"), path.split("/")))
        files.append(
            {
                "file_id": -index,
                **path_fields,
                "arrived_at": datetime(2026, 9, 1),
                "payload": payload,
            }
        )
    return NaiveInbox(files)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("history")


@pytest.fixture(scope="module")
def out(spark, naive, history_dir, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("received")
    for file in naive.files:
        (inbox_dir / file["folder"]).mkdir(exist_ok=True)
        (inbox_dir / file["folder"] / file["file_name"]).write_bytes(file["payload"])
    merge_reported_kpis(spark, str(inbox_dir), history_dir)
    out_dir = tmp_path_factory.mktemp("run")
    return run_folders(
        spark,
        str(inbox_dir),
        out_dir,
        as_of=AS_OF,
        history_dir=history_dir,
        split_by_folder=True,
    )


@pytest.fixture(scope="module")
def complete_folders(out, naive):
    """Return databases of typed tables for a few folders where every module ran, including a header-only folder."""
    done_counts_df = (
        out["journal/module_runs"]
        .filter("run_state = 'DONE' AND result_rows > 0")
        .groupBy("folder")
        .count()
    )
    with_payments_df = out["order_to_cash/order_to_cash"].filter("balance IS NOT NULL")
    folders = sorted(
        collect_by_key(
            done_counts_df.filter("count = 6").join(
                with_payments_df, "folder", "left_semi"
            ),
            "folder",
        )
    )[:3]
    assert len(folders) == 3
    return {folder: naive.folder_database(folder) for folder in [*folders, "bare"]}


def test_run_states_and_totals_match_isolated_runs(out, naive):
    expected = naive.folder_run()
    assert_same_rows(out["journal/module_runs"].select(*expected[0]), expected)


def test_journal_records_reasons_and_all_data_files(out, naive):
    runs = collect_by_key(
        out["journal/module_runs"].filter("folder = 'broken'"),
        "module_name",
        "run_state",
        "reason",
    )
    assert runs["CLAIMS"] == ("FAILED", "ledger_notes lacks amount ; balance ; client")
    assert runs["COMPLAINTS"] == ("ABORTED", "the claims of this folder failed")
    assert runs["LC"] == ("SKIPPED", "no input for credit_letters")

    expected_files = [
        {name: row[name] for name in list(row)[1:]} for row in naive.input_detection()
    ]
    assert_same_rows(
        out["journal/detected_files"].select(*expected_files[0]), expected_files
    )


def test_tables_and_summaries_are_partitioned_by_folder(out):
    assert single_row(out["complaints/complaint_sla/folder=sparse"])["claimed"] == 5
    assert (
        json.loads(
            single_row(out.documents("complaints/summary/folder=sparse"))["document"]
        )["figures"]["claimed"]
        == 5
    )


def test_optional_inputs_and_columns_are_resolved_per_folder(out):
    assert (
        single_row(out["order_to_cash/order_to_cash"].filter("folder = 'sparse'"))[
            "cargo_status"
        ]
        == "PAYMENT_UNKNOWN"
    )
    assert (
        single_row(out["aging/aged_items"].filter("folder = 'sparse'"))["overdue_days"]
        == 60
    )
    modules_df = (
        out["dashboard/kpi_dashboard"]
        .filter("folder IN ('sparse', 'broken')")
        .select("folder", "domain_name")
    )
    folder_by_module = collect_by_key(modules_df.distinct(), "domain_name", "folder")
    assert folder_by_module == dict.fromkeys(
        ["ORDER_TO_CASH", "AGING", "COMPLAINTS"], "sparse"
    )


def test_completed_modules_have_summary_and_dashboard_rows(out):
    completed_runs = values(
        out["journal/module_runs"].filter("run_state = 'DONE'"), "folder", "module_name"
    )
    assert len([folder for folder, _ in completed_runs if folder == "bare"]) == 6
    module_names = ("leakage", "order_to_cash", "aging", "lc", "complaints", "laytime")
    summaries = [
        json.loads(row["document"])
        for name in module_names
        for row in rows(out.documents(f"{name}/summary"))
    ]
    assert values(summaries, "folder", "module") == completed_runs
    assert (
        sorted(set(values(out["dashboard/kpi_dashboard"], "folder", "domain_name")))
        == completed_runs
    )


def test_header_only_optional_sheet_counts_as_supplied(out):
    cargo = single_row(out["order_to_cash/order_to_cash"].filter("folder = 'unpaid'"))
    assert (cargo["cargo_status"], cargo["balance"]) == ("UNCOLLECTED", 30)
    dso_df = out["dashboard/kpi_dashboard"].filter(
        "indicator_name = 'dso' AND folder IN ('sparse', 'unpaid')"
    )
    assert collect_by_key(dso_df, "folder", "figure") == {"sparse": 31, "unpaid": None}


@pytest.mark.parametrize(
    "table",
    [
        *(
            f"claims/{name}"
            for name in (
                "untracked_documents",
                "reconciliation_kpis",
                "amount_controls",
            )
        ),
        *(
            f"leakage/{name}"
            for name in (
                "integrity_controls",
                "value_chain",
                "leakage_summary",
                "delay_statistics",
            )
        ),
        *(
            f"leakage/{name}"
            for name in (
                "exposure_ranking",
                "vessel_registry",
                "note_aging",
                "action_plan",
            )
        ),
        "leakage/unstarted_claims_by_age",
        "order_to_cash/order_to_cash_summary",
        "aging/aged_balance",
        "lc/lc_summary",
        "complaints/complaint_summary",
        "dashboard/alert_feed",
    ],
)
def test_folder_table_matches_isolated_run(table, out, complete_folders):
    for folder, connection in complete_folders.items():
        expected = run_sql(connection, sql.load_statement(table.partition("/")[2]))
        assert_same_rows(
            out[table].filter(f"folder = '{folder}'").select(*expected.column_names),
            expected,
        )


def test_folder_dashboard_matches_isolated_run(out, complete_folders):
    """DSO is excluded because the folder run computes it from monthly sales rather than invoices."""
    for folder, connection in complete_folders.items():
        expected = run_sql(
            connection,
            f"FROM ({sql.load_statement('kpi_dashboard')}) WHERE indicator_name <> 'dso'",
        )
        kpis_df = out["dashboard/kpi_dashboard"].filter(
            f"folder = '{folder}' AND indicator_name <> 'dso'"
        )
        assert_same_rows(kpis_df.drop("folder"), expected)


def test_each_folder_with_claims_has_its_own_report(out):
    reports = [
        json.loads(row["document"])
        for row in rows(out.documents("report_figures/figures"))
    ]
    completed_df = out["journal/module_runs"].filter(
        "module_name = 'CLAIMS' AND run_state = 'DONE'"
    )
    assert {
        report["folder"]: report["total"]["claims"] for report in reports
    } == collect_by_key(completed_df, "folder", "result_rows")
    assert all(
        None not in report[section].values()
        for report in reports
        for section in HEADLINE_SECTIONS
    )


def test_current_month_is_merged_into_reported_kpi_history(
    spark, out, naive, history_dir
):
    history_df = get_kpi_history_table(spark, history_dir).read()
    assert (
        history_df.count()
        == len(naive.kpi_history_merge()) + out["dashboard/kpi_dashboard"].count()
    )
    assert {"m_2026_08", "m_2026_09"} <= set(out["dashboard/kpi_trend"].columns)


def test_fetch_error_fails_only_the_affected_folder(spark, tmp_path):
    for folder in ("whole", "partial"):
        (tmp_path / "in" / folder).mkdir(parents=True)
        for name, layout in {
            "ledger": "ledger_notes",
            "master": "claim_tracker",
            "second": "claim_tracker",
        }.items():
            (tmp_path / "in" / folder / f"{name}.xlsx").write_bytes(
                make_workbook({"DEM": [HEADERS[layout]]})
            )
    file_listing = inbox.list_files(spark, str(tmp_path / "in"))
    (tmp_path / "in/partial/master.xlsx").unlink()
    runs_df = run_folder_claims(
        spark, file_listing, tmp_path / "out", with_analysis=False
    )["journal/module_runs"]

    assert collect_by_key(runs_df, "folder", "run_state") == {
        "whole": "DONE",
        "partial": "FAILED",
    }
    assert collect_by_key(runs_df, "folder", "reason")["partial"].startswith(
        "master.xlsx cannot be fetched: FileNotFoundError"
    )
