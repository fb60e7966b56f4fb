"""End-to-end CLI tests, from raw input files to published results."""

import gzip
import json
import re
from datetime import date

import pytest

from quaybook.cli import main
from quaybook.storage.folders import TableFolder
from tests.support.build import make_workbook
from tests.support.compare import collect_by_key, single_row, values

LEDGER_CSV = """Numéro Facture;Ord.Type;Navire;Date BL;Montant Facturée;Solde Client;Date Création Facture;Client Name
90000001;ZDS;ALPHA;01/06/2025;1 000,00;400,00;01/07/2025;Acme
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a runner that executes a command, with ``{}`` replaced by ``tmp_path``, and returns its output tables."""

    def run_command(command: str) -> TableFolder:
        main([arg.format(tmp_path) for arg in command.split()], spark)
        return TableFolder(spark, capsys.readouterr().out.strip())

    return run_command


def test_reconciles_workbook_and_csv_trackers_against_csv_ledger(run, tmp_path):
    headers = ["VESSEL", "B/L DATE", "Claims Type", "FINAL AMOUNT"]
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    (tmp_path / "master.xlsx").write_bytes(
        make_workbook(
            {"DEM": [headers, ["Alpha", date(2025, 6, 5), "Demurrage", 1000]]}
        )
    )
    regional_lines = [
        ",".join(headers),
        "ALPHA,5/6/2025,DEMURRAGE,1000",
        "BETA,5/6/2025,Despatch,1",
    ]
    (tmp_path / "regional.csv").write_text("\n".join(regional_lines))

    tracker_args = "--tracker {}/master.xlsx --tracker {}/regional.csv"
    out = run(
        f"reconcile --ledger {{}}/ledger.csv {tracker_args} --tolerance-days 4 --with-dossiers --out {{}}/claims"
    )
    assert collect_by_key(
        out["claim_reconciliation"],
        "vessel_key",
        "line_count",
        "match_method",
        "collected",
    ) == {
        "ALPHA": (1, "NEAR", 600),
        "BETA": (1, "VESSEL_ABSENT", 0),
    }
    joined_df = out["claim_dossiers"].join(out["claim_descriptions"], "claim_id")
    items = values(
        joined_df.filter("list_name IN ('sources', 'note_clients')"),
        "vessel_key",
        "item",
    )
    assert items == [("ALPHA", "1: DEM"), ("ALPHA", "Acme"), ("BETA", "2:")]


def test_load_and_ledger_history_use_explicit_separator(run, tmp_path):
    (tmp_path / "_ledger.csv").write_text(
        LEDGER_CSV.replace("Client Name", "Client Name;" + "a," * 20)
    )
    loaded = run("load --inputs {}/_ledger.csv --separator ; --out {}/loaded")
    assert values(loaded["records"], "row_no", "Solde Client") == [(2, "400,00")]
    assert single_row(loaded["loaded_files"]) == {
        "file_path": "_ledger.csv",
        "records": 1,
        "overlong": 0,
    }

    history = run(
        "ledger-history --ledger {}/_ledger.csv --csv-separator ; --export-date 2025-07-31 --out {}/history"
    )
    assert values(history["2025-07-31"], "doc_no", "change_kind", "balance") == [
        ("90000001", "APPEARED", 400)
    ]


def test_load_and_ledger_history_read_gzip_with_explicit_encoding(run, tmp_path):
    (tmp_path / "ledger.csv.gz").write_bytes(gzip.compress(LEDGER_CSV.encode("cp1252")))
    loaded = run("load --inputs {}/ledger.csv.gz --encoding cp1252 --out {}/loaded")
    assert values(loaded["records"], "file_name", "Numéro Facture") == [
        ("ledger.csv.gz", "90000001")
    ]

    history = run(
        "ledger-history --ledger {}/ledger.csv.gz --csv-encoding cp1252 --export-date 2025-07-31 --out {}/kept"
    )
    assert values(history["2025-07-31"], "doc_no", "balance") == [("90000001", 400)]


def test_dashboard_reads_module_summary(run, tmp_path):
    (tmp_path / "calls.csv").write_text(
        "Vessel,Allowed Hours,Time Used,Demurrage Rate\nALPHA,48,24,1000"
    )
    audit = run(
        "laytime --calls {}/calls.csv --despatch-ratio 0.25 --split-csv --out {}/laytime"
    )
    out = run(
        f"dashboard --month 2026-09 --summary {audit.path_of('summary')} --out {{}}/dashboard"
    )
    assert (
        collect_by_key(out["kpi_dashboard"], "indicator_name", "figure")["despatch"]
        == 250
    )


@pytest.mark.parametrize(
    ("line", "result"),
    [
        (
            "order-to-cash --orders sales_orders --deliveries deliveries --invoices invoices",
            "order_to_cash",
        ),
        ("aging --items open_items", "aged_items"),
        ("lc --register credit_letters", "lc_monitoring"),
        ("complaints --register complaints", "complaint_sla"),
    ],
)
def test_modules_run_on_parquet_without_optional_inputs(run, data_root, line, result):
    command = re.sub(r"(--\w+) (\w+)", rf"\1 {data_root}/sf0.001/\2.parquet", line)
    assert not run(command + " --as-of 2026-09-30 --out {}")[result].isEmpty()


@pytest.mark.parametrize(
    ("job", "result", "size"),
    [
        ("detect", "input_detection", 1),
        ("ingest", "cells", 16),
        ("profile", "file_profile", 8),
        ("land", "sheets", 1),
    ],
)
def test_intake_jobs_accept_single_file(run, tmp_path, job, result, size):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    assert run(job + " --inputs {}/ledger.csv --out {}/out")[result].count() == size


def test_custom_family_runs_through_leakage_and_figures(run, tmp_path):
    config = {
        "families": {"fees": {"sheet_prefixes": ["Fee"], "note_types": {"*": ["ZDS"]}}},
        "direction_rules": {"Agent's fee": "PAYABLE"},
        "headers": {"claim_tracker": {"amount_text": ["Amount USD"]}},
    }
    sheet = [
        ["Vessel", "BL Date", "Claim Type", "Amount USD"],
        ["Alpha", "1/6/2025", "agent's fee", 1000],
    ]
    (tmp_path / "desk.json").write_text(json.dumps(config))
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    (tmp_path / "fees.xlsx").write_bytes(make_workbook({"FEES 2025": sheet}))

    common_args = " --ledger {}/ledger.csv --config {}/desk.json"
    run(
        "reconcile --tracker {}/fees.xlsx --families fees --out {}/claims/"
        + common_args
    )
    claim = single_row(
        run("leakage --reconciliation {}/claims/fees --out {}/leakage" + common_args)[
            "leakage_analysis"
        ]
    )
    assert (claim["type_key"], claim["leakage_type"], claim["payable"]) == (
        "ZDS",
        "T5",
        400,
    )
    report = run(
        "figures --reconciliation {}/claims/fees --as-of 2026-01-31 --out {}/figures"
        + common_args
    )
    assert json.loads(single_row(report.documents("figures"))["document"])[
        "ledger"
    ] == {"as_of": "2026-01-31"}


def test_claims_matches_headers_by_keyword_and_uses_selected_ledger(run, tmp_path):
    (tmp_path / "in/desk").mkdir(parents=True)
    (tmp_path / "in/desk/a.csv").write_text(LEDGER_CSV.replace("400,00", "0"))
    (tmp_path / "in/desk/b.csv").write_text(LEDGER_CSV)
    sheet = [
        ["Our ship", "B/L", "Type", "Amount USD"],
        ["Alpha", "1/6/2025", "Demurrage", 1000],
    ]
    (tmp_path / "in/desk/_claims.xlsx").write_bytes(make_workbook({"DEM": sheet}))
    (tmp_path / "choices.json").write_text('{"desk": {"ledger": "b.csv"}}')

    out = run(
        "claims --inputs {}/in --by-keywords --choices {}/choices.json --out {}/out"
    )
    assert single_row(out["leakage/leakage_analysis"])["exposed"] == 400


def test_compare_collapses_duplicate_keys_unless_disabled(run, tmp_path):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    (tmp_path / "bank.csv").write_text("Ship\nalpha\nALPHA")
    command = "compare --left {}/bank.csv --right {}/ledger.csv --key Ship=Navire --out {}/compared"
    assert single_row(run(command)["counts"])["pairs"] == 1
    assert single_row(run(command + " --no-collapse")["counts"])["pairs"] == 2


def test_invalid_input_exits_with_error_message(run, tmp_path, capsys):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    with pytest.raises(SystemExit, match="1"):
        run("lc --register {}/ledger.csv --as-of 2026-09-30 --out {}/lc")
    assert "lacks the required columns" in capsys.readouterr().err


def test_missing_path_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("laytime --calls {}/absent.parquet --out {}/laytime")
    assert "absent.parquet" in capsys.readouterr().err
