"""Tests for keyword classification and processing of sheets whose headers match no layout exactly."""

import json

import pyarrow.parquet as pq
import pytest

from quaybook.config import Config
from quaybook.errors import ConfigError
from quaybook.layouts import LAYOUTS, header_words
from quaybook.plans import intake
from quaybook.plans.folder_run import run_folder_claims
from quaybook.queries import files
from quaybook.sources import detection, inbox, keywords
from tests.support import build
from tests.support.build import make_workbook
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    single_row,
    rows,
    values,
)
from tests.support.naive_keywords import ReferenceAgencies, ReferenceLatestArrivals

RENAMED_HEADERS = {
    "ledger_notes": [
        "SAP billing document",
        "Order type code",
        "Ship name",
        "Net value EUR",
        "Created on (UTC)",
    ],
    "claim_tracker": [
        "Our vessel",
        "B/L date(s)",
        "Main claim type",
        "Amount USD",
        "DN/CN ref",
    ],
    "freight_invoices": [
        "Nom du navire",
        "Date BL réelle",
        "Montant demurrage paye en $",
        "Date paiement armateur",
    ],
    "port_calls": ["Ship name", "Max allowed hours", "Net time used", "Daily dem rate"],
    "credit_letters": ["L/C ref", "End of validity", "Opening bank"],
    "complaints": ["End customer", "Opened on", "Likely root cause", "Case owner"],
    "open_items": [
        "Customer account",
        "Posting date (FI)",
        "Real net due date",
        "Open amount USD",
    ],
    "payments": ["Paid invoice", "Total amount paid", "Bank clearing date"],
    "invoices": ["Invoice nr", "Invoice date (local)", "Net value USD", "Payer code"],
    "deliveries": [
        "Outbound delivery nr",
        "Sales order nr",
        "Ship name",
        "Our actual GI date",
    ],
    "sales_orders": ["1. Sales order", "2. Sold to", "3. Qty (t)", "4. Unit price"],
    "monthly_sales": ["Fiscal period", "Gross revenue"],
    "other": ["Shipping", "Prototype", "Customer contact", "Currency pair"],
}


def classify_sheets(spark, sheets, config=Config()):
    decoded = inbox.decode(build.make_inbox(spark, {"d/a.xlsx": make_workbook(sheets)}))
    return keywords.classify_by_keywords(decoded, config.layouts.values())


def test_classifies_every_layout_from_unlisted_headers(spark):
    known_headers = {
        header_words(name)
        for layout in LAYOUTS.values()
        for column in layout.fields
        for name in column.names
    }
    assert not known_headers & {
        header_words(header)
        for headers in RENAMED_HEADERS.values()
        for header in headers
    }
    assert list(RENAMED_HEADERS) == [*LAYOUTS, "other"]

    classified_df = classify_sheets(
        spark,
        {
            f"Invoices {index}": [headers]
            for index, headers in enumerate(RENAMED_HEADERS.values())
        },
    )
    assert values(classified_df, "sheet_pos", "layout") == list(
        enumerate(RENAMED_HEADERS, 1)
    )


def test_classification_ignores_header_case_padding_and_order(spark):
    headers = ["Vessel *", "02. BL date", "Our claim type", "Final amount USD"]
    csv_variants = {
        "d/a.csv": ",".join(headers),
        "e/b.csv": " ; ".join(headers[::-1]).upper() + "\n1;2",
    }
    decoded = inbox.decode(
        build.make_inbox(
            spark, {name: text.encode() for name, text in csv_variants.items()}
        )
    )
    assert (
        values(keywords.classify_by_keywords(decoded), "layout")
        == [("claim_tracker",)] * 2
    )


def test_matching_sheet_name_compensates_for_missing_column(spark, tmp_path):
    sheets = {
        "Contracts": [["Sales order", "Unit price"]],
        "Misc": [["Sales order", "Unit price"]],
        "Blank": [[], [1]],
    }
    out = intake.run_detection(
        spark,
        build.make_inbox(spark, {"d/a.xlsx": make_workbook(sheets)}),
        tmp_path,
        by_keywords=True,
    )

    assert collect_by_key(out["sheets"], "sheet", "layout", "decided_by") == {
        "Contracts": ("sales_orders", "SHEET_NAME"),
        "Misc": ("other", None),
        "Blank": ("other", None),
    }
    assert single_row(out["input_detection"])["supplies"] == "sales_orders"


def test_column_mapping_prefers_closest_header_and_applies_config_overrides(spark):
    def get_mapping(config):
        headers = [
            "Invoice memo",
            None,
            "invoice",
            "N°_FACTURE",
            "Montant re\u0301gle\u0301 USD",
            "Payment date",
        ]
        mapping_df = keywords.build_column_mapping(
            classify_sheets(spark, {"S": [[*headers, "Rest"]]}, config)
        )
        return collect_by_key(mapping_df, "column_name", "col_no", "found_by")

    expected = {
        "invoice_no": (4, "NAME"),
        "paid": (5, "KEYWORD"),
        "paid_date": (6, "NAME"),
    }
    assert get_mapping(Config()) == expected | {"balance": (None, "MISSING")}
    custom_config = Config().updated(
        {"headers": {"payments": {"balance": ["Rest"], "invoice_no": ["Memo"]}}}
    )
    assert get_mapping(custom_config) == expected | {
        "balance": (7, "NAME"),
        "invoice_no": (1, "KEYWORD"),
    }


def test_file_choices_override_detection_and_invalid_choice_fails_only_its_folder(
    spark, tmp_path
):
    def make_ledger_csv(amount):
        headers = "Invoice,Order type,Ship,B/L date,Net value USD,Solde,Created on,Nom client,Memo,Memo"
        return f"{headers}\n90000001,ZDS,ALPHA,1/6/2025,{amount},0,1/7/2025,Acme,, b".encode()

    def make_tracker_workbook(line_count):
        line = ["ALPHA", "1/6/2025", "Demurrage", 100]
        return make_workbook(
            {"DEM": [["Ship", "B/L", "Claim type", "Amount USD"], *[line] * line_count]}
        )

    payloads = {
        "a.csv": make_ledger_csv(1),
        "b.csv": make_ledger_csv(2),
        "big.xlsx": make_tracker_workbook(9),
        "small.xlsx": make_tracker_workbook(1),
    }
    # Simulate a truncated workbook.
    payloads["cut.xlsx"] = b"PK"
    choices = {
        "detected": {},
        "named": {
            "ledger": "b.csv",
            "trackers": ["small.xlsx", "big.xlsx"],
            "freight": "a.csv",
        },
        "absent": {"ledger": "c.csv"},
        "unreadable": {"trackers": ["big.xlsx", "cut.xlsx"]},
    }
    (tmp_path / "choices.json").write_text(json.dumps(choices))
    inbox_df = build.make_inbox(
        spark,
        {f"{folder}/{name}": payloads[name] for folder in choices for name in payloads},
    )
    out = run_folder_claims(
        spark,
        inbox_df,
        tmp_path / "out",
        choices=tmp_path / "choices.json",
        by_keywords=True,
        with_analysis=False,
    )

    amounts = collect_by_key(
        out["claims/claim_reconciliation"], "folder", "claimed", "billed"
    )
    assert amounts == {"detected": (900, 1), "named": (100, 2)}
    assert values(
        out["journal/chosen_sheets"].filter("problem IS NOT NULL"),
        "folder",
        "file_name",
        "problem",
    ) == [
        ("absent", "c.csv", "ABSENT"),
        ("named", "a.csv", "NO_SUCH_SHEET"),
        ("unreadable", "cut.xlsx", "UNREADABLE"),
    ]
    runs = collect_by_key(out["journal/module_runs"], "folder", "run_state", "reason")
    assert (runs["named"], runs["absent"]) == (
        ("DONE", None),
        ("FAILED", "ledger_notes lacks a usable c.csv"),
    )
    unmapped_cells = values(out["claims/matched_documents"], "file_name", "other_cells")
    assert unmapped_cells == [("a.csv", "Memo= b"), ("b.csv", "Memo= b")]


def test_read_choices_rejects_unknown_role(spark, tmp_path):
    (tmp_path / "choices.json").write_text('{"desk": {"invoices": "a.csv"}}')
    with pytest.raises(ConfigError, match="ledger, trackers, freight"):
        detection.read_choices(spark, tmp_path / "choices.json")


@pytest.fixture(scope="module")
def agencies(spark, data_dir):
    """Return the sample files with unfamiliar headers and the detected role of each sheet."""
    classified_rows = rows(
        files.sheet_keyword_classification(spark, data_dir).filter(
            f"table_name = '{files.UNFAMILIAR_FILES_TABLE}'"
        )
    )
    roles = {
        (row["file_id"], row["sheet_pos"]): row["sheet_role"] for row in classified_rows
    }
    return (
        pq.read_table(f"{data_dir}/{files.UNFAMILIAR_FILES_TABLE}.parquet").to_pylist(),
        roles,
    )


def test_column_mapping_matches_reference_implementation(spark, data_dir, agencies):
    mapping_df = files.keyword_column_mapping(spark, data_dir).filter(
        f"table_name = '{files.UNFAMILIAR_FILES_TABLE}'"
    )
    assert_same_rows(
        mapping_df.drop("table_name"),
        ReferenceAgencies(*agencies).keyword_column_mapping(),
    )


@pytest.mark.parametrize(
    ("query", "naive", "method"),
    [
        (files.keyword_folder_run, ReferenceAgencies, "folder_run"),
        (files.annotated_ledger, ReferenceAgencies, "annotated_ledger"),
        (files.chosen_files_leakage, ReferenceLatestArrivals, "leakage"),
    ],
)
def test_job_matches_isolated_folder_runs(
    spark, data_dir, agencies, query, naive, method
):
    expected = getattr(naive(*agencies), method)()
    assert expected
    assert_same_rows(query(spark, data_dir), expected)
