import json
from datetime import date
from decimal import Decimal

import pytest

from quaybook.config import Config
from quaybook.errors import InputError
from quaybook.layouts import LAYOUTS
from quaybook.plans import intake
from quaybook.sources import headers, inbox, listing
from quaybook.sources.tables import conform, read_any, read_tracker
from tests.support import build
from tests.support.build import make_df, make_workbook
from tests.support.compare import (
    collect_by_key,
    executed_plan,
    single_row,
    rows,
    values,
)

TRACKER_HEADERS = ["Vessel", "B/L Date", "Claims Type", "Final Amount"]
PAYMENTS_CSV = "N° facture;Montant réglé;Date règlement;\n7;1 200,5;4/3/2026;x\n8;soon;;\n".encode()


def test_conform_matches_headers_case_insensitively_and_parses_text(spark):
    export_df = make_df(
        spark,
        "` invoice ` double, `AMOUNT  PAID` string, `Clearing Date` string, `Unnamed: 3` string",
        [(90020837.0, "1 200,50", "4/3/2026", "x")],
    )
    row = single_row(conform(export_df, "payments"))
    assert row.pop("row_id") is not None
    assert row == {
        "invoice_no": "90020837",
        "paid": Decimal("1200.50"),
        "paid_date": date(2026, 3, 4),
        "balance": None,
    }


def test_header_lookup_prefers_exact_match_then_ignores_accents_and_punctuation():
    names = [
        "Numero facture",
        "B/L date",
        "Date BL",
        "ORD TYPE",
        "Échéance",
        "Vessel IMO",
    ]
    expected = {
        "doc_no": "Numero facture",
        "bl_date": "Date BL",
        "doc_type": "ORD TYPE",
        "due_date": "Échéance",
    }
    assert LAYOUTS["ledger_notes"].locate(names) == expected


def test_conform_raises_on_missing_required_column(spark):
    with pytest.raises(InputError, match=r"\['amount'\].*'Customer'"):
        conform(make_df(spark, "Customer string", []), "open_items")


def test_open_items_doc_date_falls_back_to_due_date(spark):
    items_df = make_df(
        spark,
        "row_id int, client string, amount int, due_date date",
        [(1, "A", 5, "2026-01-02")],
    )
    assert single_row(conform(items_df, "open_items"))["doc_date"] == date(2026, 1, 2)


def test_read_any_reads_csv_and_selected_sheet(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbf" + 'N°|Note\r\n1|"two\nlines"\r\n'.encode()
    )
    sheets = {
        "First": [["x"], [1]],
        "Sales 2025": [["y"], [2]],
        "Sales": [["z", None, "z"], [3, 4, 5]],
    }
    (tmp_path / "b [2].xlsx").write_bytes(make_workbook(sheets))

    assert single_row(read_any(spark, tmp_path / "a.csv")) == {
        "row_id": 1,
        "N°": "1",
        "Note": "two\nlines",
    }
    cases = {
        ":Sales": {"z": "3"},
        ":2025": {"y": "2"},
        ":None such": {"x": "1"},
        "": {"x": "1"},
    }
    for selector, expected in cases.items():
        assert (
            single_row(
                read_any(spark, f"{tmp_path}/b [2].xlsx{selector}").drop(
                    "row_id", "sheet"
                )
            )
            == expected
        )


def test_read_tracker_unions_sheets_with_different_columns(spark, tmp_path):
    sheets = {
        "DEM 2024": [TRACKER_HEADERS, ["ALPHA", date(2024, 6, 1), "Demurrage", 5]],
        "Notes": [["anything"]],
        "dem 2025": [
            ["Montant Final", "Claim Type", "BL Date", "Vessel Name"],
            [6, "Despatch", "1/6/2025", "BETA"],
        ],
    }
    (tmp_path / "t.xlsx").write_bytes(make_workbook(sheets))

    tracker_df = read_tracker(spark, tmp_path / "t.xlsx", ("DEM",)).orderBy("row_id")
    assert [
        (row["vessel"], row["bl_text"], row["amount_text"]) for row in rows(tracker_df)
    ] == [
        ("ALPHA", "2024-06-01", "5"),
        ("BETA", "1/6/2025", "6"),
    ]
    with pytest.raises(InputError, match="No sheet"):
        read_tracker(spark, tmp_path / "t.xlsx", ("REMISE",))


def test_ingest_reads_folders_recursively_and_reports_unreadable_files(spark, tmp_path):
    files = {
        "top.csv": b"a\n1",
        "équipe 1/2026/book.xlsx": make_workbook({"DEM a": [["b"]], "Other": [["c"]]}),
        "équipe 1/~$book.xlsx": b"lock",
        "équipe 1/notes.txt": b"text",
        "équipe 1/cut.xlsx": b"PK",
        "équipe 1/empty.csv": b"",
    }
    for name, payload in files.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(payload)
    source = str(tmp_path / "in box")

    folders = collect_by_key(inbox.read_inbox(spark, source), "file_name", "folder")
    assert (folders["top.csv"], folders["book.xlsx"]) == (".", "équipe 1/2026")
    assert collect_by_key(
        inbox.read_inbox(spark, f"{source}/*/c*.xlsx"), "file_name", "folder"
    ) == {"cut.xlsx": "équipe 1"}
    out = intake.run_ingest(spark, source, tmp_path / "out")
    assert values(out["cells"], "cell_text") == [("1",), ("a",), ("b",), ("c",)]
    assert values(out["unreadable_files"], "file_name") == [
        ("cut.xlsx",),
        ("empty.csv",),
    ]
    filtered_out = intake.run_ingest(
        spark, source, tmp_path / "out", sheet_prefixes=["dem"]
    )
    assert values(filtered_out["cells"], "cell_text") == [("b",)]
    assert all(
        (tmp_path / "in box" / name).read_bytes() == payload
        for name, payload in files.items()
    )


def test_files_exceeding_spark_value_size_limit_are_read_in_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_LARGEST_VALUE", 10)
    (tmp_path / "big.csv").write_bytes('\ufeffa;b\r\n\r\n"1\n2";x\ry\r\né'.encode())
    (tmp_path / "big.xlsx").write_bytes(make_workbook({"DEM": [["c"]]}))
    cells_df = inbox.cells(inbox.decode(inbox.list_files(spark, str(tmp_path))))

    expected = [(1, "a"), (1, "b"), (1, "c"), (3, "1\n2"), (3, "x\ry"), (4, "é")]
    assert sorted(values(cells_df, "row_no", "cell_text")) == expected


def test_inbox_includes_paths_spark_treats_as_hidden(spark, tmp_path):
    names = ["a/_export.csv", "_2026/z.csv", ".old/.x+y%20.csv", "a/b=1/c [1].csv"]
    for name in names:
        (tmp_path / "_in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "_in" / name).write_text(name)

    def read_first_cells(path):
        return sorted(
            row["cells"][0]
            for row in rows(inbox.decode(inbox.list_files(spark, f"{tmp_path}/{path}")))
        )

    assert read_first_cells("_in") == sorted(names)
    assert (
        read_first_cells("_in/a/_export.csv")
        == read_first_cells("_in/*/_*.csv")
        == ["a/_export.csv"]
    )
    with pytest.raises(FileNotFoundError):
        read_first_cells("_in/*/none.csv")


@pytest.mark.parametrize("multiline", [True, False])
def test_row_ids_across_files_are_ordered_by_path_and_position(
    spark, tmp_path, multiline
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (tmp_path / "1.csv").write_text("Invoice\n0")
    (tmp_path / "2.csv").write_text("\n".join(["Invoice", *map(str, range(1, 3000))]))
    export_df = read_any(session, tmp_path / "*.csv", multiline)

    assert export_df.rdd.getNumPartitions() > 2
    numbered_rows = values(conform(export_df, "payments"), "row_id", "invoice_no")
    assert [invoice_no for _, invoice_no in numbered_rows] == list(
        map(str, range(3000))
    )
    assert len(dict(numbered_rows)) == 3000
    assert conform(export_df.join(export_df, "Invoice"), "payments").count() == 3000


def test_read_any_includes_csv_files_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "_export.csv").write_text("Invoice;Solde\n1;5\n2")
    (tmp_path / "more.csv").write_text("Invoice;Solde\n3;6")

    all_rows = values(read_any(spark, tmp_path / "*.csv"), "row_id", "Invoice", "Solde")
    assert all_rows == [(1, "1", "5"), (2, "2", None), (3, "3", "6")]
    assert [
        read_any(spark, tmp_path / name).count() for name in ("_export.csv", "more.csv")
    ] == [2, 1]


def test_fallback_aliases_match_last_and_each_header_maps_once():
    mapping = LAYOUTS["invoices"].locate(["Total", "Net Value", "Invoice"])
    assert mapping == {"amount": "Net Value", "invoice_no": "Invoice"}
    layouts = Config().updated({"headers": {"payments": {"paid": ["Solde"]}}}).layouts
    assert layouts["payments"].locate(["Solde", "Payment"]) == {"paid": "Solde"}


def test_header_mapping_rules(spark):
    files = {
        "d/first name wins.csv": "Invoice,Solde, n°  FACTURE ,Amount Paid,Amount Paid".encode(),
        "d/required missing.csv": b"Amount Paid,Solde,Date r\xc3\xa8glement",
        "d/too few.csv": b"Invoice,Solde",
        "d/two suffice.csv": b"Month,Revenue",
        "d/no headers.csv": b"\n1,2",
        "d/tie.csv": b"Navire,Date BL,Port",
    }
    sheets_df = headers.map_headers(inbox.decode(build.make_inbox(spark, files)))
    assert collect_by_key(
        sheets_df, "file_id", "layout", "mapped_columns", "missing_columns"
    ) == {
        1: ("payments", "invoice_no=3 ; paid=4 ; balance=2", ""),
        2: ("payments", "paid=1 ; paid_date=3 ; balance=2", "invoice_no"),
        3: ("other", "", ""),
        4: ("monthly_sales", "sales_month=1 ; amount=2", ""),
        5: ("other", "", ""),
        6: ("port_calls", "vessel=1 ; bl_date=2 ; port=3", ""),
    }


def test_configured_headers_override_defaults(spark):
    layouts = (
        Config()
        .updated({"headers": {"monthly_sales": {"amount": ["Turnover"]}}})
        .layouts
    )
    files_df = build.make_inbox(
        spark, {"d/a.csv": b"Month,Revenue", "d/b.csv": b"Month,turnover"}
    )
    sheets_df = headers.map_headers(inbox.decode(files_df), layouts.values())
    assert collect_by_key(sheets_df, "file_id", "layout") == {
        1: "other",
        2: "monthly_sales",
    }


def test_detection_selects_largest_tracker_and_first_file_per_layout(spark, tmp_path):
    claim_row = ["ALPHA", "1/6/2025", "Demurrage", 5]
    files = {
        "d/a small.xlsx": make_workbook({"Remises": [TRACKER_HEADERS, claim_row]}),
        "d/b large.xlsx": make_workbook(
            {
                "DEM": [TRACKER_HEADERS, *[claim_row] * 9],
                "Old claims": [TRACKER_HEADERS],
            }
        ),
        "d/paid.csv": PAYMENTS_CSV,
        "d/Paid.csv": PAYMENTS_CSV,
        "d/old.xls": b"\xd0\xcf",
        "e/paid.csv": PAYMENTS_CSV,
    }
    out = intake.run_detection(spark, build.make_inbox(spark, files), tmp_path)

    assert collect_by_key(
        out["input_detection"],
        "file_id",
        "file_kind",
        "families",
        "tracker_rank",
        "supplies",
    ) == {
        1: ("claim_tracker", "priceadj", 2, ""),
        2: ("claim_tracker", "demdesp ; priceadj", 1, ""),
        3: ("payments", "", None, ""),
        4: ("payments", "", None, "payments"),
        5: ("unreadable", "", None, ""),
        6: ("payments", "", None, "payments"),
    }
    assert (
        len([json.loads(row["document"]) for row in rows(out.documents("detection"))])
        == 6
    )


def test_landing_reports_column_stats_and_reload_replaces_rows_per_file(
    spark, tmp_path
):
    def read_landed_payments():
        payments_df = intake.read_landed_table(spark, tmp_path, "payments")
        return values(payments_df, "folder", "file_name", "row_no", "paid", "balance")

    invalid_csv = "Montant réglé;Date règlement;Solde\n1;;".encode()
    initial_files = {
        "d/a.csv": PAYMENTS_CSV,
        "e/a.csv": PAYMENTS_CSV,
        "d/b.csv": PAYMENTS_CSV,
        "d/c.csv": invalid_csv,
    }
    out = intake.run_landing(spark, build.make_inbox(spark, initial_files), tmp_path)
    report = collect_by_key(
        out["typed_landing"].filter("file_id = 1"),
        "column_name",
        "filled",
        "unparsed",
        "total",
    )
    assert report == {
        "invoice_no": (2, 0, None),
        "paid": (2, 1, Decimal("1200.5")),
        "paid_date": (1, 0, None),
    }
    assert values(out["refused_sheets"], "file_name", "missing_columns") == [
        ("c.csv", "invoice_no")
    ]
    assert len(read_landed_payments()) == 6

    updated_files = {
        "d/a.csv": b"Invoice,Amount Paid,Solde\n7,3,4",
        "d/b.csv": b"Month,Revenue\n2026-01,5",
    }
    intake.run_landing(spark, build.make_inbox(spark, updated_files), tmp_path)
    assert read_landed_payments() == [
        ("d", "a.csv", 2, 3, 4),
        ("e", "a.csv", 2, 1200.5, None),
        ("e", "a.csv", 3, None, None),
    ]


def test_json_profile_has_one_line_per_sheet_with_roles_hints_and_values(
    spark, tmp_path
):
    content = b"Ship,BL Date,,Empty\nALPHA,2025-06-01,1.5\nALPHA ,2025-06-02,-2\nALPHA,,\n,,,,ZDS"
    files = {"d/a.csv": content, "d/b.csv": b""}
    out = intake.run_file_profile(spark, build.make_inbox(spark, files), tmp_path)
    sheet = json.loads(single_row(out.documents("profile"))["document"])

    assert (sheet["file_name"], sheet["candidate_keys"], sheet["families"]) == (
        "a.csv",
        "voyage",
        "demdesp",
    )
    assert [
        (column["header"], column["column_kind"], column["column_role"])
        for column in sheet["columns"]
    ] == [
        ("Ship", "TEXT", "vessel"),
        ("BL Date", "DATE", "bl_date"),
        (None, "NUMBER", None),
        ("Empty", "EMPTY", None),
        (None, "TEXT", None),
    ]
    assert values(sheet["columns"][0]["examples"], "cell_text", "frequency") == [
        ("ALPHA", 2),
        ("ALPHA ", 1),
    ]
    assert (sheet["columns"][2]["total"], sheet["columns"][2]["null_pct"]) == (-0.5, 50)
    assert single_row(out["unreadable_files"])["file_name"] == "b.csv"


def test_columns_are_located_only_for_best_matching_layout(spark):
    # Both invoice number aliases count as one column; the one listed first in the layout is used.
    files = {
        "desk/paid.csv": "Invoice;Solde;N° facture;Amount Paid\n".encode(),
        "desk/other.csv": b"a;b\n",
    }
    sheets_df = headers.map_headers(inbox.decode(build.make_inbox(spark, files)))

    assert collect_by_key(sheets_df, "file_name", "layout", "mapped_columns") == {
        "paid.csv": ("payments", "invoice_no=3 ; paid=4 ; balance=2"),
        "other.csv": ("other", ""),
    }
    assert not any(
        "array_position" in node and "array_max" in node
        for node in executed_plan(sheets_df).splitlines()
    )
