"""Cross-check trackers against cargoes and invoices against letters of credit, using hand-computed cases."""

from quaybook.operators.claims.cargoes import MISMATCH_FLAGS
from quaybook.plans.crosschecks import run_blocked_payments, run_cargo_check
from tests.support import build
from tests.support.build import AS_OF, days_ago, make_table
from tests.support.compare import collect_by_key, rows


def make_sales_tables(spark):
    orders = [
        {"order_no": "7", "client": "acme  sa", "incoterm": "fob Safi"},
        {"order_no": "7.0", "incoterm": "CFR"},
    ]
    deliveries = [
        {
            "delivery_no": "70",
            "order_no": "7",
            "vessel": "M/V Alpha",
            "bl_date": "2025-06-01",
        },
        {"delivery_no": "70", "vessel": "BETA", "bl_date": "2025-06-01"},
        {"vessel": "BETA", "bl_date": "2025-06-03"},
        {"delivery_no": "71", "vessel": "?", "bl_date": "2025-06-01"},
    ]
    invoice_delivery_pairs = [
        ("1", " 70"),
        ("1", "71"),
        ("2", "71"),
        ("3", None),
        ("3", "70"),
        (" ", "70"),
    ]
    invoices = [
        {"invoice_no": invoice, "delivery_no": delivery}
        for invoice, delivery in invoice_delivery_pairs
    ]
    records_by_layout = {
        "sales_orders": orders,
        "deliveries": deliveries,
        "invoices": invoices,
    }
    return [
        make_table(spark, layout, records)
        for layout, records in records_by_layout.items()
    ]


def test_matches_lines_by_invoice_with_voyage_fallback(spark, tmp_path):
    lines = [
        {
            "sales_invoice": "1.0",
            "client": "ACME SA",
            "delivery_mode": "FOB",
            "bl_text": "2025-06-04",
        },
        {
            "sales_invoice": "1",
            "client": "Other",
            "vessel": "BETA",
            "bl_text": "2025-06-05",
        },
        {"sales_invoice": "2", "bl_text": "soon"},
        {"sales_invoice": "3", "delivery_mode": None},
        {"vessel": "BETA", "bl_text": "2/6/2025 - 31/12/9999"},
        {"vessel": "BETA", "bl_text": "1/1/0001 - 3/6/2025"},
        {"vessel": "BETA", "bl_text": "2025-06-02", "sales_invoice": " "},
        {"vessel": "-"},
    ]
    out = run_cargo_check(
        build.tracker(spark, lines), *make_sales_tables(spark), tmp_path
    )

    checked_df = out["tracker_cargo_check"]
    assert collect_by_key(
        checked_df,
        "row_id",
        "cargo_link",
        "delivery_row_id",
        "order_row_id",
        *MISMATCH_FLAGS
    ) == {
        1: ("INVOICE", 1, 1, False, False, False, False, False),
        2: ("INVOICE", 1, 1, True, True, True, True, True),
        3: ("INVOICE", 4, None, None, None, None, None, False),
        4: ("VOYAGE", 1, 1, False, False, None, None, True),
        5: ("VOYAGE", 3, None, False, False, None, None, False),
        6: ("AMBIGUOUS", *[None] * 6, False),
        7: ("NONE", *[None] * 6, False),
        8: ("NONE", *[None] * 6, False),
    }
    summary = collect_by_key(
        out["cargo_check_summary"], "cargo_link", "lines", "reversed_amount"
    )
    assert summary == {
        "INVOICE": (3, 1000),
        "VOYAGE": (2, 1000),
        "AMBIGUOUS": (1, 0),
        "NONE": (2, 0),
    }


def test_credit_letters_block_invoices_without_join_fanout(spark, tmp_path):
    amounts = {"1": 10, "2": 20, "3": 50, "4": 50, " ": 60, "6": 0.01, "7": 99}
    invoices = [
        {"invoice_no": invoice_no, "amount": amount}
        for invoice_no, amount in amounts.items()
    ]
    credit_letters = [
        {"invoice_no": "1.0", "expiry": days_ago(1), "discrepancies": "2"},
        {"invoice_no": "1", "paid_date": AS_OF, "discrepancies": "1"},
        {
            "invoice_no": "2",
            "presented": AS_OF,
            "expiry": days_ago(1),
            "discrepancies": "late; torn",
        },
        {"invoice_no": "3", "expiry": AS_OF},
        {"invoice_no": "4", "status_text": "payé", "expiry": days_ago(9)},
        {"invoice_no": " ", "expiry": days_ago(1)},
    ]
    input_dfs = (
        make_table(
            spark, "invoices", invoices, due_date=days_ago(-2), client="acme  sa"
        ),
        make_table(spark, "payments", [{"invoice_no": "7", "paid": 99}]),
        make_table(spark, "credit_letters", credit_letters),
    )
    out = run_blocked_payments(*input_dfs, tmp_path, as_of=AS_OF)

    assert [
        tuple(row.values())
        for row in rows(out["blocked_cargo_payments"].orderBy("place"))
    ] == [
        (2, "2", "ACME SA", 20, -2, 1, 1, 0, 1, "BLOCKED", 1),
        (1, "1", "ACME SA", 10, -2, 2, 1, 1, 1, "BLOCKED", 2),
        (5, None, "ACME SA", 60, -2, 0, 0, 0, 0, "NO_LC", 3),
        (3, "3", "ACME SA", 50, -2, 1, 1, 0, 0, "LC_PENDING", 4),
        (4, "4", "ACME SA", 50, -2, 1, 0, 0, 0, "LC_SETTLED", 5),
    ]
    assert (
        collect_by_key(out["blocked_payment_summary"], "payment_state", "balance")[
            "BLOCKED"
        ]
        == 30
    )
