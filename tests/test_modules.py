"""Tests for the five standalone jobs against hand-calculated results."""

import json
from decimal import Decimal

import pytest

from quaybook.errors import InputError
from quaybook.operators import laytime, order_to_cash, receivables
from quaybook.plans import modules
from tests.support.build import AS_OF, days_ago, make_table
from tests.support.compare import collect_by_key, single_row, values


def read_summary(out):
    return json.loads(single_row(out.documents("summary"))["document"])


@pytest.fixture(scope="module")
def sales_cycle(spark):
    orders = [
        {"order_no": "1.0", "ordered_qty": 30000, "unit_price": 520},
        {"order_no": "1", "unit_price": 1},
    ]
    deliveries = [
        {
            "delivery_no": "paid",
            "order_no": "1",
            "bl_date": "2026-03-20",
            "delivered_qty": 29850,
        },
        {"delivery_no": "by order", "order_no": "1", "delivered_qty": 100},
        {"delivery_no": "due today", "bl_date": days_ago(15)},
        {"delivery_no": "late", "bl_date": days_ago(16)},
        {"delivery_no": "partly"},
        {"delivery_no": "overdue"},
    ]
    invoices = [
        {
            "invoice_no": "A",
            "delivery_no": "paid",
            "order_no": "1",
            "invoice_date": "2026-03-25",
            "amount": 15_522_000,
        },
        {
            "invoice_no": "B",
            "delivery_no": "partly",
            "amount": 100,
            "due_date": days_ago(90),
        },
        {
            "invoice_no": "C",
            "delivery_no": "overdue",
            "amount": 100,
            "due_date": days_ago(91),
        },
        {"invoice_no": "D", "amount": 7},
    ]
    payments = [
        {"invoice_no": " A", "paid": 15_522_000, "paid_date": "2026-06-20"},
        {"invoice_no": "B", "balance": 40},
    ]
    rows_by_layout = {
        "sales_orders": orders,
        "deliveries": deliveries,
        "invoices": invoices,
        "payments": payments,
    }
    return [make_table(spark, layout, rows) for layout, rows in rows_by_layout.items()]


def test_order_to_cash(sales_cycle, tmp_path):
    out = modules.run_order_to_cash(*sales_cycle, tmp_path, as_of=AS_OF)

    assert collect_by_key(
        out["order_to_cash"], "delivery_no", "invoice_link", "cargo_status", "alert"
    ) == {
        "paid": ("DELIVERY", "COLLECTED", None),
        "by order": ("ORDER", "COLLECTED", "AMOUNT_MISMATCH"),
        "due today": ("NONE", "NOT_INVOICED", "TO_INVOICE"),
        "late": ("NONE", "NOT_INVOICED", "INVOICE_LATE"),
        "partly": ("DELIVERY", "PARTIAL", None),
        "overdue": ("DELIVERY", "UNCOLLECTED", "OVERDUE_90"),
    }
    gaps = collect_by_key(
        out["order_to_cash"],
        "delivery_no",
        "qty_gap",
        "amount_gap",
        "days_to_invoice",
        "days_to_pay",
    )
    assert gaps["paid"] == (-150, 0, 5, 87)
    assert (
        single_row(
            out["order_to_cash_summary"].filter("dimension = 'ALERT' AND place = 1")
        )["group_value"]
        == "OVERDUE_90"
    )
    assert (
        read_summary(out)["figures"]["balance"],
        len(read_summary(out)["alerts"]),
    ) == (140, 4)


def test_collection_status_is_unknown_without_payments(sales_cycle):
    cargoes = order_to_cash.track_cargoes(*sales_cycle[:3], None, AS_OF).filter(
        "invoiced IS NOT NULL"
    )
    states = set(values(cargoes, "cargo_status", "paid", "balance", "overdue_days"))
    assert states == {("PAYMENT_UNKNOWN", None, None, None)}


def test_aged_balance(spark, tmp_path):
    items = [
        {"client": "acme ", "amount": 15_522_000, "due_date": "2026-06-23"},
        {"client": "ACME", "amount": 10, "due_date": days_ago(30)},
        {"client": "ACME", "amount": 20},
        {"client": "ADVANCE", "amount": -30, "due_date": days_ago(99)},
        {"client": "NOTHING", "amount": 0},
    ]
    sales = make_table(
        spark, "monthly_sales", [{"sales_month": "2026-03", "amount": 48_000_000}]
    )
    out = modules.run_aged_balance(
        make_table(spark, "open_items", items), sales, tmp_path, as_of=AS_OF
    )

    assert collect_by_key(
        out["aged_balance"],
        "client_key",
        "days_1_30",
        "days_91_180",
        "undated",
        "credits",
        "place",
    ) == {
        "ACME": (10, 15_522_000, 20, 0, 1),
        "ADVANCE": (0, 0, 0, -30, 2),
    }
    assert (
        out["aged_items"].count(),
        single_row(out["dunning_list"])["overdue_days"],
    ) == (4, 99)
    assert (
        single_row(out["dso_countback"])["dso"]
        == read_summary(out)["figures"]["dso"]
        == 10.0
    )


@pytest.mark.parametrize(
    ("sales", "dso"),
    [
        ({"2026-09": 60, "15/08/2026": 80, "2026-07": 500}, 45.5),
        ({"2026-09": 60, "2026-08": 0, "2026-07": 500}, 30.0),
        ({"2026-09": 12_000}, 0.3),
        ({"2026-09": -1}, 0.0),
        ({"soon": 60}, None),
        (None, 28.0),
    ],
)
def test_dso_for_balance_of_100(spark, sales, dso):
    items = receivables.age_items(
        make_table(spark, "open_items", [{"amount": 100, "doc_date": "2026-02-10"}]),
        AS_OF,
    )
    monthly = sales and make_table(
        spark,
        "monthly_sales",
        [{"sales_month": m, "amount": a} for m, a in sales.items()],
    )
    assert (
        single_row(
            receivables.summarise_receivables(
                items, receivables.compute_dso_countback(items, monthly), monthly
            )
        )["dso"]
        == dso
    )


def test_lc_alerts_follow_priority_order(spark, tmp_path):
    shipped = {"bl_date": days_ago(21)}
    cases = [
        (
            "SETTLED",
            {
                "bl_date": "2026-03-20",
                "presented": "2026-04-02",
                "paid_date": "2026-06-20",
            },
        ),
        ("SETTLED", {"status_text": " réglé", "expiry": days_ago(1)}),
        ("EXPIRED", {"expiry": days_ago(1), "discrepancies": "2"}),
        ("LATE_SHIPMENT", {**shipped, "latest_shipment": days_ago(22)}),
        ("LATE_PRESENTATION", {"presented": days_ago(1), "expiry": days_ago(2)}),
        ("PRESENTATION_OVERDUE", {"bl_date": days_ago(22)}),
        ("DISCREPANT", {"discrepancies": "late BL; ;no stamp", "expiry": AS_OF}),
        ("EXPIRING", {"expiry": days_ago(-15), "discrepancies": "NIL"}),
        ("PAYMENT_DUE", {"presented": days_ago(11), "discrepancies": "0.9"}),
        ("AWAITING_SHIPMENT", {"expiry": days_ago(-16)}),
        (None, shipped),
        (None, {**shipped, "presented": days_ago(10)}),
    ]
    register = make_table(
        spark, "credit_letters", [row for _, row in cases], amount=10
    ).drop("fees", "issuing_bank")
    out = modules.run_lc_monitoring(register, tmp_path, as_of=AS_OF)

    letters = collect_by_key(out["lc_monitoring"], "row_id")
    assert [letters[row_id]["alert"] for row_id in sorted(letters)] == [
        alert for alert, _ in cases
    ]
    assert [letters[1][f"days_to_{step}"] for step in ("present", "pay", "cash")] == [
        13,
        79,
        92,
    ]
    metrics = read_summary(out)["figures"]
    assert [
        metrics[name]
        for name in ("active_alerts", "discrepancy_count", "unpaid", "fees")
    ] == [7, 4, 100, 0]
    assert out["lc_summary"].filter("dimension = 'ALERT'").count() == 10


def test_complaint_sla(spark, tmp_path):
    complaints = [
        {
            "received": "2026-04-05",
            "closed_date": "2026-05-02",
            "claimed": 85_000,
            "accepted": 40_000,
        },
        {"received": days_ago(30), "claimed": 0},
        {"received": days_ago(31), "claimed": 5, "status_text": "CLOTURÉ"},
        {"received": days_ago(200), "status_text": "rejeté "},
        {},
    ]
    out = modules.run_complaint_sla(
        make_table(spark, "complaints", complaints), tmp_path, as_of=AS_OF
    )

    assert collect_by_key(
        out["complaint_sla"],
        "row_id",
        "sla_status",
        "handling_days",
        "age_bucket",
        "acceptance",
    ) == {
        1: ("ON_TIME", 27, None, pytest.approx(0.4706, abs=1e-4)),
        2: ("ON_TIME", None, "0-30", None),
        3: ("OPEN_LATE", None, "31-60", 0),
        4: ("CLOSED_LATE", 200, None, None),
        5: ("ON_TIME", None, None, None),
    }
    assert collect_by_key(out["sla_breaches"], "place", "row_id") == {1: 3, 2: 4}
    total_row = single_row(out["complaint_summary"].filter("dimension = 'TOTAL'"))
    assert read_summary(out)["figures"]["late"] == total_row["late"] == 2


def test_laytime_audit(spark, tmp_path):
    base_call = {
        "quantity": 29850,
        "daily_rate": 10000,
        "started_at": "2026-03-16 14:00",
        "ended_at": "2026-03-20 06:00",
    }
    calls = [
        {**base_call, "excepted_hours": 6, "stated": 48_000},
        {"allowed_hours": 48, "used_hours": 24, "excepted_hours": 6, "stated": -12_500},
        {
            "allowed_hours": 24,
            "started_at": "2026-03-29 02:30",
            "ended_at": "2026-03-30 02:30",
            "demurrage_rate": None,
        },
        {**base_call, "daily_rate": 0, "stated": 1},
        {"allowed_hours": 1, "used_hours": 2, "demurrage_rate": None, "stated": 1},
    ]
    out = modules.run_laytime_audit(
        make_table(spark, "port_calls", calls, demurrage_rate=25_000), tmp_path
    )

    assert collect_by_key(
        out["laytime_audit"],
        "row_id",
        "outcome",
        "computed",
        "audit_check",
        "missing_input",
    ) == {
        1: ("DEMURRAGE", Decimal("10792.50"), "OVER", None),
        2: ("DESPATCH", 12_500, "OK", None),
        3: ("ON_TIME", 0, "NO_AMOUNT", "RATE"),
        4: (None, None, "INCOMPLETE", "ALLOWANCE"),
        5: ("DEMURRAGE", None, "INCOMPLETE", "RATE"),
    }
    durations = collect_by_key(
        out["laytime_audit"], "row_id", "allowed", "counted", "excess_days"
    )
    assert durations[1] == (Decimal("71.64"), 82, Decimal("0.4317"))
    assert read_summary(out)["figures"]["gap"] == 37_207.5


def test_despatch_just_under_half_a_cent_rounds_down(spark):
    """0.0013 days at half of 7.69 is 0.0049985, and 0.0033 days at half of 3.03 is 0.0049995."""
    calls = [
        {"allowed_hours": 0.03, "demurrage_rate": 7.69},
        {"allowed_hours": 0.08, "demurrage_rate": 3.03},
    ]
    result_df = laytime.calculate_laytime(
        make_table(spark, "port_calls", calls, used_hours=0)
    )
    assert values(result_df, "excess_days", "computed") == [
        (Decimal("0.0013"), 0),
        (Decimal("0.0033"), 0),
    ]


def test_each_job_raises_on_missing_required_column(spark, sales_cycle, tmp_path):
    def make_table_without(layout, column):
        return make_table(spark, layout, []).drop(column)

    jobs = [
        lambda: modules.run_order_to_cash(
            *sales_cycle[:3],
            make_table_without("payments", "invoice_no"),
            tmp_path,
            as_of=AS_OF,
        ),
        lambda: modules.run_aged_balance(
            make_table_without("open_items", "client"), None, tmp_path, as_of=AS_OF
        ),
        lambda: modules.run_lc_monitoring(
            make_table_without("credit_letters", "lc_no"), tmp_path, as_of=AS_OF
        ),
        lambda: modules.run_complaint_sla(
            make_table_without("complaints", "received"), tmp_path, as_of=AS_OF
        ),
        lambda: modules.run_laytime_audit(
            make_table_without("port_calls", "vessel"), tmp_path
        ),
    ]
    for job in jobs:
        with pytest.raises(InputError, match="lacks the required columns"):
            job()
    assert not any(tmp_path.iterdir())
