from datetime import date

import pytest

from quaybook.errors import ConfigError
from quaybook.plans.backfill import backfill_receivables
from tests.support import build
from tests.support.compare import collect_by_key

INVOICES = [
    {
        "invoice_no": "1",
        "invoice_date": "2025-12-31",
        "due_date": "2026-01-01",
        "amount": 100,
    },
    {"invoice_no": "2", "invoice_date": "2026-01-15", "amount": -7},
    {"invoice_no": "3", "amount": 5},
]
PAYMENTS = [
    {"invoice_no": "1", "paid": 60, "paid_date": "2026-01-31"},
    {"invoice_no": "1", "paid": 30, "paid_date": "2026-03-01"},
    {"invoice_no": "1", "paid": 10},
    {"invoice_no": "2", "balance": 0, "paid_date": "2026-02-10"},
]


def test_backfill_derives_balances_from_later_payments_and_overwrites_only_requested_months(
    spark, tmp_path
):
    def run_backfill(invoices, first, last):
        tables = build.make_table(spark, "invoices", invoices), build.make_table(
            spark, "payments", PAYMENTS
        )
        history = backfill_receivables(*tables, tmp_path, first=first, last=last)
        return collect_by_key(
            history.selectExpr("*", "month(month_end) AS month"),
            "month",
            "debits",
            "credits",
            "over_30",
        )

    assert run_backfill(INVOICES, date(2025, 11, 9), date(2026, 3, 1)) == {
        12: (90, 0, 0),
        1: (30, -7, 0),
        2: (30, 0, 30),
    }
    assert run_backfill(INVOICES[1:], date(2026, 1, 1), date(2026, 2, 1)) == {
        12: (90, 0, 0),
        1: (0, -7, 0),
    }
    with pytest.raises(ConfigError):
        run_backfill(INVOICES, date(2026, 2, 1), date(2026, 1, 1))
