"""Backfill each client's open invoices at past month ends from current balances and subsequent payments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quaybook.functions.money import cast_to_money, total
from quaybook.functions.sql import literal
from quaybook.functions.text import document_join_key, normalize_party_name
from quaybook.operators.order_to_cash import with_paid_and_balance
from quaybook.relational.frames import aggregate, with_columns, null_safe_join, project


def compute_month_end_receivables(
    invoices: DataFrame, payments: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return debits, credits and overdue amounts for each month end and client with an open invoice on that date.

    An invoice is included from its invoice date, at its current balance plus any payments after the month end. If
    its payment lines only report balances, the whole paid amount is attributed to the last payment date. Payments
    are aggregated by month before the join, so each invoice's payment array has at most one entry per month.
    """
    dated_invoices = with_columns(
        invoices.filter("invoice_date IS NOT NULL"),
        invoice_no=document_join_key("invoice_no"),
    )
    invoice_balances = with_paid_and_balance(
        null_safe_join(
            dated_invoices, _aggregate_payment_history(payments), ["invoice_no"]
        )
    )
    may_be_open = "day -> day >= invoice_date AND (balance <> 0 OR day < last_paid)"
    invoice_months = project(
        with_columns(invoice_balances, client_key=normalize_party_name("client")),
        *("client_key", "due_date", "balance"),
        paid_by_month="IF(paid_sum IS NULL, array(struct(last_paid AS day, paid AS amount)), paid_by_month)",
        month_end=f"explode(filter({literal(list(month_ends))}, {may_be_open}))",
    )
    add_back_payment_expr = cast_to_money(
        "owed + coalesce(IF(payment.day > month_end, payment.amount, NULL), 0)"
    )
    month_end_balances = with_columns(
        invoice_months,
        owed=f"aggregate(paid_by_month, balance, (owed, payment) -> {add_back_payment_expr})",
    )
    return aggregate(
        month_end_balances.filter("owed <> 0"),
        ["month_end", "client_key"],
        open_invoices="count(*)",
        debits=total("owed", "owed > 0"),
        credits=total("owed", "owed < 0"),
        net=total("owed"),
        **{
            f"over_{days}": total(
                "owed", f"owed > 0 AND datediff(month_end, due_date) > {days}"
            )
            for days in (30, 90)
        },
    )


def _aggregate_payment_history(payments: DataFrame) -> DataFrame:
    """Aggregate per invoice: the inputs to ``with_paid_and_balance``, and each month's total and last payment date."""
    payment_lines = with_columns(
        payments,
        invoice_no=document_join_key("invoice_no"),
        month="trunc(paid_date, 'month')",
    )
    monthly_payments = aggregate(
        payment_lines.filter("invoice_no IS NOT NULL"),
        ["invoice_no", "month"],
        lines="count(*)",
        amount=cast_to_money("sum(paid)"),
        balance="sum(balance)",
        day="max(paid_date)",
    )
    return aggregate(
        monthly_payments,
        ["invoice_no"],
        payment_count="sum(lines)",
        paid_sum="sum(amount)",
        balance_sum="sum(balance)",
        last_paid="max(day)",
        paid_by_month="collect_list(struct(day, amount))",
    )
