"""Order-to-cash tracking: link each cargo to its order, delivery, invoices and payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import bucket_days, format_month
from quaybook.functions.lists import collect_ordered, joined
from quaybook.functions.money import (
    MONEY_SUM_TYPE,
    cast_to_money,
    total,
    within_tolerance,
)
from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import clean_text, document_join_key
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
    with_presence_flag,
)
from quaybook.relational.ranking import with_row_number, top
from quaybook.relational.summaries import breakdown_with_total

# Per-invoice payment aggregates required by downstream steps.
PAYMENT_TOTAL_COLUMNS = ("payment_count", "paid_sum", "balance_sum", "last_paid")


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments into ``PAYMENT_TOTAL_COLUMNS`` per invoice number; a sum is null if all its inputs are null."""
    totals = aggregate(
        with_columns(payments, invoice_no=document_join_key("invoice_no")),
        ["invoice_no"],
        payment_count="count(*)",
        paid_sum="sum(paid)",
        balance_sum="sum(balance)",
        last_paid="max(paid_date)",
    )
    return totals.filter("invoice_no IS NOT NULL")


def with_paid_and_balance(invoices: DataFrame) -> DataFrame:
    """Add ``paid`` and ``balance`` to invoices that have the ``PAYMENT_TOTAL_COLUMNS``.

    If the payment lines provide only one of the two, the other is derived from the invoice amount. An invoice
    with neither is treated as fully unpaid.
    """
    return with_columns(
        invoices,
        payment_count="coalesce(payment_count, 0)",
        paid=cast_to_money("coalesce(paid_sum, coalesce(amount, 0) - balance_sum, 0)"),
        balance=cast_to_money(
            "coalesce(balance_sum, coalesce(amount, 0) - coalesce(paid_sum, 0))"
        ),
    )


def compute_invoice_balances(
    invoices: DataFrame, payments: DataFrame | None
) -> DataFrame:
    """Return each invoice row with normalised join keys, paid amount, open balance and last payment date."""
    normalised_invoices = _normalise_join_keys(invoices)
    if payments is None:
        null_amount = cast_to_money("NULL")
        return with_paid_and_balance(
            with_columns(
                normalised_invoices,
                payment_count="0L",
                paid_sum=null_amount,
                balance_sum=null_amount,
                last_paid="date(NULL)",
            )
        )
    return with_paid_and_balance(
        null_safe_join(
            normalised_invoices, aggregate_payments(payments), ["invoice_no"]
        )
    )


def link_cargoes(
    orders: DataFrame, deliveries: DataFrame, balances: DataFrame
) -> DataFrame:
    """Join each delivery to the first version of its order and its totals from ``compute_invoice_balances``.

    A delivery that no invoice references falls back to all invoices of its order, so these may be counted for
    several deliveries; ``invoice_link`` records which join key matched. Invoices are aggregated before the
    join to keep one row per delivery.
    """
    order_versions = with_columns(
        orders, order_no=document_join_key("order_no")
    ).filter("order_no IS NOT NULL")
    first_versions = project(
        top(order_versions, 1, ["row_id"], ["order_no"]),
        "order_no",
        "ordered_qty",
        "unit_price",
        client=clean_text("client"),
    )
    agg_exprs = {
        "invoiced": total("amount"),
        "paid": total("paid"),
        "balance": total("balance"),
        "invoice_date": "min(invoice_date)",
        "due_date": "min(due_date)",
        "last_paid": "max(last_paid)",
    }

    def aggregate_invoices_by(join_key: str) -> DataFrame:
        measures = {f"{name}_by_{join_key}": expr for name, expr in agg_exprs.items()}
        return aggregate(
            balances.filter(f"{join_key} IS NOT NULL"), [join_key], **measures
        )

    cargoes = with_columns(
        deliveries,
        delivery_no=document_join_key("delivery_no"),
        order_no=document_join_key("order_no"),
    )
    # Join deliveries on order_no only once: Spark would not split a skewed key across two consecutive joins.
    invoiced_orders = join(
        first_versions, aggregate_invoices_by("order_no"), ["order_no"], "full"
    )
    link_conditions = {
        "DELIVERY": "invoiced_by_delivery_no IS NOT NULL",
        "ORDER": "invoiced_by_order_no IS NOT NULL",
    }
    return project(
        null_safe_join(
            null_safe_join(
                cargoes, aggregate_invoices_by("delivery_no"), ["delivery_no"]
            ),
            invoiced_orders,
            ["order_no"],
        ),
        *("row_id", "delivery_no", "order_no", "vessel", "bl_date", "delivered_qty"),
        *("client", "ordered_qty", "unit_price"),
        invoice_link=first_matching_label(link_conditions, otherwise="NONE"),
        **{
            name: f"IF({link_conditions['DELIVERY']}, {name}_by_delivery_no, {name}_by_order_no)"
            for name in agg_exprs
        },
    )


def with_invoice_numbers(cargoes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the ``invoice_numbers`` list to each linked cargo. Lists are built only for keys that a cargo references."""
    join_keys = ["invoice_link", "linked_by"]
    keyed_cargoes = with_columns(
        cargoes, linked_by="IF(invoice_link = 'DELIVERY', delivery_no, order_no)"
    )
    unpivot_expr = f"stack(2, 'DELIVERY', delivery_no, 'ORDER', order_no) AS ({', '.join(join_keys)})"
    invoice_keys = project(
        _normalise_join_keys(invoices), "row_id", "invoice_no", unpivot_expr
    ).filter("linked_by IS NOT NULL")
    matched_invoices = null_safe_join(
        invoice_keys,
        project(keyed_cargoes, *join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    invoice_lists = aggregate(
        matched_invoices,
        join_keys,
        invoice_numbers=joined(collect_ordered("invoice_no", "row_id")),
    )
    return null_safe_join(keyed_cargoes, invoice_lists, join_keys).drop("linked_by")


def track_cargoes(
    orders: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    payments: DataFrame | None,
    as_of: date,
    invoice_days: int = 15,
) -> DataFrame:
    """Return each cargo with its amount and quantity variances, delays, ``cargo_status`` and highest-priority ``alert``.

    An invoice is late after ``invoice_days`` from the BL date. Without a payments input nothing is
    assumed about collection: invoiced cargoes are PAYMENT_UNKNOWN, and paid and balance are null.
    """
    linked_cargoes = link_cargoes(
        orders, deliveries, compute_invoice_balances(invoices, payments)
    )
    cargoes = with_columns(
        with_presence_flag(linked_cargoes, payments, "has_payments"),
        paid="IF(has_payments, paid, NULL)",
        balance="IF(has_payments, balance, NULL)",
    )
    status_conditions = {
        "NOT_INVOICED": "coalesce(invoiced, 0) = 0",
        "PAYMENT_UNKNOWN": "NOT has_payments",
        "COLLECTED": "balance <= 0.01",
        "PARTIAL": "paid > 0.01",
    }
    alert_conditions = {
        "INVOICE_LATE": f"cargo_status = 'NOT_INVOICED' AND datediff({literal(as_of)}, bl_date) > {invoice_days}",
        "TO_INVOICE": "cargo_status = 'NOT_INVOICED'",
        "OVERDUE_90": "overdue_days > 90",
        "AMOUNT_MISMATCH": f"NOT {within_tolerance('amount_gap', 'abs(expected)')}",
    }
    return with_columns(
        cargoes,
        expected=f"try_cast(delivered_qty * unit_price AS {MONEY_SUM_TYPE})",
        amount_gap=cast_to_money("invoiced - expected"),
        qty_gap="CAST(delivered_qty - ordered_qty AS decimal(28,4))",
        days_to_invoice="datediff(invoice_date, bl_date)",
        days_to_pay="datediff(last_paid, invoice_date)",
        overdue_days=f"IF(balance > 0.01, datediff({literal(as_of)}, due_date), NULL)",
        overdue_bucket=bucket_days("overdue_days"),
        cargo_status=first_matching_label(status_conditions, otherwise="UNCOLLECTED"),
        alert=first_matching_label(alert_conditions),
    ).drop("has_payments")


def summarise_cargoes(cargoes: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and median delays overall and by month, client, status, alert and overdue bucket."""
    return breakdown_with_total(
        cargoes,
        {
            "MONTH": format_month("bl_date"),
            "CLIENT": "client",
            "CARGO_STATUS": "cargo_status",
            "ALERT": "alert",
            "OVERDUE_BUCKET": "overdue_bucket",
        },
        cargoes="count(row_id)",
        not_invoiced="count_if(cargo_status = 'NOT_INVOICED')",
        **{
            name: total(name)
            for name in ("expected", "invoiced", "paid", "balance", "amount_gap")
        },
        median_days_to_invoice="median(days_to_invoice)",
        median_days_to_pay="median(days_to_pay)",
    )


def rank_by_balance(summary: DataFrame) -> DataFrame:
    """Add ``place``, the rank of each ``summarise_cargoes`` group within its dimension by descending open balance."""
    return with_row_number(summary, [F.desc("balance"), "group_value"], ["dimension"])


def _normalise_join_keys(invoices: DataFrame) -> DataFrame:
    return with_columns(
        invoices,
        **{
            name: document_join_key(name)
            for name in ("invoice_no", "delivery_no", "order_no")
        },
    )
