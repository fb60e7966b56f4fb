"""Accounts receivable ageing, days sales outstanding (DSO) and dunning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import (
    OVERDUE_COLUMNS,
    bucket_days,
    format_month,
    parse_date,
)
from quaybook.functions.money import cast_to_money, safe_divide, total
from quaybook.functions.sql import literal
from quaybook.functions.text import normalize_party_name, trim
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    over,
    project,
    merge_single_rows,
    union_by_name,
    with_presence_flag,
    with_totals,
)
from quaybook.relational.ranking import with_row_number

# Sales bases for the DSO countback: invoiced sales, or open debits as a fallback.
INVOICED, FALLBACK = "INVOICES", "OPEN_DEBITS"

_BALANCE_EXPRS = {
    **{
        name: total("amount", f"amount > 0 AND overdue_bucket = '{bucket}'")
        for bucket, name in OVERDUE_COLUMNS.items()
    },
    "undated": total("amount", "amount > 0 AND overdue_bucket IS NULL"),
    "debits": total("amount", "amount > 0"),
    "credits": total("amount", "amount < 0"),
    "net": total("amount"),
}
_SHARE_OVER_90 = safe_divide("days_91_180 + over_180", "debits")


def age_items(open_items: DataFrame, as_of: date, dunning_days: int = 30) -> DataFrame:
    """Return non-zero items with their age, days overdue, debit/credit side and ``to_dun`` flag."""
    return with_columns(
        open_items.filter("amount <> 0"),
        client_key=normalize_party_name("client"),
        age_days=f"datediff({literal(as_of)}, doc_date)",
        overdue_days=f"datediff({literal(as_of)}, due_date)",
        overdue_bucket=bucket_days("overdue_days"),
        side="IF(amount > 0, 'DEBIT', 'CREDIT')",
        to_dun=f"coalesce(amount > 0 AND overdue_days > {dunning_days}, false)",
    )


def compute_client_balances(items: DataFrame) -> DataFrame:
    """Sum each client's debits by overdue bucket, reporting unapplied credits separately."""
    return with_columns(
        aggregate(items, ["client_key"], **_BALANCE_EXPRS), share_over_90=_SHARE_OVER_90
    )


def aged_balance(items: DataFrame) -> DataFrame:
    """Rank the output of ``compute_client_balances`` by descending net balance."""
    return with_row_number(
        compute_client_balances(items), [F.desc("net"), "client_key"]
    )


def dunning_list(items: DataFrame) -> DataFrame:
    """Return the items flagged for dunning, ranked per client with the most overdue first."""
    detail_columns = ("doc_no", "due_date", "amount", "overdue_days", "overdue_bucket")
    dunning_items = project(
        items.filter("to_dun"), "row_id", "client_key", *detail_columns
    )
    ranked_items = with_row_number(
        dunning_items, [F.desc("overdue_days"), "row_id"], ["client_key"]
    )
    return project(ranked_items, "row_id", "client_key", "place", *detail_columns)


def sales_from_invoices(invoices: DataFrame) -> DataFrame:
    """Map invoices to the monthly sales schema, for a desk that has no sales report."""
    return project(
        invoices, "row_id", "amount", "client", sales_month=format_month("invoice_date")
    )


def compute_dso_countback(
    items: DataFrame, monthly_sales: DataFrame | None
) -> DataFrame:
    """Compute countback DSO, returning one row per ``basis`` and month.

    Monthly sales are deducted from the net balance, latest month first. ``is_used`` is true until the balance
    is exhausted or a month without positive sales is reached. Each used month contributes its calendar days,
    prorated if its sales exceed the remaining balance; their sum is the ``dso``. Window functions run over
    monthly aggregates, never over individual items.
    """
    sales = project(
        items.filter("amount > 0"), "amount", basis=literal(FALLBACK), day="doc_date"
    )
    if monthly_sales is not None:
        # sales_month may be entered as yyyy-MM or as any date in that month.
        sales_date_expr = parse_date(f"concat({trim('sales_month')}, '-01')")
        sales_by_raw_month = aggregate(
            monthly_sales, ["sales_month"], amount="sum(amount)"
        )
        sales = union_by_name(
            sales,
            project(
                sales_by_raw_month,
                "amount",
                basis=literal(INVOICED),
                day=sales_date_expr,
            ),
        )
    valid_sales = with_columns(sales, month="trunc(day, 'month')").filter(
        "month IS NOT NULL AND amount IS NOT NULL"
    )
    monthly_totals = aggregate(
        valid_sales, ["basis", "month"], sales_amount=total("amount")
    )
    cumulative_window = over(monthly_totals, ["basis"], "ORDER BY month DESC")
    running_balances = with_columns(
        with_totals(monthly_totals, aggregate(items, net=total("amount"))),
        remaining=f"net + sales_amount - sum(sales_amount) {cumulative_window}",
        lowest_sales=f"min(sales_amount) {cumulative_window}",
    )
    countback = project(
        running_balances,
        "basis",
        sales_month=format_month("month"),
        sales_amount="sales_amount",
        is_used="remaining > 0 AND lowest_sales > 0",
        days_counted=f"IF(is_used, day(last_day(month)) * least(1, {safe_divide('remaining', 'sales_amount')}), 0)",
        uncovered=cast_to_money("greatest(remaining - sales_amount, 0)"),
    )
    return with_columns(
        countback,
        dso=f"round(round(sum(days_counted) {over(countback, ['basis'])}, 9), 1)",
    )


def filter_dso_months(countback: DataFrame) -> DataFrame:
    """Filter the output of ``compute_dso_countback`` to the months that contribute to the DSO."""
    return countback.filter("is_used").drop("is_used")


def summarise_receivables(
    items: DataFrame, countback: DataFrame, monthly_sales: DataFrame | None
) -> DataFrame:
    """Return one row of summary metrics. The DSO is based on monthly sales if supplied, otherwise on open debits."""
    client_totals = aggregate(
        items,
        ["client_key"],
        **_BALANCE_EXPRS,
        items="count(amount)",
        chased="count_if(to_dun)",
        due=total("amount", "to_dun"),
    )
    overall_totals = aggregate(
        client_totals,
        item_count="coalesce(sum(items), 0)",
        debtors="count_if(debits > 0)",
        **{name: total(name) for name in _BALANCE_EXPRS},
        dunning_items="coalesce(sum(chased), 0)",
        dunning_amount=total("due"),
    )
    selected_countback = with_presence_flag(
        countback, monthly_sales, "has_sales"
    ).filter(f"has_sales = (basis = '{INVOICED}')")
    return project(
        with_columns(
            merge_single_rows(
                overall_totals, aggregate(selected_countback, dso="max(dso)")
            ),
            share_over_90=_SHARE_OVER_90,
        ),
        *(
            "item_count",
            "debtors",
            "debits",
            "credits",
            "net",
            *OVERDUE_COLUMNS.values(),
            "undated",
        ),
        *("share_over_90", "dso", "dunning_items", "dunning_amount"),
    )
