"""Queries for cargo order-to-cash tracking, accounts receivable and payment forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_AS_OF, DEFAULT_START
from quaybook.operators import order_to_cash as cycle
from quaybook.operators import receivables
from quaybook.plans.backfill import backfill_receivables
from quaybook.plans.crosschecks import run_blocked_payments
from quaybook.plans.forecasting import run_delay_forecast, run_late_payment_scoring
from quaybook.plans.modules import run_aged_balance, run_order_to_cash
from quaybook.sources.tables import input_table, read_optional_table
from quaybook.storage.scratch import materialize, create_scratch_folder

# Training cutoff: models are trained on prior years and score the reporting year.
_YEAR_START = date(DEFAULT_AS_OF.year, 1, 1)


def load_sales_cycle(spark: SparkSession, data_dir: str) -> list[DataFrame | None]:
    """Load orders, deliveries, invoices and payments. Payments are optional and None if absent."""
    required_tables = [
        input_table(spark, data_dir, name)
        for name in ("sales_orders", "deliveries", "invoices")
    ]
    return [*required_tables, read_optional_table(spark, data_dir, "payments")]


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Derive monthly sales from invoices, or return None if there is no invoices table."""
    invoices = read_optional_table(spark, data_dir, "invoices")
    return None if invoices is None else receivables.sales_from_invoices(invoices)


def aged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load open items and age them as of the reporting date."""
    return receivables.age_items(
        input_table(spark, data_dir, "open_items"), DEFAULT_AS_OF
    )


def invoice_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid amount and outstanding balance of each cargo invoice."""
    invoices = input_table(spark, data_dir, "invoices")
    payments = input_table(spark, data_dir, "payments")
    balances = cycle.compute_invoice_balances(invoices, payments)
    return balances.select(
        "row_id", "invoice_no", "amount", "paid", "balance", "last_paid"
    )


def blocked_cargo_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unpaid cargo invoices, ranking those blocked by an expired or discrepant letter of credit first."""
    invoices = input_table(spark, data_dir, "invoices")
    letters = input_table(spark, data_dir, "credit_letters")
    payments = read_optional_table(spark, data_dir, "payments")
    outputs = run_blocked_payments(
        invoices,
        payments,
        letters,
        create_scratch_folder(spark).path,
        as_of=DEFAULT_AS_OF,
    )
    return outputs["blocked_cargo_payments"]


def cargo_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery to its order and invoices, matching invoices by delivery number, then by order number."""
    orders, deliveries, invoices, payments = load_sales_cycle(spark, data_dir)
    cargoes = materialize(
        cycle.link_cargoes(
            orders, deliveries, cycle.compute_invoice_balances(invoices, payments)
        )
    )
    return cycle.with_invoice_numbers(cargoes, invoices).select(
        *(
            "row_id",
            "delivery_no",
            "order_no",
            "bl_date",
            "delivered_qty",
            "client",
            "ordered_qty",
            "unit_price",
        ),
        *(
            "invoice_link",
            "invoice_numbers",
            "invoiced",
            "paid",
            "balance",
            "invoice_date",
            "due_date",
            "last_paid",
        ),
    )


def order_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cargo's invoicing and collection status, variances, delays and alert."""
    outputs = run_order_to_cash(
        *load_sales_cycle(spark, data_dir),
        create_scratch_folder(spark).path,
        as_of=DEFAULT_AS_OF,
    )
    return outputs["order_to_cash"].select(
        *(
            "row_id",
            "client",
            "bl_date",
            "expected",
            "invoiced",
            "paid",
            "balance",
            "amount_gap",
            "qty_gap",
        ),
        *(
            "days_to_invoice",
            "days_to_pay",
            "overdue_days",
            "overdue_bucket",
            "cargo_status",
            "alert",
        ),
    )


def order_to_cash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cargoes, invoicing, collection and delays overall and by month, client, status, alert and arrears."""
    return cycle.rank_by_balance(
        cycle.summarise_cargoes(
            cycle.track_cargoes(*load_sales_cycle(spark, data_dir), DEFAULT_AS_OF)
        )
    )


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open item's age, days overdue, aging bucket and dunning flag."""
    return aged_items(spark, data_dir).select(
        "row_id",
        "client_key",
        "amount",
        "age_days",
        "overdue_days",
        "overdue_bucket",
        "side",
        "to_dun",
    )


def aged_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's receivables by aging bucket, with unapplied credits reported separately."""
    items = input_table(spark, data_dir, "open_items")
    sales = monthly_sales(spark, data_dir)
    return run_aged_balance(
        items, sales, create_scratch_folder(spark).path, as_of=DEFAULT_AS_OF
    )["aged_balance"]


def dso_countback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly countback of days sales outstanding (DSO), based on invoiced sales and on open debits."""
    return receivables.filter_dso_months(
        receivables.compute_dso_countback(
            aged_items(spark, data_dir), monthly_sales(spark, data_dir)
        )
    )


def dunning_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue items that require dunning, by client."""
    return receivables.dunning_list(aged_items(spark, data_dir))


def receivables_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics of the aged balance."""
    items = aged_items(spark, data_dir)
    sales = monthly_sales(spark, data_dir)
    return receivables.summarise_receivables(
        items, receivables.compute_dso_countback(items, sales), sales
    )


def receivables_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each client's open and overdue invoices for every month end in the reporting period."""
    invoices = input_table(spark, data_dir, "invoices")
    payments = input_table(spark, data_dir, "payments")
    return backfill_receivables(
        invoices,
        payments,
        create_scratch_folder(spark).path,
        first=DEFAULT_START,
        last=DEFAULT_AS_OF,
    )


def late_payment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each invoice in the reporting year with its probability of late payment."""
    invoices = input_table(spark, data_dir, "invoices")
    payments = input_table(spark, data_dir, "payments")
    scored = run_late_payment_scoring(
        invoices,
        payments,
        create_scratch_folder(spark).path,
        cutoff=_YEAR_START,
        as_of=DEFAULT_AS_OF,
    )
    return scored.select("row_id", "client_key", "is_late", "late_probability")


def collection_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days to payment for each ledger note in the reporting year."""
    forecast = run_delay_forecast(
        input_table(spark, data_dir, "ledger_notes"),
        create_scratch_folder(spark).path,
        cutoff=_YEAR_START,
    )
    return forecast.select("row_id", "client_key", "days_to_pay", "predicted_days")
