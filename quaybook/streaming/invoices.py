"""Incrementally update each invoice's paid amount and open balance from a stream of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaybook.functions.money import cast_to_money
from quaybook.layouts import LAYOUTS
from quaybook.operators.order_to_cash import (
    PAYMENT_TOTAL_COLUMNS,
    compute_invoice_balances,
    aggregate_payments,
    with_paid_and_balance,
)
from quaybook.relational.frames import with_columns, null_safe_join, project
from quaybook.relational.upserts import KeyedTable
from quaybook.sources.tables import conform
from quaybook.storage.scratch import materialize
from quaybook.streaming.batches import read_parquet_stream, upsert_each_batch


def balance_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table ``start_payments_stream`` maintains: one row per input invoice row."""
    return KeyedTable(spark, f"{state_dir}/balances", ["row_id"])


def start_payments_stream(
    spark: SparkSession,
    payments_dir: str,
    invoices: DataFrame,
    state_dir: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that applies payments arriving in ``payments_dir`` to the invoices.

    The invoices are read only on the first start.
    """
    table = balance_table(spark, state_dir)
    if not table.exists():
        initial_balances = compute_invoice_balances(conform(invoices, "invoices"), None)
        table.upsert(
            project(
                initial_balances,
                "row_id",
                "invoice_no",
                "amount",
                *PAYMENT_TOTAL_COLUMNS,
                "paid",
                "balance",
            )
        )

    def compute_balance_updates(payments: DataFrame) -> DataFrame:
        totals = materialize(aggregate_payments(payments))
        deltas = project(
            totals, "invoice_no", added=f"struct({', '.join(PAYMENT_TOTAL_COLUMNS)})"
        )
        updated = with_columns(
            null_safe_join(
                table.read(only=project(totals, "invoice_no")),
                deltas,
                ["invoice_no"],
                "inner",
            ),
            payment_count="payment_count + added.payment_count",
            paid_sum=_null_safe_sum("paid_sum"),
            balance_sum=_null_safe_sum("balance_sum"),
            last_paid="greatest(last_paid, added.last_paid)",
        )
        return with_paid_and_balance(updated.drop("added"))

    payments = read_parquet_stream(
        spark, payments_dir, LAYOUTS["payments"].schema, files_per_batch
    )
    return upsert_each_batch(payments, table, compute_balance_updates, state_dir, every)


def _null_safe_sum(column: str) -> str:
    """Build a SQL expression that adds the stored and batch totals, yielding null only if both are null."""
    return cast_to_money(
        f"coalesce({column} + added.{column}, {column}, added.{column})"
    )
