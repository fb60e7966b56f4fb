"""Backfill the monthly receivables history for a desk that has no earlier dashboards."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import ConfigSource
from quaybook.errors import ConfigError
from quaybook.operators.backfill import compute_month_end_receivables
from quaybook.relational.summaries import desks_of, ensure_groups
from quaybook.relational.upserts import KeyedTable
from quaybook.sources.tables import conform


def backfill_receivables(
    invoices: DataFrame,
    payments: DataFrame,
    history_dir: str,
    *,
    first: date,
    last: date,
    config: ConfigSource = None,
) -> DataFrame:
    """Rebuild month-end snapshots for the months of ``first`` through ``last``, and return the full history.

    Those months are fully overwritten, even if they no longer have open items. Other months are unchanged.
    """
    months = (
        divmod(month_index, 12)
        for month_index in range(
            12 * first.year + first.month - 1, 12 * last.year + last.month
        )
    )
    month_ends = [
        date(year, month + 1, monthrange(year, month + 1)[1]) for year, month in months
    ]
    if not month_ends:
        raise ConfigError(
            f"The first month, {first:%Y-%m}, is after the last, {last:%Y-%m}"
        )
    invoices = conform(invoices, "invoices", config)
    payments = conform(payments, "payments", config)
    snapshots = compute_month_end_receivables(invoices, payments, month_ends)
    keys_to_replace = ensure_groups(
        snapshots.limit(0),
        [{"month_end": month_end} for month_end in month_ends],
        desks_of(invoices),
    )
    history = get_receivables_history_table(invoices.sparkSession, history_dir)
    history.upsert(snapshots, removed=keys_to_replace)
    return history.read()


def get_receivables_history_table(spark: SparkSession, history_dir: str) -> KeyedTable:
    """Return the history table maintained by ``backfill_receivables``."""
    return KeyedTable(spark, history_dir, ["month_end"])
