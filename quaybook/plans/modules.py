"""The five standalone jobs: order-to-cash, aged balance, letters of credit, complaints and laytime.

Each writes a JSON summary, the optional columns missing from its inputs and, unless ``summary_only``, its tables.
For multi-desk inputs, pass the full list as ``desks`` so that desks with no rows also get a summary.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from quaybook.config import Config, ConfigSource
from quaybook.functions.sql import is_in
from quaybook.operators import (
    complaints,
    credit_letters,
    dashboard,
    laytime,
    order_to_cash,
    receivables,
)
from quaybook.plans import ABSENT_COLUMNS, SUMMARY
from quaybook.relational.documents import build_summary_document
from quaybook.relational.frames import repartition_small_input
from quaybook.relational.summaries import get_total_row, ensure_desks
from quaybook.session import run_concurrently
from quaybook.sources.tables import absent_columns, conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import checkpoint, materialize


def run_order_to_cash(
    orders: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    payments: DataFrame | None,
    out_dir: Destination,
    *,
    as_of: date,
    invoice_days: int = 15,
    config: ConfigSource = None,
    summary_only: bool = False,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Track every cargo. Writes ``order_to_cash`` and ``order_to_cash_summary``."""
    raw_inputs = {
        "sales_orders": orders,
        "deliveries": deliveries,
        "invoices": invoices,
        "payments": payments,
    }
    with _open_module_run(raw_inputs, out_dir, config, summary_only, desks) as run:
        cargoes = run.rows(
            "order_to_cash",
            order_to_cash.track_cargoes(*run.inputs, as_of, invoice_days),
        )
        summary = run.breakdown(order_to_cash.summarise_cargoes(cargoes))
        document = build_summary_document(
            "ORDER_TO_CASH",
            {"as_of": as_of, "invoice_days": invoice_days},
            {"figures": get_total_row(summary)},
            {
                "alerts": dashboard.build_cargo_alerts(summary),
                "breakdowns": _filter_dimensions(
                    summary, "CARGO_STATUS", "OVERDUE_BUCKET"
                ),
            },
        )
        run.finish(
            document,
            order_to_cash_summary=lambda: order_to_cash.rank_by_balance(summary),
        )
    return run.out


def run_aged_balance(
    open_items: DataFrame,
    monthly_sales: DataFrame | None,
    out_dir: Destination,
    *,
    as_of: date,
    dunning_days: int = 30,
    config: ConfigSource = None,
    summary_only: bool = False,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Compute receivables aging. Writes ``aged_items``, ``aged_balance``, ``dunning_list`` and ``dso_countback``.

    If the items have only one of the due date and document date columns, it is used for both.
    """
    raw_inputs = {"open_items": open_items, "monthly_sales": monthly_sales}
    with _open_module_run(raw_inputs, out_dir, config, summary_only, desks) as run:
        open_items, monthly_sales = run.inputs
        aged_items = run.rows(
            "aged_items",
            receivables.age_items(run.shared_out(open_items), as_of, dunning_days),
        )
        dso_countback = receivables.compute_dso_countback(aged_items, monthly_sales)
        dso_countback = dso_countback if summary_only else materialize(dso_countback)
        document = build_summary_document(
            "AGING",
            {"as_of": as_of, "dunning_days": dunning_days},
            {
                "figures": receivables.summarise_receivables(
                    aged_items, dso_countback, monthly_sales
                )
            },
            {"alerts": dashboard.build_dunning_alerts(aged_items)},
        )
        run.finish(
            document,
            aged_balance=lambda: receivables.aged_balance(run.out["aged_items"]),
            dunning_list=lambda: receivables.dunning_list(run.out["aged_items"]),
            dso_countback=lambda: receivables.filter_dso_months(dso_countback),
        )
    return run.out


def run_lc_monitoring(
    register: DataFrame,
    out_dir: Destination,
    *,
    as_of: date,
    warn_days: int = 15,
    config: ConfigSource = None,
    summary_only: bool = False,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Monitor letters of credit. Writes ``lc_monitoring`` and ``lc_summary``."""
    with _open_module_run(
        {"credit_letters": register}, out_dir, config, summary_only, desks
    ) as run:
        letters = run.rows(
            "lc_monitoring",
            credit_letters.with_lc_alerts(
                run.shared_out(*run.inputs), as_of, warn_days
            ),
        )
        summary = run.breakdown(credit_letters.lc_summary(letters))
        document = build_summary_document(
            "LC",
            {"as_of": as_of, "warn_days": warn_days},
            {"figures": get_total_row(summary)},
            {
                "alerts": dashboard.build_lc_alerts(summary),
                "breakdowns": _filter_dimensions(summary, "LC_STAGE"),
            },
        )
        run.finish(document, lc_summary=lambda: credit_letters.rank_by_unpaid(summary))
    return run.out


def run_complaint_sla(
    register: DataFrame,
    out_dir: Destination,
    *,
    as_of: date,
    sla_days: int = 30,
    config: ConfigSource = None,
    summary_only: bool = False,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Assess complaints against the SLA. Writes ``complaint_sla``, ``complaint_summary`` and ``sla_breaches``."""
    with _open_module_run(
        {"complaints": register}, out_dir, config, summary_only, desks
    ) as run:
        assessed_complaints = run.rows(
            "complaint_sla",
            complaints.assess_complaints(run.shared_out(*run.inputs), as_of, sla_days),
        )
        summary = run.breakdown(complaints.complaint_summary(assessed_complaints))
        document = build_summary_document(
            "COMPLAINTS",
            {"as_of": as_of, "sla_days": sla_days},
            {"figures": get_total_row(summary)},
            {
                "alerts": dashboard.build_complaint_alerts(summary),
                "breakdowns": _filter_dimensions(summary, "AGE_BUCKET"),
            },
        )
        run.finish(
            document,
            complaint_summary=lambda: summary,
            sla_breaches=lambda: complaints.sla_breaches(run.out["complaint_sla"]),
        )
    return run.out


def run_laytime_audit(
    calls: DataFrame,
    out_dir: Destination,
    *,
    despatch_ratio: float = 0.5,
    config: ConfigSource = None,
    summary_only: bool = False,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Recompute demurrage and despatch. Writes ``laytime_audit``, including every intermediate result."""
    with _open_module_run(
        {"port_calls": calls}, out_dir, config, summary_only, desks
    ) as run:
        audited_calls = run.rows(
            "laytime_audit",
            laytime.audit_laytime(run.shared_out(*run.inputs), despatch_ratio),
        )
        summary = run.breakdown(laytime.laytime_summary(audited_calls))
        document = build_summary_document(
            "LAYTIME",
            {"despatch_ratio": despatch_ratio},
            {"figures": get_total_row(summary)},
            {"breakdowns": _filter_dimensions(summary, "OUTCOME", "AUDIT_CHECK")},
        )
        run.finish(document)
    return run.out


@dataclass(frozen=True)
class _ModuleRun:
    """A module's conformed inputs, with helpers for writing its release."""

    inputs: list[DataFrame | None]
    out: TableFolder
    summary_only: bool
    desks: DataFrame | None

    def shared_out(self, df: DataFrame) -> DataFrame:
        """Repartition a small input, unless ``summary_only``: no shuffle would otherwise spread it before the write."""
        return (
            df
            if self.summary_only
            else repartition_small_input(df, "row_id", kilobytes_per_task=500)
        )

    def rows(self, name: str, df: DataFrame) -> DataFrame:
        """Save the row-level table and return it for aggregation. ``summary_only`` skips the write, allowing column pruning."""
        return ensure_desks(
            df if self.summary_only else self.out.save(name, df), self.desks
        )

    def breakdown(self, summary: DataFrame) -> DataFrame:
        """Checkpoint a breakdown for reuse. ``summary_only`` drops the expensive client dimension, which only reports use."""
        return checkpoint(
            summary.filter("dimension <> 'CLIENT'") if self.summary_only else summary
        )

    def finish(self, document: DataFrame, **reports: Callable[[], DataFrame]) -> None:
        run_concurrently(
            self.out.spark,
            summary=lambda: self.out.save_documents(SUMMARY, document),
            reports=lambda: self.out.save_all(**({} if self.summary_only else reports)),
        )


@contextmanager
def _open_module_run(
    given: dict[str, DataFrame | None],
    out_dir: Destination,
    config: ConfigSource,
    summary_only: bool,
    desks: DataFrame | None,
) -> Iterator[_ModuleRun]:
    config = Config.load(config)
    inputs = [
        None if df is None else conform(df, layout, config)
        for layout, df in given.items()
    ]
    with publish(inputs[0].sparkSession, out_dir) as out:
        missing_columns = {
            layout: absent_columns(df, layout, config)
            for layout, df in given.items()
            if df is not None
        }
        out.save_settings(ABSENT_COLUMNS, missing_columns)
        yield _ModuleRun(inputs, out, summary_only, desks)


def _filter_dimensions(summary: DataFrame, *dimensions: str) -> DataFrame:
    return summary.filter(is_in("dimension", dimensions))
