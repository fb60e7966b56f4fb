"""Cross-module queries: KPIs, alerts, KPI history, and exposure by client and by voyage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_AS_OF
from quaybook.operators import (
    complaints,
    credit_letters,
    dashboard,
    laytime,
    order_to_cash,
    overviews,
)
from quaybook.operators.claims.ledger import prepare_documents
from quaybook.operators.claims.reconciliation import reconcile
from quaybook.operators.claims.rules import ClaimRules
from quaybook.plans import SUMMARY, modules
from quaybook.plans.dashboard import merge_reported_kpis, run_dashboard
from quaybook.plans.leakage import run_leakage
from quaybook.plans.reconciliation import run_reconciliation
from quaybook.queries.claims import load_claim_inputs
from quaybook.queries.files import load_inbox_files
from quaybook.queries.leakage import integrity_controls
from quaybook.queries.registers import load_assessed_complaints, load_monitored_letters
from quaybook.queries.sales import aged_items, monthly_sales, load_sales_cycle
from quaybook.relational.frames import union_by_name
from quaybook.session import run_concurrently
from quaybook.sources.tables import input_table, read_optional_table
from quaybook.storage.folders import TableFolder
from quaybook.storage.scratch import checkpoint, create_scratch_folder

TREND_MONTHS = ("2026-05", "2026-06", "2026-07", "2026-08")


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's 41 management KPIs, consolidated from the summaries of all six modules."""
    read_table = partial(input_table, spark, data_dir)
    scratch_path = create_scratch_folder(spark).path_of
    summary_options = {"as_of": DEFAULT_AS_OF, "summary_only": True}

    def run_claims() -> TableFolder:
        notes, lines = load_claim_inputs(spark, data_dir)
        reconciled = run_reconciliation(
            notes, lines, scratch_path("claims"), with_reports=False, with_parties=False
        )
        freight = read_optional_table(spark, data_dir, "freight_invoices")
        return run_leakage(
            reconciled,
            notes,
            scratch_path("leakage"),
            freight=freight,
            with_reports=False,
        )

    results = run_concurrently(
        spark,
        claims=run_claims,
        cargoes=lambda: modules.run_order_to_cash(
            *load_sales_cycle(spark, data_dir),
            scratch_path("cargoes"),
            **summary_options,
        ),
        aging=lambda: modules.run_aged_balance(
            read_table("open_items"),
            monthly_sales(spark, data_dir),
            scratch_path("aging"),
            **summary_options,
        ),
        letters=lambda: modules.run_lc_monitoring(
            read_table("credit_letters"), scratch_path("letters"), **summary_options
        ),
        complaints=lambda: modules.run_complaint_sla(
            read_table("complaints"), scratch_path("complaints"), **summary_options
        ),
        laytime=lambda: modules.run_laytime_audit(
            read_table("port_calls"), scratch_path("laytime"), summary_only=True
        ),
    )
    summary_paths = [result.path_of(SUMMARY) for result in results.values()]
    outputs = run_dashboard(
        spark,
        f"{DEFAULT_AS_OF:%Y-%m}",
        summary_paths,
        scratch_path("dashboard"),
        history_dir=scratch_path("history"),
    )
    return outputs["kpi_dashboard"]


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from all modules with their case counts."""
    cargoes = order_to_cash.track_cargoes(
        *load_sales_cycle(spark, data_dir), DEFAULT_AS_OF
    )
    letters = load_monitored_letters(spark, data_dir)
    assessed_complaints = load_assessed_complaints(spark, data_dir)
    alerts = run_concurrently(
        spark,
        CLAIMS=lambda: checkpoint(
            dashboard.build_control_alerts(integrity_controls(spark, data_dir))
        ),
        ORDER_TO_CASH=lambda: checkpoint(
            dashboard.build_cargo_alerts(order_to_cash.summarise_cargoes(cargoes))
        ),
        LC=lambda: checkpoint(
            dashboard.build_lc_alerts(credit_letters.lc_summary(letters))
        ),
        COMPLAINTS=lambda: checkpoint(
            dashboard.build_complaint_alerts(
                complaints.complaint_summary(assessed_complaints)
            )
        ),
        AGING=lambda: checkpoint(
            dashboard.build_dunning_alerts(aged_items(spark, data_dir))
        ),
    )
    return union_by_name(
        *(
            df.selectExpr(f"'{domain}' AS domain_name", "*")
            for domain, df in alerts.items()
        )
    )


def kpi_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each desk's submitted dashboards into its KPI history."""
    return merge_reported_kpis(
        spark, load_inbox_files(spark, data_dir), create_scratch_folder(spark).path
    )


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each desk's KPI history to one row per KPI and one column per month in ``TREND_MONTHS``."""
    return dashboard.kpi_trend(kpi_history_merge(spark, data_dir), TREND_MONTHS)


def client_exposure_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's receivables, open notes, unpaid letters of credit and open complaints."""
    return overviews.compute_client_exposure(
        aged_items(spark, data_dir),
        prepare_documents(input_table(spark, data_dir, "ledger_notes"), ClaimRules()),
        load_monitored_letters(spark, data_dir),
        load_assessed_complaints(spark, data_dir),
    )


def demurrage_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demurrage paid to the shipowner with the contractual and recovered amounts, per voyage."""
    return overviews.crosscheck_demurrage(
        input_table(spark, data_dir, "freight_invoices"),
        laytime.calculate_laytime(input_table(spark, data_dir, "port_calls")),
        reconcile(*load_claim_inputs(spark, data_dir)).claims,
    )
