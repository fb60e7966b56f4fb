"""Train and save the payment models, then run inference with the saved models."""

from datetime import date

from pyspark.sql import DataFrame

from quaybook.functions.sql import literal
from quaybook.operators import forecasting
from quaybook.operators.order_to_cash import compute_invoice_balances
from quaybook.sources.tables import conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import publish
from quaybook.storage.scratch import materialize


def run_late_payment_scoring(
    invoices: DataFrame,
    payments: DataFrame,
    model_dir: str,
    *,
    cutoff: date,
    as_of: date,
    late_days: int = 30,
) -> DataFrame:
    """Train on invoices due before ``cutoff`` and predict ``late_probability`` for those due on or after it."""
    balances = compute_invoice_balances(
        conform(invoices, "invoices"), conform(payments, "payments")
    )
    outcomes = materialize(
        forecasting.label_invoice_outcomes(balances, as_of, late_days)
    )
    model = save_model(
        forecasting.fit_late_payment(outcomes.filter(f"due_date < {literal(cutoff)}")),
        model_dir,
    )
    return forecasting.score_late_payment(
        model, outcomes.filter(f"due_date >= {literal(cutoff)}")
    )


def run_delay_forecast(ledger: DataFrame, model_dir: str, *, cutoff: date) -> DataFrame:
    """Train on notes created before ``cutoff`` and forecast days to payment (``predicted_days``) from that date on."""
    outcomes = materialize(
        forecasting.label_note_outcomes(conform(ledger, "ledger_notes"))
    )
    model = save_model(
        forecasting.fit_payment_delay(outcomes.filter(f"created < {literal(cutoff)}")),
        model_dir,
    )
    return forecasting.forecast_payment_delay(
        model, outcomes.filter(f"created >= {literal(cutoff)}")
    )


def save_model(model: dict[str, DataFrame], model_dir: str) -> TableFolder:
    """Publish a fitted model and return the saved copy. Load it in a later session with ``releases.get_latest_release``."""
    with publish(model["baseline"].sparkSession, model_dir) as release:
        release.save_all(**model)
    return release
