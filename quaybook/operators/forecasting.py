"""Predict payment behaviour from each client's payment history.

Both models are credibility estimates (Bühlmann and Straub, 1970): they blend a client's own history with a
baseline, weighted by sample size and between-client variance. A model is a small set of tables, one of which
has a row per client. Fitting uses aggregations and scoring uses joins, so model size is not limited.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from quaybook.functions.sql import literal
from quaybook.functions.text import normalize_party_name
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
    with_totals,
)
from quaybook.storage.folders import TableFolder

# Model tables keyed by name, either freshly fitted or loaded from storage.
Model = Mapping[str, DataFrame] | TableFolder


def label_invoice_outcomes(
    balances: DataFrame, as_of: date, late_days: int = 30
) -> DataFrame:
    """Label positive invoices that have a due date with ``is_late``: still open, or paid over ``late_days`` late.

    The outcome is unknown, so the label is null, until more than ``late_days`` have passed since the due date.
    """
    is_late = f"balance > 0.01 OR coalesce(datediff(last_paid, due_date) > {late_days}, false)"
    return project(
        balances.filter("amount > 0 AND due_date IS NOT NULL"),
        *("row_id", "due_date"),
        client_key=normalize_party_name("client"),
        is_late=f"IF(datediff({literal(as_of)}, due_date) > {late_days}, {is_late}, NULL)",
    )


def fit_late_payment(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Fit the overall late-payment rate, and each client's own rate and credibility weight."""
    training_data = with_columns(
        outcomes.filter("is_late IS NOT NULL"), target="double(is_late)"
    )
    client_weights = _compute_credibility_weights(
        training_data, "client_key", "avg(target)"
    )
    return {
        "baseline": aggregate(training_data, late_share="avg(target)"),
        "clients": project(
            client_weights, "client_key", "weight", client_share="centre"
        ),
    }


def score_late_payment(model: Model, invoices: DataFrame) -> DataFrame:
    """Add ``late_probability`` to invoices that have a ``client_key``; an unseen client gets the baseline."""
    enriched = with_totals(
        null_safe_join(invoices, model["clients"], ["client_key"]), model["baseline"]
    )
    probability = "least(coalesce(weight * client_share + (1 - weight) * late_share, late_share, 0.5), 1)"
    return with_columns(enriched, late_probability=probability).drop(
        "weight", "client_share", "late_share"
    )


def label_note_outcomes(ledger: DataFrame) -> DataFrame:
    """Return each note's client key, payment terms and ``days_to_pay`` (null until the note is paid)."""
    return project(
        ledger,
        *("row_id", "created"),
        client_key=normalize_party_name("client"),
        term_days="datediff(due_date, created)",
        days_to_pay="datediff(paid_date, created)",
    )


def fit_payment_delay(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Fit the median delay overall and per payment term, and each client's median residual from that baseline.

    Medians suit a forecast evaluated by absolute error, and are robust to outliers from mistyped dates. Term
    medians are credibility-weighted like client medians, so a rare term is shrunk towards the overall median.
    """
    paid_notes = outcomes.filter("days_to_pay IS NOT NULL")
    term_weights = _compute_credibility_weights(
        with_columns(paid_notes, target="double(days_to_pay)"),
        "term_days",
        "median(target)",
    )
    model = {
        "baseline": aggregate(paid_notes, overall_delay="median(days_to_pay)"),
        "terms": project(
            term_weights, "term_days", term_weight="weight", term_delay="centre"
        ),
    }
    residuals = with_columns(
        _with_baseline_delay(model, paid_notes), target="days_to_pay - usual_delay"
    )
    client_weights = _compute_credibility_weights(
        residuals, "client_key", "median(target)"
    )
    return {
        **model,
        "clients": project(client_weights, "client_key", lag="weight * centre"),
    }


def forecast_payment_delay(model: Model, notes: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to notes that have a ``client_key`` and ``term_days``."""
    enriched = null_safe_join(
        _with_baseline_delay(model, notes), model["clients"], ["client_key"]
    )
    return with_columns(enriched, predicted_days="usual_delay + coalesce(lag, 0)").drop(
        "usual_delay", "lag"
    )


def _with_baseline_delay(model: Model, notes: DataFrame) -> DataFrame:
    enriched = with_totals(
        null_safe_join(notes, model["terms"], ["term_days"]), model["baseline"]
    )
    baseline_delay = "coalesce(overall_delay + term_weight * (term_delay - overall_delay), overall_delay, term_days, 0)"
    return with_columns(enriched, usual_delay=baseline_delay).drop(
        "term_weight", "term_delay", "overall_delay"
    )


def _compute_credibility_weights(
    training_data: DataFrame, group_key: str, centre_expr: str
) -> DataFrame:
    """Compute each group's ``centre`` (mean or median of ``target``) and its credibility ``weight``, from 0 to 1."""
    group_stats = aggregate(
        training_data,
        [group_key],
        n="double(count(*))",
        mean="avg(target)",
        variance="var_pop(target)",
        centre=centre_expr,
    )
    within_variance = "try_divide(sum(n * variance), sum(n) - count(*))"
    between_sum_of_squares = "sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)"
    between_variance = f"try_divide({between_sum_of_squares} - (count(*) - 1) * {within_variance}, sum(n) - sum(n * n) / sum(n))"
    variances = aggregate(
        group_stats,
        within_groups=within_variance,
        between_groups=f"greatest({between_variance}, 0)",
    )
    weight = "coalesce(try_divide(n * between_groups, n * between_groups + within_groups), 0)"
    return with_columns(with_totals(group_stats, variances), weight=weight)
