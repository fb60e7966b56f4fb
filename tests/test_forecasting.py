"""Tests that evaluate the forecasting models on holdout data."""

from datetime import date
from statistics import fmean

import pytest

from quaybook.operators.forecasting import score_late_payment
from quaybook.plans.forecasting import run_delay_forecast, run_late_payment_scoring
from quaybook.queries import sales, sql
from quaybook.relational.frames import with_columns
from quaybook.sources.tables import input_table
from quaybook.storage.releases import get_latest_release
from tests.support import build
from tests.support.compare import collect_by_key, connect_duckdb, single_row, rows

CUTOFF = date(2026, 1, 1)


def test_late_payment_scores_beat_base_rate(spark, data_dir):
    labels_sql = f"""
        SELECT row_id, due_date, balance > 0.01 OR (last_paid - due_date > 30) IS TRUE
        FROM ({sql.load_statement("invoice_payments")}) JOIN invoices USING (row_id)
        WHERE amount > 0 AND due_date IS NOT NULL"""
    invoices = connect_duckdb(data_dir).execute(labels_sql).fetchall()
    base_rate = fmean(is_late for _, due, is_late in invoices if due < CUTOFF)
    labels = {
        row_id: is_late if due <= date(2026, 8, 30) else None
        for row_id, due, is_late in invoices
        if due >= CUTOFF
    }

    scored_rows = rows(sales.late_payment_scoring(spark, data_dir))
    assert collect_by_key(scored_rows, "row_id", "is_late") == labels
    assert all(0 <= row["late_probability"] <= 1 for row in scored_rows)
    labelled_rows = [row for row in scored_rows if row["is_late"] is not None]
    brier_score = fmean(
        (row["late_probability"] - row["is_late"]) ** 2 for row in labelled_rows
    )
    assert brier_score < 0.85 * fmean(
        (base_rate - row["is_late"]) ** 2 for row in labelled_rows
    )


def test_delay_forecasts_beat_median_baseline(spark, data_dir):
    baseline_sql = """
        SELECT median(paid_date - created) FILTER (year(created) < 2026), count(*) FILTER (year(created) >= 2026)
        FROM ledger_notes"""
    ((median_days, holdout_count),) = (
        connect_duckdb(data_dir).execute(baseline_sql).fetchall()
    )

    predictions = rows(sales.collection_delay_forecast(spark, data_dir))
    assert len(predictions) == holdout_count
    assert all(abs(row["predicted_days"]) < 1000 for row in predictions)
    paid_rows = [row for row in predictions if row["days_to_pay"] is not None]
    mae = fmean(abs(row["predicted_days"] - row["days_to_pay"]) for row in paid_rows)
    assert mae < 0.85 * fmean(
        abs(median_days - row["days_to_pay"]) for row in paid_rows
    )


def test_forecasts_have_no_target_leakage(spark, data_dir, tmp_path):
    ledger_df = input_table(spark, data_dir, "ledger_notes")
    masked_df = with_columns(
        ledger_df,
        paid_date="IF(created < DATE '2026-01-01', paid_date, NULL)",
        balance="amount",
    )
    expected, actual = (
        run_delay_forecast(notes_df, tmp_path, cutoff=CUTOFF)
        for notes_df in (ledger_df, masked_df)
    )
    assert collect_by_key(actual, "row_id", "predicted_days") == pytest.approx(
        collect_by_key(expected, "row_id", "predicted_days")
    )


def test_saved_model_scores_known_and_unseen_clients(spark, tmp_path):
    training_rows = [{"invoice_no": "paid", "client": "GOOD"}] * 9 + [
        {"invoice_no": "open", "client": "BAD"}
    ] * 2
    training_rows.append({"invoice_no": "open", "client": "GOOD"})
    invoices_df = build.make_table(
        spark, "invoices", training_rows, amount=5, due_date="2025-06-01"
    )
    payments_df = build.make_table(
        spark,
        "payments",
        [{"invoice_no": "paid", "paid": 5, "paid_date": "2025-07-01"}],
    )
    run_late_payment_scoring(
        invoices_df, payments_df, tmp_path, cutoff=CUTOFF, as_of=build.AS_OF
    )

    clients_df = build.make_df(
        spark, "client_key string", [("GOOD",), ("BAD",), ("NEW",)]
    )
    scores = collect_by_key(
        score_late_payment(get_latest_release(spark, tmp_path), clients_df),
        "client_key",
        "late_probability",
    )
    assert 0.1 < scores["GOOD"] < scores["NEW"] == 0.25 < scores["BAD"] < 1


def test_forecast_falls_back_to_due_date_without_history(spark, tmp_path):
    notes_df = build.ledger(
        spark, [{"created": "2026-02-01", "due_date": "2026-03-01"}]
    )
    assert (
        single_row(run_delay_forecast(notes_df, tmp_path, cutoff=CUTOFF))[
            "predicted_days"
        ]
        == 28
    )
