"""Queries over the desk's registers: letters of credit, complaints and port calls."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_AS_OF
from quaybook.operators import complaints, credit_letters, laytime
from quaybook.plans.modules import (
    run_complaint_sla,
    run_laytime_audit,
    run_lc_monitoring,
)
from quaybook.sources.tables import input_table
from quaybook.storage.scratch import create_scratch_folder

_LC_STATE_COLUMNS = ("lc_stage", "unpaid", "discrepancy_count", "days_to_expiry")


def load_monitored_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load letters of credit with their stages and alerts as of the reporting date."""
    return credit_letters.with_lc_alerts(
        input_table(spark, data_dir, "credit_letters"), DEFAULT_AS_OF
    )


def load_assessed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complaints and assess them as of the reporting date."""
    return complaints.assess_complaints(
        input_table(spark, data_dir, "complaints"), DEFAULT_AS_OF
    )


def lc_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage, unpaid amount, discrepancies and delays of each letter of credit."""
    return load_monitored_letters(spark, data_dir).select(
        "row_id",
        *_LC_STATE_COLUMNS,
        "days_to_present",
        "days_to_pay",
        "days_to_cash",
        "shipped_late",
        "presented_late",
    )


def lc_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority alert for each letter of credit."""
    outputs = run_lc_monitoring(
        input_table(spark, data_dir, "credit_letters"),
        create_scratch_folder(spark).path,
        as_of=DEFAULT_AS_OF,
    )
    return outputs["lc_monitoring"].select(
        "row_id", "lc_no", *_LC_STATE_COLUMNS, "alert", "is_active"
    )


def lc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise letters of credit, fees, discrepancies and delays overall and by bank, client, stage and alert."""
    return credit_letters.rank_by_unpaid(
        credit_letters.lc_summary(load_monitored_letters(spark, data_dir))
    )


def complaint_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each complaint against the 30-day SLA."""
    outputs = run_complaint_sla(
        input_table(spark, data_dir, "complaints"),
        create_scratch_folder(spark).path,
        as_of=DEFAULT_AS_OF,
    )
    return outputs["complaint_sla"].select(
        *("row_id", "client_key", "received", "claimed", "accepted", "is_closed"),
        *("handling_days", "age_days", "age_bucket", "sla_status", "acceptance"),
    )


def complaint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise backlog, SLA breaches and acceptance overall and by type, client, handler, month and age."""
    return complaints.complaint_summary(load_assessed_complaints(spark, data_dir))


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints that breach the SLA, ranked with open and oldest first."""
    return complaints.sla_breaches(load_assessed_complaints(spark, data_dir))


def laytime_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port call's allowed and counted laytime and the resulting demurrage or despatch."""
    port_calls = laytime.calculate_laytime(input_table(spark, data_dir, "port_calls"))
    return port_calls.select(
        "row_id", "allowed", "counted", "excess", "outcome", "excess_days", "computed"
    )


def laytime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each port call's recomputed amount with the amount paid or claimed."""
    outputs = run_laytime_audit(
        input_table(spark, data_dir, "port_calls"), create_scratch_folder(spark).path
    )
    return outputs["laytime_audit"].select(
        "row_id", "outcome", "computed", "stated", "gap", "audit_check", "missing_input"
    )


def laytime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recomputed and stated amounts overall and by outcome and audit check."""
    return laytime.laytime_summary(
        laytime.audit_laytime(input_table(spark, data_dir, "port_calls"))
    )
