"""Derive stages, delays and alerts for letters of credit (LCs)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.money import MONEY_TYPE, UNSIGNED_DECIMAL_PATTERN, total
from quaybook.functions.sql import first_matching_label, is_in, literal
from quaybook.functions.text import (
    WHITESPACE_PATTERN,
    clean_text,
    regex_matches,
    clean_and_trim,
)
from quaybook.relational.frames import with_columns
from quaybook.relational.ranking import with_row_number
from quaybook.relational.summaries import breakdown_with_total

# Statuses that mean an LC has been paid, in English and French.
SETTLED_STATUSES = ("PAID", "PAYÉ", "SETTLED", "CLOSED", "CLÔTURÉ", "RÉGLÉ")

# Placeholder values in an LC register that mean the bank raised no discrepancies.
NO_DISCREPANCY_VALUES = ("", "nan", "NONE", "NIL")


def with_lc_stages(lcs: DataFrame, as_of: date) -> DataFrame:
    """Add each LC's stage, unpaid amount, discrepancy count, delays and missed-deadline flags."""
    stage_conditions = {
        "SETTLED": f"paid_date IS NOT NULL OR {is_in('upper(' + clean_and_trim('status_text') + ')', SETTLED_STATUSES)}",
        "PRESENTED": "presented IS NOT NULL",
        "SHIPPED": "bl_date IS NOT NULL",
    }
    return with_columns(
        lcs,
        lc_stage=first_matching_label(stage_conditions, otherwise="OPEN"),
        unpaid=f"CAST(IF(lc_stage = 'SETTLED', 0, amount) AS {MONEY_TYPE})",
        objections=f"coalesce({clean_and_trim('discrepancies')}, '')",
        discrepancy_count=_count_discrepancies("objections"),
        days_to_expiry=f"datediff(expiry, {literal(as_of)})",
        days_to_present="datediff(presented, bl_date)",
        days_to_pay="datediff(paid_date, presented)",
        days_to_cash="datediff(paid_date, bl_date)",
        shipped_late="coalesce(bl_date > latest_shipment, false)",
        presented_late="coalesce(presented > expiry, false)",
    ).drop("objections")


def with_lc_alerts(
    lcs: DataFrame,
    as_of: date,
    warn_days: int = 15,
    presentation_days: int = 21,
    payment_days: int = 10,
) -> DataFrame:
    """Apply ``with_lc_stages``, then add each LC's highest-priority ``alert`` and whether it needs action (``is_active``).

    The expiry warning starts ``warn_days`` before expiry. Documents are due at the bank ``presentation_days``
    after the BL date, and payment is due ``payment_days`` after presentation.
    """
    as_of_literal = literal(as_of)
    alert_conditions = {
        "SETTLED": "lc_stage = 'SETTLED'",
        "EXPIRED": "days_to_expiry < 0 AND presented IS NULL",
        "LATE_SHIPMENT": "shipped_late",
        "LATE_PRESENTATION": "presented_late",
        "PRESENTATION_OVERDUE": f"presented IS NULL AND datediff({as_of_literal}, bl_date) > {presentation_days}",
        "DISCREPANT": "discrepancy_count > 0",
        "EXPIRING": f"days_to_expiry BETWEEN 0 AND {warn_days}",
        "PAYMENT_DUE": f"datediff({as_of_literal}, presented) > {payment_days}",
        "AWAITING_SHIPMENT": "bl_date IS NULL",
    }
    return with_columns(
        with_lc_stages(lcs, as_of),
        alert=first_matching_label(alert_conditions),
        is_active="coalesce(alert NOT IN ('SETTLED', 'AWAITING_SHIPMENT'), false)",
    )


def lc_summary(lcs_with_alerts: DataFrame) -> DataFrame:
    """Aggregate counts, amounts, fees and median delays in total and by bank, client, stage and alert."""
    return breakdown_with_total(
        lcs_with_alerts,
        {
            "ISSUING_BANK": clean_text("issuing_bank"),
            "CLIENT": clean_text("client"),
            "LC_STAGE": "lc_stage",
            "ALERT": "alert",
        },
        letters="count(row_id)",
        discrepant_letters="count_if(discrepancy_count > 0)",
        active_alerts="count_if(is_active)",
        discrepancy_count="coalesce(sum(discrepancy_count), 0)",
        **{name: total(name) for name in ("amount", "unpaid", "fees")},
        unpaid_at_risk=total("unpaid", "is_active"),
        **{
            f"median_{delay}": f"median({delay})"
            for delay in ("days_to_present", "days_to_pay", "days_to_cash")
        },
    )


def rank_by_unpaid(summary: DataFrame) -> DataFrame:
    """Add a ``place`` rank to ``lc_summary`` output, partitioned by dimension, largest unpaid amount first."""
    return with_row_number(summary, [F.desc("unpaid"), "group_value"], ["dimension"])


def _count_discrepancies(text: str) -> str:
    """Build SQL to parse a discrepancy count from a placeholder for none, a number or a ';'-separated list."""
    is_numeric = regex_matches(text, rf"^{UNSIGNED_DECIMAL_PATTERN}\z")
    return f"""CASE
        WHEN {is_in(text, NO_DISCREPANCY_VALUES)} THEN 0
        WHEN {is_numeric} THEN try_cast(concat('0', substring_index({text}, '.', 1)) AS bigint)
        ELSE regexp_count({text}, {literal(f"[^;{WHITESPACE_PATTERN}][^;]*")})
    END"""
