"""Measure client complaints against a service level agreement (SLA)."""

from datetime import date

from pyspark.sql import DataFrame

from quaybook.functions.dates import bucket_days, format_month
from quaybook.functions.money import safe_divide, total
from quaybook.functions.sql import first_matching_label, is_in, literal
from quaybook.functions.text import normalize_party_name, clean_and_trim
from quaybook.relational.frames import with_columns, project
from quaybook.relational.ranking import with_row_number
from quaybook.relational.summaries import TOTAL, breakdown_with_total

# Statuses that mean a complaint is closed, in English and French.
CLOSED_STATUSES = (
    "CLOSED",
    "CLÔTURÉ",
    "CLOTURE",
    "SETTLED",
    "REJECTED",
    "REJETÉ",
    "PAID",
    "RÉGLÉ",
)

# Age buckets for open complaints, mapped to their inclusive upper bound in days.
BACKLOG_BUCKETS = {
    "0-30": 30,
    "31-60": 60,
    "61-90": 90,
    "91-180": 180,
    "OVER_180": None,
}

IS_LATE = "sla_status <> 'ON_TIME'"


def assess_complaints(
    complaints: DataFrame, as_of: date, sla_days: int = 30
) -> DataFrame:
    """Add ``sla_status``, the handling time of closed complaints and the age of open ones.

    If a closed complaint has no ``closed_date``, its handling time is measured up to ``as_of``.
    """
    status = f"coalesce(upper({clean_and_trim('status_text')}), '')"
    return with_columns(
        complaints,
        client_key=normalize_party_name("client"),
        is_closed=f"closed_date IS NOT NULL OR {is_in(status, CLOSED_STATUSES)}",
        elapsed_days=f"datediff(coalesce(closed_date, {literal(as_of)}), received)",
        handling_days="IF(is_closed, elapsed_days, NULL)",
        age_days="IF(is_closed, NULL, elapsed_days)",
        age_bucket=bucket_days("age_days", BACKLOG_BUCKETS),
        sla_status=first_matching_label(
            {
                "OPEN_LATE": f"age_days > {sla_days}",
                "CLOSED_LATE": f"handling_days > {sla_days}",
            },
            otherwise="ON_TIME",
        ),
        acceptance=f"IF(claimed > 0, {safe_divide('accepted', 'claimed')}, NULL)",
    )


def complaint_summary(assessed: DataFrame) -> DataFrame:
    """Aggregate backlog, SLA breaches and acceptance rate in total and by type, handler, client, month and age."""
    return breakdown_with_total(
        assessed,
        {
            "COMPLAINT_TYPE": clean_and_trim("complaint_type"),
            "HANDLER_NAME": clean_and_trim("handler_name"),
            "CLIENT": "client_key",
            "MONTH": format_month("received"),
            "AGE_BUCKET": "age_bucket",
        },
        complaint_count="count(row_id)",
        backlog="count_if(NOT is_closed)",
        open_late="count_if(sla_status = 'OPEN_LATE')",
        closed_late="count_if(sla_status = 'CLOSED_LATE')",
        late=f"count_if({IS_LATE})",
        claimed=total("claimed"),
        accepted=total("accepted"),
        open_claimed=total("claimed", "NOT is_closed"),
        acceptance_rate=safe_divide(
            total("accepted"),
            total("claimed"),
            otherwise=f"IF(dimension = '{TOTAL}', NULL, 0)",
        ),
        median_handling_days="median(handling_days)",
        median_age_days="median(age_days)",
    )


def sla_breaches(assessed: DataFrame) -> DataFrame:
    """Return the complaints that breach the SLA, ranked open before closed, then oldest first."""
    detail_columns = (
        "complaint_no",
        "client_key",
        "sla_status",
        "received",
        "elapsed_days",
        "claimed",
    )
    breaches = project(assessed.filter(IS_LATE), "row_id", "is_closed", *detail_columns)
    return project(
        with_row_number(breaches, ["is_closed", "received", "row_id"]),
        "row_id",
        "place",
        *detail_columns,
    )
