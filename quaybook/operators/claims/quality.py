"""Data quality checks for the tracker and the ledger export."""

from pyspark.sql import DataFrame

from quaybook.functions.money import percentage
from quaybook.functions.sql import all_matching_labels, is_in
from quaybook.functions.text import is_padded, regex_matches, trim
from quaybook.relational.frames import (
    aggregate,
    null_safe_join,
    project,
    merge_single_rows,
)

# Amounts that a spreadsheet stores as text: with a decimal comma, or with spaces as thousands separators.
_TEXT_AMOUNT_PATTERN = r"^(\d+,\d{2}|-?\d{1,3}([ \x{202F}]\d{3})+([,.]\d+)?)\z"

# The payment statuses that a tracker is expected to use.
_STANDARD_STATUSES = ("PAID", "PENDING", "NOT YET STARTED", "CLOSED", "NAN")


def vessels_to_review(claims: DataFrame) -> DataFrame:
    """List vessels by ``finding``: a zero-amount claim, or a line that cites notes from another voyage."""
    finding_conditions = {
        "ZERO_AMOUNT": "claimed = 0",
        "MULTI_VOYAGE": "match_method IN ('CITED_ONLY', 'KEY_PLUS_CITED')",
    }
    findings = project(
        claims,
        finding=f"explode({all_matching_labels(finding_conditions)})",
        vessels="vessels",
    )
    return findings.filter("finding IS NOT NULL").distinct()


def tracker_quality(
    lines: DataFrame, claims: DataFrame, vessels_to_review: DataFrame
) -> DataFrame:
    """Return one row of counts of the data entry issues that make a tracker hard to reconcile."""
    entry_issue_counts = aggregate(
        lines,
        amounts_as_text=f"count_if({regex_matches(trim('amount_text'), _TEXT_AMOUNT_PATTERN)})",
        bl_ranges="count_if(contains(bl_text, ' - '))",
        padded_vessels=f"count_if({is_padded('vessel')})",
        free_text_statuses=f"count_if(NOT {is_in('upper(' + trim('status_text') + ')', _STANDARD_STATUSES)})",
    )
    finding_counts = aggregate(
        vessels_to_review,
        zero_amount_vessels="count_if(finding = 'ZERO_AMOUNT')",
        multi_voyage_vessels="count_if(finding = 'MULTI_VOYAGE')",
    )
    return merge_single_rows(
        entry_issue_counts,
        aggregate(claims, multi_line_claims="count_if(line_count > 1)"),
        finding_counts,
    ).fillna(0)


def vessel_coverage(tracked_vessels: DataFrame, ledger_vessels: DataFrame) -> DataFrame:
    """Return one row counting tracked vessels missing from the entire ledger. A high count suggests a filtered export."""
    known_vessels = project(ledger_vessels, "vessel_key", is_known="true").distinct()
    absent_count = "(count(vessel_key) - count(is_known))"
    return aggregate(
        null_safe_join(tracked_vessels, known_vessels, ["vessel_key"]),
        tracked_vessels="count(vessel_key)",
        absent_vessels=absent_count,
        absent_pct=percentage(absent_count, "count(vessel_key)"),
    )
