"""Sixteen data quality checks on a reconciliation and its sources. Failures are reported, not raised."""

from pyspark.sql import DataFrame

from quaybook.functions.sql import literal
from quaybook.functions.text import normalize_document_id
from quaybook.operators.claims.reconciliation import Reconciliation
from quaybook.operators.claims.reports import IS_UNBILLED
from quaybook.operators.claims.tracker import CLAIM_KEY, filter_in_scope
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    non_desk_columns,
    project,
    union_by_name,
)

# Maps each control's violation count column to its description. The order determines the control number.
CONTROLS = {
    "claimed_lost": "The leakage types do not add up to the reconciliation's claimed total",
    "claims_lost": "The leakage types do not add up to the reconciliation's number of claims",
    "retained_twice": "Note numbers retained more than once",
    "not_in_ledger": "Retained notes that the ledger does not have",
    "lines_without_claim": "Tracker lines in scope that belong to no claim",
    "signs_off": "Claims whose debits and credits do not make up the billed amount",
    "balance_off": "Claims whose collected and open amounts do not make up the billed amount",
    "paid_without_trace": "Claims marked paid that have no note and cite none",
    "negative_claims": "Claims for a negative amount",
    "zero_claims": "Claims for a zero amount",
    "multi_line_claims": "Claims made of several tracker lines (for information)",
    "created_early": "Notes created before their BL date",
    "open_reissues": "Reissued batches whose previous batch is still open",
    "misspelt_vessels": "Vessels that the tracker spells in several ways",
    "shared_hulls": "Hull numbers recorded under several vessel names",
    "freight_missing": "No freight invoices were supplied",
}

_INFORMATIONAL_CONTROL = "multi_line_claims"


def integrity_controls(
    reconciliation: Reconciliation,
    classified_claims: DataFrame,
    flagged_documents: DataFrame,
    ledger: DataFrame,
    freight: DataFrame | None,
    reissues: DataFrame,
    imo_conflicts: DataFrame,
) -> DataFrame:
    """Return one row per control, with its number of ``violations`` and whether it ``passed``."""
    spellings = aggregate(
        reconciliation.lines, ["vessel_key"], has_several="min(vessel) <> max(vessel)"
    )
    metric_dfs = [
        *_compute_claim_metrics(reconciliation, classified_claims),
        *_compute_note_metrics(flagged_documents, ledger),
        _to_count_rows(reissues.filter("previous_is_open"), "open_reissues"),
        _to_count_rows(spellings.filter("has_several"), "misspelt_vessels"),
        _to_count_rows(imo_conflicts, "shared_hulls"),
        _to_count_rows(ledger.limit(0) if freight is None else freight, "freight_rows"),
    ]
    # Every metric is an additive column, so a single aggregation over the union computes them all.
    metrics = union_by_name(*metric_dfs)
    violations = with_columns(
        aggregate(
            metrics,
            **{name: f"coalesce(sum({name}), 0)" for name in non_desk_columns(metrics)},
        ),
        claimed_lost="bigint(abs(claimed - classified_amount) >= 0.01)",
        claims_lost="bigint(claims <> classified_claims)",
        freight_missing="bigint(freight_rows = 0)",
    )
    stack_args = ", ".join(
        f"{control_no}, {name}, {name} = 0 OR {literal(name == _INFORMATIONAL_CONTROL)}, {literal(detail)}"
        for control_no, (name, detail) in enumerate(CONTROLS.items(), 1)
    )
    return project(
        violations,
        f"stack({len(CONTROLS)}, {stack_args}) AS (control_no, violations, passed, detail)",
    )


def _compute_claim_metrics(
    reconciliation: Reconciliation, classified_claims: DataFrame
) -> list[DataFrame]:
    claims = reconciliation.claims
    lines_and_claims = union_by_name(
        project(
            filter_in_scope(reconciliation.lines),
            *CLAIM_KEY,
            is_line="true",
            cites="size(cited) > 0",
        ),
        project(
            claims,
            *CLAIM_KEY,
            "claim_id",
            is_paid_unbilled=f"{IS_UNBILLED} AND claim_status = 'PAID'",
        ),
    )
    by_claim_key = aggregate(
        lines_and_claims,
        CLAIM_KEY,
        lines_without_claim="IF(count(claim_id) = 0, count(is_line), 0)",
        paid_without_trace="IF(count_if(cites) = 0, count_if(is_paid_unbilled), 0)",
    )
    violation_conditions = {
        "signs_off": "abs(debits - credits - billed) >= 0.02",
        "balance_off": "abs(collected + open_amount - billed) >= 0.02",
        "negative_claims": "claimed < 0",
        "zero_claims": "claimed = 0",
        "multi_line_claims": "line_count > 1",
    }
    return [
        project(
            claims,
            "claimed",
            claims="1",
            **{
                name: f"int({condition})"
                for name, condition in violation_conditions.items()
            },
        ),
        project(
            classified_claims,
            classified_claims="int(leakage_type IS NOT NULL)",
            classified_amount="IF(leakage_type IS NULL, NULL, claimed)",
        ),
        project(by_claim_key, "lines_without_claim", "paid_without_trace"),
    ]


def _compute_note_metrics(documents: DataFrame, ledger: DataFrame) -> list[DataFrame]:
    """Check retained notes against the ledger by union and aggregation, which avoids a sort and combines hot keys map-side."""
    retained_notes = project(
        documents.filter("retained_by > 0"), "bl_date", "doc_no", "retained_by"
    )
    ledger_notes = project(
        ledger, "bl_date", doc_no=normalize_document_id("doc_no"), is_exported="true"
    )
    by_doc_no_and_date = aggregate(
        union_by_name(retained_notes, ledger_notes),
        ["doc_no", "bl_date"],
        uses="sum(retained_by)",
        unknown="IF(count(is_exported) = 0, count(retained_by), 0)",
    )
    by_doc_no = aggregate(
        by_doc_no_and_date.filter("uses > 0"),
        ["doc_no"],
        retained_twice="int(sum(uses) > 1)",
        not_in_ledger="sum(unknown)",
    )
    return [
        project(by_doc_no, "retained_twice", "not_in_ledger"),
        _to_count_rows(documents.filter("created < bl_date"), "created_early"),
    ]


def _to_count_rows(df: DataFrame, metric_name: str) -> DataFrame:
    return project(df, **{metric_name: "1"})
