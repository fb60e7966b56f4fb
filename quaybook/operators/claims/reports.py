"""Summary reports for a claims reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.money import percentage, safe_divide, total
from quaybook.functions.sql import literal
from quaybook.operators.claims.tracker import mark_secondary
from quaybook.relational.frames import aggregate, with_columns, project, union_by_name
from quaybook.relational.ranking import with_row_number
from quaybook.relational.summaries import (
    breakdown,
    breakdown_with_total,
    build_fixed_report,
)

IS_UNBILLED = "billing_status = 'NOT_BILLED'"

_CLAIM_SUMS = {
    name: total(name) for name in ("claimed", "billed", "collected", "open_amount")
}

KPI_DIMENSIONS = {
    "BL_YEAR": "year(bl_start)",
    "CLAIM_TYPES": "claim_types",
    "TYPE_KEY": "type_key",
    "BILLING_STATUS": "billing_status",
    "CLAIM_STATUS": "claim_status",
    "MATCH_METHOD": "match_method",
    "REGIONS": "regions",
    "INCOTERM": "incoterm",
}


def reconciliation_kpis(claims: DataFrame) -> DataFrame:
    """Compute counts, amounts, billing rate and collection rate, in total and by each of ``KPI_DIMENSIONS``."""
    grouped = breakdown_with_total(
        claims,
        KPI_DIMENSIONS,
        claims="count(claim_id)",
        unbilled_claims=f"count_if({IS_UNBILLED})",
        **_CLAIM_SUMS,
        unbilled_amount=total("claimed", IS_UNBILLED),
    )
    return with_columns(
        grouped,
        billing_rate=safe_divide("billed", "claimed"),
        collection_rate=safe_divide("abs(collected)", "billed"),
    )


def amount_controls(
    claims: DataFrame, citations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return a single row with the amount check results and the number of cited notes found in the ledger."""
    doc_references = union_by_name(
        project(citations, doc_no="cited_no", is_cited="true"),
        project(documents, "doc_no"),
    )
    citation_counts = aggregate(
        doc_references,
        ["doc_no"],
        citations="count(is_cited)",
        is_found="bool_or(is_cited IS NULL)",
    )
    listed_count = "coalesce(sum(citations), 0)"
    found_count = "coalesce(sum(IF(is_found, citations, 0)), 0)"
    return aggregate(
        union_by_name(claims, citation_counts),
        ok_claims="count_if(amount_check = 'OK')",
        under_billed="count_if(amount_check = 'UNDER_BILLED')",
        over_billed="count_if(amount_check = 'OVER_BILLED')",
        gap_total=total("gap"),
        failed_gap_total=total("abs(gap)", "amount_check <> 'OK'"),
        surplus_claims="count_if(surplus_count > 0)",
        near_claims="count_if(match_method = 'NEAR')",
        cited_listed=listed_count,
        cited_found=found_count,
        cited_missing=f"{listed_count} - {found_count}",
        found_pct=percentage(found_count, listed_count),
    )


def unbilled_by_status(claims: DataFrame) -> DataFrame:
    """Aggregate unbilled claims by tracker status and BL year, with an 'ALL' rollup across years."""
    unbilled_by_year = with_columns(
        claims.filter(IS_UNBILLED),
        bl_year="explode(array(string(year(bl_start)), 'ALL'))",
    )
    return aggregate(
        unbilled_by_year,
        ["claim_status", "bl_year"],
        claims="count(*)",
        claimed=total("claimed"),
    )


def build_billing_funnel(claims: DataFrame) -> DataFrame:
    """Return the claim count and amount at each of the six billing stages, from tracked to settled."""
    stages = {
        "TRACKED": ("true", "claimed"),
        "NOT_BILLED": (IS_UNBILLED, "claimed"),
        "BILLED": ("doc_count > 0", "billed"),
        **{
            status: (f"billing_status = '{status}'", "billed")
            for status in ("SETTLED", "PARTIAL", "UNCOLLECTED")
        },
    }
    rows = (
        {
            "stage": literal(stage),
            "claims": f"count_if({condition})",
            "amount": total(amount_column, condition),
        }
        for stage, (condition, amount_column) in stages.items()
    )
    return build_fixed_report(claims, rows)


def collapse_small_groups(
    claims: DataFrame, dimension: str = "regions", min_claims: int = 3
) -> DataFrame:
    """Rank groups by claimed amount, merging those below ``min_claims`` into a final ``is_other`` row."""
    counts = {"claims": "count(*)", "unbilled_claims": f"count_if({IS_UNBILLED})"}
    grouped = aggregate(claims, [dimension], **counts, **_CLAIM_SUMS)
    is_small = f"claims < {min_claims}"
    collapsed = aggregate(
        with_columns(
            grouped,
            is_other=is_small,
            **{dimension: f"IF({is_small}, NULL, {dimension})"},
        ),
        [dimension, "is_other"],
        claims="sum(claims)",
        unbilled_claims="sum(unbilled_claims)",
        **_CLAIM_SUMS,
    )
    return project(
        with_row_number(collapsed, ["is_other", F.desc("claimed"), dimension]),
        *("place", dimension, "is_other", "claims", "unbilled_claims", *_CLAIM_SUMS),
        billing_rate=safe_divide("billed", "claimed"),
        nothing_billed="billed = 0 AND NOT is_other",
    )


def untracked_summary(untracked: DataFrame) -> DataFrame:
    """Aggregate untracked voyages and their notes in total, by note type and by region."""
    return breakdown_with_total(
        untracked,
        {"DOC_TYPE": "doc_type", "REGIONS": "regions"},
        voyages="count(doc_count)",
        doc_count="coalesce(sum(doc_count), 0)",
        amount=total("amount"),
        open_amount=total("open_amount"),
    )


def source_census(
    lines: DataFrame, merged: DataFrame, flagged_documents: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count the input tracker lines and ledger notes by reconciliation outcome."""
    measures = {"row_count": "count(row_id)", "amount": total("amount")}
    line_dimensions = {
        "FILE_RANK": "file_rank",
        "IN_SECONDARY": "in_secondary",
        "LINE_SCOPE": "line_scope",
    }
    document_dimensions = {
        "DOC_TYPE": "doc_type",
        "BL_YEAR": "year(bl_date)",
        "IS_MATCHED": "is_matched",
    }
    return union_by_name(
        breakdown(mark_secondary(merged, lines), line_dimensions, **measures),
        breakdown(flagged_documents, document_dimensions, **measures),
        aggregate(ledger, dimension="'EXPORT'", group_value="''", **measures),
    )
