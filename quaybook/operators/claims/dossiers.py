"""Build detailed per-claim views that combine tracker and ledger data."""

from pyspark.sql import DataFrame

from quaybook.functions.sql import array, literal, named_struct
from quaybook.functions.text import clean_and_trim
from quaybook.operators.claims.anomalies import surplus_alerts
from quaybook.operators.claims.matching import with_citation_counts
from quaybook.operators.claims.reconciliation import Reconciliation, build_claim_table
from quaybook.operators.claims.tracker import (
    CLAIM_KEY,
    filter_in_scope,
    with_cited_numbers,
)
from quaybook.relational.frames import (
    aggregate,
    join,
    null_safe_join,
    project,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number

# Map each descriptive list of a claim to the expression it collects from tracker lines or retained notes.
_LINE_LIST_EXPRS = {
    "sources": "concat(file_rank, ': ', coalesce(sheet, ''))",
    "line_statuses": "line_status",
    "origins": "origin",
    "products": "product",
    "sales_invoices": "sales_invoice",
    "remarks": "remark",
}
_NOTE_LIST_EXPRS = {
    "note_types": "doc_type",
    "note_dates": "string(created)",
    "note_clients": "client",
    "note_entities": "entity",
    "note_regions": "sales_region",
    "currencies": "currency",
}


def claim_dossiers(reconciliation: Reconciliation) -> DataFrame:
    """Enrich the output of ``build_claim_table`` with each claim's citations and surplus notes."""
    surplus = surplus_alerts(reconciliation.claims, reconciliation.surplus_pairs)
    claims_with_citations = with_citation_counts(
        with_cited_numbers(build_claim_table(reconciliation), reconciliation.citations),
        reconciliation.checked_citations,
    )
    dossiers = join(
        claims_with_citations,
        project(surplus, "claim_id", "surplus_amount", "surplus_numbers"),
        ["claim_id"],
        "left",
    )
    return dossiers.fillna(0, "surplus_amount").fillna("", "surplus_numbers")


def claim_descriptions(
    reconciliation: Reconciliation, ledger: DataFrame, trackers: DataFrame
) -> DataFrame:
    """Return one row per claim, list and distinct non-blank ``item``, with ``position`` in first-seen order.

    ``ledger`` and ``trackers`` are the inputs that were reconciled. Their descriptive columns, especially
    remarks, are large, so the reconciliation omits them and they are joined back here on ``row_id``.
    Long format lets the many remarks of a liner's claim be distributed across the cluster like any other rows.
    """
    claim_ids = project(reconciliation.claims, *CLAIM_KEY, "claim_id")
    lines = join(
        null_safe_join(
            filter_in_scope(reconciliation.lines), claim_ids, CLAIM_KEY, "inner"
        ),
        project(trackers, "row_id", "origin", "product", "sales_invoice", "remark"),
        ["row_id"],
    )
    notes = join(
        project(reconciliation.retained_pairs, "claim_id", row_id="doc_row_id"),
        join(
            reconciliation.documents.drop("currency"),
            project(ledger, "row_id", "currency"),
            ["row_id"],
        ),
        ["row_id"],
    )
    items = union_by_name(
        _explode_list_items(lines, _LINE_LIST_EXPRS),
        _explode_list_items(notes, _NOTE_LIST_EXPRS),
    ).filter("item <> ''")
    distinct_items = aggregate(
        items, ["claim_id", "list_name", "item"], row_id="min(row_id)"
    )
    ranked_items = with_row_number(
        distinct_items, ["row_id"], ["claim_id", "list_name"], "position"
    )
    return project(ranked_items, "claim_id", "list_name", "position", "item")


def _explode_list_items(df: DataFrame, list_exprs: dict[str, str]) -> DataFrame:
    entries = array(
        named_struct(list_name=literal(name), item=clean_and_trim(expr))
        for name, expr in list_exprs.items()
    )
    return project(df, "claim_id", "row_id", f"inline({entries})")
