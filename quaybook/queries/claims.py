"""Claim reconciliation queries, from tracker cleansing to ledger matching and reports."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.functions.lists import joined
from quaybook.functions.text import normalize_party_name
from quaybook.operators.claims import (
    anomalies,
    dossiers,
    ledger,
    matching,
    quality,
    reports,
    tracker,
)
from quaybook.operators.claims import reconciliation as tables
from quaybook.operators.claims.cargoes import MISMATCH_FLAGS
from quaybook.operators.claims.reconciliation import Reconciliation, reconcile
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.claims.tracker import CLAIM_KEY
from quaybook.plans import report_figures
from quaybook.plans.crosschecks import run_cargo_check
from quaybook.plans.reconciliation import run_reconciliation
from quaybook.relational.frames import with_columns, union_by_name
from quaybook.sources.tables import input_table
from quaybook.storage.scratch import materialize, create_scratch_folder

RECONCILIATION_COLUMNS = (
    *(
        "claim_id",
        *CLAIM_KEY,
        "line_count",
        "claimed",
        "doc_count",
        "doc_numbers",
        "debits",
        "credits",
    ),
    *(
        "billed",
        "collected",
        "open_amount",
        "gap",
        "billing_status",
        "amount_check",
        "match_method",
    ),
)


def load_claim_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ledger and claim tracker from ``data_dir``."""
    return input_table(spark, data_dir, "ledger_notes"), input_table(
        spark, data_dir, "claim_tracker"
    )


def tracker_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the vessel, client, BL date range and amount of each tracker line."""
    lines = tracker.cleanse_lines(input_table(spark, data_dir, "claim_tracker"))
    return lines.select(
        "row_id", "vessel_key", "client_key", "bl_start", "bl_end", "amount"
    )


def tracker_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected note type, payment status, cited note numbers and scope of each demurrage or despatch line."""
    lines = with_columns(
        _load_coded_lines(spark, data_dir), cited_numbers=joined("cited")
    )
    return lines.select(
        "row_id", "claim_type", "type_key", "line_status", "cited_numbers", "line_scope"
    )


def tracker_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge secondary trackers into the master, deduplicating lines across trackers."""
    coded_lines = _load_coded_lines(spark, data_dir)
    lines = tracker.mark_secondary(tracker.merge_trackers(coded_lines), coded_lines)
    return lines.select("row_id", "file_rank", *tracker.LINE_DEDUP_KEY, "in_secondary")


def tracker_cargo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each merged tracker line to the cargo sold and flag mismatches."""
    inputs = (
        input_table(spark, data_dir, name)
        for name in ("claim_tracker", "sales_orders", "deliveries", "invoices")
    )
    return run_cargo_check(*inputs, create_scratch_folder(spark).path)[
        "tracker_cargo_check"
    ].select(
        "row_id",
        "cargo_link",
        "delivery_row_id",
        "order_row_id",
        "line_incoterm",
        "order_incoterm",
        *MISMATCH_FLAGS,
    )


def claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracker lines into one claim per vessel, BL date range and type."""
    lines = tracker.merge_trackers(materialize(_load_coded_lines(spark, data_dir)))
    claims = tracker.group_claims(lines, with_parties=True)
    return tracker.with_cited_numbers(claims, tracker.citations(lines)).select(
        *(
            "claim_id",
            *CLAIM_KEY,
            "line_count",
            "claimed",
            "claim_status",
            "vessels",
            "claim_types",
        ),
        *("client_names", "regions", "delivery_modes", "cited_numbers", "incoterm"),
    )


def ledger_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope ledger notes with their collected and open amounts."""
    notes = input_table(spark, data_dir, "ledger_notes")
    documents = with_columns(
        ledger.prepare_documents(notes, ClaimRules()),
        client_key=normalize_party_name("client"),
    )
    return ledger.with_as_of(documents, notes).select(
        *("row_id", "doc_no", "doc_type", "vessel_key", "client_key", "bl_date"),
        *("amount", "open_amount", "collected", "as_of"),
    )


def document_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate claim-note pair with how it was matched and whether it was retained."""
    reconciliation = _run_reconciliation(spark, data_dir).without_parties().saved()
    return union_by_name(
        reconciliation.retained_pairs, reconciliation.surplus_pairs
    ).drop("amount")


def match_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's match method (or the reason it is unmatched) and citation counts."""
    reconciliation = _run_reconciliation(spark, data_dir)
    claims = matching.with_citation_counts(
        reconciliation.claims, reconciliation.checked_citations
    )
    return claims.select(
        "claim_id", "match_method", "cited_listed", "cited_found", "cited_matched"
    )


def claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claimed, billed, collected and open amounts of each demurrage or despatch claim."""
    return _reconcile_family(spark, data_dir, "demdesp")


def price_adjustment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile discounts, price adjustments and sundry charges, which can be billed by any note type."""
    return _reconcile_family(spark, data_dir, "priceadj")


def claim_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled claim enriched with its parties, citations and surplus notes."""
    return dossiers.claim_dossiers(_run_reconciliation(spark, data_dir).saved()).select(
        *RECONCILIATION_COLUMNS,
        *(
            "claim_status",
            "vessels",
            "claim_types",
            "client_names",
            "regions",
            "delivery_modes",
            "incoterm",
        ),
        *("cited_numbers", "cited_listed", "cited_found", "cited_matched"),
        *("surplus_count", "surplus_amount", "surplus_numbers"),
    )


def claim_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct text value (products, remarks, etc.) in each claim's lines and notes."""
    notes, lines = load_claim_inputs(spark, data_dir)
    return dossiers.claim_descriptions(
        reconcile(notes, lines).without_parties().saved(), notes, lines
    )


def untracked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voyages billed or credited in the ledger that have no matching tracker line."""
    reconciliation = _run_reconciliation(spark, data_dir).without_parties().saved()
    return tables.untracked_documents(
        reconciliation.flagged_documents, reconciliation.tracked_vessels
    )


def tracker_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tracker line with its raw values, parsed values and claim outcome, for the tracker's owner."""
    return tables.tracker_detail(_run_reconciliation(spark, data_dir))


def reconciliation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts and rates by year, type, status, match method, region and incoterm."""
    return reports.reconciliation_kpis(_run_reconciliation(spark, data_dir).claims)


def amount_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the amount check results and the share of cited note numbers confirmed by the ledger."""
    reconciliation = _run_reconciliation(spark, data_dir)
    return reports.amount_controls(
        reconciliation.claims, reconciliation.citations, reconciliation.documents
    )


def unbilled_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise claims that have no note by tracker status, overall and by year."""
    return reports.unbilled_by_status(_run_reconciliation(spark, data_dir).claims)


def claimed_without_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims marked paid or pending that have no note, and export the full list."""
    reconciliation = _run_reconciliation(spark, data_dir)
    undocumented = materialize(
        anomalies.undocumented_claims(reconciliation.claims, reconciliation.citations)
    )
    report_figures.write_undocumented(undocumented, create_scratch_folder(spark))
    return anomalies.rank_undocumented_claims(undocumented)


def open_balance_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top claims and clients by open balance, and export the full list of open claims."""
    open_claims = materialize(
        anomalies.filter_open_claims(_run_reconciliation(spark, data_dir).claims)
    )
    report_figures.write_open_balances(open_claims, create_scratch_folder(spark))
    return anomalies.rank_open_balances(open_claims)


def probable_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cited note numbers that differ by one digit from an existing note for the same vessel."""
    return _find_probable_typos(_run_reconciliation(spark, data_dir))


def gap_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause of each difference between the claimed and billed amounts."""
    reconciliation = _run_reconciliation(spark, data_dir).without_parties().saved()
    return anomalies.explain_gaps(
        reconciliation.claims, _find_probable_typos(reconciliation)
    )


def surplus_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose voyage has uncited notes in addition to the cited ones."""
    reconciliation = _run_reconciliation(spark, data_dir).without_parties().saved()
    return anomalies.surplus_alerts(reconciliation.claims, reconciliation.surplus_pairs)


def tracker_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data entry errors in the tracker and export the affected vessels."""
    reconciliation = _run_reconciliation(spark, data_dir)
    vessels_to_review = materialize(quality.vessels_to_review(reconciliation.claims))
    report_figures.write_vessels_to_review(
        vessels_to_review, create_scratch_folder(spark)
    )
    return quality.tracker_quality(
        reconciliation.lines, reconciliation.claims, vessels_to_review
    )


def vessel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tracked vessels that never appear in the ledger."""
    # Skip the tracker merge: it only drops duplicate lines, so the set of tracked vessels is the same.
    tracked_vessels = tracker.tracked_vessels(_load_coded_lines(spark, data_dir))
    return quality.vessel_coverage(
        tracked_vessels,
        ledger.count_notes_by_vessel(input_table(spark, data_dir, "ledger_notes")),
    )


def untracked_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate untracked notes by note type and region."""
    return reports.untracked_summary(untracked_documents(spark, data_dir))


def source_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all input tracker lines and ledger notes by reconciliation outcome."""
    notes, lines = load_claim_inputs(spark, data_dir)
    reconciliation = reconcile(notes, lines).without_parties().saved()
    return reports.source_census(
        reconciliation.tracker_lines,
        reconciliation.lines,
        reconciliation.flagged_documents,
        notes,
    )


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by claimed amount, collapsing small ones into one group and flagging those with nothing billed."""
    return reports.collapse_small_groups(
        _run_reconciliation(spark, data_dir).claims, "regions"
    )


def billing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and amount at each funnel stage, from tracked to settled."""
    return reports.build_billing_funnel(_run_reconciliation(spark, data_dir).claims)


def report_figures_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reconciliation's JSON report and read back its headline metrics."""
    notes, lines = load_claim_inputs(spark, data_dir)
    reconciliation_folder = run_reconciliation(
        notes, lines, create_scratch_folder(spark).path, with_reports=False
    )
    return report_figures.extract_headline_figures(
        report_figures.run_report_figures(
            reconciliation_folder, notes, create_scratch_folder(spark).path
        )
    )


def _load_coded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracker.code_lines(
        input_table(spark, data_dir, "claim_tracker"), ClaimRules()
    )


def _run_reconciliation(spark: SparkSession, data_dir: str) -> Reconciliation:
    return reconcile(*load_claim_inputs(spark, data_dir))


def _reconcile_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    out = run_reconciliation(
        *load_claim_inputs(spark, data_dir),
        create_scratch_folder(spark).path,
        families=family,
    )
    return out["claim_reconciliation"].select(*RECONCILIATION_COLUMNS)


def _find_probable_typos(reconciliation: Reconciliation) -> DataFrame:
    return anomalies.find_probable_typos(
        reconciliation.claims,
        reconciliation.checked_citations,
        reconciliation.documents,
    )
