"""Queries for claim revenue leakage, collection delays and source data integrity."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import Config
from quaybook.operators.claims import tracker
from quaybook.operators.claims.ledger import count_notes_by_vessel, prepare_documents
from quaybook.operators.claims.reconciliation import reconcile
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.leakage import (
    chain,
    delays,
    exposure,
    follow_up,
    reissues,
    vessels,
)
from quaybook.plans.leakage import LeakageAnalysis, run_leakage
from quaybook.plans.reconciliation import run_reconciliation
from quaybook.queries.claims import load_claim_inputs
from quaybook.sources.tables import input_table, read_optional_table
from quaybook.storage.scratch import materialize, create_scratch_folder

# Desk-specific config: note types for LC charges and discounts, and flow directions for two more charges.
CHARGE_NOTES_CONFIG = Path(__file__).with_name("charge_notes.json")

_AMOUNT_COLUMNS = ("claimed", "billed", "collected", "open_amount")
_EXPOSURE_COLUMNS = ("leakage_type", "direction", "exposed", "receivable", "payable")
_DELAY_COLUMNS = ("days_to_issue", "days_to_pay", "overdue_days", "overdue_bucket")


def leakage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's amounts from freight paid to collected, its leakage type and its receivable or payable."""
    notes, lines = load_claim_inputs(spark, data_dir)
    reconciliation_folder = run_reconciliation(
        notes, lines, create_scratch_folder(spark).path, with_reports=False
    )
    out = run_leakage(
        reconciliation_folder,
        notes,
        create_scratch_folder(spark).path,
        freight=_load_freight_invoices(spark, data_dir),
    )
    return out["leakage_analysis"].select(
        "claim_id",
        *chain.VOYAGE,
        "freight_paid",
        *_AMOUNT_COLUMNS,
        "age_days",
        *_EXPOSURE_COLUMNS,
        "is_stale",
        "has_surplus"
    )


def configured_family_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leakage across all claim families using the settings in ``CHARGE_NOTES_CONFIG``."""
    config = Config.load(CHARGE_NOTES_CONFIG)
    notes, lines = load_claim_inputs(spark, data_dir)
    reconciliation = reconcile(notes, lines, ClaimRules(families="all", config=config))
    claims = LeakageAnalysis(reconciliation, notes, config=config).classified_claims()
    return claims.select(
        "claim_id", *chain.VOYAGE, "type_key", *_AMOUNT_COLUMNS, *_EXPOSURE_COLUMNS
    )


def document_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note with its claim, days to issue, days to pay and days overdue."""
    note_delays = _build_leakage_analysis(spark, data_dir).delays()
    return note_delays.select(
        "row_id", "doc_no", "open_amount", "is_matched", "claim_id", *_DELAY_COLUMNS
    )


def claim_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with the amount paid to the shipowner and the issue, due and payment dates of its notes."""
    analysis = _build_leakage_analysis(
        spark, data_dir, _load_freight_invoices(spark, data_dir)
    )
    return analysis.chain(analysis.delays()).select(
        "claim_id",
        "freight_paid",
        "freight_date",
        "first_created",
        "first_paid",
        "first_due",
        *_DELAY_COLUMNS
    )


def flow_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each claim is receivable from or payable to the buyer."""
    return _build_classified_claims(spark, data_dir).select(
        "claim_id", "incoterm", "direction"
    )


def leakage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise exposure by leakage type, and by incoterm and direction."""
    return exposure.leakage_summary(_build_classified_claims(spark, data_dir))


def recovery_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recoverable amounts by level of certainty, and the amount payable to buyers."""
    return exposure.recovery_scenarios(_build_classified_claims(spark, data_dir))


def value_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the value chain totals from freight paid to collected, with warning counts."""
    analysis = _build_leakage_analysis(
        spark, data_dir, _load_freight_invoices(spark, data_dir)
    )
    note_delays = materialize(analysis.delays())
    return exposure.value_chain(
        analysis.chain(note_delays), analysis.controls(note_delays)
    )


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and tail statistics for note delays and the age of unstarted claims."""
    analysis = _build_leakage_analysis(spark, data_dir)
    return delays.delay_statistics(analysis.delays(), analysis.classified_claims())


def approximate_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles per client over all in-scope notes."""
    documents = prepare_documents(
        input_table(spark, data_dir, "ledger_notes"), ClaimRules()
    )
    return delays.estimate_client_delay_percentiles(documents)


def note_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the open balance of matched notes by aging bucket."""
    return delays.note_aging(_build_leakage_analysis(spark, data_dir).delays())


def note_aging_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the open balance of matched notes by client and aging bucket, largest first."""
    return delays.note_aging_by_client(
        _build_leakage_analysis(spark, data_dir).delays()
    )


def unstarted_claims_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unstarted claims by age."""
    return delays.summarise_unstarted_by_age(_build_classified_claims(spark, data_dir))


def exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients and regions by outstanding claim exposure."""
    return exposure.exposure_ranking(_build_classified_claims(spark, data_dir))


def vessel_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked vessel's name variants, ledger names and IMO numbers."""
    notes, lines = load_claim_inputs(spark, data_dir)
    merged_lines = tracker.merge_trackers(tracker.code_lines(lines, ClaimRules()))
    return vessels.vessel_registry(merged_lines, count_notes_by_vessel(notes))


def imo_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IMO numbers that appear in the ledger under more than one vessel name."""
    return vessels.imo_conflicts(
        count_notes_by_vessel(input_table(spark, data_dir, "ledger_notes"))
    )


def vessel_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster renamed and misspelt vessels by shared IMO numbers."""
    return vessels.cluster_vessel_identities(
        count_notes_by_vessel(input_table(spark, data_dir, "ledger_notes"))
    )


def reissued_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes that were probably cancelled and reissued, and flag whether the earlier batch is still open."""
    reconciliation = (
        reconcile(*load_claim_inputs(spark, data_dir)).without_parties().saved()
    )
    probable_reissues = materialize(reissues.find_reissues(reconciliation.documents))
    return reissues.describe_reissues(
        probable_reissues, reconciliation.flagged_documents
    )


def integrity_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen integrity checks on the reconciliation and its sources."""
    analysis = _build_leakage_analysis(
        spark, data_dir, _load_freight_invoices(spark, data_dir)
    )
    return analysis.controls(materialize(analysis.reconciliation.flagged_documents))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-priority claims for manual audit, with the evidence to collect."""
    return follow_up.audit_sample(_build_classified_claims(spark, data_dir))


def action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine predefined follow-up actions with their amounts and top cases."""
    return follow_up.action_plan(
        _build_leakage_analysis(spark, data_dir).classified_claims()
    )


def _load_freight_invoices(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_optional_table(spark, data_dir, "freight_invoices")


def _build_classified_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified claims as a lazy plan, for reports that read them only once."""
    notes, lines = load_claim_inputs(spark, data_dir)
    return LeakageAnalysis(reconcile(notes, lines), notes).classified_claims()


def _build_leakage_analysis(
    spark: SparkSession, data_dir: str, freight: DataFrame | None = None
) -> LeakageAnalysis:
    """Build the analysis on materialized claims, for reports that read them more than once."""
    notes, lines = load_claim_inputs(spark, data_dir)
    return LeakageAnalysis(
        reconcile(notes, lines).without_parties().saved(), notes, freight
    )
