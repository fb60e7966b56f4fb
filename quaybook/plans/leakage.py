"""Analyse a saved reconciliation for revenue leakage, recoverable amounts and follow-up actions."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from quaybook.config import Config, ConfigSource
from quaybook.operators import dashboard
from quaybook.operators.claims.ledger import (
    count_notes_by_vessel,
    resolve_as_of_date,
    with_as_of,
)
from quaybook.operators.claims.reconciliation import MATCHING_COLUMNS, Reconciliation
from quaybook.operators.leakage import delays as timing
from quaybook.operators.leakage import exposure, follow_up, reissues, vessels
from quaybook.operators.leakage.chain import (
    attach_freight,
    attach_timeline,
    classify_leakage,
)
from quaybook.operators.leakage.controls import integrity_controls
from quaybook.plans import ABSENT_COLUMNS, SUMMARY
from quaybook.relational.documents import build_summary_document
from quaybook.relational.frames import desk_columns, project, merge_single_rows
from quaybook.relational.summaries import ensure_desks
from quaybook.session import run_concurrently
from quaybook.sources.tables import absent_columns, conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import create_scratch_folder


@dataclass(frozen=True)
class LeakageAnalysis:
    """Holds a reconciliation with its analysis inputs and thresholds, and builds the tables shared by all reports."""

    reconciliation: Reconciliation
    ledger: DataFrame
    freight: DataFrame | None = None
    as_of: date | None = None
    alert_days: int = 180
    tolerance: float = 1
    config: Config = field(default_factory=Config)
    desks: DataFrame | None = None

    def classified_claims(self) -> DataFrame:
        """Return the claims with their leakage type, direction and exposure."""
        claims = with_as_of(
            self.reconciliation.claims.drop(*MATCHING_COLUMNS), self.ledger, self.as_of
        )
        return classify_leakage(
            claims, self.alert_days, self.tolerance, self.config.direction_rules
        )

    def delays(self, matched_documents: DataFrame | None = None) -> DataFrame:
        """Return the documents with their claim and delays. Pass ``matched_documents`` if already materialized."""
        flagged_documents = self.reconciliation.flagged_documents
        flagged_documents = (
            flagged_documents
            if matched_documents is None
            else matched_documents.select(*flagged_documents.columns)
        )
        return timing.document_delays(
            with_as_of(flagged_documents, self.ledger, self.as_of)
        )

    def chain(self, delays: DataFrame) -> DataFrame:
        """Return the classified claims enriched with their freight and the timeline of their notes."""
        return attach_timeline(
            attach_freight(self.classified_claims(), self.freight), delays
        )

    def controls(
        self,
        flagged_documents: DataFrame,
        reissued_batches: DataFrame | None = None,
        imo_conflicts: DataFrame | None = None,
    ) -> DataFrame:
        """Evaluate the integrity controls. Pass ``reissued_batches`` and ``imo_conflicts`` if already materialized."""
        return integrity_controls(
            self.reconciliation,
            ensure_desks(self.classified_claims(), self.desks),
            flagged_documents,
            self.ledger,
            self.freight,
            (
                reissues.find_reissues(flagged_documents)
                if reissued_batches is None
                else reissued_batches
            ),
            (
                vessels.imo_conflicts(count_notes_by_vessel(self.ledger))
                if imo_conflicts is None
                else imo_conflicts
            ),
        )


def run_leakage(
    reconciled: TableFolder,
    ledger: DataFrame,
    out_dir: Destination,
    *,
    freight: DataFrame | None = None,
    as_of: date | None = None,
    alert_days: int = 180,
    tolerance: float = 1,
    config: ConfigSource = None,
    with_reports: bool = True,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Trace each claim from ``run_reconciliation`` from payout to collection.

    ``as_of`` defaults to the ledger's extraction date. Writes ``leakage_analysis`` (one row per claim),
    ``document_delays``, ``integrity_controls``, ``delay_statistics``, ``leakage_summary``,
    ``recovery_scenarios``, ``value_chain`` and the JSON summary. ``with_reports`` adds
    ``exposure_ranking``, the aging, vessel and reissue tables, ``audit_sample`` and ``action_plan``.
    A failed control is recorded like any other and does not stop the run. For multi-desk inputs,
    pass the full list as ``desks`` so that desks with no claims also get a summary.
    """
    config = Config.load(config)
    raw_inputs = {"ledger_notes": ledger, "freight_invoices": freight}
    missing_columns = {
        layout: absent_columns(df, layout, config)
        for layout, df in raw_inputs.items()
        if df is not None
    }
    ledger = conform(ledger, "ledger_notes", config)
    freight = None if freight is None else conform(freight, "freight_invoices", config)
    if as_of is None and not desk_columns(ledger):
        as_of = resolve_as_of_date(ledger).first().as_of
    reconciliation = Reconciliation.read(reconciled)
    analysis = LeakageAnalysis(
        reconciliation, ledger, freight, as_of, alert_days, tolerance, config, desks
    )
    parameters = {
        **reconciled.settings("parameters"),
        "alert_days": alert_days,
        "tolerance": tolerance,
    }
    with publish(ledger.sparkSession, out_dir) as out:
        out.save_settings(ABSENT_COLUMNS, missing_columns)
        delays = out.save(
            "document_delays", analysis.delays(reconciled.get("matched_documents"))
        )
        run_concurrently(
            out.spark,
            claims=lambda: _write_claim_tables(analysis, delays, out, with_reports),
            notes=lambda: _write_note_tables(analysis, delays, out, with_reports),
        )
        out.save(
            "value_chain",
            exposure.value_chain(out["leakage_analysis"], out["integrity_controls"]),
        )
        out.save_documents(
            SUMMARY,
            _build_summary(
                out, resolve_as_of_date(ensure_desks(ledger, desks), as_of), parameters
            ),
        )
    return out


def _write_claim_tables(
    analysis: LeakageAnalysis, delays: DataFrame, out: TableFolder, with_reports: bool
) -> None:
    enriched_claims = ensure_desks(
        out.save("leakage_analysis", analysis.chain(delays)), analysis.desks
    )
    tables = {
        "delay_statistics": lambda: timing.delay_statistics(delays, enriched_claims),
        "leakage_summary": lambda: exposure.leakage_summary(enriched_claims),
        "recovery_scenarios": lambda: exposure.recovery_scenarios(enriched_claims),
    }
    reports = {
        "exposure_ranking": lambda: exposure.exposure_ranking(enriched_claims),
        "unstarted_claims_by_age": lambda: timing.summarise_unstarted_by_age(
            enriched_claims
        ),
        "audit_sample": lambda: follow_up.audit_sample(enriched_claims),
        "action_plan": lambda: follow_up.action_plan(enriched_claims),
    }
    out.save_all(**tables, **(reports if with_reports else {}))


def _write_note_tables(
    analysis: LeakageAnalysis, delays: DataFrame, out: TableFolder, with_reports: bool
) -> None:
    if not with_reports:
        out.save("integrity_controls", analysis.controls(delays))
        return
    vessel_note_counts, reissued_batches = create_scratch_folder(out.spark).save_all(
        ships=count_notes_by_vessel(analysis.ledger),
        reissued=reissues.find_reissues(delays),
    )
    imo_conflicts = vessels.imo_conflicts(vessel_note_counts)
    out.save_all(
        integrity_controls=lambda: analysis.controls(
            delays, reissued_batches, out.save("imo_conflicts", imo_conflicts)
        ),
        reissued_batches=lambda: reissues.describe_reissues(reissued_batches, delays),
        note_aging_by_client=lambda: timing.note_aging_by_client(delays),
        note_aging=lambda: timing.note_aging(ensure_desks(delays, analysis.desks)),
        vessel_registry=lambda: vessels.vessel_registry(
            analysis.reconciliation.lines, vessel_note_counts
        ),
    )


def _build_summary(out: TableFolder, as_of: DataFrame, parameters: dict) -> DataFrame:
    amount_exprs = {
        name: f"IF(scenario = '{name}', amount, NULL)" for name in exposure.SCENARIOS
    }
    overall_delays = out["delay_statistics"].filter("bl_year = 'ALL'")
    median_exprs = {
        name: f"IF(measure_name = '{name}', median_days, NULL)"
        for name in timing.NOTE_DELAYS
    }
    metrics = merge_single_rows(
        out["value_chain"],
        project(out["recovery_scenarios"], **amount_exprs),
        project(overall_delays, **median_exprs),
    )
    list_sections = {
        "alerts": dashboard.build_control_alerts(out["integrity_controls"]),
        "breakdowns": out["leakage_summary"],
        "delays": overall_delays,
        "controls": out["integrity_controls"],
    }
    return build_summary_document(
        "CLAIMS", parameters, {"ledger": as_of, "figures": metrics}, list_sections
    )
