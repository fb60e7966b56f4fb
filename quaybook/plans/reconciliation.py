"""Reconcile claim trackers with the ledger and incrementally refresh the stored reconciliation table."""

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_FAMILY, DEFAULT_START, Config, ConfigSource
from quaybook.operators.claims import reconciliation as tables
from quaybook.operators.claims import reports
from quaybook.operators.claims.dossiers import claim_descriptions, claim_dossiers
from quaybook.operators.claims.reconciliation import (
    Reconciliation,
    TrackedClaims,
    reconcile,
    build_tracked_claims,
)
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.claims.tracker import PARTY_LIST_COLUMNS, combine_trackers
from quaybook.plans import ABSENT_COLUMNS
from quaybook.relational.frames import join, non_desk_columns, project
from quaybook.relational.summaries import ensure_desks
from quaybook.relational.upserts import KeyedTable
from quaybook.sources.tables import absent_columns, conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import materialize, create_scratch_folder

Trackers = DataFrame | Sequence[DataFrame]

# Change report label -> source column. A refresh reports the old and new value of each.
_CHANGE_REPORT_COLUMNS = {
    "billed": "billed",
    "open": "open_amount",
    "status": "billing_status",
    "method": "match_method",
}


def conform_trackers(trackers: Trackers, config: Config) -> DataFrame:
    """Conform one or more trackers (master first) to the tracker schema and combine them into one DataFrame."""
    return combine_trackers(
        [
            conform(tracker, "claim_tracker", config)
            for tracker in _as_tracker_list(trackers)
        ]
    )


def run_reconciliation(
    ledger: DataFrame,
    trackers: Trackers,
    out_dir: Destination,
    *,
    start: date = DEFAULT_START,
    tolerance_days: int = 3,
    families: str | Sequence[str] = DEFAULT_FAMILY,
    config: ConfigSource = None,
    with_reports: bool = True,
    with_dossiers: bool = False,
    with_parties: bool = True,
) -> TableFolder:
    """Compute the claimed, billed, collected and open amounts for each claim.

    Writes the ``Reconciliation`` tables and ``parameters.json``, which downstream jobs read, and records the
    optional columns missing from the inputs. ``with_reports`` adds ``claim_reconciliation``, ``tracker_detail``,
    ``matched_documents`` (which keeps all ledger columns), ``untracked_documents``,
    ``reconciliation_kpis`` and ``amount_controls``. ``with_dossiers`` adds ``claim_dossiers`` and
    ``claim_descriptions``. If both are off, ``with_parties`` can be disabled as long as no downstream job needs
    the per-claim client and region lists; the leakage summary does not.

    Each selection of families is published to its own subfolder, e.g. ``<out_dir>/demdesp``, so runs for
    different families do not overwrite each other.
    """
    rules = ClaimRules(start, tolerance_days, families, Config.load(config))
    missing_columns = {
        "ledger_notes": absent_columns(ledger, "ledger_notes", rules.config),
        "claim_tracker": [
            absent_columns(tracker, "claim_tracker", rules.config)
            for tracker in _as_tracker_list(trackers)
        ],
    }
    ledger = conform(ledger, "ledger_notes", rules.config, keep_others=True)
    trackers = conform_trackers(trackers, rules.config)
    destination = (
        out_dir
        if isinstance(out_dir, TableFolder)
        else posixpath.join(out_dir, rules.name)
    )
    with publish(ledger.sparkSession, destination) as out:
        out.save_settings("parameters", rules.parameters)
        out.save_settings(ABSENT_COLUMNS, missing_columns)
        needs_parties = with_parties or with_reports or with_dossiers
        reconciliation = reconcile(ledger, trackers, rules, out, needs_parties).saved(
            out
        )
        if with_reports:
            write_reports(out)
        if with_dossiers:
            out.save_all(
                claim_dossiers=lambda: claim_dossiers(reconciliation),
                claim_descriptions=lambda: claim_descriptions(
                    reconciliation, ledger, trackers
                ),
            )
    return out


def matched_documents(out: TableFolder) -> DataFrame:
    """Return the annotated documents of an unpublished reconciliation, writing them on first access."""
    existing = out.get("matched_documents")
    if existing is None:
        return out.save(
            "matched_documents", tables.annotate_documents(Reconciliation.read(out))
        )
    return existing


def write_reports(out: TableFolder, desks: DataFrame | None = None) -> None:
    """Write the reports for a saved but unpublished reconciliation, with totals for every desk in ``desks``."""
    reconciliation = Reconciliation.read(out)
    claims = ensure_desks(reconciliation.claims, desks)
    out.save_all(
        untracked_documents=lambda: tables.untracked_documents(
            matched_documents(out), reconciliation.tracked_vessels
        ),
        claim_reconciliation=lambda: tables.build_claim_table(reconciliation),
        tracker_detail=lambda: tables.tracker_detail(reconciliation),
        reconciliation_kpis=lambda: reports.reconciliation_kpis(claims),
        amount_controls=lambda: reports.amount_controls(
            claims, reconciliation.citations, reconciliation.documents
        ),
    )


def prepare_trackers(
    trackers: Trackers, rules: ClaimRules | None = None
) -> TrackedClaims:
    """Parse, merge and group trackers once, for reuse by refreshes with the same rules in the same Spark application."""
    rules = rules or ClaimRules()
    lines = conform_trackers(trackers, rules.config)
    tracked_claims = build_tracked_claims(
        lines, rules, create_scratch_folder(lines.sparkSession)
    )
    # Put the party list columns last to match the column order of stored reconciliations.
    columns = [
        *tracked_claims.grouped_lines.drop(*PARTY_LIST_COLUMNS).columns,
        *PARTY_LIST_COLUMNS,
    ]
    return replace(
        tracked_claims, grouped_lines=tracked_claims.grouped_lines.select(*columns)
    )


def refresh_reconciliation(
    ledger: DataFrame,
    trackers: Trackers | TrackedClaims,
    table_dir: str,
    rules: ClaimRules | None = None,
) -> DataFrame:
    """Reconcile the latest exports, upsert the result into the stored table and return a change report.

    Only inserted, updated and deleted claims are written, so rerunning with the same inputs writes nothing. The
    report has the old and new values of each claim whose notes, amounts, status or match method changed; the
    initial load reports every claim as new. Read the table with ``get_reconciliation_table``.
    To reconcile several exports against the same trackers, pass the result of ``prepare_trackers``.
    """
    rules = rules or ClaimRules()
    ledger = conform(ledger, "ledger_notes", rules.config)
    tracked_claims = (
        trackers
        if isinstance(trackers, TrackedClaims)
        else prepare_trackers(trackers, rules)
    )
    table = get_reconciliation_table(ledger.sparkSession, table_dir)
    current = tables.build_claim_table(reconcile(ledger, tracked_claims, rules).saved())
    if not table.exists():
        table.upsert(current)
        stored = table.read()
        return _build_change_report(_diff_claims(stored.limit(0), stored))
    changes = materialize(_diff_claims(table.read(), current))
    if not changes.isEmpty():
        table.upsert(
            project(changes.filter("new IS NOT NULL"), "new.*"),
            removed=changes.filter("new IS NULL"),
        )
    return _build_change_report(changes)


def get_reconciliation_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the keyed table maintained by ``refresh_reconciliation``."""
    return KeyedTable(spark, table_dir, ["claim_id"])


def _as_tracker_list(trackers: Trackers) -> Sequence[DataFrame]:
    return [trackers] if isinstance(trackers, DataFrame) else trackers


def _diff_claims(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return claims that differ in any column, with each version as an ``old`` or ``new`` struct (null if absent)."""
    row_struct = f"struct({', '.join(non_desk_columns(new))})"
    joined = join(
        project(old, "claim_id", old=row_struct),
        project(new, "claim_id", new=row_struct),
        ["claim_id"],
        "full",
    )
    return joined.filter("NOT (old <=> new)")


def _build_change_report(changes: DataFrame) -> DataFrame:
    change_condition = " OR ".join(
        f"NOT (old.{name} <=> new.{name})"
        for name in ("doc_numbers", *_CHANGE_REPORT_COLUMNS.values())
    )
    report_columns = {
        f"{version}_{label}": f"{version}.{name}"
        for label, name in _CHANGE_REPORT_COLUMNS.items()
        for version in ("old", "new")
    }
    return project(changes.filter(change_condition), "claim_id", **report_columns)
