"""Publish reconciliation metrics as one JSON document, so that all reports use the same numbers."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.config import ConfigSource
from quaybook.functions.money import total
from quaybook.functions.sql import literal
from quaybook.operators.claims import anomalies, quality, reports
from quaybook.operators.claims.ledger import count_notes_by_vessel, resolve_as_of_date
from quaybook.operators.claims.reconciliation import Reconciliation, untracked_documents
from quaybook.relational.documents import build_summary_document
from quaybook.relational.frames import aggregate, desk_columns
from quaybook.relational.summaries import desks_of, get_total_row, ensure_desks
from quaybook.session import run_concurrently
from quaybook.sources.tables import conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import materialize

FIGURES = "figures"
HEADLINE_SECTIONS = ("total", "controls", "vessels", "quality", "untracked")
BREAKDOWNS = "breakdowns"


def run_report_figures(
    reconciliation_folder: TableFolder,
    ledger: DataFrame,
    out_dir: Destination,
    *,
    as_of: date | None = None,
    config: ConfigSource = None,
    desks: DataFrame | None = None,
) -> TableFolder:
    """Write the ``figures`` document and its detail exports from the output of ``run_reconciliation``.

    The exports are JSON Lines: ``gaps``, ``typos``, ``surplus_alerts``, ``open_balances``,
    ``undocumented_claims`` and ``vessels_to_review``. Free-text dimensions such as region have unbounded
    cardinality, so groups are exported to ``breakdowns``, one per line, and the document holds each
    dimension's group count and total. In multi-desk runs, pass ``desks`` to include desks that have no rows.
    """
    ledger = conform(ledger, "ledger_notes", config)
    reconciliation = Reconciliation.read(reconciliation_folder)
    desks = desks_of(reconciliation.lines, ledger) if desks is None else desks
    claims = reconciliation.claims
    citations = reconciliation.citations
    with publish(ledger.sparkSession, out_dir) as out:
        run_concurrently(
            out.spark,
            document=lambda: _write_document(
                reconciliation_folder, ledger, as_of, desks, out
            ),
            gaps=lambda: _write_gaps(reconciliation, out),
            surplus=lambda: out.export(
                "surplus_alerts",
                anomalies.surplus_alerts(claims, reconciliation.surplus_pairs),
                "json",
            ),
            open_balances=lambda: write_open_balances(
                anomalies.filter_open_claims(claims), out
            ),
            undocumented=lambda: write_undocumented(
                anomalies.undocumented_claims(claims, citations), out
            ),
            vessels=lambda: write_vessels_to_review(
                quality.vessels_to_review(claims), out
            ),
        )
    return out


def write_open_balances(open_claims: DataFrame, out: TableFolder) -> None:
    """Export all open claims, largest balance first."""
    _write_sorted(out, "open_balances", open_claims, F.desc("open_amount"), "claim_id")


def write_undocumented(undocumented_claims: DataFrame, out: TableFolder) -> None:
    """Export all undocumented claims, oldest voyage first."""
    _write_sorted(
        out, "undocumented_claims", undocumented_claims, "bl_start", "claim_id"
    )


def write_vessels_to_review(vessels: DataFrame, out: TableFolder) -> None:
    """Export the vessels to review, sorted by tracker finding and vessel name."""
    _write_sorted(out, "vessels_to_review", vessels, "finding", "vessels")


def extract_headline_figures(report: TableFolder) -> DataFrame:
    """Flatten the ``HEADLINE_SECTIONS`` of a published document into one row per metric."""
    schema = ", ".join(
        f"{section} map<string, double>" for section in HEADLINE_SECTIONS
    )
    sections = ", ".join(
        f"'{section}', content.{section}" for section in HEADLINE_SECTIONS
    )
    return (
        report.documents(FIGURES)
        .selectExpr(
            f"from_json(document, {literal(schema)}, map('mode', 'FAILFAST')) AS content"
        )
        .selectExpr(f"explode(map({sections})) AS (section, fields)")
        .selectExpr("section", "explode(fields) AS (field_name, figure)")
    )


def _write_sorted(
    out: TableFolder, name: str, df: DataFrame, *sort_columns: Column | str
) -> None:
    out.export(name, df.orderBy(*desk_columns(df), *sort_columns), "json")


def _write_gaps(reconciliation: Reconciliation, out: TableFolder) -> None:
    claims = reconciliation.claims
    typos = materialize(
        anomalies.find_probable_typos(
            claims, reconciliation.checked_citations, reconciliation.documents
        )
    )
    out.export("typos", typos, "json")
    out.export("gaps", anomalies.explain_gaps(claims, typos), "json")


def _write_document(
    reconciliation_folder: TableFolder,
    ledger: DataFrame,
    as_of: date | None,
    desks: DataFrame | None,
    out: TableFolder,
) -> None:
    reconciliation = Reconciliation.read(reconciliation_folder)
    lines = reconciliation.lines
    vessels = reconciliation.tracked_vessels
    citations = reconciliation.citations
    claims = ensure_desks(reconciliation.claims, desks)
    notes = ensure_desks(ledger, desks)

    def get_or_build_report(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the report if the reconciliation already wrote it, otherwise build it."""
        existing = reconciliation_folder.get(name)
        return build() if existing is None else existing

    kpis, flagged_documents = run_concurrently(
        out.spark,
        kpis=lambda: get_or_build_report(
            "reconciliation_kpis",
            lambda: materialize(reports.reconciliation_kpis(claims)),
        ),
        flagged=lambda: get_or_build_report(
            "matched_documents", lambda: materialize(reconciliation.flagged_documents)
        ),
    ).values()
    untracked = get_or_build_report(
        "untracked_documents", lambda: untracked_documents(flagged_documents, vessels)
    )
    object_sections = {
        "ledger": resolve_as_of_date(notes, as_of),
        "total": get_total_row(kpis),
        "controls": get_or_build_report(
            "amount_controls",
            lambda: reports.amount_controls(
                claims, citations, reconciliation.documents
            ),
        ),
        "vessels": quality.vessel_coverage(
            ensure_desks(vessels, desks), count_notes_by_vessel(ledger)
        ),
        "quality": quality.tracker_quality(
            lines, claims, quality.vessels_to_review(claims)
        ),
        "untracked": get_total_row(
            reports.untracked_summary(ensure_desks(untracked, desks))
        ),
    }
    breakdown_aggs = {
        "part": literal(BREAKDOWNS),
        "groups": "count(*)",
        "claimed": total("claimed"),
    }
    list_sections = {
        BREAKDOWNS: aggregate(kpis, ["dimension"], **breakdown_aggs),
        "unbilled_by_status": reports.unbilled_by_status(claims),
        "source_census": reports.source_census(
            reconciliation.tracker_lines, lines, flagged_documents, notes
        ),
    }
    document = build_summary_document(
        "RECONCILIATION",
        reconciliation_folder.settings("parameters"),
        object_sections,
        list_sections,
    )
    run_concurrently(
        out.spark,
        document=lambda: out.save_documents(FIGURES, document),
        breakdowns=lambda: out.export(BREAKDOWNS, kpis, "json"),
    )
