"""The end-to-end claim reconciliation and the detail tables derived from it."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import DataFrame

from quaybook.errors import ConfigError
from quaybook.functions.lists import (
    concat_distinct_by_first_seen,
    collect_ordered,
    joined,
)
from quaybook.functions.money import total
from quaybook.functions.sql import quoted
from quaybook.layouts import OTHER_COLUMNS
from quaybook.operators.claims import matching, tracker
from quaybook.operators.claims.ledger import VOYAGE_NOTE_KEY, prepare_documents
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.claims.tracker import CLAIM_KEY
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    resolve_name_collision,
    join,
    null_safe_join,
    project,
)
from quaybook.session import run_concurrently
from quaybook.storage.folders import TableFolder
from quaybook.storage.scratch import create_scratch_folder

# Internal claim columns, used only to join claims back to their notes.
MATCHING_COLUMNS = (
    "is_typed",
    "cites_candidate",
    "date_tier",
    "match_from",
    "match_to",
)

# Ledger columns that no rule reads. They are stored with the documents so the annotated output can include them.
_PASSTHROUGH_COLUMNS = (
    "vessel",
    "balance",
    "run_date",
    "imo",
    "currency",
    OTHER_COLUMNS,
)


@dataclass(frozen=True)
class Reconciliation:
    """The base tables for every report and for the leakage analysis.

    ``tracker_lines`` are the parsed lines of all trackers, and ``added_lines`` those found only in secondary
    trackers. ``documents`` are the in-scope ledger notes, and ``citations`` the note numbers that each
    claim cites. ``claims`` has one row per claim, with its claimed, billed, collected and open amounts.
    """

    tracker_lines: DataFrame
    added_lines: DataFrame
    documents: DataFrame
    citations: DataFrame
    claims: DataFrame

    @classmethod
    def read(cls, folder: TableFolder) -> Reconciliation:
        """Load a reconciliation previously written to ``folder``."""
        return cls(*(folder[field.name] for field in fields(cls)))

    def without_parties(self) -> Reconciliation:
        """Return a copy without the claims' client and region lists, for consumers that do not need them."""
        return replace(self, claims=self.claims.drop(*tracker.PARTY_LIST_COLUMNS))

    def saved(self, folder: TableFolder | None = None) -> Reconciliation:
        """Return a copy with ``claims`` materialized to storage. Use this when they are read more than once."""
        return replace(
            self,
            claims=(folder or create_scratch_folder(self.claims.sparkSession)).save(
                "claims", self.claims
            ),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The merged tracker lines."""
        return tracker.merge_trackers(self.tracker_lines, self.added_lines)

    @cached_property
    def checked_citations(self) -> DataFrame:
        """The citations, flagged with whether each cited number exists in the ledger."""
        return matching.check_citations(self.citations, self.documents)

    @cached_property
    def flagged_documents(self) -> DataFrame:
        """The documents with their match flag and claim ID."""
        return matching.flag_documents(
            self.claims, self.citations, self.documents.drop(*_PASSTHROUGH_COLUMNS)
        )

    @cached_property
    def retained_pairs(self) -> DataFrame:
        """One row per claim and retained document."""
        return matching.retained_pairs(self.claims, self.citations, self.documents)

    @cached_property
    def surplus_pairs(self) -> DataFrame:
        """One row per claim and surplus document."""
        return matching.surplus_pairs(self.claims, self.citations, self.documents)

    @cached_property
    def tracked_vessels(self) -> DataFrame:
        """The distinct vessels that have a claim."""
        return tracker.tracked_vessels(self.lines)


@dataclass(frozen=True)
class TrackedClaims:
    """The tracker side of a reconciliation. It does not depend on a ledger, so it can be reused across exports."""

    rules: ClaimRules
    tracker_lines: DataFrame
    added_lines: DataFrame
    grouped_lines: DataFrame
    citations: DataFrame


def build_tracked_claims(
    trackers: DataFrame,
    rules: ClaimRules,
    output_folder: TableFolder,
    with_parties: bool = True,
    is_lazy: bool = False,
) -> TrackedClaims:
    """Parse and merge the combined trackers, group them into claims, and write the results to ``output_folder``.

    If ``is_lazy``, the grouped lines and citations are not materialized, for consumers that need only part of them.
    """
    parsed_lines = output_folder.save(
        "tracker_lines", tracker.code_lines(trackers, rules)
    )
    added_lines = output_folder.save("added_lines", tracker.added_lines(parsed_lines))
    lines = tracker.merge_trackers(parsed_lines, added_lines)
    citations = tracker.citations(lines)
    if is_lazy:
        grouped_lines = tracker.join_parties(tracker.group_claims(lines), lines)
    else:
        grouped_lines, citations = output_folder.save_all(
            grouped_lines=tracker.group_claims(lines, with_parties), citations=citations
        )
    return TrackedClaims(rules, parsed_lines, added_lines, grouped_lines, citations)


def reconcile(
    ledger: DataFrame,
    trackers: DataFrame | TrackedClaims,
    rules: ClaimRules | None = None,
    folder: TableFolder | None = None,
    with_parties: bool = True,
) -> Reconciliation:
    """Reconcile a conformed ledger with combined trackers or with prebuilt ``TrackedClaims``.

    Lines and documents are parsed once and written to ``folder``, which defaults to a scratch folder. The claims
    remain a lazy plan, so a report computes only the columns it reads. A caller-supplied folder is meant to serve
    many reports, so the citations and grouped lines (including party lists if ``with_parties``) are written there too.
    ``TrackedClaims`` are read in place rather than copied.
    """
    rules = rules or ClaimRules()
    is_prebuilt = isinstance(trackers, TrackedClaims)
    if is_prebuilt and trackers.rules != rules:
        raise ConfigError(
            "The trackers were prepared under other rules than those of this reconciliation"
        )
    output_folder = folder or create_scratch_folder(ledger.sparkSession)
    notes = prepare_documents(
        ledger,
        rules,
        *(name for name in _PASSTHROUGH_COLUMNS if folder and name in ledger.columns),
    )
    tracked_claims, documents = run_concurrently(
        output_folder.spark,
        trackers=lambda: (
            trackers
            if is_prebuilt
            else build_tracked_claims(
                trackers, rules, output_folder, with_parties, folder is None
            )
        ),
        ledger=lambda: output_folder.save("documents", notes),
    ).values()
    grouped_lines = tracked_claims.grouped_lines
    citations = tracked_claims.citations
    note_stats = matching.aggregate_note_stats(
        grouped_lines, citations, documents, rules.tolerance_days
    )
    claims = matching.resolve_claim_matches(
        matching.with_note_stats(grouped_lines, note_stats)
    ).drop(*matching.NOTE_STATS_COLUMNS)
    return Reconciliation(
        tracked_claims.tracker_lines,
        tracked_claims.added_lines,
        documents,
        citations,
        claims,
    )


def annotate_documents(reconciliation: Reconciliation) -> DataFrame:
    """Return the flagged documents with all export columns. Extra columns get an 'own_' prefix on a name collision."""
    flagged = matching.flag_documents(
        reconciliation.claims, reconciliation.citations, reconciliation.documents
    )
    extra_columns: dict[str, str] = {}
    for name in (
        flagged.schema[OTHER_COLUMNS].dataType.names
        if OTHER_COLUMNS in flagged.columns
        else ()
    ):
        extra_columns[
            resolve_name_collision(name, [*flagged.columns, *extra_columns])
        ] = f"{OTHER_COLUMNS}.{quoted(name)}"
    return with_columns(flagged, **extra_columns).drop(OTHER_COLUMNS)


def build_claim_table(reconciliation: Reconciliation) -> DataFrame:
    """Return the user-facing claims table, with retained note numbers and without internal matching columns."""
    doc_numbers = aggregate(
        reconciliation.retained_pairs,
        ["claim_id"],
        doc_numbers=collect_ordered("doc_no", "doc_row_id"),
    )
    claims_with_numbers = with_columns(
        join(reconciliation.claims, doc_numbers, ["claim_id"], "left"),
        doc_numbers=joined("doc_numbers"),
    )
    return claims_with_numbers.drop(*MATCHING_COLUMNS)


def tracker_detail(reconciliation: Reconciliation) -> DataFrame:
    """Return every merged tracker line with its raw and parsed values and the outcome of its claim."""
    outcomes = project(
        reconciliation.claims, *CLAIM_KEY, "claim_id", "billing_status", "match_method"
    )
    return project(
        null_safe_join(reconciliation.lines, outcomes, CLAIM_KEY),
        *(
            "row_id",
            "file_rank",
            "vessel",
            "bl_text",
            "amount_text",
            "bl_start",
            "bl_end",
            "amount",
        ),
        *("line_scope", "claim_id"),
        billing_status="IF(line_scope = 'IN_SCOPE', billing_status, 'OUT_OF_SCOPE')",
        match_method="match_method",
    )


def untracked_documents(
    flagged_documents: DataFrame, tracked_vessels: DataFrame
) -> DataFrame:
    """Aggregate the notes that are not a candidate for any claim, by voyage and type."""
    party_columns = {
        "client_names": "client",
        "entities": "entity",
        "regions": "sales_region",
    }
    sum_exprs = {name: total(name) for name in ("amount", "collected", "open_amount")}
    by_party = aggregate(
        flagged_documents.filter("NOT is_matched"),
        [*VOYAGE_NOTE_KEY, *party_columns.values()],
        first_row="min(row_id)",
        doc_count="count(*)",
        numbers="collect_list(struct(row_id, doc_no))",
        last_created="max(created)",
        **sum_exprs,
    )
    by_voyage = aggregate(
        by_party,
        VOYAGE_NOTE_KEY,
        doc_count="sum(doc_count)",
        doc_numbers=joined("sort_array(flatten(collect_list(numbers))).doc_no"),
        **concat_distinct_by_first_seen(party_columns, "first_row"),
        **sum_exprs,
        last_created="max(last_created)",
    )
    flagged_voyages = null_safe_join(
        by_voyage, with_columns(tracked_vessels, vessel_tracked="true"), ["vessel_key"]
    )
    return flagged_voyages.fillna(False, "vessel_tracked")
