"""Incrementally update each claim's billing status from a stream of ledger notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaybook.layouts import LAYOUTS
from quaybook.operators.claims import matching, tracker
from quaybook.operators.claims.ledger import VOYAGE_NOTE_KEY, prepare_documents
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.claims.tracker import CLAIM_KEY
from quaybook.plans.reconciliation import Trackers, conform_trackers
from quaybook.relational.frames import null_safe_join, project
from quaybook.relational.upserts import KeyedTable
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import publish, iter_published_releases
from quaybook.storage.scratch import materialize
from quaybook.streaming.batches import read_parquet_stream, upsert_each_batch

_LEDGER_SCHEMA = LAYOUTS["ledger_notes"].schema

# The only columns needed to aggregate note statistics.
_TALLY_COLUMNS = (*VOYAGE_NOTE_KEY, "doc_no", "amount", "collected", "open_amount")

# Maximum number of vessel keys to broadcast per batch. Broadcasting avoids shuffling other vessels' claims.
_FEW_VESSELS = 10_000


def claim_status_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table ``start_ledger_stream`` maintains: one row per claim, reconciled with the notes so far."""
    return KeyedTable(spark, f"{state_dir}/claims", ["claim_id"])


def start_ledger_stream(
    spark: SparkSession,
    notes_dir: str,
    trackers: Trackers,
    state_dir: str,
    *,
    rules: ClaimRules | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that reconciles the trackers with notes arriving in ``notes_dir``.

    Each claim stores running aggregates of its cited, exact and near note matches. Each micro-batch is aggregated
    separately and merged into its vessels' claims, whose matches are then resolved again. A later exact or cited
    note can therefore supersede earlier ones without rereading them. The trackers are read only on the first
    start, so changing the trackers or rules requires a new ``state_dir``.
    """
    rules = rules or ClaimRules()
    snapshot = next(
        iter_published_releases(spark, f"{state_dir}/tracker"), None
    ) or _store_tracker(trackers, rules, state_dir)
    claims = snapshot["claims"]
    citations = snapshot["citations"]
    table = claim_status_table(spark, state_dir)

    def compute_claim_updates(notes: DataFrame) -> DataFrame:
        documents = materialize(
            project(prepare_documents(notes, rules), *_TALLY_COLUMNS)
        )
        vessels = _get_broadcastable_vessels(documents)
        filtered_dfs = (
            (
                df
                if vessels is None
                else null_safe_join(df, vessels, ["vessel_key"], "left_semi")
            )
            for df in (claims, citations)
        )
        batch_stats = matching.pack_incremental_stats(
            matching.aggregate_note_stats(
                *filtered_dfs, documents, rules.tolerance_days
            )
        )
        joined = project(
            table.joined(batch_stats, CLAIM_KEY, vessels),
            *claims.columns,
            *matching.NOTE_STATS_COLUMNS,
            "more",
        )
        return matching.resolve_claim_matches(matching.merge_incremental_stats(joined))

    if not table.exists():
        empty_documents = prepare_documents(
            spark.createDataFrame([], _LEDGER_SCHEMA).limit(0), rules
        )
        empty_stats = matching.aggregate_note_stats(
            claims, citations, empty_documents, rules.tolerance_days
        )
        table.upsert(
            matching.resolve_claim_matches(
                matching.with_note_stats(claims, empty_stats)
            )
        )
    notes = read_parquet_stream(spark, notes_dir, _LEDGER_SCHEMA, files_per_batch)
    return upsert_each_batch(notes, table, compute_claim_updates, state_dir, every)


def _get_broadcastable_vessels(documents: DataFrame) -> DataFrame | None:
    """Return the batch's vessel keys with a broadcast hint, or None if there are too many to avoid a shuffle."""
    vessels = project(documents, "vessel_key").distinct()
    return F.broadcast(vessels) if vessels.count() <= _FEW_VESSELS else None


def _store_tracker(
    trackers: Trackers, rules: ClaimRules, state_dir: str
) -> TableFolder:
    lines = tracker.merge_trackers(
        materialize(tracker.code_lines(conform_trackers(trackers, rules.config), rules))
    )
    with publish(lines.sparkSession, f"{state_dir}/tracker") as release:
        claims = project(
            tracker.group_claims(lines), *CLAIM_KEY, "claim_id", "is_typed", "claimed"
        )
        release.save_all(claims=claims, citations=tracker.citations(lines))
    return release
