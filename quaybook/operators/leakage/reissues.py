"""Detect notes that were probably cancelled and reissued."""

from pyspark.sql import DataFrame

from quaybook.functions.lists import collect_ordered, joined
from quaybook.functions.money import total
from quaybook.operators.claims.ledger import VOYAGE_NOTE_KEY
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    over,
    project,
)

# A batch is the set of notes with the same voyage, type and creation date.
BATCH_KEY = [*VOYAGE_NOTE_KEY, "created"]


def find_reissues(documents: DataFrame) -> DataFrame:
    """Find batches that repeat an absolute amount from an earlier batch, and add the preceding batch's details.

    Notes are aggregated by creation date before each window function, so a window partition has at most one
    row per day. A semi join first restricts the input to the few voyages where an amount recurs on another day.
    """
    sum_exprs = {"amount": total("amount"), "open_amount": total("open_amount")}
    with_magnitude = with_columns(documents, magnitude="coalesce(abs(amount), 0)")
    date_ranges = aggregate(
        with_magnitude,
        [*VOYAGE_NOTE_KEY, "magnitude"],
        first_created="min(created)",
        last_created="max(created)",
    )
    candidate_keys = project(
        date_ranges.filter("first_created < last_created"), *VOYAGE_NOTE_KEY
    )
    candidate_notes = null_safe_join(
        with_magnitude, candidate_keys, VOYAGE_NOTE_KEY, "left_semi"
    )
    amount_groups = aggregate(
        candidate_notes, [*BATCH_KEY, "magnitude"], copies="count(*)", **sum_exprs
    )
    flagged_groups = with_columns(
        amount_groups,
        is_repeat=f"created > min(created) {over(amount_groups, [*VOYAGE_NOTE_KEY, 'magnitude'])}",
    )
    batches = aggregate(
        flagged_groups,
        BATCH_KEY,
        repeated_amounts="sum(IF(is_repeat, copies, 0))",
        **sum_exprs,
    )
    batch_window = over(batches, VOYAGE_NOTE_KEY, "ORDER BY created")
    with_previous_batch = with_columns(
        batches,
        previous_created=f"lag(created) {batch_window}",
        previous_amount=f"lag(amount) {batch_window}",
        previous_open=f"lag(open_amount) {batch_window}",
    )
    return with_columns(
        with_previous_batch.filter("repeated_amounts > 0"),
        previous_is_open="previous_open > 0.01",
    )


def describe_reissues(reissues: DataFrame, flagged_documents: DataFrame) -> DataFrame:
    """Enrich ``find_reissues`` output with the note numbers of both batches and the voyage's claim ID, if any."""
    voyage_notes = null_safe_join(
        flagged_documents,
        project(reissues, *VOYAGE_NOTE_KEY).distinct(),
        VOYAGE_NOTE_KEY,
        "left_semi",
    )
    claim_ids = aggregate(
        voyage_notes.filter("claim_id IS NOT NULL"),
        VOYAGE_NOTE_KEY,
        claim_id="min_by(claim_id, row_id)",
    )
    batch_keys = project(
        reissues,
        *VOYAGE_NOTE_KEY,
        reissued="created",
        created="explode(array(created, previous_created))",
    )
    note_numbers = aggregate(
        null_safe_join(
            project(flagged_documents, *BATCH_KEY, "row_id", "doc_no"),
            batch_keys,
            BATCH_KEY,
            "inner",
        ),
        [*VOYAGE_NOTE_KEY, "reissued"],
        doc_numbers=joined(collect_ordered("doc_no", "row_id", "created = reissued")),
        previous_numbers=joined(
            collect_ordered("doc_no", "row_id", "created < reissued")
        ),
    )
    return project(
        null_safe_join(
            join(
                reissues,
                note_numbers.withColumnRenamed("reissued", "created"),
                BATCH_KEY,
            ),
            claim_ids,
            VOYAGE_NOTE_KEY,
        ),
        *(*BATCH_KEY, "doc_numbers", "amount", "repeated_amounts"),
        *(
            "previous_created",
            "previous_numbers",
            "previous_amount",
            "previous_open",
            "previous_is_open",
            "claim_id",
        ),
    )
