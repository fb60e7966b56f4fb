"""Cleanse, deduplicate and aggregate raw tracker lines into claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaybook.functions import claims as codes
from quaybook.functions.dates import parse_date_range
from quaybook.functions.lists import (
    concat_distinct_by_first_seen,
    collect_ordered,
    joined,
)
from quaybook.functions.money import parse_amount, total
from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import (
    clean_text,
    normalize_party_name,
    starts_with_any,
    clean_and_trim,
    trim,
    vessel_key,
)
from quaybook.operators.claims.rules import ClaimRules
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
    repartition_small_input,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number, top

# Grouping key for aggregating in-scope lines into claims.
CLAIM_KEY = ["vessel_key", "bl_start", "bl_end", "type_key"]

# Key for deduplicating lines across tracker files.
LINE_DEDUP_KEY = ["vessel_key", "bl_start", "claim_type", "amount"]

MASTER_RANK = 1
_IS_MASTER = f"file_rank = {MASTER_RANK}"

# A claim gets the first of these statuses found on any of its lines.
_STATUS_PRECEDENCE = ("NOT_STARTED", "PAID", "PENDING")

# Map each list column of a claim to its source line column. The text columns have low
# cardinality, whereas the number of parties on a busy voyage grows with business volume.
_TEXT_LIST_COLUMNS = {
    "vessels": "vessel",
    "claim_types": "claim_text",
    "delivery_modes": "delivery_mode",
}
PARTY_LIST_COLUMNS = {"client_names": "client", "regions": "sales_region"}


def combine_trackers(trackers: Sequence[DataFrame]) -> DataFrame:
    """Union conformed trackers, master first, assigning ``file_rank`` and ``row_id`` in that order.

    A single input that already has a ``file_rank`` column is treated as combined and is not renumbered.
    """
    if len(trackers) == 1 and "file_rank" in trackers[0].columns:
        combined = trackers[0]
    else:
        combined = union_by_name(
            *(
                with_columns(tracker, file_rank=str(rank))
                for rank, tracker in enumerate(trackers, MASTER_RANK)
            )
        )
    if len(trackers) > 1:
        combined = with_row_number(combined, ["file_rank", "row_id"], name="row_id")
    return (
        combined
        if "sheet" in combined.columns
        else with_columns(combined, sheet="string(NULL)")
    )


def cleanse_lines(tracker: DataFrame) -> DataFrame:
    """Add the normalised columns used for matching: ``vessel_key``, ``client_key``, the BL date range and ``amount``."""
    cleaned = with_columns(
        repartition_small_input(tracker, "row_id", kilobytes_per_task=250),
        vessel_key=vessel_key("vessel"),
        client_key=normalize_party_name("client"),
        **{
            name: clean_text(name)
            for name in ("vessel", "bl_text", "amount_text", "status_text")
        },
    )
    bl_start, bl_end = parse_date_range("bl_text")
    return with_columns(
        cleaned, bl_start=bl_start, bl_end=bl_end, amount=parse_amount("amount_text")
    )


def code_lines(
    tracker: DataFrame, rules: ClaimRules, *passthrough_columns: str
) -> DataFrame:
    """Filter to lines in the selected families that have a vessel, cleanse them and map free text to codes.

    If ``is_typed``, ``type_key`` lists the note types expected to bill the line; otherwise it holds the
    claim type, and any note type can match. Lines with a null ``sheet`` pass the family filter.
    Any ``passthrough_columns`` are carried over unchanged.
    """
    family, config = rules.family, rules.config
    in_family = f"sheet IS NULL OR {starts_with_any('sheet', family.sheet_prefixes)}"
    filtered = tracker.filter("vessel IS NOT NULL").filter(in_family)
    lines = project(
        cleanse_lines(filtered),
        *(
            "row_id",
            "file_rank",
            "sheet",
            "vessel",
            "bl_text",
            "amount_text",
            "status_text",
        ),
        *(
            "client",
            "sales_region",
            "delivery_mode",
            "vessel_key",
            "bl_start",
            "bl_end",
            "amount",
            *passthrough_columns,
        ),
        claim_text=clean_and_trim("claim_type"),
        line_status=f"coalesce(upper({trim('status_text')}), '')",
        cited=codes.extract_note_numbers(
            clean_text("cited_text"), config.note_number_pattern
        ),
    )
    scope_conditions = {
        "BAD_DATE": "bl_start IS NULL",
        "IN_SCOPE": f"bl_start >= {literal(rules.start)}",
    }
    is_note_type = codes.is_note_type_key("type_key", family.note_types)
    return with_columns(
        lines,
        claim_type="coalesce(upper(claim_text), '')",
        type_key=codes.type_key("claim_type", family.note_types),
        is_typed=(
            is_note_type
            if config.trust_spelled_types
            else codes.has_type_keyword("claim_type", family.note_types)
        ),
        line_status=codes.parse_payment_status("line_status", config.status_keywords),
        line_scope=first_matching_label(scope_conditions, otherwise="BEFORE_START"),
    )


def added_lines(lines: DataFrame) -> DataFrame:
    """Return the secondary tracker lines missing from the master, deduplicated to their first occurrence."""
    # Master lines are projected to the dedup key only, so their null file_rank sorts first.
    candidates = union_by_name(
        lines.filter(f"NOT ({_IS_MASTER})"),
        project(lines.filter(_IS_MASTER), *LINE_DEDUP_KEY),
    )
    return (
        top(candidates, 1, ["file_rank", "row_id"], LINE_DEDUP_KEY)
        .filter("file_rank IS NOT NULL")
        .drop("place")
    )


def merge_trackers(lines: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Union all master lines, including duplicates, with ``added_lines``; pass ``added`` if already materialised."""
    return union_by_name(
        lines.filter(_IS_MASTER), added_lines(lines) if added is None else added
    )


def mark_secondary(merged: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an ``in_secondary`` flag for merged lines that appear in a secondary tracker in ``lines``."""
    secondary_keys = project(
        lines.filter(f"NOT ({_IS_MASTER})"), *LINE_DEDUP_KEY, in_secondary="true"
    ).distinct()
    return null_safe_join(merged, secondary_keys, LINE_DEDUP_KEY).fillna(
        False, "in_secondary"
    )


def filter_in_scope(lines: DataFrame) -> DataFrame:
    """Return the in-scope lines, from which claims are built."""
    return lines.filter("line_scope = 'IN_SCOPE'")


def tracked_vessels(lines: DataFrame) -> DataFrame:
    """Return the distinct keys of vessels that have a claim."""
    return project(filter_in_scope(lines), "vessel_key").distinct()


def group_claims(lines: DataFrame, with_parties: bool = False) -> DataFrame:
    """Aggregate in-scope lines into one row per claim, with its amount, status and text lists.

    A claim takes its ID (``row_id``) and expected note types from its first line. Lines are pre-aggregated by
    their text values to avoid collecting one list element per line. ``with_parties`` adds the ``PARTY_LIST_COLUMNS``.
    """
    list_columns = _TEXT_LIST_COLUMNS | (PARTY_LIST_COLUMNS if with_parties else {})
    pre_aggregated = aggregate(
        filter_in_scope(lines),
        [*CLAIM_KEY, "is_typed", *list_columns.values()],
        row_id="min(row_id)",
        line_count="count(*)",
        amount="sum(amount)",
        **{
            f"has_{status}": f"bool_or(line_status = '{status}')"
            for status in _STATUS_PRECEDENCE
        },
    )
    status_conditions = {
        status: f"bool_or(has_{status})" for status in _STATUS_PRECEDENCE
    }
    claims = aggregate(
        pre_aggregated,
        CLAIM_KEY,
        claim_id="min(row_id)",
        is_typed="min_by(is_typed, row_id)",
        line_count="sum(line_count)",
        claimed=total("amount"),
        claim_status=first_matching_label(status_conditions, otherwise="OTHER"),
        **concat_distinct_by_first_seen(list_columns, "row_id"),
    )
    return with_columns(claims, incoterm=codes.extract_incoterm("delivery_modes"))


def join_parties(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join the ``PARTY_LIST_COLUMNS`` onto grouped claims; Spark eliminates the join if they are unused."""
    parties = aggregate(
        filter_in_scope(lines),
        [*CLAIM_KEY, *PARTY_LIST_COLUMNS.values()],
        row_id="min(row_id)",
    )
    return join(
        claims,
        aggregate(
            parties,
            CLAIM_KEY,
            **concat_distinct_by_first_seen(PARTY_LIST_COLUMNS, "row_id"),
        ),
        CLAIM_KEY,
        "left",
    )


def citations(lines: DataFrame) -> DataFrame:
    """Return one row per claim key and ``cited_no``, with the line and position of its first occurrence."""
    exploded = project(
        filter_in_scope(lines),
        *CLAIM_KEY,
        "row_id",
        "posexplode(cited) AS (position, cited_no)",
    )
    return aggregate(
        exploded,
        [*CLAIM_KEY, "cited_no"],
        first_line="min(row_id)",
        position="min_by(position, row_id)",
    )


def with_cited_numbers(claims: DataFrame, cited: DataFrame) -> DataFrame:
    """Add ``cited_numbers``, listing each claim's ``citations`` in order of first occurrence."""
    cited_by_claim = aggregate(
        cited,
        CLAIM_KEY,
        cited_numbers=collect_ordered("cited_no", "struct(first_line, position)"),
    )
    return with_columns(
        join(claims, cited_by_claim, CLAIM_KEY, "left"),
        cited_numbers=joined("cited_numbers"),
    )
