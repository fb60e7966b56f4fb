"""Match claims to the ledger notes that bill them.

A claim's candidates are notes for the same vessel: those of an expected type within its BL span (EXACT) or,
if there are none, within the span widened by the tolerance (NEAR); plus those whose number it cites.
If a claim cites any candidate, it retains only the cited ones and the rest are surplus. Otherwise it retains all.

A liner service has many claims and very many notes on a single day, so the number of claim-note pairs would
grow with their product. Claims are therefore joined to daily aggregates of notes, and notes to daily
aggregates of claims. Individual pairs are built only for the outputs that list them.
"""

from pyspark.sql import DataFrame

from quaybook.functions.money import cast_to_money, total, within_tolerance
from quaybook.functions.sql import first_matching_label
from quaybook.operators.claims.ledger import VOYAGE_NOTE_KEY
from quaybook.operators.claims.tracker import CLAIM_KEY
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
    union_by_name,
)

# Range join bin size. Joining spans to notes on (vessel, date bin) reduces skew from high-volume vessels.
_RANGE_BIN_DAYS = 8

_IS_LISTED_TYPE = "array_contains(split(type_key, '/'), doc_type)"
_IS_EXPECTED_TYPE = f"(NOT is_typed OR {_IS_LISTED_TYPE})"
_IN_WINDOW = "bl_date BETWEEN match_from AND match_to"
_HAS_NO_NOTE_STATS = "near_docs IS NULL"
_NOTE_NUMBER_KEY = ["vessel_key", "doc_no"]

_AMOUNT_EXPRS = {
    "debits": "greatest(amount, 0)",
    "credits": "least(amount, 0)",
    "collected": "collected",
    "open_amount": "open_amount",
}

# The match tiers a claim may retain, in order of precedence, and all tiers for which notes are counted.
_RETAINABLE_TIERS = ("cited", "exact", "near")
_COUNTED_TIERS = (*_RETAINABLE_TIERS, "cited_exact", "cited_near")

_COUNT_COLUMNS = [f"{tier}_docs" for tier in _COUNTED_TIERS]
_SUM_COLUMNS = [
    f"{tier}_{amount}" for tier in _RETAINABLE_TIERS for amount in _AMOUNT_EXPRS
]
NOTE_STATS_COLUMNS = [*_COUNT_COLUMNS, *_SUM_COLUMNS, "first_day", "last_day"]


def aggregate_note_stats(
    claims: DataFrame, citations: DataFrame, documents: DataFrame, tolerance_days: int
) -> DataFrame:
    """Compute counts and sums of the cited, exact and near notes for each claim key whose vessel has any notes.

    ``claims`` must be unique by claim key and include ``is_typed``. ``first_day`` and ``last_day`` bound the
    vessel's notes, of any type, in the widened span. Stats from disjoint sets of notes can be combined
    with ``merge_incremental_stats``, so new notes never require old ones to be reprocessed.
    """
    measures = {
        "doc_count": "count(*)",
        **{name: f"sum({expr})" for name, expr in _AMOUNT_EXPRS.items()},
    }
    near_start = f"date_sub(bl_start, {tolerance_days})"
    near_end = f"date_add(bl_end, {tolerance_days})"
    span_conditions = {
        "exact": "bl_date BETWEEN bl_start AND bl_end",
        "near": f"bl_date BETWEEN {near_start} AND {near_end}",
    }

    # Clamp spans to the vessel's date range so that a mistyped year cannot explode into centuries of date bins.
    vessel_date_ranges = aggregate(
        documents, ["vessel_key"], earliest="min(bl_date)", latest="max(bl_date)"
    )
    windows = with_columns(
        null_safe_join(
            project(claims, *CLAIM_KEY, "is_typed"),
            vessel_date_ranges,
            ["vessel_key"],
            "inner",
        ),
        match_from=f"greatest({near_start}, earliest)",
        match_to=f"least({near_end}, latest)",
    )
    by_date = project(
        _join_by_date_bin(
            windows, aggregate(documents, VOYAGE_NOTE_KEY, **measures), "left"
        ),
        *CLAIM_KEY,
        *measures,
        "is_typed",
        **{
            f"is_{tier}": f"{in_span} AND {_IS_EXPECTED_TYPE}"
            for tier, in_span in span_conditions.items()
        },
        day=f"IF({_IN_WINDOW}, bl_date, NULL)",
    )
    cited_notes = null_safe_join(
        documents,
        project(citations, "vessel_key", doc_no="cited_no"),
        _NOTE_NUMBER_KEY,
        "left_semi",
    )
    by_number = project(
        _join_by_note_number(
            citations, aggregate(cited_notes, [*VOYAGE_NOTE_KEY, "doc_no"], **measures)
        ),
        *CLAIM_KEY,
        *measures,
        is_cited="true",
        is_named=_IS_LISTED_TYPE,
        **{f"in_{tier}": in_span for tier, in_span in span_conditions.items()},
    )

    def count_docs_if(condition: str) -> str:
        return f"sum(IF({condition}, doc_count, 0))"

    # Only the by_date rows carry is_typed, so cited notes are counted both with and without the type filter.
    cited_count_exprs = {
        f"cited_{tier}_docs": f"IF(bool_or(is_typed), {count_docs_if(f'in_{tier} AND is_named')}, {count_docs_if(f'in_{tier}')})"
        for tier in span_conditions
    }
    return aggregate(
        union_by_name(by_date, by_number),
        CLAIM_KEY,
        **{f"{tier}_docs": count_docs_if(f"is_{tier}") for tier in _RETAINABLE_TIERS},
        **cited_count_exprs,
        **{
            f"{tier}_{amount}": total(amount, f"is_{tier}")
            for tier in _RETAINABLE_TIERS
            for amount in _AMOUNT_EXPRS
        },
        first_day="min(day)",
        last_day="max(day)",
    )


def with_note_stats(claims: DataFrame, note_stats: DataFrame) -> DataFrame:
    """Left join note stats to claims. The stats are null if the claim's vessel has no notes."""
    return join(claims, note_stats, CLAIM_KEY, "left")


def pack_incremental_stats(note_stats: DataFrame) -> DataFrame:
    """Pack the stats of new notes into a ``more`` struct, so they can be joined to claims that already have stats."""
    return project(
        note_stats, *CLAIM_KEY, more=f"struct({', '.join(NOTE_STATS_COLUMNS)})"
    )


def merge_incremental_stats(claims_with_increments: DataFrame) -> DataFrame:
    """Merge the struct from ``pack_incremental_stats`` into each claim's stats, returning only the affected claims."""
    return with_columns(
        claims_with_increments.filter(
            f"{_HAS_NO_NOTE_STATS} OR more.first_day IS NOT NULL OR more.cited_docs > 0"
        ),
        **{name: f"coalesce({name}, 0) + more.{name}" for name in _COUNT_COLUMNS},
        **{
            name: cast_to_money(f"coalesce({name}, 0) + more.{name}")
            for name in _SUM_COLUMNS
        },
        first_day="least(first_day, more.first_day)",
        last_day="greatest(last_day, more.last_day)",
    ).drop("more")


def resolve_claim_matches(claims_with_stats: DataFrame) -> DataFrame:
    """Derive each claim's retained amounts, billing status, amount check and match method from its note stats.

    ``date_tier`` records how the claim's date-based candidates were matched. They all fall between ``match_from``
    and ``match_to``.
    """
    retained = with_columns(
        claims_with_stats,
        doc_count=_retained_measure_expr("docs"),
        **{
            amount: cast_to_money(_retained_measure_expr(amount))
            for amount in _AMOUNT_EXPRS
        },
        cites_candidate="coalesce(cited_docs, 0) > 0",
        date_tier=first_matching_label(
            {"EXACT": "exact_docs > 0", "NEAR": "near_docs > 0"}
        ),
        match_from="IF(exact_docs > 0, greatest(bl_start, first_day), first_day)",
        match_to="IF(exact_docs > 0, least(bl_end, last_day), last_day)",
    )
    cited_in_window_count = "IF(exact_docs > 0, cited_exact_docs, cited_near_docs)"
    method_conditions = {
        "CITED_ONLY": "cites_candidate AND date_tier IS NULL",
        "KEY_PLUS_CITED": f"cited_docs > {cited_in_window_count}",
        "EXACT_CITED": "cites_candidate AND date_tier = 'EXACT'",
        "EXACT": "date_tier = 'EXACT'",
        "NEAR": "date_tier = 'NEAR'",
        "VESSEL_ABSENT": _HAS_NO_NOTE_STATS,
        "OTHER_TYPE": "first_day IS NOT NULL",
    }
    status_conditions = {
        "NOT_BILLED": "doc_count = 0",
        "SETTLED": "open_amount = 0",
        "UNCOLLECTED": "collected = 0",
    }
    amount_conditions = {
        "OK": within_tolerance("gap", "claimed"),
        "UNDER_BILLED": "gap > 0",
        "OVER_BILLED": "gap < 0",
    }
    return with_columns(
        retained,
        billed=cast_to_money("debits - credits"),
        gap=cast_to_money("IF(doc_count > 0, claimed - billed, NULL)"),
        billing_status=first_matching_label(status_conditions, otherwise="PARTIAL"),
        amount_check=first_matching_label(amount_conditions),
        match_method=first_matching_label(method_conditions, otherwise="OTHER_VOYAGE"),
        surplus_count=f"IF(cites_candidate, IF(exact_docs > 0, exact_docs, near_docs) - {cited_in_window_count}, 0)",
    )


def retained_pairs(
    claims: DataFrame, citations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per resolved claim and retained document."""
    notes = _select_pair_columns(documents)
    by_number = with_columns(
        _join_by_note_number(_join_citations_to_windows(claims, citations), notes),
        match_tier=f"IF(date_tier IS NOT NULL AND {_IN_WINDOW} AND {_IS_EXPECTED_TYPE}, date_tier, 'CITED')",
        is_cited="true",
    )
    by_date = with_columns(
        _join_by_date(claims.filter("NOT cites_candidate"), notes),
        match_tier="date_tier",
        is_cited="false",
    )
    return _to_match_pairs(union_by_name(by_number, by_date), is_retained="true")


def surplus_pairs(
    claims: DataFrame, citations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per resolved claim and candidate that was excluded because the claim cites other notes."""
    candidates = _join_by_date(
        claims.filter("surplus_count > 0"), _select_pair_columns(documents)
    )
    uncited = null_safe_join(
        candidates,
        project(citations, *CLAIM_KEY, doc_no="cited_no"),
        [*CLAIM_KEY, "doc_no"],
        "left_anti",
    )
    return _to_match_pairs(
        with_columns(uncited, match_tier="date_tier", is_cited="false"),
        is_retained="false",
    )


def flag_documents(
    claims: DataFrame, citations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add each document's match results against the resolved claims.

    ``is_matched``: whether it is a candidate for any claim. ``retained_by``: the number of claims that retain it.
    ``claim_id``: the highest ID among those claims.
    """
    by_date = aggregate(
        _find_candidate_dates(claims, documents),
        VOYAGE_NOTE_KEY,
        date_claims="count_if(NOT cites_candidate)",
        date_claim_id="max(claim_id) FILTER (WHERE NOT cites_candidate)",
    )
    by_number = aggregate(
        _join_citations_to_windows(claims, citations).withColumnRenamed(
            "cited_no", "doc_no"
        ),
        _NOTE_NUMBER_KEY,
        citing_claims="count(*)",
        citing_claim_id="max(claim_id)",
    )
    return with_columns(
        null_safe_join(
            null_safe_join(documents, by_date, VOYAGE_NOTE_KEY),
            by_number,
            _NOTE_NUMBER_KEY,
        ),
        is_matched="date_claims IS NOT NULL OR citing_claims IS NOT NULL",
        retained_by="coalesce(date_claims, 0) + coalesce(citing_claims, 0)",
        claim_id="greatest(date_claim_id, citing_claim_id)",
    ).drop("date_claims", "date_claim_id", "citing_claims", "citing_claim_id")


def check_citations(citations: DataFrame, documents: DataFrame) -> DataFrame:
    """Flag whether each cited number exists in any document (``is_found``) and on the claim's vessel (``is_matched``)."""
    all_numbers = project(documents, cited_no="doc_no", is_found="true").distinct()
    vessel_numbers = project(
        documents, "vessel_key", cited_no="doc_no", is_matched="true"
    ).distinct()
    checked = null_safe_join(
        null_safe_join(citations, all_numbers, ["cited_no"]),
        vessel_numbers,
        ["vessel_key", "cited_no"],
    )
    return checked.fillna(False, ["is_found", "is_matched"])


def with_citation_counts(claims: DataFrame, checked_citations: DataFrame) -> DataFrame:
    """Add how many numbers each claim cites, how many exist, and how many are among its candidates."""
    count_exprs = {
        "cited_listed": "count(*)",
        "cited_found": "count_if(is_found)",
        "cited_matched": "count_if(is_matched)",
    }
    return join(
        claims,
        aggregate(checked_citations, CLAIM_KEY, **count_exprs),
        CLAIM_KEY,
        "left",
    ).fillna(0, list(count_exprs))


def _retained_measure_expr(measure: str) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {tier}_docs > 0 THEN {tier}_{measure}" for tier in _RETAINABLE_TIERS
        )
        + " ELSE 0 END"
    )


def _date_bin_expr(date_column: str) -> str:
    return f"unix_date({date_column}) DIV {_RANGE_BIN_DAYS}"


def _join_by_date_bin(windows: DataFrame, notes: DataFrame, how: str) -> DataFrame:
    """Join each match window to its vessel's notes in every date bin that the window overlaps."""
    bins_expr = f"IF(match_from <= match_to, sequence({_date_bin_expr('match_from')}, {_date_bin_expr('match_to')}), NULL)"
    binned_windows = windows.selectExpr("*", f"explode_outer({bins_expr}) AS period")
    return null_safe_join(
        binned_windows,
        with_columns(notes, period=_date_bin_expr("bl_date")),
        ["vessel_key", "period"],
        how,
    )


def _select_match_windows(claims: DataFrame) -> DataFrame:
    return project(
        claims,
        *CLAIM_KEY,
        "is_typed",
        "claim_id",
        "cites_candidate",
        "date_tier",
        "match_from",
        "match_to",
    )


def _find_candidate_dates(claims: DataFrame, notes: DataFrame) -> DataFrame:
    """Return one row per resolved claim and distinct BL date and note type among its EXACT or NEAR candidates."""
    windows = _select_match_windows(claims.filter("date_tier IS NOT NULL"))
    note_keys = project(notes, *VOYAGE_NOTE_KEY).distinct()
    return _join_by_date_bin(windows, note_keys, "inner").filter(
        f"{_IN_WINDOW} AND {_IS_EXPECTED_TYPE}"
    )


def _join_by_date(claims: DataFrame, notes: DataFrame) -> DataFrame:
    """Join resolved claims to their EXACT or NEAR candidates without generating pairs that would be filtered out."""
    return null_safe_join(
        notes, _find_candidate_dates(claims, notes), VOYAGE_NOTE_KEY, "inner"
    )


def _join_by_note_number(citations: DataFrame, notes: DataFrame) -> DataFrame:
    return null_safe_join(
        notes,
        citations.withColumnRenamed("cited_no", "doc_no"),
        _NOTE_NUMBER_KEY,
        "inner",
    )


def _join_citations_to_windows(claims: DataFrame, citations: DataFrame) -> DataFrame:
    """Join citations to their claim's match window, keeping only resolved claims that cite a candidate."""
    return null_safe_join(
        project(citations, *CLAIM_KEY, "cited_no"),
        _select_match_windows(claims.filter("cites_candidate")),
        CLAIM_KEY,
        "inner",
    )


def _select_pair_columns(documents: DataFrame) -> DataFrame:
    return project(documents, *VOYAGE_NOTE_KEY, "doc_no", "amount", doc_row_id="row_id")


def _to_match_pairs(pairs: DataFrame, is_retained: str) -> DataFrame:
    columns = ("claim_id", "doc_row_id", "doc_no", "amount", "match_tier", "is_cited")
    return project(pairs, *columns, is_retained=is_retained)
