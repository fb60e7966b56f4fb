"""Exception reports that list the reconciled claims needing manual review, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.lists import collect_ordered, joined
from quaybook.functions.money import total
from quaybook.operators.claims.reports import IS_UNBILLED
from quaybook.operators.claims.tracker import CLAIM_KEY
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number, top
from quaybook.storage.scratch import materialize


def undocumented_claims(claims: DataFrame, citations: DataFrame) -> DataFrame:
    """Return paid or pending claims with no ledger note. If one cites a note number, the export was probably filtered."""
    first_cited = aggregate(
        citations,
        CLAIM_KEY,
        first_cited="min_by(cited_no, struct(first_line, position))",
    )
    undocumented = claims.filter(
        f"{IS_UNBILLED} AND claim_status IN ('PAID', 'PENDING')"
    )
    return project(
        join(undocumented, first_cited, CLAIM_KEY, "left"),
        *("claim_id", "vessels", "bl_start", "type_key", "client_names", "regions"),
        *("claim_status", "claimed", "first_cited"),
    )


def rank_undocumented_claims(
    undocumented: DataFrame, top_clients: int = 8, top_claims: int = 3
) -> DataFrame:
    """Rank the output of ``undocumented_claims`` by amount in three sections: top clients, all regions, top claims."""
    measures = {
        "claims": "count(*)",
        "citing": "count(first_cited)",
        "claimed": total("claimed"),
    }
    by_client, by_region = (
        aggregate(
            with_columns(undocumented, group_value=column), ["group_value"], **measures
        )
        for column in ("client_names", "regions")
    )
    order_by = [F.desc("claimed"), "group_value"]
    largest_claims = with_columns(
        top(undocumented, top_claims, [F.desc("claimed"), "claim_id"]),
        section="'CLAIM'",
        group_value="string(claim_id)",
        claims="1L",
        citing="bigint(first_cited IS NOT NULL)",
    )
    rankings = union_by_name(
        with_columns(top(by_client, top_clients, order_by), section="'CLIENT'"),
        with_columns(with_row_number(by_region, order_by), section="'REGION'"),
        largest_claims,
    )
    return project(
        rankings, "section", "place", "group_value", *measures, "first_cited"
    )


def filter_open_claims(claims: DataFrame) -> DataFrame:
    """Return claims that are billed but not fully collected."""
    return project(
        claims.filter("billing_status IN ('UNCOLLECTED', 'PARTIAL')"),
        *("claim_id", "vessels", "bl_start", "type_key", "client_names"),
        *("billing_status", "billed", "collected", "open_amount"),
    )


def rank_open_balances(open_claims: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the claims and the clients with the largest open balances, from the output of ``filter_open_claims``."""
    sum_exprs = {name: total(name) for name in ("billed", "collected", "open_amount")}
    stacked = open_claims.selectExpr(
        "*",
        "stack(2, 'CLAIM', string(claim_id), claim_id, 'CLIENT', client_names, 0L) AS (section, group_value, tie)",
    )
    group_totals = aggregate(
        stacked, ["section", "group_value", "tie"], claims="count(*)", **sum_exprs
    )
    top_groups = top(
        group_totals, top_n, [F.desc("open_amount"), "tie", "group_value"], ["section"]
    )
    return project(top_groups, "section", "place", "group_value", "claims", *sum_exprs)


def find_probable_typos(
    claims: DataFrame, checked_citations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Cited numbers that the vessel lacks but that are one character away from one of its notes.

    Only claims that cite a number unknown to the whole ledger are looked at. Two numbers differ in one
    position exactly if they are equal with that position cut out, so the search is an equi-join.
    """
    unmatched = materialize(
        project(
            checked_citations.filter("NOT is_matched"),
            *CLAIM_KEY,
            "cited_no",
            "is_found",
        )
    )
    suspect_keys = project(unmatched.filter("NOT is_found"), *CLAIM_KEY).distinct()
    suspect_claims = join(
        project(claims, *CLAIM_KEY, "claim_id"), suspect_keys, CLAIM_KEY
    )
    suspect_citations = null_safe_join(unmatched, suspect_claims, CLAIM_KEY, "inner")
    vessel_notes = null_safe_join(
        documents,
        project(suspect_keys, "vessel_key").distinct(),
        ["vessel_key"],
        "left_semi",
    )
    fuzzy_matches = join(
        _explode_deletion_variants(
            project(vessel_notes, "vessel_key", "doc_no").distinct(), "doc_no"
        ),
        _explode_deletion_variants(
            project(suspect_citations, "vessel_key", "claim_id", "cited_no"), "cited_no"
        ),
        ["vessel_key", "cut", "remainder"],
    )
    typos = aggregate(
        fuzzy_matches, ["claim_id", "cited_no"], probable_no="min(doc_no)"
    )
    amounts = aggregate(
        with_columns(documents, probable_no="doc_no"),
        ["probable_no"],
        probable_amount=total("abs(amount)"),
    )
    return null_safe_join(typos, amounts, ["probable_no"], "inner")


def explain_gaps(claims: DataFrame, typos: DataFrame) -> DataFrame:
    """Assign a likely ``cause`` to each failed amount check: a typo on the same voyage, surplus notes, or neither."""
    voyage_key = ["vessel_key", "bl_start"]
    voyages_with_typos = project(
        join(claims, typos, ["claim_id"], "left_semi"), *voyage_key, has_typo="true"
    ).distinct()
    return project(
        null_safe_join(
            claims.filter("amount_check <> 'OK'"), voyages_with_typos, voyage_key
        ),
        *("claim_id", *voyage_key, "claimed", "billed", "gap"),
        cause="CASE WHEN has_typo THEN 'TYPO' WHEN surplus_count > 0 THEN 'SURPLUS' ELSE amount_check END",
    )


def surplus_alerts(claims: DataFrame, surplus_pairs: DataFrame) -> DataFrame:
    """Return claims with both cited and uncited candidate notes, which suggests a cancellation and a reissue."""
    surplus = aggregate(
        surplus_pairs,
        ["claim_id"],
        surplus_amount=total("amount"),
        surplus_numbers=joined(collect_ordered("doc_no", "doc_row_id")),
    )
    claims_with_surplus = project(
        claims.filter("surplus_count > 0"),
        *(
            "claim_id",
            "vessel_key",
            "bl_start",
            "type_key",
            "claimed",
            "billed",
            "surplus_count",
        ),
    )
    return join(claims_with_surplus, surplus, ["claim_id"])


def _explode_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    positions = with_columns(
        df.filter(f"{column} <> ''"), cut=f"explode(sequence(1, length({column})))"
    )
    return with_columns(
        positions, remainder=f"overlay({column} PLACING '' FROM cut FOR 1)"
    )
