"""Vessel entity resolution based on name spellings and IMO (hull) numbers."""

from pyspark.sql import DataFrame

from quaybook.functions.lists import joined, collect_sorted_set
from quaybook.functions.sql import first_matching_label
from quaybook.relational.components import find_component_roots
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
)
from quaybook.storage.scratch import materialize

_SEPARATOR = " | "


def vessel_registry(lines: DataFrame, vessel_note_counts: DataFrame) -> DataFrame:
    """Return each tracker vessel, in scope or not, with its tracker spellings and its ledger names and IMO numbers."""
    tracker_vessels = aggregate(
        lines, ["vessel_key"], line_count="count(*)", typed=collect_sorted_set("vessel")
    )
    ledger_vessels = aggregate(
        vessel_note_counts,
        ["vessel_key"],
        notes="sum(doc_count)",
        names=collect_sorted_set("spelling"),
        hulls=collect_sorted_set("imo"),
    )
    return project(
        join(tracker_vessels, ledger_vessels, ["vessel_key"], "left"),
        *("vessel_key", "line_count"),
        spelling_count="bigint(size(typed))",
        spellings=joined("typed", _SEPARATOR),
        doc_count="coalesce(notes, 0)",
        ledger_names=joined("names", _SEPARATOR),
        imos=joined("hulls", _SEPARATOR),
        alert=first_matching_label(
            {"SEVERAL_SPELLINGS": "size(typed) > 1", "NOT_IN_LEDGER": "notes IS NULL"}
        ),
    )


def imo_conflicts(vessel_note_counts: DataFrame) -> DataFrame:
    """Find IMO numbers that the ledger records under more than one vessel name. Names are not normalized."""
    imo_name_pairs = project(
        vessel_note_counts.filter("imo IS NOT NULL AND spelling IS NOT NULL"),
        "imo",
        "spelling",
    ).distinct()
    names_by_imo = aggregate(
        imo_name_pairs,
        ["imo"],
        name_count="count(*)",
        vessel_names=joined(collect_sorted_set("spelling"), _SEPARATOR),
    )
    return names_by_imo.filter("name_count > 1")


def cluster_vessel_identities(vessel_note_counts: DataFrame) -> DataFrame:
    """Assign each vessel key to a cluster: the connected component of keys linked by shared IMO numbers.

    Each cluster's ``ship_key`` is its smallest vessel key. Rows include the cluster's key, IMO and note counts.
    """
    named_vessels = vessel_note_counts.filter("vessel_key <> ''")
    vessel_imo_pairs = materialize(
        aggregate(named_vessels, ["vessel_key", "imo"], doc_count="sum(doc_count)")
    )
    first_key_by_imo = aggregate(
        vessel_imo_pairs.filter("imo IS NOT NULL"), ["imo"], first_key="min(vessel_key)"
    )
    with_first_key = null_safe_join(vessel_imo_pairs, first_key_by_imo, ["imo"])
    roots = find_component_roots(project(with_first_key, a="vessel_key", b="first_key"))
    # Count each IMO number only under its first key, so cluster totals can use a sum instead of a distinct count.
    vessel_stats = aggregate(
        with_first_key,
        ["vessel_key"],
        hulls="count_if(vessel_key = first_key)",
        notes="sum(doc_count)",
    )
    cluster_members = with_columns(
        join(
            vessel_stats,
            roots.withColumnRenamed("node", "vessel_key"),
            ["vessel_key"],
            "left",
        ),
        ship_key="coalesce(root, vessel_key)",
    )
    cluster_stats = aggregate(
        cluster_members,
        ["ship_key"],
        name_count="count(*)",
        imo_count="sum(hulls)",
        doc_count="sum(notes)",
    )
    return null_safe_join(
        project(cluster_members, "vessel_key", "ship_key"), cluster_stats, ["ship_key"]
    )
