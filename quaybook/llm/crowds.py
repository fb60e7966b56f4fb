"""Similarity join for large groups of shingle sets that share a template, without an all-pairs comparison.

Prefix filtering cannot separate such sets, because nearly all their shingles come from the template. Instead, each
set is represented by its *differences* from the template: the shingles it adds and those it lacks. Two sets have the
same symmetric difference as their difference lists. Given a threshold t, define a set's *excess* as its number of
differences minus (1 - t) / (1 + t) of its size. Two sets then match if and only if they share at least half their
summed excess in differences.

This reduces the problem to an overlap join on short lists. A group is partitioned by the first shared difference,
each partition by the second, and so on, so a partition's signature combines as many tokens as needed to make it
small. At each step, a member is pruned if it has too few differences left to match the partner with the least excess.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import slice_by_bytes
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    union_by_name,
)
from quaybook.relational.ranking import top

SMALL_PART = 16

_TEMPLATE_SAMPLE_SIZE = 31
_MAX_DEPTH = 8
# Costs in shuffled shingles: the fixed overhead per row, and the cost per comparison as a fraction of a set's shingles.
_ROW_COST, _COMPARISON_COST = 250, 1 / 16
_TILE_COLUMNS = ("leader", "node", "weight", "root = main AS is_settled")

PersistFn = Callable[[DataFrame], DataFrame]


def split_candidate_groups(
    groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Return the edges ``(a, b)`` found so far and the partitions that still need pairwise comparison.

    Together, they yield the same connected components as the full edge set.

    ``groups`` lists each ``node`` by ``leader``, with its ``weight`` and the ``root`` of its current component.
    The leader is the root of the largest component, whose members need no comparison with each other and are flagged
    ``is_settled``. A partition is left for pairwise comparison when splitting it would cost more. ``persist``
    materializes a narrow DataFrame and returns it.
    """
    unit = 2 * (threshold.denominator + threshold.numerator)
    members, parts, direct_edges = _prune_partitions(
        _with_template_differences(groups, shingle_sets, threshold, persist),
        unit,
        0,
        persist,
    )
    edges, final_members = [direct_edges], []
    for depth in range(1, _MAX_DEPTH + 1):
        parts_to_split = parts.filter(
            f"size > {SMALL_PART} AND splitting_cost < comparing_cost"
        )
        if parts_to_split.isEmpty():
            break
        child_members, child_parts, direct_edges = _prune_partitions(
            _explode_next_difference(_in(members, parts_to_split)), unit, depth, persist
        )
        pair_counts = aggregate(
            child_parts, ["parent"], pairs_after="sum(pairs)"
        ).withColumnRenamed("parent", "leader")
        rejected_splits = persist(
            parts_to_split.join(pair_counts, "leader")
            .filter("pairs_after > pairs")
            .drop("pairs_after")
        )
        unsplit_parts = parts.filter(
            f"size <= {SMALL_PART} OR splitting_cost >= comparing_cost"
        ).unionByName(rejected_splits)
        edges.append(direct_edges)
        final_members.append(persist(_in(members, unsplit_parts)))
        members = child_members
        parts = persist(
            child_parts.join(
                rejected_splits.selectExpr("leader AS parent"), "parent", "left_anti"
            )
        )
    leaf_members = union_by_name(*final_members, persist(_in(members, parts)))
    all_edges = union_by_name(
        *edges, _links_within(leaf_members.filter(f"size <= {SMALL_PART}"), unit)
    )
    return persist(all_edges.filter("a <> b")), leaf_members.filter(
        f"size > {SMALL_PART}"
    ).selectExpr(*_TILE_COLUMNS)


def _with_template_differences(
    groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction, persist: PersistFn
) -> DataFrame:
    """Add each member's integer-scaled ``excess`` and its differences from the template, ``rest``.

    ``rest`` lists the added shingles, rarest first, followed by the missing ones. The template is a majority vote over
    a sample of members; any template would produce the same edges. Shingles unique to one set count towards the
    excess but are not listed.
    """
    size_weight = threshold.denominator - threshold.numerator
    diff_weight = threshold.denominator + threshold.numerator

    def build_template(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.frombuffer(b"".join(sample["shared"].to_pylist()), np.int64),
            return_counts=True,
        )
        return pa.table(
            {
                "leader": sample["leader"][:1],
                "template": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def diff_against_template(
        size: int, shared: bytes, template: bytes
    ) -> tuple[int, np.ndarray]:
        shingles = np.frombuffer(shared, np.int64)
        template_shingles = np.frombuffer(template, np.int64)
        diffs = np.concatenate(
            [
                np.setdiff1d(shingles, template_shingles, True),
                np.setdiff1d(template_shingles, shingles, True),
            ]
        )
        return (
            diff_weight * (len(diffs) + size - len(shingles)) - size_weight * size,
            diffs,
        )

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["shared"])
        ):
            excess, diffs = zip(
                *(
                    diff_against_template(**row)
                    for row in chunk.select(["size", "shared", "template"]).to_pylist()
                )
            )
            with_excess = chunk.select(
                ["leader", "node", "weight", "root"]
            ).append_column("excess", pa.array(excess))
            yield with_excess.append_column(
                "rest", pa.array(diffs, pa.list_(pa.int64()))
            )

    sample = top(groups, _TEMPLATE_SAMPLE_SIZE, [F.xxhash64("node")], ["leader"]).join(
        shingle_sets, "node"
    )
    by_leader = sample.select("leader", "shared").groupBy("leader")
    templates = by_leader.applyInArrow(build_template, "leader long, template binary")
    joined = null_safe_join(groups, persist(templates), ["leader"]).join(
        shingle_sets.select("node", "size", "shared"), "node"
    )
    schema = (
        "leader long, node long, weight long, root long, excess long, rest array<long>"
    )
    return with_columns(
        persist(joined.mapInArrow(compute_differences, schema)),
        main="leader",
        parent="leader",
    )


def _prune_partitions(
    members: DataFrame, unit: int, depth: int, persist: PersistFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prune partitions whose members share ``depth`` differences; return members, unresolved partitions and edges.

    In any pair that matches here, the member with less excess is a *host*: it has enough differences left to match a
    partner of equal excess. The edges connect members that already share enough with the partition's best host.
    """
    max_overlap = f"{unit}L * ({depth} + size(rest))"
    flagged = with_columns(
        members, depth=str(depth), is_host=f"{max_overlap} >= 2 * excess"
    )
    best_host_aggs = {
        "least": "min(excess)",
        "host": "min_by(root, struct(excess, root))",
    }
    hosts = aggregate(flagged.filter("is_host"), ["leader"], **best_host_aggs)
    candidates = null_safe_join(flagged, hosts, ["leader"], "inner").filter(
        f"{max_overlap} >= excess + least"
    )
    candidates = persist(
        with_columns(
            candidates,
            spare=f"least(size(rest), div({max_overlap} - excess - least, {unit}) + 1)",
        )
    )
    is_match = f"{unit * depth}L >= excess + least"
    merged = with_columns(
        candidates, root=f"IF({is_match} AND root <> main, host, root)"
    ).drop("least", "host")
    parts = aggregate(
        merged,
        ["leader", "parent"],
        size="count(*)",
        is_open="min(root) < max(root)",
        pairs="double(count(*)) * count_if(root <> main)",
        comparing_cost=f"sum(weight) * (1 + {_COMPARISON_COST}D * count_if(root <> main))",
        splitting_cost=f"sum(spare * ({_ROW_COST} + size(rest)))",
    )
    return (
        merged,
        persist(parts.filter("is_open")),
        candidates.filter(is_match).selectExpr("root AS a", "host AS b"),
    )


def _explode_next_difference(members: DataFrame) -> DataFrame:
    """Explode each member into one row per difference that could be the next one it shares with a partner."""
    exploded = members.selectExpr(
        "*", "posexplode(slice(rest, 1, int(spare))) AS (position, token)"
    )
    return exploded.selectExpr(
        *(
            "xxhash64(leader, token) AS leader",
            "leader AS parent",
            "main",
            "node",
            "weight",
            "root",
            "excess",
        ),
        "slice(rest, position + 2, size(rest)) AS rest",
    )


def _links_within(members: DataFrame, unit: int) -> DataFrame:
    """Return the edges between components by self-joining partitions of at most ``SMALL_PART`` members."""
    hosts = members.filter("is_host").selectExpr(
        "leader", "root AS a", "excess AS own_excess", "rest AS own"
    )
    overlap = f"{unit}L * (depth + size(array_intersect(own, rest)))"
    is_match = f"a <> root AND (own_excess, a) < (excess, root) AND {overlap} >= own_excess + excess"
    return hosts.join(members, "leader").filter(is_match).selectExpr("a", "root AS b")


def _in(members: DataFrame, parts: DataFrame) -> DataFrame:
    return null_safe_join(members, parts.select("leader", "size"), ["leader"], "inner")
