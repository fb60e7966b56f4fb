from collections import defaultdict
from math import dist

import numpy as np
import pyarrow.parquet as pq
import pytest

from quaybook.errors import ConfigError
from quaybook.llm import neighbours, queries
from quaybook.llm.neighbours import LshParams, SortedProjections, nearest_neighbours
from tests.llm.support import INVALID_VECTORS, make_embeddings, with_clashing_columns
from tests.support.compare import executed_plan
from tests.support.plans import find_forbidden_operators


def brute_force_neighbours(vectors, query_ids, k):
    def find_nearest(query):
        return sorted(
            (dist(vectors[query], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query
        )[:k]

    return {query: [vec_id for _, vec_id in find_nearest(query)] for query in query_ids}


def collect_neighbours(rows):
    ranked = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        ranked[row["query_id"]].append(row["vec_id"])
    return ranked


def recall(actual, expected):
    return sum(len({*actual[query]} & {*ids}) for query, ids in expected.items()) / sum(
        map(len, expected.values())
    )


def test_query_has_high_recall_and_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    result = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    rows = result.collect()
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )

    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(row[:2] for row in rows) == [
        (query, rank) for query in sorted(expected) for rank in range(1, 11)
    ]
    assert all(
        row.score
        == pytest.approx(dist(vectors[row.query_id], vectors[row.vec_id]), 1e-14)
        for row in rows
    )
    assert recall(collect_neighbours(rows), expected) >= 0.95
    assert not find_forbidden_operators([executed_plan(result)])


@pytest.mark.parametrize("miss_rate, least_recall", [(0.02, 0.95), (0, 1)])
def test_recall_holds_over_many_tiles_and_scales(cluster_like, miss_rate, least_recall):
    rng = np.random.default_rng(0)
    scales = 10.0 ** (np.arange(1500) % 6 - 4)
    points = (
        50
        + rng.normal(size=(6, 12))[np.arange(1500) % 6]
        + rng.normal(size=(1500, 12)) * scales[:, None]
    )
    embeddings = make_embeddings(cluster_like, points.tolist(), "double")
    query_df = embeddings.filter("vec_id % 25 = 0")
    result = nearest_neighbours(
        embeddings,
        query_df,
        5,
        LshParams(miss_rate=miss_rate),
        shard_vectors=400,
        block_queries=20,
    )
    expected = brute_force_neighbours(
        dict(enumerate(points.tolist())), range(0, 1500, 25), 5
    )
    assert recall(collect_neighbours(result.collect()), expected) >= least_recall


def test_collision_counts_match_final_windows_and_prune_most_vectors():
    points = np.random.default_rng(1).normal(size=(4000, 16))
    index = SortedProjections(points, LshParams())
    for query, probe in enumerate(
        index.search(points[:20], [np.array([i]) for i in range(20)], 10)
    ):
        projected_distances = np.delete(
            np.abs((points - points[query]) @ index.directions.T), query, axis=0
        )
        collisions = np.delete(probe.collisions, query)
        radius = np.sort(projected_distances, axis=None)[collisions.sum() - 1]
        assert np.array_equal(collisions, (projected_distances <= radius).sum(axis=1))
        assert np.array_equal(probe.is_verified, probe.collisions >= index.threshold)
        assert probe.is_verified.mean() < 0.05


def test_distance_bound_from_earlier_shards_prunes_farther_neighbours():
    points = np.random.default_rng(2).normal(size=(4000, 16))
    distances = np.linalg.norm(points[:40, None] - points[40:], axis=2)
    bounds = np.sort(distances, axis=1)[:, 2:4].mean(axis=1)
    probes = SortedProjections(points[40:], LshParams()).search(
        points[:40], [np.array([], int)] * 40, 10, bounds
    )

    assert all(
        set(probe.nearest) <= set(query_distances.argsort()[:3])
        for probe, query_distances in zip(probes, distances)
    )
    assert sum(len(probe.nearest) for probe in probes) >= 0.95 * 3 * 40


def test_merged_row_count_scales_with_search_rounds_not_shards(spark, monkeypatch):
    merge_counts, original_top = [], neighbours.top
    monkeypatch.setattr(
        neighbours,
        "top",
        lambda df, *args: merge_counts.append(df.count()) or original_top(df, *args),
    )
    points = np.random.default_rng(3).normal(size=(2000, 4)).tolist()
    embeddings = make_embeddings(spark, points, "double")
    rows = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id % 100 = 0"),
        3,
        LshParams(32, 0),
        shard_vectors=10,
    ).collect()

    assert collect_neighbours(rows) == brute_force_neighbours(
        dict(enumerate(points)), range(0, 2000, 100), 3
    )
    assert len(merge_counts) == 3 and sum(merge_counts) < 0.25 * 200 * len(rows)


def test_duplicate_vectors_are_ranked_by_id(spark):
    points = [[1.0, 2.0] if i % 3 == 0 else [float(i), 9.0] for i in range(900)]
    embeddings = make_embeddings(spark, points)
    rows = nearest_neighbours(
        embeddings, embeddings.filter("vec_id IN (3, 600)"), 3, shard_vectors=100
    ).collect()
    assert collect_neighbours(rows) == {3: [0, 6, 9], 600: [0, 3, 6]} and {
        row.score for row in rows
    } == {0}


def test_handles_null_duplicate_invalid_and_empty_inputs(spark):
    rows = [(1, [1.0, 0.0])] * 3 + [
        (None, [2.0, 0.0]),
        (2, [0.0, 3e38]),
        (3, [2.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (10 + i, vector)
        for i, vector in enumerate([*INVALID_VECTORS, [0.0, -0.0], [1.0] * 20_000])
    ]
    embeddings = with_clashing_columns(
        make_embeddings(spark, rows), "shard block length variant score rank folder a.b"
    )
    assert collect_neighbours(
        nearest_neighbours(
            embeddings, embeddings.filter("vec_id IS NOT NULL")
        ).collect()
    ) == {
        1: [3, None, 2],
        2: [1, 3, None],
        3: [None, 1, 2],
    }
    duplicate_id_queries = make_embeddings(spark, [(7, [1.0, 0.1]), (7, [2.0, 0.1])])
    assert sorted(
        row[:3]
        for row in nearest_neighbours(embeddings, duplicate_id_queries, 1).collect()
    ) == [(7, 1, 1), (7, 1, 3)]
    empty_df = embeddings.filter("vec_id = 99")
    assert (
        nearest_neighbours(empty_df, embeddings).collect()
        == nearest_neighbours(embeddings, empty_df).collect()
        == []
    )
    with pytest.raises(ConfigError):
        nearest_neighbours(embeddings, embeddings, 0)
