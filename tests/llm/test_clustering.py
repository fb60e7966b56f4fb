from hashlib import sha256
from math import floor

import numpy as np
import pyarrow.parquet as pq
import pytest

from quaybook.llm import queries
from quaybook.llm.clustering import cluster_vectors, fit_grid
from tests.llm.support import INVALID_VECTORS, make_embeddings, with_clashing_columns


def reference_k_means(rows, num_clusters, num_iterations, seed):
    """Run brute-force k-means in Python integers. Return each row's (cluster, squared distance) and the centroids."""

    def assign_clusters():
        distances = (
            [
                sum((a - b) ** 2 for a, b in zip(vector, centroid))
                for centroid in centroids
            ]
            for _, vector in rows
        )
        return [
            (row_distances.index(min(row_distances)), min(row_distances))
            for row_distances in distances
        ]

    shuffled = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in rows
    )
    centroids = [vector for *_, vector in shuffled[:num_clusters]]
    for _ in range(num_iterations):
        assignments = assign_clusters()
        for cluster in range(len(centroids)):
            if members := [
                vector
                for (_, vector), (label, _) in zip(rows, assignments)
                if label == cluster
            ]:
                centroids[cluster] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    return assign_clusters(), centroids


def collect_clustering(clustering):
    rows = clustering.rows.orderBy("vec_id", "embedding")
    clusters = clustering.clusters.orderBy("cluster")
    return [(row.cluster, row.distance) for row in rows.collect()], [
        row.centroid for row in clusters.collect()
    ]


def test_query_matches_reference_k_means(spark, data_dir, tmp_path):
    vectors = pq.read_table(f"{data_dir}/embeddings.parquet")["embedding"].to_pylist()
    invalid_vectors = [vector and vector * 32 for vector in INVALID_VECTORS] + [
        [0.5] * 63,
        [0.5] * 20_000,
    ]
    make_embeddings(spark, vectors + invalid_vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    rows = [
        (i, [floor(256 * value) for value in vector])
        for i, vector in enumerate(vectors)
    ]
    assignments, centroids = reference_k_means(rows, 40, 5, 2)

    inertias = [
        sum(distance for label, distance in assignments if label == cluster)
        for cluster in range(40)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (i, label, distance, inertias[label], sum(inertias), digests[label])
        for i, (label, distance) in enumerate(assignments)
    ]
    result = queries.embedding_clusters(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == expected
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize("cell_bits", [1, 3, 8])
def test_ties_and_duplicates_match_reference_at_any_grid_resolution(
    cluster_like, cell_bits
):
    points = (
        np.random.default_rng(0).integers(-4, 5, (300, 3)).tolist() + [[1, 1, 1]] * 150
    )
    rows = list(enumerate(points))
    result = cluster_vectors(
        make_embeddings(cluster_like, rows, "long"),
        3,
        12,
        2,
        seed=7,
        cell_bits=cell_bits,
    )
    assert collect_clustering(result) == reference_k_means(rows, 12, 2, 7)


@pytest.mark.parametrize("bits", [2, 5, 7])
def test_intervals_bound_exact_distances(spark, bits):
    points = (np.random.default_rng(bits).standard_t(2, (500, 9)) * 40).astype(np.int64)
    grid = fit_grid(
        make_embeddings(spark, points.tolist(), "long").selectExpr(
            "embedding AS vector"
        ),
        bits,
    )
    approximations = grid.approximate(points)
    centroids = points[:7]
    lower, upper = grid.intervals(approximations, centroids)
    shared_term = ((points - centroids.sum(axis=0) // 7) ** 2).sum(
        axis=1, keepdims=True
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert approximations.shape == (500, -(-9 * bits // 8))
    assert (lower + shared_term <= distances).all() and (
        distances <= upper + shared_term
    ).all()


def test_grid_prunes_most_vectors_to_one_candidate_centroid(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (40, 8))[np.arange(2000) % 40] + rng.integers(
        -50, 50, (2000, 8)
    )
    rows = cluster_vectors(
        make_embeddings(spark, points.tolist(), "long"), 8, 6, 2
    ).rows
    assert 0 < rows.filter("contenders > 1").count() < 400


def test_handles_dirty_rows_column_collisions_and_empty_input(spark):
    rows = [(None, [9, 9]), *[(1, [0, 0])] * 2, (1, [0, 4]), (2, [-7, 1])]
    df = make_embeddings(spark, [*rows, (3, None), (4, [1, None]), (5, [1])], "long")
    df = with_clashing_columns(df, "row vector cells cluster centroid folder a.b")
    result = cluster_vectors(df, 2, 40, 3)
    assert collect_clustering(result) == reference_k_means(rows, 40, 3, 0)
    assert sorted(
        row.members for row in result.clusters.filter("cluster_inertia = 0").collect()
    ) == [0, 1, 1, 1, 2]
    assert (
        result.rows.filter(
            "row = 'mine' AND vector = 'mine' AND `a.b` = 'mine'"
        ).count()
        == 5
    )
    empty = cluster_vectors(df.filter("vec_id = 99"), 2, 40, 3)
    assert (
        collect_clustering(empty) == ([], [])
        and empty.rows.dtypes == result.rows.dtypes
    )


def test_assignments_are_exact_at_int64_limits(spark):
    rows = list(
        enumerate(
            [[2**63 - 1, 0], [2**63 - 3, 1], [-(2**63), 5], [0, 0], [3, 4], [2**62, 0]]
        )
    )
    assignments, centroids = reference_k_means(rows, 3, 2, 0)
    expected = [
        (cluster, distance if distance < 2**63 else None)
        for cluster, distance in assignments
    ]
    assert collect_clustering(
        cluster_vectors(make_embeddings(spark, rows, "long"), 2, 3, 2)
    ) == (expected, centroids)
