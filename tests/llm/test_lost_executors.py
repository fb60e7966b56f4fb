"""Results must not change with partitioning or when shuffle outputs are lost mid-job."""

import pytest

import corpus_pipeline
from quaybook.llm import queries
from tests.support.compare import assert_same_rows
from tests.support.losses import losing_workers

QUERIES = [
    queries.source_mix,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.benchmark_leaks,
]
QUERIES += [
    queries.embedding_neighbours,
    queries.whitened_embeddings,
    queries.embedding_clusters,
]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_results_are_unchanged_after_executor_loss(
    query, spark, cluster_like, data_dir
):
    with losing_workers(cluster_like.sparkContext, query.__name__):
        actual = query(cluster_like, data_dir).toArrow()
    assert_same_rows(actual, query(spark, data_dir))
