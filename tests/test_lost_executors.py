"""Tests that results are unchanged when shuffle outputs are lost mid-job, as happens on executor loss."""

import pytest

from quaybook.queries import leakage, sales, sql
from tests.support.compare import assert_same_rows, connect_duckdb, run_sql
from tests.support.losses import losing_workers, was_retried


@pytest.mark.parametrize(
    "query",
    [leakage.exposure_ranking, leakage.vessel_identity_clusters, sales.aged_balance],
)
def test_query_recovers_from_executor_loss(query, cluster_like, rough_dir):
    with losing_workers(cluster_like.sparkContext, query.__name__):
        actual = query(cluster_like, rough_dir).toArrow()

    assert_same_rows(
        actual, run_sql(connect_duckdb(rough_dir), sql.load_statement(query.__name__))
    )
    if not was_retried(cluster_like.sparkContext, query.__name__):
        pytest.skip("no loss happened to hit a running stage")
