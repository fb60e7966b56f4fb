"""Check that matching on daily aggregates equals pairwise matching when claims and notes overlap heavily."""

import pytest

from quaybook.queries import claims, leakage, sql, tables
from tests.support.compare import assert_same_rows, connect_duckdb, run_sql
from tests.support.crowded import write_high_collision_copy


@pytest.fixture(scope="module")
def crowded_dir(data_root, tmp_path_factory):
    return write_high_collision_copy(
        data_root / "sf0.001", tmp_path_factory.mktemp("crowded")
    )


def test_dataset_covers_all_match_methods_and_leakage_types(crowded_dir):
    facts = run_sql(connect_duckdb(crowded_dir), sql.load_statement("leakage_facts"))
    assert (
        len(facts["match_method"].unique()),
        len(facts["leakage_type"].unique()),
    ) == (8, 7)


@pytest.mark.parametrize(
    "query",
    [
        claims.document_matching,
        claims.claim_reconciliation,
        claims.gap_explanations,
        claims.surplus_alerts,
        leakage.document_delays,
        leakage.configured_family_leakage,
        tables.table_reconciliation,
    ],
)
def test_query_matches_reference_sql(query, cluster_like, crowded_dir):
    expected = run_sql(connect_duckdb(crowded_dir), sql.load_statement(query.__name__))
    assert_same_rows(query(cluster_like, crowded_dir), expected)
