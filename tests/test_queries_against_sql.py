"""Check that every query with a reference SQL statement returns the same rows as that SQL on edge-case data."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from quaybook.operators import laytime
from quaybook.queries import claims, leakage, management, registers, sales, sql, tables
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    executed_plan,
    run_sql,
)
from tests.support.plans import PLAN_OWNER_KEY, find_forbidden_operators, recorded_plans

QUERIES = {
    name: function
    for module in (claims, leakage, management, registers, sales, tables)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and sql.has_statement(name)
}

# Free-text columns that the reference SQL omits.
FREE_TEXT_COLUMNS = {
    "integrity_controls": "detail",
    "audit_sample": "evidence",
    "action_plan": "action_text",
}


@pytest.fixture(scope="module")
def outcomes(request, spark, rough_dir):
    """Yield futures of each selected query's rows and plans. Queries run concurrently, as each leaves most cores idle."""

    def run_query(name):
        spark.sparkContext.setLocalProperty(PLAN_OWNER_KEY, name)
        result_df = QUERIES[name](spark, rough_dir)
        return result_df.toArrow(), [*plans[name], executed_plan(result_df)]

    cases = [item for item in request.session.items if "outcomes" in item.fixturenames]
    with recorded_plans(spark) as plans:
        pool = ThreadPoolExecutor(3)
        yield {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(case.callspec.params["name"] for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, outcomes, rough_dir):
    actual, _ = outcomes[name].result()
    expected = run_sql(connect_duckdb(rough_dir), sql.load_statement(name))
    if name in FREE_TEXT_COLUMNS:
        assert all(actual[FREE_TEXT_COLUMNS[name]].to_pylist())
        actual = actual.drop_columns(FREE_TEXT_COLUMNS[name])
    assert expected.num_rows > 0
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_join_or_row_wise_python_udf(name, outcomes):
    _, plans = outcomes[name].result()
    assert not find_forbidden_operators(plans)


@pytest.mark.parametrize("step", ["audit_laytime", "laytime_summary"])
def test_detects_cross_join_in_intermediate_plan(spark, rough_dir, monkeypatch, step):
    original_step = getattr(laytime, step)
    monkeypatch.setattr(
        laytime, step, lambda *args: original_step(*args).crossJoin(spark.range(2))
    )
    with recorded_plans(spark) as plans:
        result_df = registers.laytime_audit(spark, rough_dir)
    assert not find_forbidden_operators([executed_plan(result_df)])
    assert find_forbidden_operators(plans[None])
