"""Helpers for capturing and inspecting a job's intermediate physical plans."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from quaybook.storage.folders import TableFolder
from tests.support.compare import executed_plan

PLAN_OWNER_KEY = "tests.planOwner"
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str | None, list[str]]]:
    """Record the plan of each table write or checkpoint, keyed by its thread's ``PLAN_OWNER_KEY`` local property."""
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(0))
    original_writer = TableFolder._writer
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans[spark.sparkContext.getLocalProperty(PLAN_OWNER_KEY)].append(
            executed_plan(df)
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            TableFolder,
            "_writer",
            lambda folder, df: original_writer(folder, record_plan(df)),
        )
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        yield plans


def find_forbidden_operators(plans: list[str]) -> set[str]:
    """Return the cross join and row-at-a-time Python UDF operators found in the given plans."""
    return {
        operator
        for operator in FORBIDDEN_OPERATORS
        for plan in plans
        if operator in plan
    }
