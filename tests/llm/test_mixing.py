from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quaybook.llm import queries
from quaybook.llm.mixing import (
    with_size_and_quality,
    plan_mix,
    explode_copies,
    assign_cyclic_weights,
)
from quaybook.llm.tables import deterministic_uniform
from tests.llm.support import documents, make_text

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, quality double"


def reference_capped_targets(sizes, weights):
    """Compute targets by iteratively capping each at three times its source size and redistributing the excess."""
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        rate = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        shares = {source: rate * weight for source, weight in uncapped_weights.items()}
        if not (
            capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped


def test_plan_matches_sequential_reference_per_source(cluster_like):
    counts = {"B": 3, "a": 900, "b": 40, "c": 25, "é": 0, "😀": 200, None: 60}
    rows = [
        (1000 * source_index + i, source, i % 17, 0.1 + i % 3)
        for source_index, source in enumerate(counts)
        for i in range(counts[source] + 1)
    ]
    docs = cluster_like.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    by_source = defaultdict(list)
    for row in plan.orderBy(
        -F.log(deterministic_uniform(F.lit(0), "doc_id")) / F.col("quality")
    ).collect():
        by_source[row.source].append(row)

    sizes = {source: sum(row.size for row in by_source[source]) for source in counts}
    for source, target in reference_capped_targets(
        sizes, dict(zip(counts, (5, 2, 1) * 3))
    ).items():
        epochs, remaining = divmod(target, sizes[source] or 1)
        for row in by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row.taken
                == row.size * row.copies
                == row.size * (epochs + (row.size / 2 < remaining))
                <= 3 * row.size
            )
            remaining -= row.size


def test_sampling_favours_higher_quality_documents(spark):
    docs = spark.createDataFrame(
        [(i, "web", 10, 9.0 if i % 2 else 1.0) for i in range(4000)],
        SIZED_DOCUMENTS_SCHEMA,
    )
    mix = explode_copies(
        plan_mix(docs, assign_cyclic_weights(docs, [1]), budget_share=0.05)
    ).collect()
    assert len(mix) == 200
    assert 0.82 < sum(row.doc_id % 2 for row in mix) / 200 < 0.96


def test_handles_unweighted_sources_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a", 5, 1.0),
        (1, "a", 5, 1.0),
        (None, "a", 10, None),
        (3, "a", None, float("nan")),
        (4, "b", 10, 1.0),
    ]
    weights = spark.createDataFrame(
        [("a", 1.0), ("absent", 9.0), ("b", None)], "source string, weight double"
    )
    mix = explode_copies(
        plan_mix(spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA), weights)
    )
    doc_epochs = sorted((row.doc_id or 0, row.epoch) for row in mix.collect())
    assert doc_epochs == [(0, 1), (1, 1), (1, 1), (1, 2), (1, 2), (3, 1)]


def test_size_counts_words_and_quality_prefers_prose(spark):
    texts = [
        make_text(0, 200),
        "spam " * 200,
        make_text(0, 200).replace(" ", "### "),
        "a\tb c\r\nd",
        " ",
        None,
    ]
    sizes, qualities = zip(
        *with_size_and_quality(documents(spark, texts))
        .orderBy("doc_id")
        .select("size", "quality")
        .collect()
    )
    assert sizes == (200, 200, 200, 3, 0, 0)
    assert (
        qualities[0] > qualities[2] > qualities[1] > qualities[4] == qualities[5] == 0
    )


def test_query_meets_targets_within_tolerance_without_python_udfs(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()
    sources = (
        mix.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.sum("size"))
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size, _ in sources
    )
    assert sum(source[1] for source in sources) == pytest.approx(
        sum(source[4] for source in sources)
    )
