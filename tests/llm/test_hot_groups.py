"""Data skew tests for corpora in which one group contains at least a third of all rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quaybook.llm import counting
from quaybook.llm.jaccard_join import JaccardJoin
from quaybook.llm.mixing import plan_mix, assign_cyclic_weights
from quaybook.llm.words import tokenize_whitespace
from tests.llm.support import collect_by_id, documents, make_text
from tests.support.compare import executed_plan
from tests.support.plans import find_forbidden_operators, recorded_plans


def test_block_size_stays_bounded_with_duplicate_texts_and_rows(spark, monkeypatch):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 20_000)
    texts = [(0, "repeated row")] * 3000 + [
        (i, "copy" if i % 2 else f"own{i}") for i in range(1, 6001)
    ]

    def hash_tokens(block):
        return tokenize_whitespace(block["text"].combine_chunks()).hashes

    def summarize_block(block, get_levels):
        return pa.table(
            {
                "rows": [len(block)],
                "levels": [np.unique(get_levels(hash_tokens(block))).tolist()],
            }
        )

    docs = documents(spark, texts).select("doc_id", "text")
    blocks = counting.map_with_frequencies(
        docs, hash_tokens, summarize_block, "rows long, levels array<long>"
    ).collect()
    assert (
        sum(block.rows for block in blocks) == 6001
        and max(block.rows for block in blocks) < 300
    )
    assert {level for block in blocks for level in block.levels} == {0, 12}


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(JaccardJoin, "_tile_pairs", None)
    texts = [f"{make_text(0, 60)} end{i}" for i in range(6000)]
    with recorded_plans(spark) as plans:
        components = JaccardJoin(
            documents(spark, texts), tile_shingles=30_000
        ).components()
    assert set(collect_by_id(components, "component_id").values()) == {0}
    assert not find_forbidden_operators(plans[None])


def test_skewed_source_uses_range_partitioned_sums_and_skew_join(cluster_like):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 300).cast("string")
    )
    docs = cluster_like.range(0, 60_000, 1, 8).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    docs = docs.withColumns({"size": F.lit(10), "quality": F.lit(1.0)})
    with recorded_plans(cluster_like) as plans:
        mix_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))

    assert mix_df.toArrow().num_rows == 60_000 and "skew=true" in executed_plan(mix_df)
    assert not any("Python" in plan or "Arrow" in plan for plan in plans[None])
    assert not find_forbidden_operators(plans[None])
