import pytest
import xxhash
from pyspark.sql import functions as F

from quaybook.llm.winnowing import (
    format_fingerprints,
    fingerprint_documents,
    fingerprint_similarity,
    shared_positions,
    winnow,
)
from tests.llm.support import collect_by_id, documents, make_text


def reference_winnowing(text, k, window):
    """Compute winnowing fingerprints with a rolling hash that removes the outgoing word and adds the next one."""
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42)
        for word in (text or "").lower().split()
    ]
    hashes += [0] * (k - len(hashes)) if hashes else []
    kgram_hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(hashes):
        rolling_hash = (
            (rolling_hash << 1) ^ word_hash ^ (hashes[i - k] << k if i >= k else 0)
        ) % 2**64
        kgram_hashes += (
            [rolling_hash - (rolling_hash >> 63 << 64)] if i >= k - 1 else []
        )
    starts = range(max(len(kgram_hashes) - window + 1, bool(kgram_hashes)))
    positions = {
        max(
            range(start, min(start + window, len(kgram_hashes))),
            key=lambda i: (-kgram_hashes[i], i),
        )
        for start in starts
    }
    return [(kgram_hashes[i], i) for i in sorted(positions)]


@pytest.mark.parametrize("k, window", [(5, 8), (2, 3), (1, 1)])
def test_selects_the_rightmost_minimum_of_every_window(spark, k, window):
    texts = [make_text(count, count) for count in (*range(1, 16), 40_000)]
    texts += ["la " * 30, "a b " * 20, "É é\nX", "", " ", None]
    result_df = fingerprint_documents(documents(spark, texts), k, window)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert collect_by_id(result_df, "fingerprints") == {
        doc_id: reference_winnowing(text, k, window)
        for doc_id, text in enumerate(texts)
    }


def test_shared_twelve_word_passage_is_always_detected_at_correct_position(spark):
    pairs = [
        (
            f"{make_text(seed + 900, 30)} {make_text(seed, 12)} end",
            f"{make_text(seed, 12)} {make_text(seed + 500, 40)}",
        )
        for seed in range(1, 200)
    ]
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    for (positions,) in pairs_df.select(
        shared_positions(winnow(F.col("left")), winnow(F.col("right")))
    ).collect():
        assert any(30 <= position <= 37 for position in positions)


def test_similarity_reflects_text_overlap(spark):
    text = make_text(1, 2000)
    half_overlap = text[: len(text) // 2] + make_text(2, 1000)
    pairs = [
        (text, text),
        (text, half_overlap),
        (text, make_text(2, 2000)),
        (None, ""),
        ("", text),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    left = winnow(F.col("a"))
    right = winnow(F.col("b"))
    rows = pairs_df.select(
        fingerprint_similarity(left, right),
        format_fingerprints(left) == format_fingerprints(right),
    ).collect()
    assert rows == [
        (1, True),
        (pytest.approx(1 / 3, abs=0.04), False),
        (0, False),
        (1, True),
        (0, False),
    ]
