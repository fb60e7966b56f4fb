import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from quaybook.llm import queries
from quaybook.llm.suffix_dedup import remove_repeats
from quaybook.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm.support import collect_by_id, documents, replace_words, make_text


def brute_force_dedup(texts, length):
    """Return each document's byte size, removed spans and retained bytes by tracking every window in a set."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id] = (
            len(content),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return results


def make_repetitive_texts():
    rng, passage = random.Random(0), make_text(1, 40)
    near_duplicates = [replace_words(make_text(2, 150), seed, 4) for seed in range(30)]
    embedded = [
        f"{make_text(seed, seed % 30)} {passage[: 80 + seed]} {make_text(seed + 100, 9)}"
        for seed in range(10, 60)
    ]
    binary = [
        "".join(rng.choices("ab", [30, 1], k=rng.randint(90, 900))) for _ in range(20)
    ]
    edge_cases = [
        passage[:99],
        passage[:100],
        passage[1:101],
        passage[:50],
        passage[50:100],
        "é" * 70,
        "ã" + "é" * 70,
    ]
    return [
        *near_duplicates,
        *embedded,
        *binary,
        *edge_cases,
        "\0" * 300,
        "ab " * 400,
        "z" * 5000,
        "",
        None,
        make_text(3, 15_000) * 2,
    ]


@pytest.mark.parametrize(
    "length, tuning",
    [
        (100, {}),
        (100, {"bucket_level": 2, "piece_bytes": 150}),
        (7, {"bucket_level": 6}),
        (1, {}),
    ],
)
def test_remove_repeats_matches_brute_force(spark, length, tuning):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    texts = make_repetitive_texts()
    actual = collect_by_id(
        remove_repeats(documents(session, texts), length, **tuning),
        "n_bytes",
        "removed",
        "kept",
    )
    assert actual == brute_force_dedup(dict(enumerate(texts)), length)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = make_text(5, 50)
    rows = remove_repeats(
        documents(spark, [(None, text), (-3, text), (-3, text), (4, text)])
    ).collect()
    removed_counts = sorted(((row.doc_id, row.n_removed) for row in rows), key=str)
    assert removed_counts == [(-3, 0), (-3, 0), (4, len(text)), (None, len(text))]


def test_hash_collision_is_detected_and_retried_with_next_base():
    symbols = np.random.default_rng(0).integers(1, 4, (300, 12)).astype(np.int16)
    bucket_sizes = np.array([1, 2, 40, 257])
    # With base 1 a hash is the sum of the symbols, so most prefixes collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(symbols, bucket_sizes, [1])
    sort_keys = list(zip(np.repeat(range(4), bucket_sizes).tolist(), symbols.tolist()))
    order = np.argsort(sort_suffixes(symbols, bucket_sizes, [1, *HASH_BASES]).rank)
    assert order.tolist() == sorted(range(300), key=sort_keys.__getitem__)


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_dedup(
            texts, 100
        ).items()
    }
    result_df = queries.repeated_passages(spark, data_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
