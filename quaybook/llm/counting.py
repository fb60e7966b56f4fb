"""Look up the corpus-wide frequency of each document's hashed features.

A join with one row per occurrence would shuffle many times the size of the corpus. Instead, documents are
hash-partitioned into blocks, and feature hashes into the same number of buckets. Each block sends each bucket one
array of local counts and receives an array of global frequency levels. Block and bucket sizes stay constant as the
corpus grows, and a feature that occurs in every document adds only one entry per block to its bucket.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import run_start_mask

BLOCK_BYTES = 8 << 20

_ROW_BYTES = 100
_BUCKET_BITS = 31

FrequencyLevelLookup = Callable[[np.ndarray], np.ndarray]


def map_with_frequencies(
    rows: DataFrame,
    extract_features: Callable[[pa.Table], np.ndarray],
    transform_block: Callable[[pa.Table, FrequencyLevelLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the output of ``extract_features`` across all blocks, then apply ``transform_block`` to each block.

    ``transform_block`` receives the block and a lookup function. The lookup must be called with all of the block's
    features and returns the frequency level of each: ``ceil(log2(corpus count))``. Features with hash collisions are
    counted together, so a level is never underestimated and is consistent across blocks. Level 0 guarantees that a
    feature occurs exactly once.

    Exact duplicate rows go to the same block, and callers must treat them as equivalent to a single row. If they
    would exceed the block size, they are deduplicated first at the cost of an extra shuffle.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    row_counts_df = rows.groupBy(
        F.xxhash64(*rows.columns), row_bytes.alias("bytes")
    ).count()
    distinct_bytes, max_duplicate_bytes = (
        value or 0
        for value in row_counts_df.selectExpr(
            "sum(bytes)", "max(bytes * (count - 1))"
        ).first()
    )
    rows = rows.distinct() if max_duplicate_bytes > BLOCK_BYTES else rows
    num_blocks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-distinct_bytes // BLOCK_BYTES),
    )

    def to_slots(features: np.ndarray) -> np.ndarray:
        return (features % np.uint64(num_blocks << _BUCKET_BITS)).view(np.int64)

    def build_requests(block: pa.Table) -> pa.Table:
        slots, counts = np.unique(to_slots(extract_features(block)), return_counts=True)
        buckets = slots >> _BUCKET_BITS
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        offsets = np.append(bucket_starts, len(slots))
        return pa.table(
            {
                "block": np.full(len(bucket_starts), block["block"][0].as_py()),
                "bucket": buckets[bucket_starts],
                "slots": pa.ListArray.from_arrays(
                    offsets, (slots - (buckets << _BUCKET_BITS)).astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = (
            responses.sort_by("bucket")["levels"].combine_chunks().flatten().to_numpy()
        )
        return transform_block(
            block,
            lambda features: levels[
                np.unique(to_slots(features), return_inverse=True)[1]
            ],
        )

    blocks = rows.withColumn(
        "block", F.pmod(F.xxhash64(*rows.columns), F.lit(num_blocks))
    ).groupBy("block")
    requests_df = blocks.applyInArrow(
        build_requests, "block long, bucket long, slots array<int>, counts array<int>"
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _answer_frequency_requests, "asker long, bucket long, levels array<tinyint>"
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        apply_responses, schema
    )


def _answer_frequency_requests(questions: pa.Table) -> pa.Table:
    slots, counts = (questions[name].combine_chunks() for name in ("slots", "counts"))
    _, slot_indices = np.unique(slots.flatten().to_numpy(), return_inverse=True)
    levels = np.ceil(
        np.log2(np.bincount(slot_indices, counts.flatten().to_numpy()))
    ).astype(np.int8)
    offsets = slots.offsets.to_numpy()
    response_levels = pa.ListArray.from_arrays(
        offsets - offsets[0], levels[slot_indices]
    )
    return pa.table(
        {
            "asker": questions["block"],
            "bucket": questions["bucket"],
            "levels": response_levels,
        }
    )
