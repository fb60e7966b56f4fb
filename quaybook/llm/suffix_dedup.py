"""Exact substring deduplication of a corpus, using a distributed sparse suffix array.

A *window* is a string of ``min_length`` bytes. Its *anchor* is the start of its minimizer, the *seed* (a substring
a third as long) with the smallest hash, so equal windows have the same anchor offset. Only suffixes that start at
anchors are sorted:

1. Count seed frequencies across the corpus. For each repeated seed, send the *segment* of text covered by the
   anchor's windows to that seed's bucket.
2. Sort each bucket twice, by the text after the anchor and by the text before it (see ``suffix_sort``). Two windows
   are equal if and only if both common extensions reach the window's ends. All but the earliest are duplicates.
3. Join the duplicate spans back to their documents and remove them from the text.

Hashes are only used for partitioning and speed; every removal is verified by byte comparison. To avoid skew, the
windows of a seed that is too frequent for one bucket become their own anchors and are spread across all buckets.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.errors import ConfigError
from quaybook.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    flatten_texts,
    positions_within_runs,
    run_start_mask,
    slice_by_bytes,
    with_computed_columns,
)
from quaybook.llm.counting import FrequencyLevelLookup, map_with_frequencies
from quaybook.llm.suffix_sort import sort_suffixes
from quaybook.llm.tables import (
    join_null_safe,
    document_key_columns,
    select_keyed_texts,
    store,
    temp_column_name,
)
from quaybook.llm.words import mix64

# A bucket holds at most 2**16 distinct segments.
BUCKET_LEVEL = 16
PIECE_BYTES = 1 << 16

_SLICE_BYTES = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_SPAN_SCHEMA = "doc long, variant long, start long, end long"
_SPAN_COLUMNS = ["doc", "variant", "start", "end"]
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


class _Segments(NamedTuple):
    """Runs of windows that share an anchor: start position, window count, anchor offset and bucket of each run."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    buckets: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    bucket_level: int = BUCKET_LEVEL,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document. Substrings never
    cross documents, may overlap, and are matched against the original input. Adds ``n_bytes``, ``n_removed``,
    ``removed`` (maximal byte ranges, end exclusive) and ``kept`` (the remaining UTF-8 bytes). A removed range may
    split a multibyte character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by hash. ``bucket_level`` and
    ``piece_bytes`` (the chunk size for long texts) only affect speed and memory use.
    """
    if min_length < 1:
        raise ConfigError("min_length must be at least 1")
    segments = _find_candidate_segments(
        _split_into_chunks(docs, min_length, piece_bytes), min_length, bucket_level
    )
    sorted_segments = segments.repartition("bucket").sortWithinPartitions(
        "bucket", "doc", "variant", "start"
    )
    spans = sorted_segments.mapInArrow(
        lambda batches: _find_duplicate_spans(batches, min_length), _SPAN_SCHEMA
    )
    spans_col = temp_column_name()
    sorted_spans = F.sort_array(F.collect_list(F.array("start", "end")))
    spans_by_doc = store(
        spans.groupBy("doc", "variant").agg(sorted_spans.alias(spans_col))
    )
    return with_computed_columns(
        join_null_safe(docs, spans_by_doc, **document_key_columns()),
        _remove_spans,
        _RESULT_SCHEMA,
        "text",
        spans_col,
    ).drop(spans_col)


def _split_into_chunks(
    docs: DataFrame, window_length: int, piece_bytes: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window lies in exactly one chunk."""
    texts = (
        select_keyed_texts(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .filter(F.length("text") >= window_length)
    )
    chunks = F.transform(
        F.sequence(F.lit(0), F.length("text") - window_length, F.lit(piece_bytes)),
        lambda offset: F.struct(
            offset.alias("offset"),
            F.substring("text", offset + 1, piece_bytes + window_length - 1).alias(
                "text"
            ),
        ),
    )
    return texts.select("doc", "variant", F.inline(chunks))


def _find_candidate_segments(
    chunks: DataFrame, window_length: int, bucket_level: int
) -> DataFrame:
    """Return the segments with a repeated seed. Duplicates within a block are returned as spans with null ``text``."""

    def segment_block(block: pa.Table) -> list[tuple[pa.Table, _Segments]]:
        key_columns = ["doc", "variant", "offset"]
        sorted_chunks = block.sort_by([(name, "ascending") for name in key_columns])
        distinct_chunks = sorted_chunks.filter(
            np.logical_or.reduce(
                [run_start_mask(sorted_chunks[name].to_numpy()) for name in key_columns]
            )
        )
        parts = [
            distinct_chunks[part]
            for part in slice_by_bytes(distinct_chunks["text"], _SLICE_BYTES)
        ]
        return [
            (part, _build_segments(*flatten_texts(part["text"]), window_length))
            for part in parts
        ]

    def get_seed_hashes(parts: list[tuple[pa.Table, _Segments]]) -> np.ndarray:
        return np.concatenate([segments.buckets for _, segments in parts])

    def extract_candidates(
        block: pa.Table, lookup_levels: FrequencyLevelLookup
    ) -> pa.Table:
        parts, tables = segment_block(block), []
        offsets = sizes_to_offsets([len(segments.starts) for _, segments in parts])
        for (part, segments), levels in zip(
            parts, np.split(lookup_levels(get_seed_hashes(parts)), offsets[1:-1])
        ):
            candidates = _Segments(*(values[levels > 0] for values in segments))
            tables.append(
                _deduplicate_segments(
                    _segments_to_table(
                        part,
                        candidates,
                        levels[levels > 0] > bucket_level,
                        window_length,
                    )
                )
            )
        return _deduplicate_segments(pa.concat_tables(tables))

    schema = f"{_SPAN_SCHEMA}, bucket long, lead long, text binary"
    return map_with_frequencies(
        chunks,
        lambda block: get_seed_hashes(segment_block(block)),
        extract_candidates,
        schema,
    )


def _max_anchor_offset(window_length: int) -> int:
    """Return the largest possible offset of an anchor within its window."""
    return window_length - max(1, window_length // 3)


def _compute_rolling_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, using prefix doubling."""
    hashes = content.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 2**64)) + hashes[step:]
        )
        width += step
    return hashes * np.uint64(_HASH_BASE)


def _build_segments(
    content: np.ndarray, offsets: np.ndarray, window_length: int
) -> _Segments:
    seeds_per_window = _max_anchor_offset(window_length) + 1
    seed_hashes = _compute_rolling_hashes(content, window_length - seeds_per_window + 1)
    # Pack the position into the low 32 bits so that a sliding minimum gives each window's leftmost minimizer.
    minimizers = (seed_hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    anchors = minimizers.astype(np.uint32).view(np.int32)
    for end in offsets[1:-1].tolist():
        anchors[end - window_length + 1 : end] = -1
    starts = np.flatnonzero(run_start_mask(anchors))
    window_counts = np.diff(starts, append=len(anchors))
    is_valid = anchors[starts] >= 0
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    return _Segments(
        starts,
        window_counts,
        anchors[starts] - starts,
        mix64(seed_hashes[anchors[starts]]),
    )


def _segments_to_table(
    chunks: pa.Table, segments: _Segments, is_hot: np.ndarray, window_length: int
) -> pa.Table:
    content, offsets = flatten_texts(chunks["text"])
    starts, window_counts, anchor_offsets, buckets = segments
    if is_hot.any():
        row_counts = np.where(is_hot, window_counts, 1)
        starts, window_counts, anchor_offsets, buckets, is_hot = (
            np.repeat(values, row_counts) for values in (*segments, is_hot)
        )
        starts += positions_within_runs(row_counts)
        window_counts[is_hot], anchor_offsets[is_hot] = 1, 0
        buckets[is_hot] = mix64(
            _compute_rolling_hashes(content, window_length)[starts[is_hot]]
        )
    sizes = window_counts + window_length - 1
    max_size = window_length + _max_anchor_offset(window_length)
    padded = np.concatenate([content, np.zeros(max_size, np.uint8)])
    segment_bytes = sliding_window_view(padded, max_size)[starts][
        np.arange(max_size) < sizes[:, None]
    ]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(segment_bytes),
    ]
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    doc, variant, chunk_offset = (
        chunks[name].to_numpy()[chunk_idx] for name in ("doc", "variant", "offset")
    )
    start = chunk_offset + starts - offsets[chunk_idx]
    text = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    columns = [
        doc,
        variant,
        start,
        start + sizes,
        buckets.view(np.int64),
        anchor_offsets,
        text,
    ]
    return pa.table(columns, names=[*_SPAN_COLUMNS, "bucket", "lead", "text"])


def _deduplicate_segments(segments: pa.Table) -> pa.Table:
    """Keep the first segment for each distinct text and convert the duplicates to merged spans with null ``text``."""
    codes = (
        segments["text"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    if is_first.all():
        return segments
    doc, variant, start, end = (
        segments[name].to_numpy()[~is_first] for name in _SPAN_COLUMNS
    )
    is_new_span = run_start_mask(doc) | run_start_mask(variant)
    is_new_span[1:] |= (start[1:] > end[:-1]) | (start[1:] < start[:-1])
    first_idx = np.flatnonzero(is_new_span)
    doc = doc[first_idx]
    variant = variant[first_idx]
    start = start[first_idx]
    end = np.maximum.reduceat(end, first_idx)
    arbitrary_buckets = mix64((doc ^ variant).view(np.uint64)).view(np.int64)
    spans = [
        doc,
        variant,
        start,
        end,
        arbitrary_buckets,
        np.zeros_like(start),
        pa.nulls(len(first_idx), pa.binary()),
    ]
    return pa.concat_tables(
        [segments.filter(is_first), pa.table(spans, schema=segments.schema)]
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove, given segments sorted by bucket and then by position in the corpus.

    A bucket may continue in the next batch. Only its segments that introduced a new window are carried over.
    """
    carryover = None
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_SPAN_COLUMNS)
        new_segments = batch.filter(batch["text"].is_valid())
        if not len(new_segments):
            continue
        segments = (
            new_segments
            if carryover is None
            else pa.concat_batches([carryover, new_segments])
        )
        is_duplicate = _flag_duplicate_windows(segments, window_length)
        start, end, bucket, anchor_offset = (
            segments[name].to_numpy() for name in ("start", "end", "bucket", "lead")
        )
        carryover = segments.filter(
            (bucket == bucket[-1])
            & (is_duplicate.sum(axis=1) <= end - start - window_length)
        )

        is_duplicate[: len(segments) - len(new_segments)] = False
        row_idx, boundary_idx = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        position = (start + anchor_offset - _max_anchor_offset(window_length))[
            row_idx
        ] + boundary_idx
        doc_keys = segments.select(["doc", "variant"]).take(row_idx[::2])
        yield pa.record_batch(
            [*doc_keys.columns, position[::2], position[1::2] + window_length - 1],
            names=_SPAN_COLUMNS,
        )


def _flag_duplicate_windows(segments: pa.RecordBatch, window_length: int) -> np.ndarray:
    """Return a (segment, window) mask of windows seen in an earlier segment. The last column starts at the anchor."""
    content, offsets = flatten_texts(segments["text"])
    anchor = _max_anchor_offset(window_length)
    start = (anchor - segments["lead"].to_numpy()).astype(np.int32)
    end = start + np.diff(offsets).astype(np.int32)
    columns = np.arange(anchor + window_length, dtype=np.int32)
    symbols = np.zeros((len(segments), len(columns)), np.int16)
    symbols[(columns >= start[:, None]) & (columns < end[:, None])] = (
        content.astype(np.int16) + 1
    )

    bucket_sizes = np.diff(
        np.flatnonzero(run_start_mask(segments["bucket"].to_numpy())),
        append=len(segments),
    )
    forward_suffixes = sort_suffixes(symbols[:, anchor:], bucket_sizes)
    backward_suffixes = sort_suffixes(symbols[:, :anchor][:, ::-1], bucket_sizes)
    is_duplicate = np.zeros((len(segments), anchor + 1), bool)
    for window in range(anchor + 1):
        rows = np.flatnonzero((start <= window) & (window + window_length <= end))
        anchor_offset = anchor - window
        class_ids = forward_suffixes.classes(window_length - anchor_offset, rows) * (
            len(segments) + 1
        ) + backward_suffixes.classes(anchor_offset, rows)
        order = np.argsort(class_ids, kind="stable")
        is_duplicate[rows[order], window] = ~run_start_mask(class_ids[order])
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    span_pairs = spans.flatten().flatten().to_numpy().reshape(-1, 2).tolist()
    offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    results = []
    for text, (start_idx, end_idx) in zip(
        as_bytes(texts).to_pylist(), pairwise(offsets)
    ):
        removed, parts, cursor = [], [], 0
        for start, end in span_pairs[start_idx:end_idx]:
            if removed and start <= cursor:
                start = removed.pop()[0]
            else:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
            removed.append((start, cursor))
        deduplicated_text = b"".join([*parts, text[cursor:]])
        results.append(
            (len(text), len(text) - len(deduplicated_text), removed, deduplicated_text)
        )
    return results
