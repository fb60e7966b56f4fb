"""Latent semantic analysis (LSA) for finding query passages in a corpus, using a distributed randomised SVD.

The matrix has one TF-IDF row per corpus passage and per query passage. The two groups are scaled to equal total
weight; otherwise the much smaller query set would have no effect. The columns are the query terms only, since no other
term contributes to a dot product with a query. The SVD takes two corpus passes (Halko, Martinsson and Tropp, 2011):

1. Each task adds its rows, with random signs, to a small sketch of the matrix and counts its terms. Column scaling
   commutes with sketching, so the IDF is applied to the summed sketch, whose leading directions form a basis.
2. Each task projects its rows onto the basis and sums their outer products. The eigenvectors of that sum rotate the
   basis into the right singular vectors.

Spark sums the per-task matrices in stripes. ``MAX_COLUMNS`` bounds their size regardless of corpus or query set size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import positions_within_runs, split_text_batches
from quaybook.llm.words import mix64, tokenize_with_char_ngrams
from quaybook.session import run_concurrently

PASSAGE_WORDS = 16
RANK = 128
MAX_COLUMNS = 1 << 14

_SKETCH_ROWS_PER_RANK = 3
_OVERSAMPLING = 16
_BUCKET_BITS = 19
# Matrices are summed in this many interleaved stripes, so dense rows and columns are spread evenly and cause no skew.
_STRIPES = 251


class Vocabulary:
    """Maps query term hash buckets, given in descending frequency order, to term ids from 1. Other buckets map to 0.

    The most frequent terms get unique ids. Beyond ``MAX_COLUMNS`` terms, rarer ones share the upper half of the ids.
    """

    def __init__(self, buckets: np.ndarray):
        ranks = np.arange(1, len(buckets) + 1)
        half = MAX_COLUMNS // 2
        self._size = min(len(buckets) + 1, MAX_COLUMNS)
        self._numbers = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(MAX_COLUMNS))
        self._numbers[buckets] = np.where(ranks < half, ranks, half + ranks % half)

    def __len__(self) -> int:
        return self._size

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each term hash."""
        return self._numbers[_hashes_to_buckets(hashes)].astype(np.int32)


class Passages(NamedTuple):
    """Word spans, each with its text index (``owners``), start offset (``firsts``) and distinct ``terms``."""

    owners: np.ndarray
    firsts: np.ndarray
    terms: np.ndarray


def split_passages(term_ids: np.ndarray, offsets: np.ndarray) -> Passages:
    """Split texts into passages. The last passage of a text overlaps the previous one so that it has full length."""
    lengths = np.diff(offsets)
    counts = -(-lengths // PASSAGE_WORDS)
    text_ids = np.repeat(np.arange(len(lengths)), counts)
    starts = np.minimum(
        positions_within_runs(counts) * PASSAGE_WORDS,
        np.maximum(lengths - PASSAGE_WORDS, 0)[text_ids],
    )
    positions = (offsets[text_ids] + starts)[:, None] + np.arange(PASSAGE_WORDS)
    terms = np.sort(
        term_ids.take(positions, mode="clip")
        * (positions < offsets[text_ids + 1, None]),
        axis=1,
    )
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return Passages(text_ids, starts, terms)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each term's IDF and its vector, which is its row of the singular vectors times that IDF.

    ``corpus_passages`` and the per-term ``occurrences`` are counted over the corpus only, excluding the queries.
    """

    vocabulary: Vocabulary
    idf: np.ndarray
    term_vectors: np.ndarray
    occurrences: np.ndarray
    corpus_passages: int

    def embed(self, passages: Passages) -> np.ndarray:
        """Embed each passage as the sum of its term vectors."""
        vectors = self.term_vectors.take(passages.terms[:, 0], axis=0)
        for column in passages.terms.T[1:]:
            vectors += self.term_vectors.take(column, axis=0)
        return vectors

    def evened(self) -> "LatentSpace":
        """Return a copy with each term vector rescaled so that its norm equals its IDF.

        Truncated SVD underweights rare terms, although they are the most informative. Larger query sets worsen this.
        """
        norms = np.maximum(np.linalg.norm(self.term_vectors, axis=1), 1e-12)
        return replace(
            self,
            term_vectors=(self.term_vectors * (self.idf / norms)[:, None]).astype(
                np.float32
            ),
        )


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int = RANK
) -> LatentSpace:
    """Fit the top ``rank`` singular vectors over the passages of two DataFrames with ``doc_id`` and ``text``.

    The documents are scanned twice, and neither DataFrame is collected.
    """
    vocabulary = _build_vocabulary(queries)
    sketch_rows = _SKETCH_ROWS_PER_RANK * rank

    def add_to_sketch(
        acc: np.ndarray, passages: Passages, term_ids: np.ndarray, salts: np.ndarray
    ) -> None:
        """Update the sketch. Two extra rows hold term counts and passage frequencies (total passages at term 0)."""
        hashes = mix64(
            mix64(salts.view(np.uint64))[passages.owners]
            + passages.firsts.view(np.uint64)
        )
        rows = ((hashes >> 1) % sketch_rows).view(np.int64)
        signs = 1 - 2 * (hashes & 1).astype(np.float32)
        flat_indices = rows[:, None] * len(vocabulary) + passages.terms
        np.add.at(
            acc.reshape(-1), flat_indices.ravel(), np.repeat(signs, PASSAGE_WORDS)
        )
        acc[-2, 1:] += np.bincount(term_ids, minlength=len(vocabulary))[1:]
        acc[-1, 1:] += np.bincount(passages.terms.ravel(), minlength=len(vocabulary))[
            1:
        ]
        acc[-1, 0] += len(rows)

    def aggregate_inputs(
        shape: tuple[int, int], add: Callable[..., None]
    ) -> list[np.ndarray]:
        corpus_job, query_job = (
            partial(_aggregate_matrix, df, vocabulary, shape, add)
            for df in (docs, queries)
        )
        return list(
            run_concurrently(
                docs.sparkSession, corpus=corpus_job, own=query_job
            ).values()
        )

    corpus_sketch, query_sketch = aggregate_inputs(
        (sketch_rows + 2, len(vocabulary)), add_to_sketch
    )
    corpus_counts = corpus_sketch[-1]
    query_counts = query_sketch[-1]
    total_passages = corpus_counts[0] + query_counts[0]
    idf = np.log1p(total_passages / np.maximum(corpus_counts + query_counts, 1))
    idf[0] = 0
    corpus_weight = query_counts @ idf**2 / max(corpus_counts @ idf**2, 1)
    sketch = (
        query_sketch[:sketch_rows]
        + np.sqrt(corpus_weight) * corpus_sketch[:sketch_rows]
    ) * idf
    basis, _ = np.linalg.qr(
        sketch.T @ _leading_eigenvectors(sketch @ sketch.T, rank + _OVERSAMPLING)
    )
    scaled_basis = (basis * idf[:, None]).astype(np.float32, "C")
    sketch_space = LatentSpace(
        vocabulary, idf, scaled_basis, corpus_sketch[-2].copy(), int(corpus_counts[0])
    )

    def add_outer_products(acc: np.ndarray, passages: Passages, *_) -> None:
        vectors = sketch_space.embed(passages)
        acc += vectors.T @ vectors

    corpus_gram, query_gram = aggregate_inputs(
        (basis.shape[1],) * 2, add_outer_products
    )
    rotation = _leading_eigenvectors(corpus_weight * corpus_gram + query_gram, rank)
    return replace(
        sketch_space,
        term_vectors=(sketch_space.term_vectors @ rotation).astype(np.float32),
    )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _build_vocabulary(queries: DataFrame) -> Vocabulary:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            buckets, counts = np.unique(
                _hashes_to_buckets(tokenize_with_char_ngrams(batch["text"]).hashes),
                return_counts=True,
            )
            yield pa.record_batch({"bucket": buckets, "uses": counts})

    partial_counts = queries.select(F.col("text").cast("string")).mapInArrow(
        count_buckets, "bucket long, uses long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    return Vocabulary(
        totals.sort_by([("uses", "descending"), ("bucket", "ascending")])[
            "bucket"
        ].to_numpy()
    )


def _leading_eigenvectors(symmetric_matrix: np.ndarray, count: int) -> np.ndarray:
    return np.ascontiguousarray(
        np.linalg.eigh(symmetric_matrix).eigenvectors[:, ::-1][:, :count]
    )


def _aggregate_matrix(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shape: tuple[int, int],
    add: Callable[..., None],
) -> np.ndarray:
    """Build one matrix per partition by calling ``add`` with its passages, term ids and text hashes; return the sum."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, np.float32)
        for batch in split_text_batches(batches):
            tokens = tokenize_with_char_ngrams(batch["text"])
            term_ids = vocabulary.numbers(tokens.hashes)
            add(
                acc,
                split_passages(term_ids, tokens.bounds),
                term_ids,
                batch["salt"].to_numpy(),
            )
        stripes = [
            acc.ravel()[stripe::_STRIPES].tobytes() for stripe in range(_STRIPES)
        ]
        if acc.any():
            yield pa.record_batch({"stripe": np.arange(_STRIPES), "cells": stripes})

    def sum_stripe(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(cells, np.float32)
            for batch in batches
            for cells in batch["cells"].to_pylist()
        )
        yield pa.record_batch(
            {
                "stripe": [key[0].as_py()],
                "cells": [sum(partials, np.float64(0)).tobytes()],
            }
        )

    schema = "stripe long, cells binary"
    matrix = np.zeros(shape)
    texts = docs.select(
        F.col("text").cast("string").alias("text"),
        F.xxhash64("doc_id", "text").alias("salt"),
    )
    stripe_sums = (
        texts.mapInArrow(aggregate_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, schema)
    )
    for stripe, cells in stripe_sums.collect():
        matrix.ravel()[stripe::_STRIPES] = np.frombuffer(cells)
    return matrix
