"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. Each text is compressed with both, in chunks so that
its end counts as much as its start. The bytes saved by the good dictionary, as a fraction of the compressed size, are
converted to a probability by Platt scaling (Platt, 1999), fitted on labelled texts held out from both dictionaries.
Neither dictionary helps much on very short or very repetitive texts, so shortness and redundancy are also features.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import as_bytes, with_computed_columns
from quaybook.llm.logistic import fit_logistic, sigmoid
from quaybook.llm.tables import bounded_stratified_sample, sample_excerpt, store

QUALITY_THRESHOLD = 0.7
SAMPLE_PER_CLASS = 2000
EXCERPT_BYTES = 4096

_DICTIONARY_BYTES = 1 << 16
_COMPRESSION_LEVEL = 6
_CHUNK_BYTES = 512
# At this length, a text's own content and the baseline for short texts are weighted equally.
_SHRINKAGE_BYTES = 64
# Without training data every text scores 0.9, so a quality filter drops nothing.
_PRIOR_COEFFICIENTS = (0.0, 0.0, 0.0, float(np.log(9)))


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries, and the coefficients that map compression features to a probability."""

    good: bytes
    bad: bytes
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return sigmoid((self.features(texts) * self.coefficients).sum(axis=1))

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Return one row per text: percentage saved by the good dictionary, redundancy, shortness and an intercept."""
        good_sizes = _compressed_sizes(texts, self.good)
        bad_sizes = _compressed_sizes(texts, self.bad)
        lengths = np.array([len(text) for text in texts], float) + _SHRINKAGE_BYTES
        saving = (bad_sizes - good_sizes) / (good_sizes + _SHRINKAGE_BYTES)
        redundancy = 1 - np.minimum(good_sizes, bad_sizes) / lengths
        return np.column_stack(
            [
                100 * saving,
                10 * redundancy,
                _SHRINKAGE_BYTES / lengths,
                np.ones(len(texts)),
            ]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
    excerpt_bytes: int = EXCERPT_BYTES,
) -> QualityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    The sample is bounded: at most ``excerpt_bytes`` from each of at most twice ``sample_per_class`` documents.
    Labels that are null, have another value or match no document are ignored; an id with both labels counts in both
    classes. If there are too few labels for both the training and holdout sets to contain each class, no dictionaries
    are built and the score is based on the fraction of good labels. With no labels, the score is 0.9.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").try_cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = store(
        bounded_stratified_sample(matched_labels, "quality", sample_per_class)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = (
        texts.groupBy(*sampled_labels.columns)
        .agg(F.min(sample_excerpt(F.col("text"), excerpt_bytes)).alias("text"))
        .collect()
    )
    examples = sorted(
        (zlib.crc32(row["text"]), bytes(row["text"]), row["quality"]) for row in sample
    )

    # Split by checksum so duplicate texts cannot leak into the holdout set and make the dictionaries look too good.
    train = [(text, quality) for checksum, text, quality in examples if checksum % 2]
    holdout = [
        (text, quality) for checksum, text, quality in examples if not checksum % 2
    ]
    if all(len({quality for _, quality in split}) == 2 for split in (train, holdout)):
        shared_lines = _lines(train + holdout, 0) & _lines(train + holdout, 1)
        good_dict, bad_dict = (
            _build_compression_dictionary(
                [text for text, quality in train if quality == label], shared_lines
            )
            for label in (1, 0)
        )
    else:
        good_dict, bad_dict, holdout = b"", b"", train + holdout
    features = QualityModel(good_dict, bad_dict).features([text for text, _ in holdout])
    class_sizes = {row["quality"]: row["class_size"] for row in sample}
    return QualityModel(
        good_dict,
        bad_dict,
        _fit_calibration(features, [quality for _, quality in holdout], class_sizes),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Only the ``text`` column is used. A null or empty text gets the baseline score for very short texts.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        return [
            (score, int(score >= threshold))
            for score in model.scores(as_bytes(texts).to_pylist()).tolist()
        ]

    return with_computed_columns(
        docs, score_batch, "score double, predicted int", "text"
    )


def _fit_calibration(
    features: np.ndarray, qualities: list[int], class_sizes: dict[int, int]
) -> tuple[float, ...]:
    """Fit the calibration curve with Platt's smoothed targets, weighting each class by its share of all labels."""
    labels = np.array(qualities, int)
    sample_counts = np.bincount(labels, minlength=2)
    total_counts = np.array([class_sizes.get(label, 0) for label in (0, 1)])
    weights = (
        total_counts[labels]
        / max(1, total_counts.sum())
        * len(labels)
        / sample_counts[labels]
    )
    targets = (labels * sample_counts[labels] + 1) / (sample_counts[labels] + 2)
    return tuple(
        fit_logistic(
            features, targets, weights, np.array(_PRIOR_COEFFICIENTS), 0.01
        ).tolist()
    )


def _lines(examples: list[tuple[bytes, int]], label: int) -> set[bytes]:
    return {
        line
        for text, quality in examples
        if quality == label
        for line in text.split(b"\n")
    }


def _build_compression_dictionary(
    texts: list[bytes], shared_lines: set[bytes]
) -> bytes:
    """Train a dictionary, excluding lines found in both classes (e.g. licences), which would favour one by chance."""
    texts = [
        b"\n".join(line for line in text.split(b"\n") if line not in shared_lines)
        for text in texts
    ]
    try:
        chunks = [chunk for text in texts for chunk in _split_chunks(text)]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks. That little text can be used directly as a raw content dictionary.
        return b"\n".join(texts)[:_DICTIONARY_BYTES]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return np.array(
        [sum(len(compress(chunk)) for chunk in _split_chunks(text)) for text in texts],
        float,
    )


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
