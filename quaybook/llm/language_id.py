"""Language identification with a byte-level bidirectional recurrent network.

Texts are split into windows of ``WINDOW_BYTES`` so that long and short texts can be batched together. The network
predicts language probabilities for every byte, and these are averaged to give the document's probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import (
    flatten_texts,
    positions_within_runs,
    run_start_mask,
    with_computed_columns,
)
from quaybook.llm.recurrent import (
    PADDING,
    GruNetwork,
    predict_position_probabilities,
    init_network,
    train,
)
from quaybook.llm.tables import bounded_stratified_sample, sample_excerpt

UNDETERMINED = "und"
WINDOW_BYTES = 64
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_ROWS = 100_000
EXCERPT_BYTES = 1024

_LETTER_PATTERN = r"\p{L}"
_TRAINING_WINDOWS = 64
# Inference batch limits: the number of windows, and the number of windows multiplied by the number of languages.
_WINDOWS_AT_ONCE, _LABELS_AT_ONCE = 512, 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages, in label order."""

    languages: tuple[str, ...]
    network: GruNetwork

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per language. Empty texts get zeros."""
        data, offsets = flatten_texts(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices] + positions_within_runs(window_counts) * WINDOW_BYTES
        )
        totals = np.zeros((len(texts), len(self.languages)))
        batch_size = min(
            _WINDOWS_AT_ONCE, _LABELS_AT_ONCE // (len(self.languages) + 1) + 1
        )
        for i in range(0, len(text_indices), batch_size):
            batch_text_indices, batch_starts = (
                values[i : i + batch_size] for values in (text_indices, starts)
            )
            window_sums = predict_position_probabilities(
                self.network,
                _extract_windows(data, batch_starts, offsets[batch_text_indices + 1]),
            ).sum(axis=0)
            run_starts = np.flatnonzero(run_start_mask(batch_text_indices))
            totals[batch_text_indices[run_starts]] += np.add.reduceat(
                window_sums.T, run_starts, dtype=float
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    excerpt_bytes: int = EXCERPT_BYTES,
    hidden: int | None = None,
    steps: int | None = None,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Train a model on the documents that have a ``lang`` label and at least one letter in ``text``.

    The sample is limited to ``excerpt_bytes`` per document, about ``sample_per_language`` documents per language
    and ``sample_rows`` documents in total, regardless of the number of languages. Training draws all languages
    equally often. By default, ``hidden`` and ``steps`` scale with the number of languages; increase them for
    closely related languages.
    """
    docs_with_letters = docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    examples = docs_with_letters.select(
        F.col("lang").cast("string"),
        sample_excerpt(F.col("text"), excerpt_bytes).alias("text"),
    )
    sampled_examples = bounded_stratified_sample(
        examples, "lang", sample_per_language, sample_rows
    )
    sample = sorted(
        (row["lang"], bytes(row["text"])) for row in sampled_examples.collect()
    )
    languages = tuple(dict.fromkeys(language for language, _ in sample))
    hidden = hidden or round(6 * log2(max(4, len(languages))))
    steps = steps or max(400, 5 * len(languages))
    rng = np.random.default_rng(seed)
    network = init_network(len(languages), hidden, rng)
    if len(languages) > 1:
        train(
            network,
            _generate_training_batches(sample, rng),
            np.linspace(0.03, 0.001, steps).tolist(),
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and all languages' probabilities as ``lang_scores``.

    Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the model has
    no languages. Ties go to the language that sorts first.
    """

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if model.languages:
            scores = model.probabilities(texts).round(5)
            for row in np.flatnonzero(
                has_letter.fill_null(False).to_numpy(zero_copy_only=False)
            ):
                best = scores[row].argmax()
                results[row] = (
                    model.languages[best],
                    scores[row, best],
                    list(zip(model.languages, scores[row])),
                )
        return results

    schema = "lang_pred string, score double, lang_scores map<string, double>"
    return with_computed_columns(
        docs,
        predict_batch,
        schema,
        "text",
        F.col("text").rlike(_LETTER_PATTERN),
        size=1 << 21,
    )


def _generate_training_batches(
    sample: list[tuple[str, bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of random windows and their labels. ``sample`` must be sorted by language.

    Some windows are truncated to mimic short texts and the final window of a text.
    """
    data, offsets = flatten_texts(pa.array([text for _, text in sample]))
    _, language_starts, counts = np.unique(
        [language for language, _ in sample], return_index=True, return_counts=True
    )
    while True:
        labels = rng.integers(len(counts), size=_TRAINING_WINDOWS)
        text_indices = language_starts[labels] + rng.integers(counts[labels])
        lengths = rng.integers(
            WINDOW_BYTES // 8, 3 * WINDOW_BYTES, size=_TRAINING_WINDOWS
        )
        starts = rng.integers(
            offsets[text_indices],
            np.maximum(offsets[text_indices], offsets[text_indices + 1] - WINDOW_BYTES)
            + 1,
        )
        yield _extract_windows(
            data, starts, np.minimum(starts + lengths, offsets[text_indices + 1])
        ), labels


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int64(PADDING)
    )
