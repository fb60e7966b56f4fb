import numpy as np
import pytest

from quaybook.llm import queries
from quaybook.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from quaybook.llm.recurrent import (
    PADDING,
    GruNetwork,
    compute_gradients,
    predict_position_probabilities,
    init_network,
)
from quaybook.llm.tables import bounded_stratified_sample
from tests.llm.support import collect_by_id, documents, make_text

# Two synthetic languages that share an alphabet and differ only in letter order.
FORWARD_SYLLABLES = "abc bcd cde dea eab".split()
REVERSED_SYLLABLES = [syllable[::-1] for syllable in FORWARD_SYLLABLES]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GruNetwork(
        *(weights.astype(float) for weights in init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 3, (7, 5))
    labels = rng.integers(0, 3, 5)
    symbols[4:, 0] = PADDING

    def loss():
        return -np.log(
            predict_position_probabilities(network, symbols)[:, labels, np.arange(5)][
                symbols != PADDING
            ]
        ).mean()

    for weights, gradient in zip(network, compute_gradients(network, symbols, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        loss_before = loss()
        weights += perturbation
        assert loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_model_learns_byte_order_and_scores_full_text(spark):
    rows = [
        (
            make_text(seed, 60, REVERSED_SYLLABLES if seed % 2 else FORWARD_SYLLABLES),
            "bw" if seed % 2 else "fw",
        )
        for seed in range(80)
    ]
    rows += [(None, "none"), ("123", "digits"), ("abc", None)]
    examples = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(examples, steps=120)
    assert model.languages == ("bw", "fw")
    mostly_backward = f"{make_text(1, 10_000, FORWARD_SYLLABLES)} {make_text(2, 30_000, REVERSED_SYLLABLES)}"
    test_docs = documents(
        spark,
        [
            make_text(99, 5, FORWARD_SYLLABLES),
            mostly_backward,
            None,
            "",
            "12 + 3 ²",
            "語",
        ],
    )
    actual = collect_by_id(identify_languages(test_docs, model), "lang_pred", "score")
    assert actual[0][0] == "fw" and actual[1] == ("bw", pytest.approx(0.75, abs=0.03))
    assert (
        actual[2] == actual[3] == actual[4] == ("und", 0)
        and actual[5][0] in model.languages
    )


def reference_probabilities(network, text):
    """Compute mean language probabilities by running the GRU one byte and one direction at a time."""

    def iter_hidden_states(window, direction):
        state = np.zeros(network.from_state.shape[2])
        for byte in window:
            input_proj = np.split(
                network.from_input[direction] @ network.embedding[byte], 3
            )
            state_proj = np.split(network.from_state[direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-2 * (input_proj[gate] + state_proj[gate])))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            yield state

    encoded, byte_probabilities = text.encode(), []
    for window in (
        encoded[start : start + WINDOW_BYTES]
        for start in range(0, len(encoded), WINDOW_BYTES)
    ):
        padded = [*window, *[PADDING] * (WINDOW_BYTES - len(window))]
        for forward, backward in zip(
            iter_hidden_states(window, 0),
            reversed(list(iter_hidden_states(padded[::-1], 1))),
        ):
            exp_logits = np.exp(
                network.to_label[0] @ forward + network.to_label[1] @ backward
            )
            byte_probabilities.append(exp_logits / exp_logits.sum())
    return np.mean(byte_probabilities, axis=0)


def test_scores_match_reference_and_ties_resolve_to_first_language(spark):
    model = LanguageModel(("a", "b", "c"), init_network(3, 5, np.random.default_rng(0)))
    model.network.to_label[...] *= 30
    texts = ["x", "é😀 語", "y" * 64, make_text(0, 90)]
    scores = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_scores"
    )
    for doc_id, text in enumerate(texts):
        assert [scores[doc_id][lang] for lang in "abc"] == pytest.approx(
            reference_probabilities(model.network, text), abs=1e-4
        )

    model.network.to_label[...] = 0
    assert set(
        collect_by_id(
            identify_languages(documents(spark, texts), model), "lang_pred"
        ).values()
    ) == {"a"}


def test_fits_many_languages_from_bounded_sample(spark):
    rows = [
        (make_text(seed, 20, [chr(0x4E00 + 67 * n)]), f"l{n}")
        for n in range(300)
        for seed in range(1 + n % 20)
    ]
    examples = spark.createDataFrame(rows, "text string, lang string")
    assert bounded_stratified_sample(examples, "lang", 1000, total=900).count() <= 900
    model = fit_language_model(examples, hidden=24, steps=300, sample_rows=900)
    assert len(model.languages) == 300
    assert identify_languages(examples, model).filter(
        "lang_pred = lang"
    ).count() > 0.9 * len(rows)


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, ["some words"])
    assert collect_by_id(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == {0: ("xx", 1)}
    assert collect_by_id(
        identify_languages(docs, fit_language_model(docs.limit(0))),
        "lang_pred",
        "score",
    ) == {0: ("und", 0)}


def test_predicts_language_of_held_out_documents(spark, data_dir):
    ground_truth = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 100 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
