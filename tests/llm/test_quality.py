from math import exp

import numpy as np
import pytest
import zstandard

from quaybook.llm import queries
from quaybook.llm.logistic import fit_logistic, sigmoid
from quaybook.llm.quality import fit_quality_model, score_quality
from tests.llm.support import collect_by_id, documents, make_text, words

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed, n_words):
    return "!! ".join(words(seed, n_words)).upper()


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03


def test_scores_match_per_document_compression_reference(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("crc32(string(doc_id)) % 4 <> 2"))
    options = {"level": 6, "write_content_size": False, "write_dict_id": False}
    zstd_dicts = [
        zstandard.ZstdCompressionDict(dictionary)
        for dictionary in (model.good, model.bad)
    ]
    compressors = [
        zstandard.ZstdCompressor(dict_data=zstd_dict, **options)
        for zstd_dict in zstd_dicts
    ]

    def reference_score(text):
        chunks = [text[start : start + 512] for start in range(0, len(text), 512)]
        good_size, bad_size = (
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        )
        features = (
            100 * (bad_size - good_size) / (good_size + 64),
            10 - 10 * min(good_size, bad_size) / (len(text) + 64),
            64 / (len(text) + 64),
            1,
        )
        return 1 / (
            1
            + exp(
                min(
                    500,
                    -sum(
                        weight * feature
                        for weight, feature in zip(model.coefficients, features)
                    ),
                )
            )
        )

    expected = {
        doc_id: reference_score(text.encode())
        for doc_id, text in collect_by_id(docs, "text").items()
    }
    assert collect_by_id(
        queries.quality_scores(spark, data_dir), "score"
    ) == pytest.approx(expected, abs=1e-9)


def test_model_scores_full_text_and_is_independent_of_partitioning(spark):
    texts = [
        make_low_quality_text(seed, 150) if seed % 4 == 0 else make_text(seed, 150)
        for seed in range(200)
    ]
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(200)]
    labels = spark.createDataFrame(
        [*label_rows, (1, None), (None, 1), (999, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(documents(spark, texts), labels, sample_per_class=40)
    assert model == fit_quality_model(
        documents(spark, texts, 1), labels.repartition(5), sample_per_class=40
    )
    test_texts = [
        make_text(900, 50_000),
        f"{make_text(901, 300)} {make_low_quality_text(902, 20_000)}",
        "",
        None,
    ]
    scored = collect_by_id(
        score_quality(documents(spark, test_texts), model), "score", "predicted"
    )
    assert (scored[0][1], scored[1][1]) == (1, 0)
    assert scored[2] == scored[3] and 0 <= scored[2][0] <= 1


@pytest.mark.parametrize("labels, predicted", [([], 1), ([1] * 6, 1), ([0] * 6, 0)])
def test_predictions_are_constant_with_empty_or_single_class_labels(
    spark, labels, predicted
):
    docs = documents(
        spark,
        [
            *(make_text(seed, 40) for seed in range(5)),
            None,
            make_low_quality_text(0, 4000),
        ],
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    )
    assert set(collect_by_id(score_quality(docs, model), "predicted").values()) == {
        predicted
    }


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 3))
    coefficients = fit_logistic(
        features, sigmoid(features @ [2, -1, 0]), np.ones(500), np.zeros(3), 1e-6
    )
    assert coefficients == pytest.approx([2, -1, 0], abs=1e-4)
