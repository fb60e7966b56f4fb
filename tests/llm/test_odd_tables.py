"""Test every operator and pipeline stage against empty tables, nulls, duplicates and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quaybook.llm.decontamination import find_leaks
from quaybook.llm.html_extraction import extract_main_text, fit_block_classifier
from quaybook.llm.jaccard_join import JaccardJoin
from quaybook.llm.language_id import fit_language_model, identify_languages
from quaybook.llm.mixing import with_size_and_quality, plan_mix, assign_cyclic_weights
from quaybook.llm.quality import fit_quality_model, score_quality
from quaybook.llm.sanitisation import sanitise
from quaybook.llm.secret_scan import scan_secrets
from quaybook.llm.suffix_dedup import remove_repeats
from quaybook.llm.winnowing import fingerprint_documents
from tests.llm.support import DOCUMENTS_SCHEMA, make_text

INTERMEDIATE_COLUMN_NAMES = """
    doc variant row block bucket key range node root term weight folder count turn first start end a.b
""".split()
RESULT_COLUMN_NAMES = """
    size quality target score predicted component_id kept leaks secrets redacted fingerprints lang_pred
""".split()


def scored(docs):
    return score_quality(
        docs,
        fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
    )


def extracted(docs):
    pages = docs.withColumn("html", F.col("text"))
    return extract_main_text(pages, fit_block_classifier(pages))


OPERATORS = {
    "mixing": lambda docs: plan_mix(
        with_size_and_quality(docs), assign_cyclic_weights(docs, (5, 2, 1))
    ),
    "jaccard_join": lambda docs: JaccardJoin(docs).components(),
    "quality": scored,
    "suffix_dedup": remove_repeats,
    "winnowing": fingerprint_documents,
    "language_id": lambda docs: identify_languages(
        docs, fit_language_model(docs, steps=2)
    ),
    "decontamination": lambda docs: find_leaks(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 300) AS text")
    ),
    "secret_scan": scan_secrets,
    "sanitisation": sanitise,
    "html_extraction": extracted,
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rows = [
        (None, None, None, None, None),
        (None, make_text(0, 40), "en", "web", 1),
        *[(1, make_text(1, 40), "fr", None, None)] * 3,
        (1, make_text(2, 40), None, "", -1),
        (-2, "", "en", "web", 0),
        (3, " \n\t", "en", "web", 3),
        (4, "\0😀 İ", "en", "web", 4),
        (2**62, make_text(3, 100_000), "en", "web", 5),
    ]
    invalid_utf8_df = spark.sql(
        "SELECT 5L, cast(x'61ff20e280' AS string), 'en', 'web', 4L"
    )
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).union(invalid_utf8_df)
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in INTERMEDIATE_COLUMN_NAMES + RESULT_COLUMN_NAMES
        ),
    ).write.parquet(path)
    return spark.read.parquet(path)


def count_column_values(df, columns):
    return Counter(
        map(tuple, df.select("doc_id", *(f"`{name}`" for name in columns)).collect())
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd, name, tmp_path):
    OPERATORS[name](odd).write.parquet(str(tmp_path / "result"))
    result = odd.sparkSession.read.parquet(str(tmp_path / "result"))
    assert count_column_values(
        result, INTERMEDIATE_COLUMN_NAMES
    ) == count_column_values(odd, INTERMEDIATE_COLUMN_NAMES)
    empty_result = OPERATORS[name](odd.filter("doc_id = 99"))
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_and_passthrough_columns(
    spark, odd, data_dir, name, stage
):
    result = stage(spark, odd, data_dir)
    empty_result = stage(spark, odd.filter("doc_id = 99"), data_dir)
    assert (
        result.drop("epoch").dtypes == empty_result.drop("epoch").dtypes == odd.dtypes
    )
    output_counts = count_column_values(
        result, INTERMEDIATE_COLUMN_NAMES + RESULT_COLUMN_NAMES
    )
    assert output_counts and set(output_counts) <= set(
        count_column_values(odd, INTERMEDIATE_COLUMN_NAMES + RESULT_COLUMN_NAMES)
    )
    assert empty_result.collect() == []
