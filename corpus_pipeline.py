"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve the input columns, including extra columns of any name. Empty input produces empty output. Null
text is treated as empty; each stage documents how it handles empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.llm.decontamination import find_leaks
from quaybook.llm.jaccard_join import JaccardJoin
from quaybook.llm.mixing import (
    with_size_and_quality,
    plan_mix,
    explode_copies,
    assign_cyclic_weights,
)
from quaybook.llm.quality import fit_quality_model, score_quality
from quaybook.llm.queries import SOURCE_WEIGHTS, read_documents, read_table
from quaybook.llm.secret_scan import scan_secrets
from quaybook.llm.tables import join_null_safe, select_keyed_texts, store
from quaybook.relational.frames import resolve_name_collision
from quaybook.storage.scratch import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the compression classifier, or all documents if there are no labels.

    Identical texts get the same prediction, so duplicate rows are kept or dropped together. Empty text is
    classified like a typical very short text.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_select_row_and_inputs(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Matching uses a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows are reduced to one.
    Documents without words never match, so they are all kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a paraphrase of one.

    Rows with empty text are kept. Duplicate rows are kept or dropped together.
    """
    flagged_docs = find_leaks(
        _select_row_and_inputs(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, if present, for the affected rows.

    All rows are kept, including duplicates and rows with empty text.
    """
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    return (
        scan_secrets(_select_row_and_inputs(docs))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a training mix with roughly the input's word count and one row per document copy, numbered by ``epoch``.

    Source weights cycle through 5, 2 and 1, with the null source ordered last. Each row appears at most three times.
    Duplicate rows are counted separately and get the same number of copies. Rows with empty text do not count toward
    the word budget and are included in each complete epoch of their source. An existing ``epoch`` column is renamed
    to ``own_epoch``.
    """
    renamed_docs = docs.withColumnRenamed(
        "epoch", resolve_name_collision("epoch", docs.columns)
    )
    keyed_docs = select_keyed_texts(
        renamed_docs, F.col("source"), F.struct("*").alias("row")
    )
    keys = ("doc", "variant", "source")
    doc_stats = store(
        with_size_and_quality(keyed_docs).select(*keys, "row.doc_id", "size", "quality")
    )
    copy_counts = (
        plan_mix(doc_stats, assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS))
        .select(*keys, "copies")
        .distinct()
    )
    mix = explode_copies(
        join_null_safe(
            keyed_docs.drop("text"),
            copy_counts,
            "inner",
            **{key: F.col(key) for key in keys}
        )
    )
    return mix.select("row.*", "epoch")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to the shared directory and read back.

    After each write, the stage's intermediate tables and the previous stage's output are deleted, so the shared
    directory holds at most two stage outputs at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous_workspace = Workspace()
    for _, stage in STAGES:
        scratch_workspace = Workspace()
        output_workspace = Workspace()
        with scratch_workspace.in_use():
            result = stage(spark, docs, sf_dir)
        with output_workspace.in_use():
            docs = store(result)
        scratch_workspace.release()
        previous_workspace.release()
        previous_workspace = output_workspace
    return docs


def _select_row_and_inputs(docs: DataFrame, *inputs: str) -> DataFrame:
    """Select ``text``, the given input columns and a ``row`` struct containing all original columns.

    Nesting the original columns prevents an operator's output columns from overwriting them.
    """
    return docs.select("text", *inputs, F.struct("*").alias("row"))
