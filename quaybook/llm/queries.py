"""Queries that run the corpus operators on a directory of Parquet tables and return compact per-row results.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.llm import sanitisation, secret_scan
from quaybook.llm.clustering import cluster_vectors
from quaybook.llm.decontamination import find_leaks
from quaybook.llm.html_extraction import extract_main_text, fit_block_classifier
from quaybook.llm.jaccard_join import JaccardJoin
from quaybook.llm.language_id import fit_language_model, identify_languages
from quaybook.llm.mixing import with_size_and_quality, plan_mix, assign_cyclic_weights
from quaybook.llm.neighbours import nearest_neighbours
from quaybook.llm.quality import fit_quality_model, score_quality
from quaybook.llm.spans import format_spans, filter_spans_by_kind
from quaybook.llm.suffix_dedup import remove_repeats
from quaybook.llm.tables import assign_fold, store
from quaybook.llm.vectors import quantise_vector
from quaybook.llm.whitening import VectorMatrix
from quaybook.relational.frames import repartition_small_input

SOURCE_WEIGHTS = (5, 2, 1)
QUANTISATION_STEPS = 256


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    return repartition_small_input(
        read_table(spark, sf_dir, "documents"), "doc_id", 500
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    sizes = store(
        with_size_and_quality(read_documents(spark, sf_dir)).select(
            "doc_id", "source", "size", "quality"
        )
    )
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to near-duplicate components, using a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        JaccardJoin(docs, shingle_words=3, threshold=0.9)
        .components()
        .select("doc_id", "n_shingles", "component_id")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels to measure accuracy."""
    is_held_out = assign_fold(4) == 2
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), train_labels)
    scored = score_quality(read_documents(spark, sf_dir), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 100 bytes or more, and return per-document counts and a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, sf_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents to measure accuracy."""
    is_held_out = assign_fold(5) == 0
    model = fit_language_model(
        read_table(spark, sf_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(read_documents(spark, sf_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and the benchmark item with the highest overlap.

    Ties are broken by the highest ``item_id``.
    """
    docs_with_leaks = find_leaks(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    top_leak = F.expr(
        "array_max(transform(leaks, leak -> struct(leak.overlap AS overlap, leak.item_id AS item_id)))"
    )
    return docs_with_leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        F.coalesce(top_leak["overlap"], F.lit(0.0)).alias("overlap"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the secrets in each document: counts and a hash of the rule-based matches, plus all spans."""
    return _summarise_findings(
        secret_scan.scan_secrets(read_documents(spark, sf_dir)),
        "secrets",
        *secret_scan.SECRET_RULES,
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a hash of the rule-based matches, plus all spans."""
    return _summarise_findings(
        sanitisation.sanitise(read_documents(spark, sf_dir)),
        "personal_data",
        *sanitisation.PII_RULES,
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(
        repartition_small_input(pages, "page_id", 200), fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), count=10)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten the quantised vectors on the top four components, returning one row per vector and component.

    ``deviation`` is the vector's squared distance from the mean times the square of ``n``, the number of distinct
    vectors. It is an integer, or null if it overflows a long.
    """
    matrix = VectorMatrix(_read_quantised_embeddings(spark, sf_dir))
    model = matrix.fit(components=4)
    whitened, identity_error = matrix.whiten(model)
    count = F.lit(model.count).cast("long")
    totals = F.lit(model.totals.tolist()).try_cast("array<long>")
    scaled_diffs = F.zip_with(
        "embedding",
        totals,
        lambda value, total: F.try_subtract(F.try_multiply(count, value), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    with_deviation = whitened.select("vec_id", "whitened", deviation.alias("deviation"))
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each quantised vector to one of 40 clusters in five iterations, with inertias and a centroid hash."""
    assignments, clusters = cluster_vectors(
        _read_quantised_embeddings(spark, sf_dir),
        length=64,
        clusters=40,
        rounds=5,
        seed=2,
    )
    global_window = Window.partitionBy()
    has_all_inertias = F.every(F.col("cluster_inertia").isNotNull()).over(global_window)
    cluster_stats = clusters.select(
        "cluster",
        "cluster_inertia",
        F.when(
            has_all_inertias, F.try_sum("cluster_inertia").over(global_window)
        ).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    columns = (
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(*columns)


def _read_quantised_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    vectors = read_table(spark, sf_dir, "embeddings")
    return vectors.select(
        "vec_id",
        quantise_vector(F.col("embedding"), QUANTISATION_STEPS).alias("embedding"),
    )


def _summarise_findings(
    scanned_docs: DataFrame, spans_col: str, *rule_kinds: str
) -> DataFrame:
    spans = F.col(spans_col)
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, *rule_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
