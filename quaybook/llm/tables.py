"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = Lock()
_ACTIVE_CLEANUP_WRITES: Counter[SparkSession] = Counter()


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def document_key_columns() -> dict[str, Column]:
    """Return two non-null keys that identify and order documents: by id (nulls last), then by text hash."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "variant": F.xxhash64("text"),
    }


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the ``document_key_columns``, ``text`` and any extra columns."""
    keys = (key.alias(name) for name, key in document_key_columns().items())
    return docs.select(
        *keys, F.col("text").cast("string").alias("text"), *extra_columns
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files it no longer depends on."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, how: str = "left", /, **keys: Column
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``rows``. ``keys`` maps its key columns to join expressions.

    Null keys match each other. The join is structured so that adaptive query execution can split a skewed key.
    """
    struct_col = temp_column_name()
    condition = [key.eqNullSafe(F.col(struct_col)[name]) for name, key in keys.items()]
    joined = rows.join(
        lookup_df.select(F.struct("*").alias(struct_col)), condition, how
    )
    return joined.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in lookup_df.columns
            if name not in keys
        }
    ).drop(struct_col)


def bounded_stratified_sample(
    rows: DataFrame, label: str, per_class: int, total: int | None = None
) -> DataFrame:
    """Sample about ``per_class`` distinct rows per non-null label, capped at ``per_class`` times the label count.

    Any number of labels is supported. If the sample would exceed ``total``, that limit is split evenly across labels.
    Rows are selected by a hash of their values, so the sample does not depend on partitioning. Adds ``class_size``,
    the number of input rows with the same label.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    draw = deterministic_uniform(*rows.columns)
    min_draw_col = temp_column_name()
    class_stats = store(
        labelled.groupBy(label).agg(
            F.count("*").alias("class_size"), F.min(draw).alias(min_draw_col)
        )
    )
    num_classes = max(1, class_stats.count())
    sample_size = (
        per_class * num_classes
        if total is None
        else min(total, per_class * num_classes)
    )
    expected_rank = F.when(draw == F.col(min_draw_col), 0).otherwise(
        draw * F.col("class_size")
    )
    sampled = join_null_safe(
        labelled, class_stats, "inner", **{label: F.col(label)}
    ).filter(expected_rank <= sample_size / num_classes)
    return (
        sampled.distinct()
        .orderBy(expected_rank, draw)
        .limit(sample_size)
        .drop(min_draw_col)
    )


def sample_excerpt(text: Column, size: int) -> Column:
    """Extract at most ``size`` bytes at an offset derived from the text's hash, to bound training sample size."""
    content = F.coalesce(text, F.lit("")).cast("binary")
    num_offsets = F.greatest(F.length(content) - size + 1, F.lit(1))
    return F.substring(content, F.pmod(F.hash(content), num_offsets) + 1, size)


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a uniform pseudo-random value in the open interval (0, 1) that depends only on the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The setting is session-wide, so concurrent writes share it and the last one resets it."""
    with _CLEANUP_LOCK:
        manages_conf = (
            spark in _ACTIVE_CLEANUP_WRITES
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if manages_conf:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _ACTIVE_CLEANUP_WRITES[spark] += 1
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            if manages_conf and (
                remaining_writes := _ACTIVE_CLEANUP_WRITES.pop(spark) - 1
            ):
                _ACTIVE_CLEANUP_WRITES[spark] = remaining_writes
            elif manages_conf:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
