"""Mix data sources to target weights using only built-in DataFrame functions.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis, 2006): each document gets an exponentially distributed key divided by its
quality, and documents are selected in key order until their cumulative size reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.errors import ConfigError
from quaybook.llm.tables import (
    WORD_PATTERN,
    join_null_safe,
    store,
    deterministic_uniform,
    temp_column_name,
)

_MIN_QUALITY = 1e-9


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count) and a heuristic ``quality`` from 0 to 1, for corpora without a better quality score.

    Quality is lexical diversity (Herdan's log type-token ratio, which is nearly independent of length) times the
    fraction of the text that is not ASCII punctuation. A text without words has size and quality 0.
    """
    words_col = temp_column_name()
    size = F.size(words_col).cast("long")
    diversity = F.try_divide(
        F.log1p(F.size(F.array_distinct(words_col))), F.log1p(size)
    )
    non_punct_ratio = F.try_divide(
        F.octet_length(F.regexp_replace("text", r"\p{Punct}+", "")),
        F.octet_length("text"),
    )
    tokenized = docs.withColumn(
        words_col,
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0),
    )
    return tokenized.withColumns(
        {"size": size, "quality": F.coalesce(diversity * non_punct_ratio, F.lit(0.0))}
    ).drop(words_col)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    ranked = _with_prefix_sums(sources, [], [F.col("source").asc_nulls_last()], ["one"])
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("one_before") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is used. Adds ``source_size``, ``target``, ``copies`` and ``taken``.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``quality`` (see ``with_size_and_quality``); ``weights`` has
    ``source`` and ``weight``. The budget, ``budget_share`` of the corpus, is split across sources by weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. A source's total
    ``taken`` words differ from its ``target`` by at most half the size of the document at the budget cutoff.

    A null source is treated like any other. A source with no positive weight or no words gets no copies. A null size
    counts as 0, and documents with null or non-positive quality are sampled last. Rows of a source with the same id and
    quality get the same sampling key, so they are selected or skipped together.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ConfigError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    sampling_key = -F.log(deterministic_uniform(F.lit(seed), "doc_id")) / quality

    key_sizes = store(
        docs.groupBy("source", sampling_key.alias("key")).agg(F.sum(size).alias("size"))
    )
    targets = store(
        _compute_source_targets(key_sizes, weights, budget_share, max_epochs)
    )
    quota_col = temp_column_name()
    quotas = join_null_safe(
        targets, _find_cutoff_keys(key_sizes, targets), source=F.col("source")
    ).select(
        "source",
        "source_size",
        "target",
        F.struct("epochs", "last_key").alias(quota_col),
    )
    copies = F.col(quota_col)["epochs"] + F.when(
        sampling_key <= F.col(quota_col)["last_key"], 1
    ).otherwise(0)
    docs_with_quotas = join_null_safe(docs, store(quotas), source=F.col("source"))
    return docs_with_quotas.withColumns(
        {"copies": copies.cast("int"), "taken": copies * size}
    ).drop(quota_col)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of a plan ``copies`` times, with a 1-based ``epoch`` column."""
    return plan.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _compute_source_targets(
    key_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a ``remainder``.

    Sources reach their cap in order of size / weight. Capping a prefix of them and redistributing the remaining budget
    gives a rate in words per unit of weight. The maximum rate over all prefixes is where redistribution converges.
    """
    sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = store(
        join_null_safe(sizes, positive_weights, source=F.col("source")).fillna(
            0.0, "weight"
        )
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    cap_order = [F.col("source_size") / F.col("weight"), F.col("source")]
    cumulative = _with_prefix_sums(
        sources.filter("weight > 0"), [], cap_order, ["source_size", "weight"]
    )
    remaining_words = budget_share * total_words - max_epochs * F.col(
        "source_size_before"
    )
    rate = (
        cumulative.agg(
            F.max(F.try_divide(remaining_words, total_weight - F.col("weight_before")))
        ).first()[0]
        or 0.0
    )

    target = F.least(F.col("weight") * rate, F.col("source_size") * float(max_epochs))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    remainder = target - epochs * F.col("source_size")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )


def _find_cutoff_keys(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, per source, the largest sampling key for which more than half the document fits in the remainder."""
    cumulative = _with_prefix_sums(key_sizes, ["source"], [F.col("key")], ["size"])
    selected = join_null_safe(cumulative, targets, source=F.col("source")).filter(
        "size_before + size / 2 < remainder"
    )
    return selected.groupBy("source").agg(F.max("key").alias("last_key"))


def _with_prefix_sums(
    df: DataFrame, group_cols: list[str], order_by: list[Column], value_cols: list[str]
) -> DataFrame:
    """Add ``<value>_before``, the exclusive prefix sum per group, without sorting a whole group in a single task.

    Rows are range-partitioned. Each result is the group's total over earlier partitions plus the local prefix sum.
    """

    def prefix_sum(col: str, window: Window) -> Column:
        return F.coalesce(
            F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )

    # Range boundaries come from sampling, so materialise the partitions before reading them twice.
    partitioned = store(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    keys = [*group_cols, "range"]
    offset_window = Window.partitionBy(*group_cols).orderBy("range")
    local_window = Window.partitionBy(*keys).orderBy(*order_by)
    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )
    offsets = totals.select(
        *keys,
        *(prefix_sum(col, offset_window).alias(f"{col}_offset") for col in value_cols),
    )
    local_sums = partitioned.withColumns(
        {f"{col}_local": prefix_sum(col, local_window) for col in value_cols}
    )
    sums = (
        (F.col(f"{col}_offset") + F.col(f"{col}_local")).alias(f"{col}_before")
        for col in value_cols
    )
    return join_null_safe(
        local_sums, offsets, **{key: F.col(key) for key in keys}
    ).select(*df.columns, *sums)
