"""Pack work items, such as files or file splits, into partitions of roughly equal byte size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Estimated cost of opening a work item, measured in bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 4096

# Running sums are computed within hash buckets of about this many items; each bucket is spread over all partitions.
_PIECES_PER_LANE = 100_000


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The bytes that a task should read: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def repartition_by_bytes(
    work_items: DataFrame, size_expr: str, key_columns: Sequence[str]
) -> DataFrame:
    """Spread work items over enough partitions to use all cores and stay within ``get_max_partition_bytes``.

    ``key_columns`` must be unique; items adjacent in key order stay together. The input is read twice, so materialize it.
    """
    spark = work_items.sparkSession
    weight_expr = f"({size_expr} + {_FILE_OPEN_COST_BYTES})"
    num_items, total_bytes = work_items.selectExpr(
        "count(*)", f"coalesce(sum({weight_expr}), 0)"
    ).first()
    num_partitions = max(
        1,
        min(
            num_items,
            max(
                spark.sparkContext.defaultParallelism,
                ceil(total_bytes / get_max_partition_bytes(spark)),
            ),
        ),
    )
    bucket_clause = f"PARTITION BY pmod(xxhash64({', '.join(key_columns)}), {num_items // _PIECES_PER_LANE + 1})"
    midpoint_fraction = f"(sum({weight_expr}) OVER ({bucket_clause} ORDER BY {', '.join(key_columns)}) - {weight_expr} / 2) / sum({weight_expr}) OVER ({bucket_clause})"
    assigned = work_items.withColumn(
        "_task", F.expr(f"int({midpoint_fraction} * {num_partitions})")
    )
    return assigned.repartitionById(num_partitions, F.col("_task")).drop("_task")
