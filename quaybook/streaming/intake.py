"""Incrementally catalog every sheet in the files that desks submit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaybook.config import Config, ConfigSource
from quaybook.sources import headers, inbox
from quaybook.streaming.batches import read_parquet_stream, build_checkpointed_writer


def start_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    state_dir: str,
    *,
    config: ConfigSource = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that catalogs files arriving in ``inbox_dir``, stored as one Parquet row per file.

    Each sheet is appended to the catalog once, as is each unreadable file with its ``problem``. The
    query is stateless, and Spark's file sink ignores uncommitted output from an interrupted batch.
    """
    files = read_parquet_stream(spark, inbox_dir, inbox.INBOX_SCHEMA, files_per_batch)
    catalog = headers.map_headers(
        inbox.decode(files, headers_only=True), Config.load(config).layouts.values()
    )
    return build_checkpointed_writer(catalog, state_dir, every).start(
        f"{state_dir}/catalog", "parquet"
    )


def read_catalog(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the current catalog, for use with ``detection.folder_readiness`` or ``inbox.unreadable_files``."""
    return spark.read.parquet(f"{state_dir}/catalog")
