"""Stream files from a landing directory and apply each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaybook.relational.upserts import KeyedTable


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def build_checkpointed_writer(
    stream: DataFrame, state_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer triggered at ``interval`` (e.g. '5 minutes'), or with ``availableNow`` if None."""
    writer = stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def upsert_each_batch(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    state_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each micro-batch and upserts the result into ``table``.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with the
    upserted rows, so an already applied batch is skipped and the write is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if table.last_tag() != tag:
            table.upsert(transform(batch_df), tag=tag)

    return (
        build_checkpointed_writer(stream, state_dir, interval)
        .foreachBatch(upsert_batch)
        .start()
    )
