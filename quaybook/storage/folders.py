"""Read and write named result tables under a common directory."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import AtomicType, StructField

from quaybook.functions.sql import quoted
from quaybook.session import run_concurrently
from quaybook.storage.files import Location

_EXPORT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}


class TableFolder:
    """A directory of write-once tables. Saved tables are read back to truncate lineage for downstream steps.

    Tables that contain a ``partition_by`` column are partitioned by it, and that column comes last in
    the schema when read back.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._tables: dict[str, DataFrame] = {}

    def path_of(self, name: str) -> str:
        """Return the path of the named table, document or subfolder."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> TableFolder:
        """Return a subfolder with the same partition columns."""
        return TableFolder(self.spark, self.path_of(name), self.partition_by)

    def partitioned(self, columns: Sequence[str]) -> TableFolder:
        """Return a ``TableFolder`` at the same path that partitions its writes by ``columns``."""
        return TableFolder(self.spark, self.path, columns)

    def __getitem__(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path_of(name))
        return self._tables[name]

    def get(self, name: str) -> DataFrame | None:
        """Read the named Parquet table, or return None if it does not exist."""
        return (
            self[name]
            if name in self._tables or Location(self.spark, self.path_of(name)).exists()
            else None
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        self._writer(df).parquet(self.path_of(name))
        self._tables[name] = self.spark.read.schema(df.schema).parquet(
            self.path_of(name)
        )
        return self._tables[name]

    def save_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Write independent tables concurrently and return file-backed DataFrames in argument order.

        A table may be passed as a callable that builds it. Its planning, and any Spark jobs triggered
        while building it (e.g. for ranking), then also run concurrently with the other writes.
        """

        def build_and_save(name: str) -> DataFrame:
            table = tables[name]
            return self.save(name, table if isinstance(table, DataFrame) else table())

        return list(
            run_concurrently(
                self.spark, **{name: partial(build_and_save, name) for name in tables}
            ).values()
        )

    def export(self, name: str, df: DataFrame, file_format: str) -> None:
        """Export a DataFrame in the given format for external tools.

        JSON is written as JSON Lines with explicit nulls. CSV includes a header, escapes quotes by
        doubling them for spreadsheet compatibility, and serializes nested values as JSON.
        """
        if file_format == "csv":
            df = df.selectExpr(*map(_serialize_complex_column, df.schema))
        self._writer(df).save(
            self.path_of(name), file_format, **_EXPORT_OPTIONS.get(file_format, {})
        )

    def save_documents(self, name: str, documents: DataFrame) -> None:
        """Write the JSON strings in the ``document`` column as JSON Lines."""
        self._writer(documents.select("document", *self._partitions(documents))).text(
            self.path_of(name)
        )

    def documents(self, name: str) -> DataFrame:
        """Read the named JSON Lines dataset into a ``document`` string column."""
        return self.spark.read.text(self.path_of(name)).selectExpr("value AS document")

    def save_settings(self, name: str, settings: Mapping[str, object]) -> None:
        """Write a run's settings to ``<name>.json``, with dates in ISO format."""
        text = json.dumps(settings, default=str, ensure_ascii=False, indent=2)
        Location(self.spark, self.path_of(f"{name}.json")).write_text(text)

    def settings(self, name: str) -> dict[str, object]:
        """Load the settings from ``<name>.json``."""
        return json.loads(
            Location(self.spark, self.path_of(f"{name}.json")).read_text()
        )

    def _partitions(self, df: DataFrame) -> list[str]:
        return [column for column in self.partition_by if column in df.columns]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self._partitions(df))


def _serialize_complex_column(column: StructField) -> str:
    name = quoted(column.name)
    return (
        name
        if isinstance(column.dataType, AtomicType)
        else f"to_json({name}) AS {name}"
    )
