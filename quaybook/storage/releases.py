"""Atomic publishing of a job's outputs.

Each run writes a new numbered release directory under the job's output root and adds a commit marker last.
The latest committed release is the current output. A rerun therefore replaces all tables atomically, a
failed run leaves the previous release current, and nothing is ever overwritten or deleted.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from quaybook.storage.files import Location
from quaybook.storage.folders import TableFolder

Destination = str | PathLike | TableFolder

_COMMIT_MARKER = "_PUBLISHED"
_RELEASE_DIR_PATTERN = re.compile(r"release-(\d{8})(?:-(.+))?")


class Release(TableFolder):
    """The versioned output tables of a single run."""

    def __init__(self, spark: SparkSession, root: str, number: int, label: str = ""):
        name = f"release-{number:08d}" + (f"-{label}" if label else "")
        super().__init__(spark, TableFolder(spark, root).path_of(name))
        self.number = number
        self.label = label

    def is_published(self) -> bool:
        return Location(self.spark, self.path_of(_COMMIT_MARKER)).exists()


@contextmanager
def publish(
    spark: SparkSession, root: Destination, label: str = ""
) -> Iterator[TableFolder]:
    """Yield a new release and commit it if the block succeeds. Concurrent writers are not supported.

    If ``root`` is a ``TableFolder``, such as part of a parent job's release, it is yielded without a commit.
    """
    if isinstance(root, TableFolder):
        yield root
        return
    existing_releases = _list_releases(spark, root)
    release = Release(
        spark, root, existing_releases[0].number + 1 if existing_releases else 1, label
    )
    yield release
    Location(spark, release.path_of(_COMMIT_MARKER)).write_text("")


def iter_published_releases(spark: SparkSession, root: str) -> Iterator[Release]:
    """Iterate over the published releases under ``root``, newest first."""
    return (
        release for release in _list_releases(spark, root) if release.is_published()
    )


def get_latest_release(spark: SparkSession, root: str) -> Release:
    """Return the latest published release under ``root``."""
    for release in iter_published_releases(spark, root):
        return release
    raise FileNotFoundError(f"Nothing has been published in {root}")


def write_tables(
    tables: dict[str, DataFrame],
    root: str,
    file_format: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> TableFolder:
    """Publish the tables in a single release, each as a Parquet, ORC, CSV or JSON dataset."""
    with publish(next(iter(tables.values())).sparkSession, root) as release:
        for name, df in tables.items():
            release.partitioned(partition_by).export(name, df, file_format)
    return release


def _list_releases(spark: SparkSession, root: str) -> list[Release]:
    matches = (
        _RELEASE_DIR_PATTERN.fullmatch(name)
        for name in reversed(Location(spark, root).names())
    )
    return [
        Release(spark, root, int(match[1]), match[2] or "")
        for match in matches
        if match
    ]
