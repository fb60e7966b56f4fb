"""A merge-on-read Parquet table whose upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    over,
    non_desk_columns,
    union_by_name,
)
from quaybook.storage.releases import Release, publish, iter_published_releases

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class KeyedTable:
    """A table stored as a snapshot plus deltas. Each key's rows come from the latest release containing that key.

    A key may have multiple rows, which are replaced together. Each write is published atomically as a release,
    so a failed write leaves the table unchanged. After ``max_changes`` deltas, the next upsert compacts the
    table into a new snapshot to keep reads fast; earlier releases are no longer read.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.root = str(root)
        self.keys = list(keys)
        self.max_changes = max_changes

    def exists(self) -> bool:
        return bool(self._in_force())

    def last_tag(self) -> str:
        """Return the tag of the latest write, which lets a restarted writer skip work already committed."""
        releases = self._in_force()
        return releases[0].label.partition("-")[2] if releases else ""

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi-join on the columns of ``only``.

        Releases are filtered before they are merged, so those columns must be constant across all versions of a key.
        """
        return self._merged(self._stored_rows(), only)

    def joined(
        self, other: DataFrame, on: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join the current rows to ``other`` on the ``on`` columns.

        Releases are joined first and merged within the resulting partitions, so rows are shuffled only once. The ``on``
        and ``only`` columns (see ``read``) must be constant across all versions of a key, and each key must have few rows.
        """
        versions = union_by_name(
            *(
                with_columns(df, _age=str(age))
                for age, df in enumerate(self._stored_rows())
            )
        )
        joined_versions = join(
            _filter_by_keys(versions.filter("NOT _removed"), only), other, on
        )
        key_window = over(joined_versions, list(dict.fromkeys([*on, *self.keys])))
        current = with_columns(
            joined_versions, _newest=f"min(_age) {key_window}"
        ).filter("_age = _newest")
        # Tombstones contain only the key columns, so they need a separate shuffle.
        if not versions.filter("_removed").isEmpty():
            tombstones = aggregate(
                versions.filter("_removed"), self.keys, _removed_at="min(_age)"
            )
            current = null_safe_join(current, tombstones, self.keys).filter(
                "_removed_at IS NULL OR _removed_at >= _age"
            )
        return current.drop("_removed", "_age", "_newest", "_removed_at")

    def upsert(
        self, updates: DataFrame, removed: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Insert or replace the rows for each key in ``updates``, and delete any other keys in ``removed``."""
        release_rows = with_columns(updates, _removed="false")
        if removed is not None:
            release_rows = union_by_name(
                release_rows, aggregate(removed, self.keys, _removed="true")
            )
        releases = self._in_force()
        release_type = _CHANGES if 0 < len(releases) <= self.max_changes else _SNAPSHOT
        if release_type == _SNAPSHOT:
            release_rows = with_columns(
                self._merged(
                    [release_rows, *(release["rows"] for release in releases)]
                ),
                _removed="false",
            )
        with publish(
            self.spark, self.root, f"{release_type}-{tag}" if tag else release_type
        ) as release:
            release.save("rows", release_rows)

    def _in_force(self) -> list[Release]:
        """Return the active releases, from the newest back to and including the latest snapshot."""
        releases = []
        for release in iter_published_releases(self.spark, self.root):
            releases.append(release)
            if release.label.startswith(_SNAPSHOT):
                break
        return releases

    def _stored_rows(self) -> list[DataFrame]:
        releases = self._in_force()
        if not releases:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        return [release["rows"] for release in releases]

    def _merged(
        self, versions_newest_first: list[DataFrame], only: DataFrame | None = None
    ) -> DataFrame:
        *deltas, snapshot = (
            with_columns(df, _age=str(age))
            for age, df in enumerate(versions_newest_first)
        )
        merged = _filter_by_keys(snapshot, only)
        if deltas:
            delta_rows = _filter_by_keys(union_by_name(*deltas), only)
            # Tombstones contain only the key columns, so they cannot be filtered by ``only``.
            versions = (
                delta_rows
                if only is None
                else union_by_name(
                    delta_rows, union_by_name(*deltas).filter("_removed")
                )
            )
            latest_versions = aggregate(versions, self.keys, _newest="min(_age)")
            merged = null_safe_join(
                union_by_name(merged, delta_rows), latest_versions, self.keys
            ).filter("_newest IS NULL OR _age = _newest")
        return merged.filter("NOT _removed").drop("_removed", "_age", "_newest")


def _filter_by_keys(df: DataFrame, only: DataFrame | None) -> DataFrame:
    return (
        df
        if only is None
        else null_safe_join(df, only, non_desk_columns(only), "left_semi")
    )
