"""Persistent change history of the ledger, built incrementally from successive exports."""

from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import ConfigSource
from quaybook.operators import ledger_history as notes
from quaybook.sources.tables import conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import publish, iter_published_releases
from quaybook.storage.scratch import materialize

_EXPORTS_TABLE = "exports"


class LedgerHistory:
    """A change log of ledger exports, stored as one table per export date.

    Each export is added as a single release, so an interrupted write leaves the existing history intact. A date's
    changes are read from the latest release with a table for that date, so retain every release that is the latest
    for any date. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self._spark, self._root = spark, str(root)

    def add(
        self, export: DataFrame, export_date: date, *, config: ConfigSource = None
    ) -> TableFolder:
        """Add a full export and return the release containing its changes.

        Re-adding an export, or adding a corrected one for the same date, replaces that date's changes. Exports
        may arrive out of order: the changes for the next export date are then recomputed in the same release.
        """
        states = notes.aggregate_note_states(conform(export, "ledger_notes", config))
        dates = self.export_dates()
        earlier_dates = [day for day in dates if day < export_date]
        later_dates = [day for day in dates if day > export_date]
        states = materialize(states) if later_dates else states
        snapshot_pairs = {
            export_date: (
                self.states_at(earlier_dates[-1]) if earlier_dates else states.limit(0),
                states,
            )
        }
        if later_dates:
            snapshot_pairs[later_dates[0]] = states, self.states_at(later_dates[0])
        with publish(self._spark, self._root, str(export_date)) as release:
            release.save_all(
                **{
                    str(day): notes.detect_state_changes(*pair, day)
                    for day, pair in snapshot_pairs.items()
                }
            )
            release.save_settings(_EXPORTS_TABLE, {"dates": list(snapshot_pairs)})
        return release

    def export_dates(self) -> list[date]:
        """Return the sorted dates of all added exports, including those with no changes."""
        return sorted(self._tables())

    def changes(self) -> DataFrame:
        """Return every change to every note, with ``valid_until`` derived from the note's next change."""
        return notes.with_valid_until(self._read(date.max))

    def states_at(self, day: date) -> DataFrame:
        """Return each note's state in the latest export on or before ``day``; empty before the first export."""
        return notes.get_latest_states(self._read(day))

    def balance_bridge(self) -> DataFrame:
        """Break down the change in total balance between consecutive exports."""
        return notes.balance_bridge(self._read(date.max))

    def _tables(self) -> dict[date, str]:
        paths: dict[date, str] = {}
        for release in iter_published_releases(self._spark, self._root):
            for day in release.settings(_EXPORTS_TABLE)["dates"]:
                paths.setdefault(date.fromisoformat(day), release.path_of(day))
        return paths

    def _read(self, end_date: date) -> DataFrame:
        paths_by_date = self._tables()
        if not paths_by_date:
            raise FileNotFoundError(f"No export has been added to {self._root}")
        paths = [path for day, path in paths_by_date.items() if day <= end_date]
        return (
            self._spark.read.parquet(*paths)
            if paths
            else self._spark.read.parquet(paths_by_date[min(paths_by_date)]).limit(0)
        )
