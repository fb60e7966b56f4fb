"""Reconcile any two tables and publish the breaks."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from quaybook.operators.comparison import (
    ComparisonConfig,
    count_breaks,
    find_breaks,
    compare_tables,
)
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish


def run_comparison(
    left: DataFrame, right: DataFrame, config: ComparisonConfig, out_dir: Destination
) -> TableFolder:
    """Write the full ``comparison``, its ``left_only``, ``right_only`` and ``gaps`` rows, and their ``counts``.

    The config is saved to ``parameters.json``. An unknown column fails the job before anything is written.
    """
    comparison = compare_tables(left, right, config)
    with publish(left.sparkSession, out_dir) as out:
        comparison = out.save("comparison", comparison)
        out.save_all(
            counts=count_breaks(comparison, config), **find_breaks(comparison, config)
        )
        out.save_settings("parameters", asdict(config))
    return out
