"""Classify the files in each folder and select the input sheets for the modules."""

import json
from os import PathLike
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.config import FAMILIES
from quaybook.errors import ConfigError
from quaybook.functions.lists import collect_ordered, joined, collect_sorted_set
from quaybook.functions.sql import first_matching_label, is_in
from quaybook.functions.text import contains_any, starts_with_any
from quaybook.layouts import LAYOUTS, OTHER
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    non_desk_columns,
    project,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number, top

TRACKER_LAYOUT = "claim_tracker"

# Layouts whose input file the user can override, indexed by their key in the choices file.
LAYOUT_BY_CHOICE_KEY = {
    "ledger": "ledger_notes",
    "trackers": TRACKER_LAYOUT,
    "freight": "freight_invoices",
}
CHOICES_SCHEMA = (
    "folder string, layout string, place int, file_name string, file_id bigint"
)

# A file that contains all of these layouts covers the full sales cycle.
SALES_CYCLE_LAYOUTS = ("sales_orders", "deliveries", "invoices")


def classify_files(catalog: DataFrame) -> DataFrame:
    """Derive each file's ``file_kind`` from its sheet layouts and list the claim ``families`` it tracks."""
    family = first_matching_label(
        {
            "demdesp": starts_with_any("sheet", FAMILIES["demdesp"].sheet_prefixes),
            "priceadj": contains_any(
                "upper(sheet)", FAMILIES["priceadj"].sheet_prefixes
            ),
        }
    )
    files = aggregate(
        catalog,
        ["file_id", "file_name", "file_bytes", "problem"],
        layouts="collect_set(layout)",
        families=joined(
            collect_sorted_set(f"IF(layout = '{TRACKER_LAYOUT}', {family}, NULL)")
        ),
    )
    has_layout = {
        layout: f"array_contains(layouts, '{layout}')" for layout in [*LAYOUTS, OTHER]
    }
    kind_rules = {
        "order_to_cash": " AND ".join(
            has_layout[layout] for layout in SALES_CYCLE_LAYOUTS
        ),
        **has_layout,
    }
    return with_columns(
        files, file_kind=first_matching_label(kind_rules, otherwise="unreadable")
    ).drop("layouts")


def select_input_sheets(catalog: DataFrame) -> DataFrame:
    """Select the catalog sheets to use as module inputs for each folder.

    All trackers are selected and given a ``tracker_rank``; the largest file is the master (rank 1). For every
    other layout, the folder's first sheet by file name and tab order is selected.
    """
    tracker_files = project(
        classify_files(catalog).filter(f"file_kind = '{TRACKER_LAYOUT}'"),
        "file_id",
        "file_name",
        "file_bytes",
    )
    ranks = with_row_number(
        tracker_files,
        [F.desc("file_bytes"), "file_name", "file_id"],
        name="tracker_rank",
    )
    trackers = join(
        catalog.filter(f"layout = '{TRACKER_LAYOUT}'"),
        project(ranks, "file_id", tracker_rank="int(tracker_rank)"),
        ["file_id"],
    )
    non_trackers = catalog.filter(f"layout NOT IN ('{TRACKER_LAYOUT}', '{OTHER}')")
    return union_by_name(
        trackers,
        top(non_trackers, 1, ["file_name", "sheet_pos", "file_id"], ["layout"]).drop(
            "place"
        ),
    )


def read_choices(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read the user's input file choices from JSON.

    The format is ``{folder: {"ledger": name, "trackers": [master, ...], "freight": name}}``. All keys are optional.
    """
    try:
        rows = [
            (folder, LAYOUT_BY_CHOICE_KEY[choice_key], rank, name, None)
            for folder, folder_choices in json.loads(
                Path(path).read_text(encoding="utf-8-sig")
            ).items()
            for choice_key, names in folder_choices.items()
            for rank, name in enumerate(
                [names] if isinstance(names, str) else dict.fromkeys(names), 1
            )
        ]
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise ConfigError(
            f"{path} must give each folder's file names under {', '.join(LAYOUT_BY_CHOICE_KEY)}: {error}"
        ) from error
    return spark.createDataFrame(rows, CHOICES_SCHEMA)


def latest_arrivals(catalog: DataFrame) -> DataFrame:
    """Build choices that select each folder's latest ledger and freight files and all trackers, latest as master."""
    sheets = catalog.filter(is_in("layout", LAYOUT_BY_CHOICE_KEY.values()))
    files = project(sheets, "layout", "file_name", "file_id", "arrived_at").distinct()
    ranked = with_row_number(
        files, [F.desc("arrived_at"), F.desc("file_id")], ["layout"]
    )
    return project(ranked, "layout", "int(place) AS place", "file_name", "file_id")


def resolve_choices(catalog: DataFrame, choices: DataFrame) -> DataFrame:
    """Resolve ``choices`` to input sheets. A choice's ``file_id`` may be null if the name identifies the file.

    All tracker sheets of each tracker file are selected, ranked by ``place``. For other layouts, only the first
    matching sheet of the top-ranked file is selected. An unusable choice yields a row with ``problem`` set and a
    non-empty ``missing_columns``, so it is treated as missing required data.
    """
    files = aggregate(
        catalog,
        ["file_name"],
        entries=collect_ordered(f"struct({', '.join(catalog.columns)})", "sheet_pos"),
    )
    requested = project(
        choices, "file_name", "place", wanted="layout", wanted_id="file_id"
    )
    candidates = with_columns(
        join(
            requested.filter(f"place = 1 OR wanted = '{TRACKER_LAYOUT}'"),
            files,
            ["file_name"],
            "left",
        ),
        entries="filter(entries, entry -> coalesce(entry.file_id = wanted_id, true))",
    )
    matches = "filter(entries, entry -> entry.layout = wanted)"
    resolved = candidates.selectExpr(
        "*",
        f"explode_outer(IF(wanted = '{TRACKER_LAYOUT}', {matches}, slice({matches}, 1, 1))) AS used",
    )
    problem_rules = {
        "ABSENT": "get(entries, 0) IS NULL",
        "UNREADABLE": "get(entries, 0).problem IS NOT NULL",
        "NO_SUCH_SHEET": "used IS NULL",
        "MISSING_COLUMNS": "used.missing_columns <> ''",
    }
    column_overrides = {
        "file_name": "file_name",
        "layout": "wanted",
        "problem": first_matching_label(problem_rules),
        "missing_columns": "coalesce(used.missing_columns, concat('a usable ', file_name))",
        "tracker_rank": f"IF(wanted = '{TRACKER_LAYOUT}', place, NULL)",
    }
    return project(
        resolved,
        **{
            **{name: f"used.{name}" for name in non_desk_columns(catalog)},
            **column_overrides,
        },
    )


def apply_choices(detected: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply ``overrides`` from ``resolve_choices``, keeping the detected sheets where a folder and layout have none."""
    return union_by_name(
        overrides,
        null_safe_join(detected, project(overrides, "layout"), ["layout"], "left_anti"),
    )


def detect_inputs(catalog: DataFrame, selected_sheets: DataFrame) -> DataFrame:
    """Return one row per data file with its kind, its tracker rank and the layouts it ``supplies``."""
    file_usage = aggregate(
        selected_sheets,
        ["file_id"],
        tracker_rank="max(tracker_rank)",
        supplied=collect_sorted_set(f"nullif(layout, '{TRACKER_LAYOUT}')"),
    )
    files = join(classify_files(catalog), file_usage, ["file_id"], "left")
    return with_columns(files, supplies=joined("supplied")).select(
        "file_id",
        "folder",
        "file_name",
        "file_kind",
        "families",
        "tracker_rank",
        "supplies",
        "problem",
    )


def find_rejected_inputs(catalog: DataFrame) -> DataFrame:
    """Return unreadable files and sheets missing required columns, with the rejection reason."""
    return project(
        catalog.filter("problem IS NOT NULL OR missing_columns <> ''"),
        *("file_id", "file_name", "sheet_pos", "layout"),
        reason="IF(problem IS NULL, 'MISSING_COLUMNS', 'UNREADABLE')",
        detail="coalesce(problem, missing_columns)",
    )


def folder_readiness(catalog: DataFrame) -> DataFrame:
    """Count received files and sheets, rejected sheets and usable rows per folder and layout."""
    return aggregate(
        catalog.filter("layout IS NOT NULL"),
        ["layout"],
        file_count="count(DISTINCT file_id)",
        sheet_count="count(*)",
        refused_sheets="count_if(missing_columns <> '')",
        data_rows="sum(IF(missing_columns = '', data_rows, 0))",
        last_arrival="max(arrived_at)",
    )
