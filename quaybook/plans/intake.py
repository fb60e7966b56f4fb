"""Ingestion jobs for received files: cell extraction, layout detection, profiling and loading.

``files`` is a DataFrame of files, or the path to a file or folder. Jobs that take ``files`` never fail on an
unreadable file; they list it in ``unreadable_files`` instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import Config, ConfigSource
from quaybook.operators import hints, profiling
from quaybook.operators.profiling import SHEET_COLUMN_KEY
from quaybook.relational.frames import aggregate, join, non_desk_columns
from quaybook.relational.upserts import KeyedTable
from quaybook.session import run_concurrently
from quaybook.sources import detection, headers, inbox, keywords, landing
from quaybook.sources.exports import SURPLUS, Paths, load_delimited
from quaybook.sources.landing import SHEET_KEY
from quaybook.sources.plain_text import UTF8
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import materialize

Files = DataFrame | str


def run_ingest(
    spark: SparkSession,
    files: Files,
    out_dir: Destination,
    *,
    extensions: Sequence[str] = inbox.DATA_FILE_EXTENSIONS,
    sheet: str | None = None,
    sheet_prefixes: Sequence[str] = (),
) -> TableFolder:
    """Write every cell of the files to ``cells``, with its source file, sheet, row and column.

    All sheets are read unless filtered by ``sheet_prefixes`` or ``sheet``. ``sheet`` selects one sheet per
    file: the exact name match, otherwise the first whose name contains it, otherwise the first sheet.
    """
    rows = materialize(inbox.decode(inbox.as_inbox(spark, files), extensions))
    selected_rows = (
        inbox.filter_sheets_by_prefix(rows, sheet_prefixes) if sheet_prefixes else rows
    )
    selected_rows = (
        selected_rows
        if sheet is None
        else inbox.select_sheet_per_file(selected_rows, sheet)
    )
    with publish(spark, out_dir) as out:
        out.save_all(
            cells=inbox.cells(selected_rows, "sheet"),
            unreadable_files=inbox.unreadable_files(rows),
        )
    return out


def run_export_load(
    spark: SparkSession,
    path: Paths,
    out_dir: Destination,
    *,
    separator: str | None = None,
    multiline: bool = True,
    encoding: str = UTF8,
) -> TableFolder:
    """Load delimited files of any size and name into the ``records`` table; see ``exports.load_delimited``.

    ``loaded_files`` holds each file's record count and the number of records with more fields than headers. An
    unreadable file fails the job before it publishes, because the table would be incomplete.
    """
    records = load_delimited(spark, path, separator, multiline, encoding)
    with publish(spark, out_dir) as out:
        saved_records = out.save("records", records).select("file_path", SURPLUS)
        out.save(
            "loaded_files",
            aggregate(
                saved_records,
                ["file_path"],
                records="count(*)",
                overlong=f"count({SURPLUS})",
            ),
        )
    return out


def run_detection(
    spark: SparkSession,
    files: Files,
    out_dir: Destination,
    *,
    by_keywords: bool = False,
    config: ConfigSource = None,
) -> TableFolder:
    """Detect each file's layout and the modules it feeds. Writes ``input_detection``, and ``detection`` as JSON.

    Sheets are classified by their known header names; set ``by_keywords`` to handle non-standard headers.
    """
    rows = inbox.decode(inbox.as_inbox(spark, files), headers_only=True)
    layouts = Config.load(config).layouts.values()
    with publish(spark, out_dir) as out:
        classify_sheets = (
            keywords.classify_by_keywords if by_keywords else headers.map_headers
        )
        catalog = out.save("sheets", classify_sheets(rows, layouts))
        detected_inputs, _ = out.save_all(
            input_detection=lambda: detection.detect_inputs(
                catalog, detection.select_input_sheets(catalog)
            ),
            unreadable_files=inbox.unreadable_files(catalog),
        )
        out.export("detection", detected_inputs, "json")
    return out


def run_file_profile(
    spark: SparkSession, files: Files, out_dir: Destination
) -> TableFolder:
    """Profile unknown files. Writes ``file_profile`` (one row per column) and ``profile`` (one JSON line per sheet).

    The JSON also includes each sheet's candidate keys and families, and each column's inferred role and sample values.
    """
    rows = materialize(inbox.decode(inbox.as_inbox(spark, files)))
    with publish(spark, out_dir) as out:
        profile, roles, sheet_hints, values, _ = out.save_all(
            file_profile=lambda: profiling.profile_sheets(rows),
            column_roles=lambda: hints.infer_column_roles(rows),
            sheet_hints=lambda: hints.infer_sheet_hints(rows),
            column_values=lambda: profiling.profile_sheet_values(rows),
            unreadable_files=lambda: inbox.unreadable_files(rows),
        )
        samples = aggregate(
            values,
            SHEET_COLUMN_KEY,
            examples="sort_array(collect_list(struct(first_seen, cell_text, frequency)))",
            has_all_values="bool_and(is_complete)",
        )
        column_profiles = join(
            join(profile, roles.drop("header"), SHEET_COLUMN_KEY, "left"),
            samples,
            SHEET_COLUMN_KEY,
            "left",
        )
        struct_fields = ", ".join(
            name for name in non_desk_columns(column_profiles) if name not in SHEET_KEY
        )
        columns_by_sheet = aggregate(
            column_profiles,
            SHEET_KEY,
            columns=f"sort_array(collect_list(struct({struct_fields})))",
        )
        sheets = rows.filter("row_no = 1").select(
            "folder", "file_name", *SHEET_KEY, "sheet", "data_rows"
        )
        out.export(
            "profile",
            sheets.join(sheet_hints, SHEET_KEY).join(columns_by_sheet, SHEET_KEY),
            "json",
        )
    return out


def run_landing(
    spark: SparkSession,
    files: Files,
    warehouse_dir: str,
    *,
    config: ConfigSource = None,
) -> TableFolder:
    """Upsert recognised sheets into one typed table per layout; read them with ``read_landed_table``.

    Reloading a file with the same folder and name replaces all of its existing rows. Each load
    publishes a release under ``loads`` containing ``typed_landing``, which accounts for every value, and
    ``refused_sheets``, which lists the sheets rejected for missing a required column.
    """
    layouts = Config.load(config).layouts
    rows = materialize(inbox.decode(inbox.as_inbox(spark, files)))
    with publish(spark, f"{warehouse_dir}/loads") as out:
        catalog = out.save("sheets", headers.map_headers(rows, layouts.values()))
        aligned = materialize(landing.align_to_layout(rows, catalog))
        readable_sheets = catalog.filter("problem IS NULL")

        def upsert_layout(layout: str) -> None:
            table = _get_layout_table(spark, warehouse_dir, layout)
            table.upsert(
                landing.build_typed_table(aligned, layouts[layout]),
                removed=readable_sheets,
            )

        run_concurrently(
            spark,
            reports=lambda: out.save_all(
                typed_landing=landing.build_landing_report(aligned),
                refused_sheets=landing.refused_sheets(catalog),
                unreadable_files=inbox.unreadable_files(catalog),
            ),
            **{layout: partial(upsert_layout, layout) for layout in layouts},
        )
    return out


def read_landed_table(
    spark: SparkSession, warehouse_dir: str, layout: str
) -> DataFrame:
    """Read the current rows of a layout's table, with their source folder, file, sheet and row."""
    return _get_layout_table(spark, warehouse_dir, layout).read()


def _get_layout_table(
    spark: SparkSession, warehouse_dir: str, layout: str
) -> KeyedTable:
    return KeyedTable(spark, f"{warehouse_dir}/{layout}", ["file_name"])
