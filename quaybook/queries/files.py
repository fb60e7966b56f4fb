"""Queries that ingest, classify, profile, load and process the files submitted by desks."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_AS_OF
from quaybook.functions.sql import literal
from quaybook.operators import hints, profiling
from quaybook.operators.claims.tracker import CLAIM_KEY, MASTER_RANK
from quaybook.plans import intake
from quaybook.plans.folder_run import run_folder_claims, run_folders
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
    union_by_name,
)
from quaybook.sources import detection, headers, inbox, keywords
from quaybook.sources.tables import read_stored_table
from quaybook.storage.files import Location
from quaybook.storage.scratch import create_scratch_folder

# Table of files from agencies that use non-standard column headers.
UNFAMILIAR_FILES_TABLE = "unfamiliar_files"


def load_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``inbox_files`` table from ``data_dir``."""
    return read_stored_table(spark, data_dir, "inbox_files")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV files into one row per field, regardless of delimiter."""
    out = intake.run_ingest(
        spark,
        load_inbox_files(spark, data_dir),
        create_scratch_folder(spark).path,
        extensions=inbox.CSV_EXTENSIONS,
    )
    return out["cells"].select("file_id", "row_no", "col_no", "cell_text")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all workbook sheets into one row per cell."""
    out = intake.run_ingest(
        spark,
        load_inbox_files(spark, data_dir),
        create_scratch_folder(spark).path,
        extensions=inbox.WORKBOOK_EXTENSIONS,
    )
    return out["cells"]


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's layout, canonical column positions and missing required columns."""
    sheets = headers.map_headers(_read_header_rows(spark, data_dir))
    return sheets.select(
        "file_id",
        "sheet_pos",
        "sheet",
        "layout",
        "mapped_columns",
        "missing_columns",
        "data_rows",
    )


def sheet_keyword_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's role from keywords in its headers and name."""
    return _build_keyword_catalog(spark, data_dir).select(
        "table_name", "file_id", "sheet_pos", "sheet", "sheet_role"
    )


def keyword_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each classified sheet's expected columns to its headers, including the columns that are missing."""
    return keywords.build_column_mapping(
        _build_keyword_catalog(spark, data_dir)
    ).select(
        "table_name",
        "file_id",
        "sheet_pos",
        "sheet_role",
        "column_name",
        "is_required",
        "col_no",
        "header",
        "found_by",
    )


def input_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's type, the master tracker and the input file for each module."""
    out = intake.run_detection(
        spark, load_inbox_files(spark, data_dir), create_scratch_folder(spark).path
    )
    return out["input_detection"].drop("problem")


def keyword_input_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run input detection on both file tables, classifying sheets by header keywords."""

    def detect_inputs(table_name: str) -> DataFrame:
        out = intake.run_detection(
            spark,
            read_stored_table(spark, data_dir, table_name),
            create_scratch_folder(spark).path,
            by_keywords=True,
        )
        return out["input_detection"].selectExpr(
            f"{literal(table_name)} AS table_name", "* EXCEPT (problem)"
        )

    return union_by_name(*map(detect_inputs, _list_file_tables(spark, data_dir)))


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inputs each desk must resubmit: unreadable files and sheets missing a required column."""
    header_rows = inbox.decode(load_inbox_files(spark, data_dir), headers_only=True)
    return detection.find_rejected_inputs(headers.map_headers(header_rows))


def typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values loaded, parse failures and control totals for each column loaded from a sheet."""
    return intake.run_landing(
        spark, load_inbox_files(spark, data_dir), create_scratch_folder(spark).path
    )["typed_landing"]


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness, value range and data entry errors of every sheet column."""
    return intake.run_file_profile(
        spark, load_inbox_files(spark, data_dir), create_scratch_folder(spark).path
    )["file_profile"]


def sheet_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample values for every sheet column, with full frequency counts for low-cardinality columns."""
    return profiling.profile_sheet_values(
        inbox.decode(load_inbox_files(spark, data_dir))
    )


def column_role_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's role from its header."""
    return hints.infer_column_roles(_read_header_rows(spark, data_dir))


def sheet_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's candidate join keys and related business families."""
    return hints.infer_sheet_hints(inbox.decode(load_inbox_files(spark, data_dir)))


def folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run state, output row count and total for each received folder and module."""
    return _get_module_runs(load_inbox_files(spark, data_dir), by_keywords=False)


def keyword_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same output as ``folder_run`` for agencies that use non-standard column headers."""
    return _get_module_runs(
        read_stored_table(spark, data_dir, UNFAMILIAR_FILES_TABLE), by_keywords=True
    )


def annotated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's in-scope ledger notes with a match flag and all their unmapped cells."""
    files = read_stored_table(spark, data_dir, UNFAMILIAR_FILES_TABLE)
    out = run_folder_claims(
        spark,
        files,
        create_scratch_folder(spark).path,
        by_keywords=True,
        with_analysis=False,
    )
    return out["claims/matched_documents"].select(
        *(
            "folder",
            "file_id",
            "row_no",
            "doc_no",
            "doc_type",
            "vessel",
            "bl_date",
            "client",
            "amount",
            "balance",
        ),
        *(
            "open_amount",
            "collected",
            "created",
            "due_date",
            "paid_date",
            "imo",
            "sales_region",
            "entity",
            "currency",
        ),
        *("is_matched", "other_cells"),
    )


def chosen_files_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's leakage from its latest ledger and freight file, using its latest tracker as the master."""
    files = read_stored_table(spark, data_dir, UNFAMILIAR_FILES_TABLE)
    out = run_folder_claims(
        spark,
        files,
        create_scratch_folder(spark).path,
        by_keywords=True,
        choices=detection.latest_arrivals,
    )
    ledger_files = project(
        out["journal/picked_sheets"].filter("layout = 'ledger_notes'"),
        ledger_file_id="file_id",
    )
    master_line_counts = aggregate(
        out["claims/tracker_detail"],
        ["claim_id"],
        master_lines=f"count_if(file_rank = {MASTER_RANK})",
    )
    return null_safe_join(
        join(out["leakage/leakage_analysis"], master_line_counts, ["claim_id"]),
        ledger_files,
        [],
    ).select(
        *(
            "folder",
            *CLAIM_KEY,
            "ledger_file_id",
            "line_count",
            "master_lines",
            "freight_paid",
            "claimed",
            "billed",
        ),
        *(
            "collected",
            "open_amount",
            "match_method",
            "leakage_type",
            "direction",
            "exposed",
        ),
    )


def _get_module_runs(files: DataFrame, by_keywords: bool) -> DataFrame:
    spark = files.sparkSession
    out = run_folders(
        spark,
        files,
        create_scratch_folder(spark).path,
        as_of=DEFAULT_AS_OF,
        by_keywords=by_keywords,
    )
    return out["journal/module_runs"].select(
        "folder", "module_name", "run_state", "result_rows", "total"
    )


def _list_file_tables(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        "inbox_files",
        *(
            [UNFAMILIAR_FILES_TABLE]
            if Location(spark, f"{data_dir}/{UNFAMILIAR_FILES_TABLE}.parquet").exists()
            else []
        ),
    ]


def _build_keyword_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the role of each sheet in ``inbox_files`` and, if it exists, ``unfamiliar_files``."""
    table_names = _list_file_tables(spark, data_dir)
    headers_by_table = {
        name: inbox.decode(read_stored_table(spark, data_dir, name), headers_only=True)
        for name in table_names
    }
    sheets = union_by_name(
        *(
            with_columns(df, table_name=literal(name))
            for name, df in headers_by_table.items()
        )
    ).filter("problem IS NULL")
    return keywords.classify_by_keywords(sheets).withColumnRenamed(
        "layout", "sheet_role"
    )


def _read_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox.decode(load_inbox_files(spark, data_dir), headers_only=True).filter(
        "problem IS NULL"
    )
