"""Check queries on inbox files against a naive reference implementation that reads the same files."""

import pyarrow.parquet as pq
import pytest

from quaybook.queries import files, management
from tests.support.compare import assert_same_rows, collect_by_key, rows, values
from tests.support.naive_files import NaiveInbox
from tests.support.odd_files import write_edge_case_inbox


@pytest.fixture(scope="module")
def inbox_dir(data_dir, tmp_path_factory):
    return write_edge_case_inbox(data_dir, tmp_path_factory.mktemp("inbox"))


@pytest.fixture(scope="module")
def naive(inbox_dir):
    return NaiveInbox(pq.read_table(f"{inbox_dir}/inbox_files.parquet").to_pylist())


@pytest.mark.parametrize(
    "query",
    [
        files.csv_ingest,
        files.workbook_ingest,
        files.header_mapping,
        files.input_detection,
        files.typed_landing,
        files.file_profile,
        files.sheet_value_profile,
        files.column_role_inference,
        files.sheet_hints,
        files.folder_run,
        management.kpi_history_merge,
        management.kpi_trend,
    ],
)
def test_query_matches_reference_implementation(query, spark, inbox_dir, naive):
    expected = getattr(naive, query.__name__)()
    assert expected
    assert_same_rows(query(spark, inbox_dir), expected)


def test_keyword_classification_identifies_most_sheet_layouts(spark, inbox_dir, naive):
    expected = {tuple(sheet.key.values()): sheet.layout for sheet in naive.sheets}
    predicted = {
        (row["file_id"], row["sheet_pos"]): row["sheet_role"]
        for row in rows(files.sheet_keyword_classification(spark, inbox_dir))
    }
    assert predicted.keys() == expected.keys()
    assert sum(predicted[key] == expected[key] for key in expected) >= 0.95 * len(
        expected
    )


def test_keyword_detection_matches_header_detection_for_most_files(
    spark, inbox_dir, naive
):
    expected = collect_by_key(naive.input_detection(), "file_id")
    detected_df = files.keyword_input_detection(spark, inbox_dir).filter(
        "table_name = 'inbox_files'"
    )
    predicted = collect_by_key(detected_df.drop("table_name"), "file_id")
    assert predicted.keys() == expected.keys()
    assert sum(predicted[key] == expected[key] for key in expected) >= 0.9 * len(
        expected
    )


def test_keyword_detection_covers_both_file_tables(spark, data_dir):
    detected_df = files.keyword_input_detection(spark, data_dir)
    for name in ("inbox_files", files.UNFAMILIAR_FILES_TABLE):
        expected = collect_by_key(
            NaiveInbox(
                pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ).input_detection(),
            "file_id",
        )
        kinds = values(
            detected_df.filter(f"table_name = '{name}'"), "file_id", "file_kind"
        )
        assert sorted(file_id for file_id, _ in kinds) == sorted(expected)
        assert {kind for _, kind in kinds} >= {"ledger_notes", "claim_tracker"}


def test_rejected_inputs_lists_unreadable_files_and_sheets_missing_columns(
    spark, inbox_dir, naive
):
    unreadable = {
        (row["file_id"], None)
        for row in naive.input_detection()
        if row["file_kind"] == "unreadable"
    }
    invalid_sheets = {
        (*sheet.key.values(), " ; ".join(sheet.missing))
        for sheet in naive.sheets
        if sheet.missing
    }
    rejected_df = files.rejected_inputs(spark, inbox_dir)

    assert unreadable and invalid_sheets
    assert values(
        rejected_df.filter("reason = 'UNREADABLE'"), "file_id", "sheet_pos"
    ) == sorted(unreadable)
    assert values(
        rejected_df.filter("reason = 'MISSING_COLUMNS'"),
        "file_id",
        "sheet_pos",
        "detail",
    ) == sorted(invalid_sheets)
