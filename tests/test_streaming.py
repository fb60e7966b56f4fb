"""Test that each stream matches the batch result after being stopped and resumed."""

import pyarrow.parquet as pq
import pytest

from quaybook.sources import inbox
from quaybook.sources.detection import folder_readiness
from quaybook.storage.releases import get_latest_release
from quaybook.streaming import claims, intake, invoices
from tests.support import build
from tests.support.compare import assert_same_rows, collect_by_key, single_row
from tests.support.naive_files import NaiveInbox
from tests.support.plans import recorded_plans


def write_input_file(table, input_dir):
    """Write an Arrow table to the input directory as a new Parquet file."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def delete_last_commit(state_dir):
    """Delete the last checkpoint commit to simulate a stop after a batch is written but before it is committed."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_better_matches_replace_earlier_ones_and_replay_is_idempotent(spark, tmp_path):
    tracker_df = build.tracker(spark, [{"cited_text": "90000001"}, {"vessel": "BETA"}])
    notes = [
        {"bl_date": "2025-09-01"},
        {"bl_date": "2025-06-02", "amount": 10},
        {"amount": 20},
        {"doc_no": "90000001", "amount": 40},
    ]
    ledger = build.ledger(spark, notes).toArrow()
    state_dir = tmp_path / "state"

    def run_stream_and_collect():
        claims.start_ledger_stream(
            spark, tmp_path / "notes", tracker_df, state_dir
        ).awaitTermination()
        return collect_by_key(
            claims.claim_status_table(spark, state_dir).read(),
            "claim_id",
            "match_method",
            "billed",
        )

    for index, expected in enumerate(
        [("OTHER_VOYAGE", 0), ("NEAR", 10), ("EXACT", 20), ("EXACT_CITED", 40)]
    ):
        write_input_file(ledger.slice(index, 1), tmp_path / "notes")
        assert run_stream_and_collect() == {1: expected, 2: ("VESSEL_ABSENT", 0)}
    assert (
        single_row(get_latest_release(spark, state_dir / "claims")["rows"])["claim_id"]
        == 1
    )

    delete_last_commit(state_dir)
    assert run_stream_and_collect()[1] == ("EXACT_CITED", 40)


@pytest.mark.parametrize("few_vessels", [0, 10])
def test_stored_aggregates_are_not_copied_for_any_batch_size(
    spark, tmp_path, monkeypatch, few_vessels
):
    monkeypatch.setattr(claims, "_FEW_VESSELS", few_vessels, raising=False)
    tracker_df = build.tracker(spark, [{}, {"vessel": "BETA"}, {"vessel": "GAMMA"}])
    state_dir = tmp_path / "state"
    write_input_file(
        build.ledger(spark, [{"amount": 10}, {"vessel": "BETA"}]).toArrow(),
        tmp_path / "notes",
    )
    claims.start_ledger_stream(
        spark, tmp_path / "notes", tracker_df, state_dir
    ).awaitTermination()

    write_input_file(
        build.ledger(spark, [{"row_id": 3, "amount": 20}]).toArrow(), tmp_path / "notes"
    )
    with recorded_plans(spark) as plans:
        claims.start_ledger_stream(
            spark, tmp_path / "notes", tracker_df, state_dir
        ).awaitTermination()
    assert sum("near_docs" in plan for plan in plans[None]) == 1
    assert collect_by_key(
        claims.claim_status_table(spark, state_dir).read(),
        "claim_id",
        "match_method",
        "billed",
    ) == {
        1: ("EXACT", 30),
        2: ("EXACT", 1000),
        3: ("VESSEL_ABSENT", 0),
    }


def test_payments_accumulate_across_batches_and_restarts(spark, tmp_path):
    invoices_df = build.make_table(
        spark,
        "invoices",
        [{"invoice_no": number} for number in ("1", "1.0", "2")],
        amount=100,
    )
    payment_rows = [
        {"paid": 30, "paid_date": "2026-02-01"},
        {"balance": 5},
        {"paid": 20, "paid_date": "2026-01-01"},
    ]
    payments = build.make_table(
        spark, "payments", payment_rows, invoice_no="1"
    ).toArrow()
    state_dir = tmp_path / "state"

    def run_stream_and_collect():
        invoices.start_payments_stream(
            spark, tmp_path / "payments", invoices_df, state_dir, files_per_batch=1
        ).awaitTermination()
        return collect_by_key(
            invoices.balance_table(spark, state_dir).read(),
            "row_id",
            "payment_count",
            "paid",
            "balance",
        )

    write_input_file(payments.slice(0, 1), tmp_path / "payments")
    assert run_stream_and_collect() == {1: (1, 30, 70), 2: (1, 30, 70), 3: (0, 0, 100)}

    delete_last_commit(state_dir)
    write_input_file(payments.slice(1, 1), tmp_path / "payments")
    write_input_file(payments.slice(2, 1), tmp_path / "payments")
    assert run_stream_and_collect() == {1: (3, 50, 5), 2: (3, 50, 5), 3: (0, 0, 100)}


def test_each_sheet_is_catalogued_once(spark, data_dir, tmp_path):
    files = pq.read_table(f"{data_dir}/inbox_files.parquet")
    state_dir = tmp_path / "state"
    write_input_file(files.slice(100), tmp_path / "files")
    intake.start_inbox_stream(spark, tmp_path / "files", state_dir).awaitTermination()
    delete_last_commit(state_dir)
    write_input_file(files.slice(0, 100), tmp_path / "files")
    intake.start_inbox_stream(spark, tmp_path / "files", state_dir).awaitTermination()

    catalog_df = intake.read_catalog(spark, state_dir)
    reference = NaiveInbox(files.to_pylist())
    assert_same_rows(folder_readiness(catalog_df), reference.folder_readiness())
    unreadable_ids = {
        row["file_id"]
        for row in reference.input_detection()
        if row["file_kind"] == "unreadable"
    }
    assert (
        set(collect_by_key(inbox.unreadable_files(catalog_df), "file_id"))
        == unreadable_ids
        != set()
    )


def test_processing_time_trigger_starts_with_empty_source_and_processes_new_files(
    spark, tmp_path
):
    invoices_df = build.make_table(
        spark, "invoices", [{"invoice_no": "1", "amount": 100}]
    )
    state_dir = tmp_path / "state"
    (tmp_path / "payments").mkdir()
    query = invoices.start_payments_stream(
        spark, tmp_path / "payments", invoices_df, state_dir, every="100 milliseconds"
    )
    try:
        assert (
            single_row(invoices.balance_table(spark, state_dir).read())["balance"]
            == 100
        )
        payments_df = build.make_table(
            spark, "payments", [{"invoice_no": "1", "paid": 30}]
        )
        payments_df.write.mode("append").parquet(str(tmp_path / "payments"))
        # The first call may return after a trigger that listed the directory before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
        assert (
            single_row(invoices.balance_table(spark, state_dir).read())["balance"] == 70
        )
    finally:
        query.stop()
