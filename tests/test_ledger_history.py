"""Tests that compare the ledger history with totals computed directly from each export."""

import random
from datetime import date

import pytest

from quaybook.operators import ledger_history
from quaybook.plans.ledger_history import LedgerHistory
from quaybook.storage.folders import TableFolder
from tests.support import build
from tests.support.compare import assert_same_rows, collect_by_key, rows, values

JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)
AUGUST = date(2026, 8, 31)


def export(spark, *notes):
    return build.ledger(
        spark, [dict(zip(("doc_no", "amount", "balance"), note)) for note in notes]
    )


def test_tracks_inserted_updated_deleted_and_reinserted_notes(spark, tmp_path):
    history = LedgerHistory(spark, tmp_path)
    history.add(
        export(spark, ("1", 10, 10), (" 2.0", -5, -5), ("3", 7, 0), (" ", 1, 1)), JUNE
    )
    history.add(
        export(spark, ("3", 7, 0), ("3", 7, 0), ("1", 10, 4), (None, 1, 1)), JULY
    )
    history.add(export(spark, ("1", 10, 4), ("2", -5, 0), ("", 1, 1)), AUGUST)

    assert values(history.changes(), *history.changes().columns) == [
        ("", JUNE, "APPEARED", 1, 1, 1, 1, None),
        ("1", JUNE, "APPEARED", 1, 10, 10, 10, JULY),
        ("1", JULY, "CHANGED", 1, 10, 4, -6, None),
        ("2", JUNE, "APPEARED", 1, -5, -5, -5, JULY),
        ("2", JULY, "VANISHED", None, None, None, 5, AUGUST),
        ("2", AUGUST, "APPEARED", 1, -5, 0, 0, None),
        ("3", JUNE, "APPEARED", 1, 7, 0, 0, JULY),
        ("3", JULY, "CHANGED", 2, 14, 0, 0, AUGUST),
        ("3", AUGUST, "VANISHED", None, None, None, 0, None),
    ]
    bridge_columns = (
        "opening_balance",
        "changed_balance",
        "vanished_balance",
        "vanished_open",
        "closing_balance",
    )
    expected = {JUNE: (0, 0, 0, 0, 6), JULY: (6, -6, 5, 1, 5), AUGUST: (5, 0, 0, 0, 5)}
    assert (
        collect_by_key(history.balance_bridge(), "export_date", *bridge_columns)
        == expected
    )
    assert collect_by_key(
        history.states_at(date(2026, 8, 30)), "doc_no", "balance"
    ) == {"": 1, "1": 4, "3": 0}
    assert rows(history.states_at(date(2026, 6, 29))) == []


def test_out_of_order_duplicate_and_corrected_exports_produce_same_history(
    spark, tmp_path
):
    rng = random.Random(0)
    june_notes, july_notes = (
        [(str(rng.randrange(30)), 5, rng.randrange(2)) for _ in range(40)]
        for _ in range(2)
    )
    # August is identical to June, but its changes must be recomputed once July is backfilled.
    notes_by_date = {JUNE: june_notes, JULY: july_notes, AUGUST: june_notes}
    in_order = LedgerHistory(spark, tmp_path / "a")
    out_of_order = LedgerHistory(spark, tmp_path / "b")
    for export_date in notes_by_date:
        in_order.add(export(spark, *notes_by_date[export_date]), export_date)
    for export_date, notes in [
        (AUGUST, june_notes),
        (JUNE, june_notes),
        (JULY, []),
        (JULY, july_notes),
        (AUGUST, june_notes),
    ]:
        out_of_order.add(export(spark, *notes), export_date)

    assert_same_rows(out_of_order.changes(), in_order.changes())
    for export_date, notes in notes_by_date.items():
        balances_by_doc = {
            doc_no: [
                balance for other_doc_no, _, balance in notes if other_doc_no == doc_no
            ]
            for doc_no, _, _ in notes
        }
        expected = {
            doc_no: (len(balances), 5 * len(balances), sum(balances))
            for doc_no, balances in balances_by_doc.items()
        }
        assert (
            collect_by_key(
                out_of_order.states_at(export_date),
                "doc_no",
                *ledger_history.STATE_COLUMNS
            )
            == expected
        )


def test_failed_write_preserves_existing_history(spark, tmp_path, monkeypatch):
    history = LedgerHistory(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        history.changes()
    history.add(export(spark, ("1", 10, 10)), JUNE)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableFolder, "save_settings", lambda *_: 1 / 0)
        history.add(export(spark, ("1", 10, 0)), JULY)
    assert history.export_dates() == [JUNE] and history.changes().count() == 1

    history.add(export(spark, ("1", 10, 0)), JULY)
    assert values(history.changes(), "export_date", "balance_change") == [
        (JUNE, 10),
        (JULY, -10),
    ]
