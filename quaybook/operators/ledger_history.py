"""Change data capture for notes across successive ledger exports.

A note's *state* in an export is the row count and signed sums for its ``doc_no``. Only state changes are
stored; the snapshot for any export can be rebuilt from the changes up to its date.
"""

from datetime import date

from pyspark.sql import DataFrame

from quaybook.functions.money import cast_to_money, total
from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import normalize_document_id
from quaybook.relational.frames import aggregate, with_columns, join, over, project

STATE_COLUMNS = ("row_count", "amount", "balance")
_STATE_STRUCT_EXPR = f"struct({', '.join(STATE_COLUMNS)})"


def aggregate_note_states(export: DataFrame) -> DataFrame:
    """Compute ``STATE_COLUMNS`` per ``doc_no`` for one export. Duplicate rows are counted, and a null number becomes ''."""
    normalized = with_columns(
        export, doc_no=f"coalesce({normalize_document_id('doc_no')}, '')"
    )
    return aggregate(
        normalized,
        ["doc_no"],
        row_count="count(*)",
        amount=total("amount"),
        balance=total("balance"),
    )


def detect_state_changes(
    before: DataFrame, after: DataFrame, export_date: date
) -> DataFrame:
    """Return notes that APPEARED, VANISHED or CHANGED, with their new state (if any) and ``balance_change``."""
    old_states = project(before, "doc_no", old=_STATE_STRUCT_EXPR)
    new_states = project(after, "doc_no", new=_STATE_STRUCT_EXPR)
    return project(
        join(old_states, new_states, ["doc_no"], "full").filter("NOT old <=> new"),
        "doc_no",
        export_date=literal(export_date),
        change_kind=first_matching_label(
            {"APPEARED": "old IS NULL", "VANISHED": "new IS NULL"}, otherwise="CHANGED"
        ),
        **{name: f"new.{name}" for name in STATE_COLUMNS},
        balance_change=cast_to_money(
            "coalesce(new.balance, 0) - coalesce(old.balance, 0)"
        ),
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the latest ``STATE_COLUMNS`` for each note, excluding notes whose last change is VANISHED."""
    latest_states = aggregate(
        changes,
        ["doc_no"],
        **{name: f"max_by({name}, export_date)" for name in STATE_COLUMNS},
    )
    return latest_states.filter("row_count IS NOT NULL")


def with_valid_until(changes: DataFrame) -> DataFrame:
    """Add ``valid_until``, the date of the note's next change. A note has at most one change per export."""
    return with_columns(
        changes,
        valid_until=f"lead(export_date) {over(changes, ['doc_no'], 'ORDER BY export_date')}",
    )


def balance_bridge(changes: DataFrame) -> DataFrame:
    """Return the opening balance, movements by change kind and closing balance for each export with changes.

    Notes that disappear with an open balance were not paid, so ``vanished_open`` above 0 suggests a filtered export.
    """
    change_conditions = {
        kind.lower(): f"change_kind = '{kind}'"
        for kind in ("APPEARED", "CHANGED", "VANISHED")
    }
    movement_exprs = {
        f"{name}_notes": f"count_if({condition})"
        for name, condition in change_conditions.items()
    }
    movement_exprs |= {
        f"{name}_balance": total("balance_change", condition)
        for name, condition in change_conditions.items()
    }
    movement_exprs["vanished_open"] = (
        f"count_if({change_conditions['vanished']} AND balance_change <> 0)"
    )
    export_totals = aggregate(
        changes, ["export_date"], **movement_exprs, net="sum(balance_change)"
    )
    running_balance = f"sum(net) {over(export_totals, [], 'ORDER BY export_date')}"
    return project(
        with_columns(
            export_totals,
            opening_balance=cast_to_money(f"{running_balance} - net"),
            closing_balance=cast_to_money(running_balance),
        ),
        *("export_date", "opening_balance", *movement_exprs, "closing_balance"),
    )
