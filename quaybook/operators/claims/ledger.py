"""Normalize the accounting export into ledger documents."""

from datetime import date

from pyspark.sql import DataFrame

from quaybook.config import CREDIT_NOTE, DEBIT_NOTE, DEFAULT_AS_OF
from quaybook.functions.money import MONEY_TYPE
from quaybook.functions.sql import literal
from quaybook.functions.text import (
    clean_text,
    normalize_document_id,
    document_join_key,
    clean_and_trim,
    vessel_key,
)
from quaybook.operators.claims.rules import ClaimRules
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    project,
    repartition_small_input,
    with_totals,
)

# Key for grouping notes by voyage and document type.
VOYAGE_NOTE_KEY = ["vessel_key", "bl_date", "doc_type"]


def prepare_documents(
    ledger: DataFrame, rules: ClaimRules, *passthrough_columns: str
) -> DataFrame:
    """Return one document per ledger note with an in-scope BL date, with its collected and open amounts.

    Both amounts are unsigned, so that credit notes never offset debit notes. The configured debit and credit
    codes are mapped to the standard ones. Client, entity, region and any ``passthrough_columns`` are unchanged.
    """
    notes = project(
        repartition_small_input(
            ledger.filter(f"bl_date >= {literal(rules.start)}"),
            "row_id",
            kilobytes_per_task=2000,
        ),
        *(
            "row_id",
            "bl_date",
            "amount",
            "created",
            "due_date",
            "paid_date",
            "client",
            "entity",
            "sales_region",
        ),
        *passthrough_columns,
        doc_no=normalize_document_id("doc_no"),
        doc_type=f"upper({clean_and_trim('doc_type')})",
        vessel_key=vessel_key("vessel"),
        open_amount="coalesce(abs(balance), 0)",
    )
    debit_code, credit_code = (
        literal(code.strip().upper())
        for code in (rules.config.debit_code, rules.config.credit_code)
    )
    return with_columns(
        notes,
        doc_type=f"CASE doc_type WHEN {debit_code} THEN '{DEBIT_NOTE}' WHEN {credit_code} THEN '{CREDIT_NOTE}' ELSE doc_type END",
        collected=f"CAST(coalesce(abs(amount), 0) - open_amount AS {MONEY_TYPE})",
    )


def resolve_as_of_date(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row with ``as_of``: the given date, else the export's latest run date, else ``DEFAULT_AS_OF``."""
    as_of_literal = literal(as_of) if as_of else "NULL"
    return aggregate(
        ledger,
        as_of=f"coalesce(date({as_of_literal}), max(run_date), {literal(DEFAULT_AS_OF)})",
    )


def with_as_of(
    df: DataFrame, ledger: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add an ``as_of`` column holding the given date, falling back to ``resolve_as_of_date``."""
    return (
        with_columns(df, as_of=f"date({literal(as_of)})")
        if as_of
        else with_totals(df, resolve_as_of_date(ledger))
    )


def count_notes_by_vessel(ledger: DataFrame) -> DataFrame:
    """Count notes by vessel name and IMO number across the whole export.

    Raw values are aggregated before cleaning, so each spelling is parsed once rather than once per note.
    The result may therefore contain duplicate rows.
    """
    raw_counts = aggregate(ledger, ["vessel", "imo"], doc_count="count(*)")
    return project(
        raw_counts,
        "doc_count",
        vessel_key=vessel_key("vessel"),
        spelling=clean_text("vessel"),
        imo=document_join_key("imo"),
    )
