"""Queries that apply the generic comparison and profiling operators to the desk's tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quaybook.functions.money import cast_to_money
from quaybook.layouts import LAYOUTS
from quaybook.operators import profiling
from quaybook.operators.comparison import ComparisonConfig, collapse_by_key
from quaybook.plans.comparison import run_comparison
from quaybook.relational.frames import with_columns, union_by_name
from quaybook.sources.tables import read_stored_table
from quaybook.storage.scratch import create_scratch_folder

TRACKER_LEDGER_COMPARISON = ComparisonConfig(
    keys={"name_key": ("vessel", "vessel"), "date_key": ("bl_text", "bl_date")},
    amounts={"amount": ("amount_text", "amount")},
    absolute=True,
    date_tolerance=3,
    date_key="date_key",
)

LINE_NOTE_COMPARISON = replace(
    TRACKER_LEDGER_COMPARISON,
    keys={**TRACKER_LEDGER_COMPARISON.keys, "party_key": ("client", "client")},
    collapse=False,
)

LC_INVOICE_COMPARISON = ComparisonConfig(
    keys={"match_key": ("invoice_no", "invoice_no")},
    amounts={"amount": ("amount", "amount")},
    collapse=False,
)


def key_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tracker and the ledger separately to one row per normalised vessel and BL date."""

    def collapse_side(
        side: str, table_name: str, date_column: str, amount_column: str
    ) -> DataFrame:
        table = read_stored_table(spark, data_dir, table_name)
        return collapse_by_key(
            table,
            {"name_key": "vessel", "date_key": date_column},
            {"total": amount_column},
        ).selectExpr(
            f"'{side}' AS side",
            "name_key",
            "date_key",
            "rows AS row_count",
            "total",
            "client AS first_client",
        )

    return union_by_name(
        collapse_side("LEFT", "claim_tracker", "bl_text", "amount_text"),
        collapse_side("RIGHT", "ledger_notes", "bl_date", "amount"),
    )


def table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tracker with the ledger by vessel and BL date, using a three-day tolerance and absolute amounts."""
    lines = read_stored_table(spark, data_dir, "claim_tracker").select(
        "row_id", "vessel", "bl_text", "amount_text"
    )
    notes = read_stored_table(spark, data_dir, "ledger_notes").select(
        "row_id", "vessel", "bl_date", "amount"
    )
    comparison = run_comparison(
        lines, notes, TRACKER_LEDGER_COMPARISON, create_scratch_folder(spark).path
    )["comparison"]
    return with_columns(comparison, gap=cast_to_money("amount_gap")).select(
        *(
            "name_key",
            "date_key",
            "right_date_key",
            "match_status",
            "left_rows",
            "right_rows",
        ),
        *("left_amount", "right_amount", "gap", "amount_check"),
    )


def row_level_near_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match individual tracker lines to ledger notes by vessel, client and BL date, with a three-day tolerance."""
    common_columns = ("row_id", "vessel", "client")
    lines = read_stored_table(spark, data_dir, "claim_tracker").select(
        *common_columns, "bl_text", "amount_text"
    )
    notes = read_stored_table(spark, data_dir, "ledger_notes").select(
        *common_columns, "bl_date", "amount"
    )
    comparison = run_comparison(
        lines, notes, LINE_NOTE_COMPARISON, create_scratch_folder(spark).path
    )["comparison"]
    return with_columns(comparison, gap=cast_to_money("amount_gap")).select(
        *(
            "name_key",
            "party_key",
            "date_key",
            "right_date_key",
            "match_status",
            "left_row_id",
            "right_row_id",
        ),
        *("left_amount", "right_amount", "gap", "amount_check"),
    )


def lc_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile letters of credit with invoices at row level, matching on invoice number."""
    letters = read_stored_table(spark, data_dir, "credit_letters").select(
        "row_id", "lc_no", "invoice_no", "amount"
    )
    invoices = read_stored_table(spark, data_dir, "invoices").select(
        "row_id", "invoice_no", "amount"
    )
    comparison = run_comparison(
        letters, invoices, LC_INVOICE_COMPARISON, create_scratch_folder(spark).path
    )["comparison"]
    return with_columns(comparison, gap=cast_to_money("amount_gap")).select(
        "match_key",
        "match_status",
        "left_row_id",
        "right_row_id",
        "left_amount",
        "right_amount",
        "gap",
        "amount_check",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the ledger, tracker and port call tables."""
    return profiling.profile_tables(
        _tables(spark, data_dir, "ledger_notes", "claim_tracker", "port_calls")
    )


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample values and frequencies for the string columns of the ledger, tracker and complaint tables."""
    return profiling.profile_values(
        _tables(spark, data_dir, "ledger_notes", "claim_tracker", "complaints")
    )


def approximate_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column of every stored input, to identify key and categorical columns."""
    names = (name for name in LAYOUTS if name != "monthly_sales")
    return profiling.estimate_distinct_values(_tables(spark, data_dir, *names))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_stored_table(spark, data_dir, name) for name in names}
