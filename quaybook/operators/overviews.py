"""Cross-module views. Each source is aggregated to one row per key to avoid join fan-out."""

from datetime import date

from pyspark.sql import DataFrame

from quaybook.config import DEBIT_NOTE, DEFAULT_START
from quaybook.functions.money import cast_to_money, safe_divide, total
from quaybook.functions.sql import literal
from quaybook.functions.text import normalize_party_name, vessel_key
from quaybook.operators.leakage.chain import VOYAGE, aggregate_freight_by_voyage
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    project,
    union_by_name,
)


def compute_client_exposure(
    items: DataFrame, documents: DataFrame, letters: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Aggregate aged items, open ledger documents, monitored LCs and assessed complaints into one row per client.

    The sources overlap, so the columns must not be added together.
    """
    client_key = normalize_party_name("client")
    exposures = union_by_name(
        project(
            items,
            "client_key",
            net_receivable="amount",
            over_90="IF(overdue_days > 90, greatest(amount, 0), 0)",
        ),
        project(
            documents,
            client_key=client_key,
            open_debit_notes="IF(amount > 0, open_amount, 0)",
            open_credit_notes="IF(amount < 0, open_amount, 0)",
        ),
        project(letters, "is_active", client_key=client_key, lc_unpaid="unpaid"),
        project(complaints, "client_key", "is_closed", "claimed"),
    )
    sum_columns = (
        "net_receivable",
        "over_90",
        "open_debit_notes",
        "open_credit_notes",
        "lc_unpaid",
    )
    return aggregate(
        exposures,
        ["client_key"],
        **{name: total(name) for name in sum_columns},
        lc_alerts="count_if(is_active)",
        open_complaints="count_if(NOT is_closed)",
        complaint_amount=total("claimed", "NOT is_closed"),
    )


def crosscheck_demurrage(
    freight: DataFrame,
    calculated_calls: DataFrame,
    claims: DataFrame,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Reconcile paid, contractual, claimed, billed and collected demurrage for each voyage with freight invoices."""
    freight_totals = aggregate_freight_by_voyage(
        freight.filter(f"bl_date >= {literal(start)}")
    )
    calls = with_columns(
        calculated_calls.filter("outcome = 'DEMURRAGE'"),
        vessel_key=vessel_key("vessel"),
        bl_start="bl_date",
    )
    contract_totals = aggregate(
        calls, VOYAGE, contractual=cast_to_money("sum(computed)")
    )
    measures = {
        "claims": "count(*)",
        **{name: total(name) for name in ("claimed", "billed", "collected")},
    }
    claim_totals = aggregate(
        claims.filter(f"type_key = '{DEBIT_NOTE}'"), VOYAGE, **measures
    )
    voyages = join(
        join(freight_totals, contract_totals, VOYAGE, "left"),
        claim_totals,
        VOYAGE,
        "left",
    ).fillna(0, list(measures))
    return project(
        voyages.withColumnRenamed("bl_start", "bl_date"),
        *("vessel_key", "bl_date", "freight_paid", "contractual", *measures),
        paid_over_contract=cast_to_money("freight_paid - contractual"),
        unclaimed=cast_to_money("freight_paid - claimed"),
        recovery_rate=f"IF(freight_paid > 0, {safe_divide('collected', 'freight_paid')}, NULL)",
    )
