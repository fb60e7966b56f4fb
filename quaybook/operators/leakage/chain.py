"""Enrich claims with their leakage type, cash flow direction and timeline.

Leakage types:

- T0: billed as claimed, and collected.
- T1: not started, and still recent. T1b: not started, and nearing its time bar.
- T2: in progress according to the tracker, but the ledger has no note.
- T3: billed amount differs from the claimed amount.
- T4: billed, and nothing collected. T5: billed, and partly collected.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quaybook.config import CREDIT_NOTE, DEBIT_NOTE, DIRECTION_RULES
from quaybook.functions.dates import bucket_days
from quaybook.functions.money import cast_to_money, total
from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import vessel_key
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
)

VOYAGE = ["vessel_key", "bl_start"]

IS_UNSTARTED = "leakage_type IN ('T1', 'T1b')"
UNCOLLECTED = "leakage_type IN ('T4', 'T5')"

_DIRECTION_EXPRS = {
    "TERMS": first_matching_label(
        {"PAYABLE": "incoterm = 'FOB'"}, otherwise="RECEIVABLE"
    ),
    "INVERSE": first_matching_label(
        {"RECEIVABLE": "incoterm = 'FOB'"}, otherwise="PAYABLE"
    ),
    "SIGN": first_matching_label(
        {
            "RECEIVABLE": "debits <> 0 AND credits = 0",
            "PAYABLE": "debits = 0 AND credits <> 0",
        },
        otherwise="UNDETERMINED",
    ),
    "RECEIVABLE": "'RECEIVABLE'",
    "PAYABLE": "'PAYABLE'",
}


def with_flow_direction(
    claims: DataFrame, rules: Mapping[str, str] = DIRECTION_RULES
) -> DataFrame:
    """Add ``direction``: whether the buyer owes the claim (RECEIVABLE) or is owed it (PAYABLE).

    A claim for both demurrage and despatch is MIXED. Otherwise the first rule whose keyword appears in the
    claim types applies. If none matches, the signs of the claim's notes are used, which may give UNDETERMINED.
    """

    def contains_keyword(keyword: str) -> str:
        return f"contains(upper_types, {literal(keyword)})"

    mixed_type_key = "/".join(sorted([DEBIT_NOTE, CREDIT_NOTE]))
    is_mixed = f"type_key = '{mixed_type_key}' OR ({contains_keyword('/')} AND {contains_keyword('DEM')} AND {contains_keyword('DESP')})"
    when_clauses = " ".join(
        f"WHEN {contains_keyword(keyword)} THEN {_DIRECTION_EXPRS[rule]}"
        for keyword, rule in rules.items()
    )
    return with_columns(
        claims,
        upper_types="upper(claim_types)",
        direction=f"CASE WHEN {is_mixed} THEN 'MIXED' {when_clauses} ELSE {_DIRECTION_EXPRS['SIGN']} END",
    ).drop("upper_types")


def classify_leakage(
    claims: DataFrame,
    alert_days: int = 180,
    tolerance: float = 1,
    direction_rules: Mapping[str, str] = DIRECTION_RULES,
) -> DataFrame:
    """Add ``leakage_type`` and the ``exposed`` amount, split by direction. Requires an ``as_of`` column.

    Receivables and payables are reported separately and never summed together. Balances up to ``tolerance``
    are treated as zero.
    """
    is_open = f"open_amount > {literal(tolerance)}"
    is_unstarted = "doc_count = 0 AND claim_status = 'NOT_STARTED'"
    leakage_conditions = {
        "T1": f"{is_unstarted} AND age_days <= {alert_days}",
        "T1b": is_unstarted,
        "T2": "doc_count = 0",
        "T3": "amount_check <> 'OK'",
        "T4": f"{is_open} AND collected <= {literal(tolerance)}",
        "T5": is_open,
    }
    return with_columns(
        with_flow_direction(claims, direction_rules),
        age_days="datediff(as_of, bl_start)",
        leakage_type=first_matching_label(leakage_conditions, otherwise="T0"),
        exposed="IF(doc_count = 0, claimed, open_amount)",
        receivable=cast_to_money("IF(direction = 'RECEIVABLE', exposed, 0)"),
        payable=cast_to_money("IF(direction = 'PAYABLE', exposed, 0)"),
        is_stale=f"doc_count = 0 AND age_days > {alert_days}",
        has_surplus="surplus_count > 0",
    )


def aggregate_freight_by_voyage(freight: DataFrame) -> DataFrame:
    """Return the total demurrage paid to the shipowner and the latest payment date for each voyage."""
    keyed_freight = project(
        freight,
        "paid",
        "paid_date",
        vessel_key=vessel_key("vessel"),
        bl_start="bl_date",
    )
    return aggregate(
        keyed_freight, VOYAGE, freight_paid=total("paid"), freight_date="max(paid_date)"
    )


def attach_freight(claims: DataFrame, freight: DataFrame | None) -> DataFrame:
    """Add the voyage's ``freight_paid`` and ``freight_date`` to each claim; both are null if there are no invoices."""
    if freight is None:
        return with_columns(
            claims, freight_paid=cast_to_money("NULL"), freight_date="date(NULL)"
        )
    return null_safe_join(claims, aggregate_freight_by_voyage(freight), VOYAGE)


def attach_timeline(claims: DataFrame, delays: DataFrame) -> DataFrame:
    """Add each claim's earliest issue, payment and due dates and its delays, from ``document_delays`` output."""
    timelines = aggregate(
        delays.filter("claim_id IS NOT NULL"),
        ["claim_id"],
        first_created="min(created)",
        first_paid="min(paid_date)",
        first_due="min(due_date)",
        days_to_issue="min(days_to_issue)",
        days_to_pay="min(days_to_pay)",
        overdue_days="max(overdue_days)",
        overdue_bucket=bucket_days("max(overdue_days)"),
    )
    return join(claims, timelines, ["claim_id"], "left")
