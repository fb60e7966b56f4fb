"""Financial exposure summaries, rankings and recovery scenarios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.money import safe_divide, total
from quaybook.functions.sql import is_in, literal
from quaybook.functions.text import normalize_text
from quaybook.operators.leakage.chain import UNCOLLECTED, VOYAGE
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    over,
    project,
    union_by_name,
)
from quaybook.relational.ranking import with_row_number
from quaybook.relational.summaries import (
    breakdown,
    breakdown_with_total,
    build_fixed_report,
)

# Scenario -> (direction, leakage types, amount expression). Receivables by decreasing certainty, then payables.
SCENARIOS = {
    "certain": ("RECEIVABLE", ("T4", "T5"), "exposed"),
    "probable": ("RECEIVABLE", ("T3",), "greatest(gap, 0)"),
    "to_confirm": ("RECEIVABLE", ("T2",), "exposed"),
    "in_progress": ("RECEIVABLE", ("T1",), "exposed"),
    "time_bar_risk": ("RECEIVABLE", ("T1b",), "exposed"),
    "payable_undocumented": ("PAYABLE", ("T2",), "exposed"),
    "payable_to_settle": ("PAYABLE", ("T1", "T1b", "T4", "T5"), "exposed"),
}


def scenario_amount(scenario: str) -> str:
    """Return the SQL aggregate expression for the total amount of one of the ``SCENARIOS``."""
    direction, leakage_types, amount_expr = SCENARIOS[scenario]
    return total(
        amount_expr,
        f"direction = '{direction}' AND {is_in('leakage_type', leakage_types)}",
    )


def recovery_scenarios(classified_claims: DataFrame) -> DataFrame:
    """Return recoverable amounts by degree of certainty, with amounts owed to buyers in separate rows."""
    report_rows = (
        {
            "scenario": literal(scenario),
            "direction": literal(direction),
            "amount": scenario_amount(scenario),
        }
        for scenario, (direction, _, _) in SCENARIOS.items()
    )
    return build_fixed_report(classified_claims, report_rows)


def leakage_summary(classified_claims: DataFrame) -> DataFrame:
    """Summarise claim counts and amounts overall, by leakage type, and by incoterm and direction."""
    summary = breakdown_with_total(
        classified_claims,
        {
            "LEAKAGE_TYPE": "leakage_type",
            "DIRECTION": "concat(incoterm, '/', direction)",
        },
        claims="count(claim_id)",
        **{
            name: total(name)
            for name in (
                "claimed",
                "billed",
                "collected",
                "exposed",
                "receivable",
                "payable",
            )
        },
    )
    return with_columns(
        summary,
        claimed_share=safe_divide(
            "claimed", f"sum(claimed) {over(summary, ['dimension'])}"
        ),
    )


def exposure_ranking(classified_claims: DataFrame) -> DataFrame:
    """Rank clients and regions separately by exposed amount, largest first."""
    summary = breakdown(
        classified_claims,
        {"CLIENT": normalize_text("client_names"), "REGION": "regions"},
        claims="count(*)",
        undocumented_claims="count_if(leakage_type = 'T2')",
        uncollected_claims=f"count_if({UNCOLLECTED})",
        **{
            name: total(name)
            for name in ("claimed", "billed", "collected", "open_amount", "exposed")
        },
        billing_rate=safe_divide(total("billed"), total("claimed")),
    )
    return with_row_number(summary, [F.desc("exposed"), "group_value"], ["dimension"])


def value_chain(classified_claims: DataFrame, controls: DataFrame) -> DataFrame:
    """Return a single row with the total at each stage from payout to collection, plus risk indicator counts.

    ``classified_claims`` must include the freight and timeline columns. Freight is deduplicated by voyage.
    """
    voyage_freight = project(
        classified_claims.filter("freight_paid IS NOT NULL"), *VOYAGE, "freight_paid"
    ).distinct()
    amount_exprs = {
        name: total(name) for name in ("claimed", "billed", "collected", "open_amount")
    }
    count_exprs = {
        "claims": "count(claim_id)",
        "billed_claims": "count_if(doc_count > 0)",
        "open_claims": "count_if(open_amount > 1)",
        "surplus_claims": "count_if(has_surplus)",
        "stale_claims": "count_if(is_stale)",
        "late_claims": "count_if(overdue_days > 90)",
    }
    return aggregate(
        union_by_name(
            classified_claims.drop("freight_paid"),
            voyage_freight,
            project(controls, "passed"),
        ),
        freight_paid=total("freight_paid"),
        **amount_exprs,
        freight_voyages="count(freight_paid)",
        **count_exprs,
        billing_rate=safe_divide(amount_exprs["billed"], amount_exprs["claimed"]),
        collection_rate=safe_divide(amount_exprs["collected"], amount_exprs["billed"]),
        failed_controls="count_if(NOT passed)",
    )
