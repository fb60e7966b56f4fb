"""Laytime: the port time that a contract allows, and the demurrage or despatch that follows from it."""

from pyspark.sql import DataFrame

from quaybook.functions.money import (
    MONEY_SUM_TYPE,
    cast_to_money,
    total,
    within_tolerance,
)
from quaybook.functions.sql import first_matching_label, literal
from quaybook.relational.frames import with_columns
from quaybook.relational.summaries import breakdown_with_total


def calculate_laytime(calls: DataFrame, despatch_ratio: float = 0.5) -> DataFrame:
    """Add every stage from ``allowed`` and ``counted`` hours to the ``computed`` amount.

    The arithmetic is decimal, as on a time sheet: hours go to 2 places, days to 4 and money to 2, and
    each step uses the figure before it. Without a despatch rate, ``despatch_ratio`` of the demurrage
    rate applies. A missing input gives null, never zero.
    """
    seconds = "CAST(ended_at - started_at AS decimal(18,6)) - coalesce(excepted_hours, 0) * 3600"
    rate = f"IF(excess > 0, demurrage_rate, coalesce(despatch_rate, demurrage_rate * {literal(despatch_ratio)}))"
    # A wide decimal product keeps six decimals only, so days are multiplied as whole ten-thousandths.
    amount = f"round(CAST(excess_days * 10000 AS decimal(28,0)) * {rate}, -2) / 10000"
    return with_columns(
        calls,
        allowed="CAST(coalesce(allowed_hours, round(try_divide(24 * quantity, daily_rate), 2)) AS decimal(28,4))",
        counted=f"CAST(coalesce(used_hours, ({seconds}) / 3600) AS decimal(28,2))",
        excess="CAST(counted - allowed AS decimal(28,2))",
        outcome=first_matching_label(
            {
                "DEMURRAGE": "excess > 0",
                "DESPATCH": "excess < 0",
                "ON_TIME": "excess = 0",
            }
        ),
        excess_days="CAST(abs(excess) / 24.0000 AS decimal(28,4))",
        computed=f"try_cast(IF(excess = 0, 0, {amount}) AS {MONEY_SUM_TYPE})",
    )


def audit_laytime(calls: DataFrame, despatch_ratio: float = 0.5) -> DataFrame:
    """The calculation, with how the ``stated`` amount compares and the first input that is missing."""
    checks = {
        "NO_AMOUNT": "stated IS NULL",
        "INCOMPLETE": "computed IS NULL",
        "OK": within_tolerance("gap", "abs(computed)"),
        "OVER": "gap > 0",
    }
    inputs = {
        "ALLOWANCE": "allowed IS NULL",
        "TIME": "counted IS NULL",
        "RATE": "demurrage_rate IS NULL",
    }
    return with_columns(
        calculate_laytime(calls, despatch_ratio),
        gap=cast_to_money("abs(stated) - computed"),
        audit_check=first_matching_label(checks, otherwise="UNDER"),
        missing_input=first_matching_label(inputs),
    )


def laytime_summary(audited: DataFrame) -> DataFrame:
    """Recomputed against stated amounts, in total and by outcome and check."""
    return breakdown_with_total(
        audited,
        {"OUTCOME": "outcome", "AUDIT_CHECK": "audit_check"},
        calls="count(row_id)",
        mismatched="count_if(audit_check IN ('OVER', 'UNDER'))",
        incomplete="count(missing_input)",
        demurrage=total("computed", "outcome = 'DEMURRAGE'"),
        despatch=total("computed", "outcome = 'DESPATCH'"),
        stated=total("abs(stated)"),
        gap=cast_to_money("sum(gap)"),
    )
