"""Parsing, aggregation and comparison of amounts. Monetary values always use decimal types."""

from quaybook.functions.sql import literal
from quaybook.functions.text import regex_extract, trim

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
QUANTITY_TYPE = "decimal(18,4)"

UNSIGNED_DECIMAL_PATTERN = r"(\d+(\.\d*)?|\.\d+)"

# Accepted thousands separators: space and narrow no-break space.
_GROUP_SEPARATORS = " \u202f"


def parse_amount(text: str, data_type: str = MONEY_TYPE) -> str:
    """Parse an amount such as '1 234,50', rounding half away from zero; null if it is malformed.

    A comma is always treated as the decimal separator, so '1,234.56' is rejected as ambiguous.
    """
    normalized = f"translate({trim(text)}, {literal(',' + _GROUP_SEPARATORS)}, '.')"
    pattern = rf"^[+-]?{UNSIGNED_DECIMAL_PATTERN}\z"
    return f"try_cast({regex_extract(normalized, pattern)} AS {data_type})"


def cast_to_money(amount: str) -> str:
    """Cast a computed amount to the decimal type used in outputs."""
    return f"CAST({amount} AS {MONEY_SUM_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount across rows, optionally filtered by ``where``; 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_to_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def safe_divide(numerator: str, denominator: str, otherwise: str = "0") -> str:
    """Return ``numerator / denominator`` as a double, or ``otherwise`` if the denominator is 0."""
    return (
        f"coalesce(try_divide(double({numerator}), double({denominator})), {otherwise})"
    )


def percentage(numerator: str, denominator: str, otherwise: str = "0") -> str:
    """Return the ratio of two counts as a percentage to one decimal place, or ``otherwise`` if the denominator is 0."""
    pct = f"try_divide(CAST({numerator} AS decimal(19,0)) * 100, {denominator})"
    return f"CAST(coalesce({pct}, {otherwise}) AS decimal(4,1))"


def within_tolerance(
    diff: str, base: str, abs_tolerance: float = 1, pct_tolerance: float = 0.5
) -> str:
    """Check whether ``abs(diff)`` is at most the greater of ``abs_tolerance`` and ``pct_tolerance`` percent of ``base``."""
    return f"(abs({diff}) * 100 <= greatest({literal(abs_tolerance)} * 100, {literal(pct_tolerance)} * ({base})))"
