"""Date parsing and day-count bucketing. Slash-separated dates are always day-first; hyphenated dates are always ISO."""

from collections.abc import Mapping

from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import (
    WHITESPACE_PATTERN,
    regex_extract,
    regex_matches,
    regex_replace,
    trim,
)

DAY_FIRST_PATTERN = r"\d{1,2}/\d{1,2}/\d{4}"
_LEADING_ISO_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{1,2}:\d{2}(?::\d{2})?"

# Maps each bucket label to its inclusive upper bound in days; the last bucket is unbounded.
OVERDUE_BUCKETS = {
    "NOT_DUE": 0,
    "1-30": 30,
    "31-60": 60,
    "61-90": 90,
    "91-180": 180,
    "OVER_180": None,
}

# Column name for each overdue bucket in pivoted output.
OVERDUE_COLUMNS = {
    "NOT_DUE": "not_due",
    "1-30": "days_1_30",
    "31-60": "days_31_60",
    "61-90": "days_61_90",
    "91-180": "days_91_180",
    "OVER_180": "over_180",
}


def _parse_day_first(text: str) -> str:
    year_first = regex_replace(text, r"^(\d+)/(\d+)/(?!0000)(\d+)", "$3-$2-$1")
    return f"try_cast({year_first} AS date)"


def extract_day_first_date(text: str) -> str:
    """Extract the first d/m/yyyy date in the text; null if it is missing or invalid."""
    return _parse_day_first(regex_extract(text, DAY_FIRST_PATTERN))


def extract_leading_iso_date(text: str) -> str:
    """Extract the yyyy-MM-dd date at the start of the text; null if it is missing or invalid."""
    return f"try_cast({regex_extract(text, _LEADING_ISO_PATTERN)} AS date)"


def parse_date(text: str) -> str:
    """Parse the first d/m/yyyy date or, if there is none, a leading yyyy-MM-dd date; otherwise null."""
    return f"IF({regex_matches(text, DAY_FIRST_PATTERN)}, {extract_day_first_date(text)}, {extract_leading_iso_date(trim(text))})"


def parse_timestamp(text: str) -> str:
    """Parse a date as in ``parse_date``, plus an optional HH:mm[:ss] (default midnight), as ``timestamp_ntz``."""
    time_suffix_pattern = rf"(?:(?:T|{WHITESPACE_PATTERN}+)({_TIME_PATTERN}))?"
    day_first_time = regex_extract(text, DAY_FIRST_PATTERN + time_suffix_pattern, 1)
    iso_time = regex_extract(trim(text), _LEADING_ISO_PATTERN + time_suffix_pattern, 1)
    time = f"IF({regex_matches(text, DAY_FIRST_PATTERN)}, {day_first_time}, {iso_time})"
    return f"try_cast(concat(string({parse_date(text)}), ' ', {time}) AS timestamp_ntz)"


def parse_date_range(text: str) -> tuple[str, str]:
    """Return the earliest and latest valid d/m/yyyy dates in the text, both falling back to a leading ISO date."""
    dates = f"transform(regexp_extract_all({text}, {literal(DAY_FIRST_PATTERN)}, 0), d -> {_parse_day_first('d')})"
    iso_date = extract_leading_iso_date(trim(text))
    return (
        f"coalesce(array_min({dates}), {iso_date})",
        f"coalesce(array_max({dates}), {iso_date})",
    )


def format_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substring(string({date_expr}), 1, 7)"


def bucket_days(days: str, buckets: Mapping[str, int | None] = OVERDUE_BUCKETS) -> str:
    """Return the label of the first bucket whose upper bound is at least ``days``; null for null input."""
    return first_matching_label(
        {
            label: (
                f"{days} IS NOT NULL" if max_days is None else f"{days} <= {max_days}"
            )
            for label, max_days in buckets.items()
        }
    )
