"""Join key normalization for columns of unknown content and type."""

from pyspark.sql.types import DataType, FractionalType

from quaybook.functions.dates import extract_day_first_date, extract_leading_iso_date
from quaybook.functions.text import keep_alphanumeric, regex_replace


def cast_to_text(value: str, data_type: DataType) -> str:
    """Cast a value to a string, formatting whole numbers as plain digits even for floats (never '9.0E7')."""
    if isinstance(data_type, FractionalType):
        integer_value = f"try_cast({value} AS decimal(38,0))"
        return f"IF({value} % 1 = 0 AND {integer_value} IS NOT NULL, string({integer_value}), string({value}))"
    return f"string({value})"


def normalize_match_key(text: str) -> str:
    """Normalize text so that differently formatted numbers, dates and names compare equal.

    Dates become yyyy-MM-dd and a trailing '.0' is stripped from integers. Other text is reduced to uppercase
    alphanumeric tokens, so only dates contain a hyphen. Null becomes ''.
    """
    number_or_name = regex_replace(f"upper({text})", r"^(\d+)\.0\z", "$1")
    parsed_date = (
        f"coalesce({extract_leading_iso_date(text)}, {extract_day_first_date(text)})"
    )
    return f"coalesce(string({parsed_date}), {keep_alphanumeric(number_or_name)}, '')"
