"""Safe ways to put Python values and names into SQL text."""

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal


def literal(value: object) -> str:
    """A constant: lists and tuples become arrays, mappings become structs, floats exact decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int | float | Decimal):
        return format(Decimal(str(value)), "f")
    if isinstance(value, date):
        return f"DATE '{value.isoformat()[:10]}'"
    if isinstance(value, str):
        # "${" would otherwise start a variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, Mapping):
        return named_struct(**{name: literal(field) for name, field in value.items()})
    if isinstance(value, list | tuple):
        return array(map(literal, value))
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def quoted(name: str) -> str:
    """A column name that may hold spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str]) -> str:
    """An array of the given expressions."""
    return f"array({', '.join(items)})"


def named_struct(**fields: str) -> str:
    """A struct with one field per named expression."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def map_lookup(key: str, constants: Mapping[str, object]) -> str:
    """The constant that a mapping holds for the key's value; null for any other."""
    entries = ", ".join(
        f"{literal(name)}, {literal(constant)}" for name, constant in constants.items()
    )
    return f"map({entries})[{key}]"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Whether the value equals one of the constants; false if there are none."""
    listed = ", ".join(map(literal, choices))
    return f"({value} IN ({listed}))" if listed else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Whether one of the conditions holds; false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def first_matching_label(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """The label of the first rule whose condition holds, from an ordered ``{label: condition}``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """An array with each rule's label where its condition holds, and null where it does not."""
    return array(
        f"IF({condition}, {literal(label)}, NULL)" for label, condition in rules.items()
    )
