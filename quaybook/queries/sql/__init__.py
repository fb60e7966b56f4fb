"""Reference implementations of the queries in DuckDB SQL, written for clarity and used to validate the Spark code.

Each file contains one statement, which references input tables and the results of other files by name.
"""

import re
from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent

_WHITESPACE_PATTERN = r"[\s\x0B\x85\pZ]"
_PATTERNS = {
    "DEBRIS": r"_x[0-9A-Fa-f]{4}_|[\x00-\x08\x0B-\x1F]",
    "SPACE": _WHITESPACE_PATTERN,
    "PADDING": f"^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$",
}

# Statements that reuse another statement's CTEs with some dependencies overridden.
_DEPENDENCY_OVERRIDES = {
    "price_adjustment_reconciliation": {"family_settings": "price_adjustment_settings"},
    "configured_family_leakage": {"family_settings": "charge_notes_settings"},
}


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").exists()


def load_statement(name: str) -> str:
    """Load a SQL statement with its dependencies prepended as common table expressions (CTEs)."""
    overrides = _DEPENDENCY_OVERRIDES.get(name, {})
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{overrides.get(cte_name, cte_name)}.sql").read_text(
            encoding="utf-8"
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency not in ctes and has_statement(dependency):
                add_cte(dependency)
        ctes[cte_name] = Template(sql).safe_substitute(_PATTERNS)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
