"""Per-desk configuration: claim families, direction rules, note codes and header names."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date
from os import PathLike
from pathlib import Path

from quaybook.errors import ConfigError
from quaybook.layouts import LAYOUTS, Layout

# Earliest bill-of-lading date in scope, and the fallback reporting date if neither the caller nor the ledger has one.
DEFAULT_START = date(2024, 1, 1)
DEFAULT_AS_OF = date(2026, 9, 30)

# Note types for demurrage (debit) and despatch (credit).
DEBIT_NOTE, CREDIT_NOTE = "ZDS", "ZDP"

DEFAULT_FAMILY = "demdesp"
ALL_FAMILIES = "all"


@dataclass(frozen=True)
class ClaimFamily:
    """A group of claims identified by sheet name prefixes.

    ``note_types`` maps a claim type keyword to the note types used to bill it; the wildcard '*'
    matches all other claim types. A claim type with no mapped note types accepts any note type.
    """

    sheet_prefixes: tuple[str, ...] = ()
    note_types: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


# Built-in claim families: demurrage and despatch, and price adjustments.
FAMILIES = {
    "demdesp": ClaimFamily(
        ("DEM",),
        {
            "DEMURRAGE": (DEBIT_NOTE,),
            "DESPATCH": (CREDIT_NOTE,),
            "DISPATCH": (CREDIT_NOTE,),
        },
    ),
    "priceadj": ClaimFamily(("PRICE ADJ", "DISCOUNT", "REMISE", "CLAIM")),
}

# Rules for determining which party owes a claim. TERMS: the buyer, unless the sale is FOB. INVERSE: the opposite.
# SIGN: derived from the signs of the note amounts.
DIRECTION_KINDS = ("TERMS", "INVERSE", "SIGN", "RECEIVABLE", "PAYABLE")

# Maps claim type keywords to direction rules; the first matching keyword takes precedence.
DIRECTION_RULES = {
    "DEMURRAGE": "TERMS",
    "DESPATCH": "INVERSE",
    "DISPATCH": "INVERSE",
    "DISCOUNT": "PAYABLE",
    "REMISE": "PAYABLE",
    "PRICE ADJ": "SIGN",
    "AJUSTEMENT": "SIGN",
    "CLAIM": "PAYABLE",
    "LC CHARGE": "RECEIVABLE",
    "MARGIN SHARE": "PAYABLE",
    "DEAD FREIGHT": "RECEIVABLE",
    "TROP PERCU": "PAYABLE",
    "VIREMENT": "PAYABLE",
}

# Maps keywords in a tracker's payment status to status codes; the first matching keyword takes precedence.
STATUS_KEYWORDS = {
    "NOT YET": "NOT_STARTED",
    "PENDING": "PENDING",
    "PAID": "PAID",
    "CLOSED": "CLOSED",
}


@dataclass(frozen=True)
class Config:
    """Settings for a desk. ``Config()`` provides the defaults, and ``Config.load`` applies overrides from JSON."""

    families: Mapping[str, ClaimFamily] = field(default_factory=FAMILIES.copy)
    direction_rules: Mapping[str, str] = field(default_factory=DIRECTION_RULES.copy)
    status_keywords: Mapping[str, str] = field(default_factory=STATUS_KEYWORDS.copy)
    headers: Mapping[str, Mapping[str, tuple[str, ...]]] = field(default_factory=dict)
    debit_code: str = DEBIT_NOTE
    credit_code: str = CREDIT_NOTE
    note_number_pattern: str = r"9\d{7,9}"
    # If true, a claim type that matches no keyword but names note types, such as 'ZDS', expects only those types.
    trust_spelled_types: bool = True

    @classmethod
    def load(cls, source: ConfigSource) -> Config:
        """Load overrides from a JSON file. A ``Config`` is returned unchanged, and ``None`` returns the defaults."""
        if source is None or isinstance(source, Config):
            return source or cls()
        try:
            return cls().updated(
                json.loads(Path(source).read_text(encoding="utf-8-sig"))
            )
        except json.JSONDecodeError as error:
            raise ConfigError(f"{source} is not valid JSON: {error}") from error

    def updated(self, overrides: Mapping[str, object]) -> Config:
        """Return a copy with overrides from a parsed JSON document applied; other settings are unchanged.

        New direction keywords are matched after existing ones. New status keywords are matched first,
        so that 'UNPAID' can be distinguished from 'PAID'. A header list replaces that column's existing list.
        """
        _validate_known_names(
            "setting", overrides, [setting.name for setting in fields(self)]
        )
        direction_overrides = _uppercase_rules(overrides.get("direction_rules", {}))
        _validate_known_names(
            "direction rule", direction_overrides.values(), DIRECTION_KINDS
        )
        status_overrides = _uppercase_rules(overrides.get("status_keywords", {}))
        merged = {
            "families": self._updated_families(overrides.get("families", {})),
            "direction_rules": {**self.direction_rules, **direction_overrides},
            "status_keywords": {
                **status_overrides,
                **self.status_keywords,
                **status_overrides,
            },
            "headers": self._updated_headers(overrides.get("headers", {})),
        }
        return replace(self, **{**overrides, **merged})

    def family_names(self, names: str | Sequence[str]) -> list[str]:
        """Resolve 'all', a single name, a list or a comma-separated string to validated family names."""
        if names == ALL_FAMILIES:
            names = list(self.families)
        elif isinstance(names, str):
            names = [name.strip() for name in names.split(",")]
        _validate_known_names("claim family", names, self.families)
        return list(names)

    def family(self, names: str | Sequence[str]) -> ClaimFamily:
        """Merge the named families into a single ``ClaimFamily``."""
        selected_families = [self.families[name] for name in self.family_names(names)]
        return ClaimFamily(
            tuple(
                prefix
                for family in selected_families
                for prefix in family.sheet_prefixes
            ),
            {
                keyword: types
                for family in selected_families
                for keyword, types in family.note_types.items()
            },
        )

    @property
    def layouts(self) -> dict[str, Layout]:
        """The input layouts in priority order, with the configured header names."""
        return {
            name: layout.with_headers(self.headers.get(name, {}))
            for name, layout in LAYOUTS.items()
        }

    def _updated_families(
        self, overrides: Mapping[str, Mapping]
    ) -> dict[str, ClaimFamily]:
        families = dict(self.families)
        for name, override in overrides.items():
            _validate_known_names(
                "family setting",
                override,
                [setting.name for setting in fields(ClaimFamily)],
            )
            base_family = families.get(name, ClaimFamily())
            note_type_overrides = {
                keyword.upper(): tuple(
                    note_type.strip().upper() for note_type in _to_name_tuple(types)
                )
                for keyword, types in override.get("note_types", {}).items()
            }
            prefixes = _to_name_tuple(
                override.get("sheet_prefixes", base_family.sheet_prefixes)
            )
            if not prefixes:
                raise ConfigError(f"Claim family {name!r} needs sheet_prefixes")
            families[name] = ClaimFamily(
                prefixes, {**base_family.note_types, **note_type_overrides}
            )
        return families

    def _updated_headers(
        self, overrides: Mapping[str, Mapping]
    ) -> dict[str, Mapping[str, tuple[str, ...]]]:
        _validate_known_names("layout", overrides, LAYOUTS)
        headers = dict(self.headers)
        for layout, columns in overrides.items():
            _validate_known_names(
                f"{layout} column",
                columns,
                [column.name for column in LAYOUTS[layout].fields],
            )
            headers[layout] = {
                **headers.get(layout, {}),
                **{name: _to_name_tuple(aliases) for name, aliases in columns.items()},
            }
        return headers


ConfigSource = Config | str | PathLike | None


def _validate_known_names(
    kind: str, names: Iterable[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ConfigError(
                f"Unknown {kind} {name!r}; known ones are {', '.join(valid_names)}"
            )


def _to_name_tuple(names: object) -> tuple[str, ...]:
    if not isinstance(names, list | tuple) or not all(
        isinstance(name, str) for name in names
    ):
        raise ConfigError(f"Expected a list of names, found {names!r}")
    return tuple(names)


def _uppercase_rules(rules: Mapping[str, str]) -> dict[str, str]:
    return {keyword.upper(): value.upper() for keyword, value in rules.items()}
