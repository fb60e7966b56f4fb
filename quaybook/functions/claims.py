"""Expressions that extract codes from free-text claim tracker fields."""

from collections.abc import Mapping, Sequence

from quaybook.functions.sql import all_matching_labels, literal
from quaybook.functions.text import contains_any, regex_extract, with_word_boundaries

# Incoterms recognized in a delivery mode.
INCOTERMS = ("FOB", "CFR", "CIF", "DPU", "DAP", "CPT")

# Fallback key in a note type mapping, used for claim types that match no other keyword.
WILDCARD_KEYWORD = "*"


def extract_note_numbers(text: str, pattern: str) -> str:
    """Extract the distinct note numbers from the text as an array, in order of appearance."""
    return f"array_distinct(regexp_extract_all(coalesce({text}, ''), {literal(with_word_boundaries(pattern))}, 0))"


def parse_payment_status(upper_text: str, keywords: Mapping[str, str]) -> str:
    """Return the status code of the first matching keyword, falling back to the text itself."""
    status_exprs = (
        f"IF({contains_any(upper_text, [keyword])}, {literal(code)}, NULL)"
        for keyword, code in keywords.items()
    )
    return f"coalesce({', '.join([*status_exprs, upper_text])})"


def type_key(claim_type: str, note_types: Mapping[str, Sequence[str]]) -> str:
    """Return the note types of all matching keywords, sorted and joined by '/'.

    Falls back to the wildcard's note types if there are any, otherwise to the claim type itself.
    """
    keywords_by_type: dict[str, list[str]] = {}
    for keyword, types in note_types.items():
        for note_type in types if keyword != WILDCARD_KEYWORD else ():
            keywords_by_type.setdefault(note_type, []).append(keyword)
    wildcard_types = sorted(set(note_types.get(WILDCARD_KEYWORD, ())))
    fallback = literal("/".join(wildcard_types)) if wildcard_types else claim_type
    if not keywords_by_type:
        return fallback
    matched_types = all_matching_labels(
        {
            name: contains_any(claim_type, keywords)
            for name, keywords in sorted(keywords_by_type.items())
        }
    )
    return f"coalesce(nullif(concat_ws('/', {matched_types}), ''), {fallback})"


def has_type_keyword(claim_type: str, note_types: Mapping[str, Sequence[str]]) -> str:
    """Check whether ``type_key`` maps the claim type through a keyword instead of returning it unchanged."""
    keywords = [keyword for keyword, types in note_types.items() if types]
    return (
        "true" if WILDCARD_KEYWORD in keywords else contains_any(claim_type, keywords)
    )


def is_note_type_key(key: str, note_types: Mapping[str, Sequence[str]]) -> str:
    """Check whether a ``type_key`` result lists note types, rather than a claim type that accepts any note."""
    known_types = sorted(
        {note_type for types in note_types.values() for note_type in types}
    )
    matched_types = all_matching_labels(
        {
            name: contains_any(f"concat('/', {key}, '/')", [f"/{name}/"])
            for name in known_types
        }
    )
    return (
        f"({key} <> '' AND {key} = concat_ws('/', {matched_types}))"
        if known_types
        else "false"
    )


def extract_incoterm(text: str) -> str:
    """Extract the first incoterm in the text, or '?' if there is none."""
    return f"coalesce(nullif({regex_extract(f'upper({text})', '|'.join(INCOTERMS))}, ''), '?')"
