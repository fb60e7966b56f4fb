"""Cleansing of manually entered text, and normalization of names into join keys."""

import unicodedata
from collections.abc import Iterable

from quaybook.functions.sql import any_of, literal

# All Unicode whitespace characters, as a character set for trimming and as a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Spreadsheet export artifacts: control characters other than tab and line feed, and _xHHHH_ escapes.
# Starting with a single enumerated character class lets Java's regex engine scan clean text about twice as fast.
_CONTROL_CHARACTERS = "".join(
    rf"\x{code:02X}" for code in range(32) if chr(code) not in "\t\n"
)
_EXPORT_ARTIFACT_PATTERN = (
    f"[{_CONTROL_CHARACTERS}_](?:(?<!_)|(?<=_)x[0-9A-Fa-f]{{4}}_)"
)

# Maps accented uppercase Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: bare
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if "A" <= (bare := unicodedata.normalize("NFD", letter)[0]) <= "Z"
}


def with_word_boundaries(pattern: str) -> str:
    """Wrap the pattern so it matches only when not adjacent to a Unicode letter, digit or underscore."""
    return rf"(?<![\p{{L}}\p{{N}}_]){with_trailing_word_boundary(pattern)}"


def with_trailing_word_boundary(pattern: str) -> str:
    """Wrap the pattern so it matches only when not followed by a Unicode letter, digit or underscore."""
    return rf"(?:{pattern})(?![\p{{L}}\p{{N}}_])"


def regex_matches(text: str, pattern: str) -> str:
    """Check whether the pattern matches anywhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def regex_extract(text: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group from the first match, or '' if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def regex_replace(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of the pattern in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def contains_any(text: str, keywords: Iterable[str]) -> str:
    """Check whether the text contains any of the keywords as a case-sensitive substring."""
    return any_of(f"contains({text}, {literal(keyword)})" for keyword in keywords)


def starts_with_any(text: str, prefixes: Iterable[str]) -> str:
    """Check whether the text starts with any of the prefixes, ignoring case."""
    return any_of(
        f"startswith(upper({text}), {literal(prefix.upper())})" for prefix in prefixes
    )


def clean_text(text: str) -> str:
    """Remove spreadsheet escapes and control characters, without trimming whitespace."""
    return regex_replace(text, _EXPORT_ARTIFACT_PATTERN, "")


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE_CHARS)})"


def clean_and_trim(text: str) -> str:
    """Remove export artifacts, then trim whitespace."""
    return trim(clean_text(text))


def is_padded(text: str) -> str:
    """Check whether the text has leading or trailing whitespace."""
    return f"({trim(text)} <> {text})"


def normalize_text(text: str) -> str:
    """Uppercase and trim the text, collapsing consecutive whitespace to a single space."""
    return f"trim({regex_replace(f'upper({text})', WHITESPACE_PATTERN + '+', ' ')})"


def keep_alphanumeric(upper_text: str) -> str:
    """Reduce uppercase text to tokens of A-Z and 0-9, separated by single spaces."""
    return f"trim({regex_replace(upper_text, '[^A-Z0-9]+', ' ')})"


def normalize_words(text: str) -> str:
    """Uppercase the text, strip accents and reduce it to alphanumeric tokens separated by single spaces."""
    accented, unaccented = (
        literal("".join(letters))
        for letters in (_UNACCENTED_LETTERS, _UNACCENTED_LETTERS.values())
    )
    return keep_alphanumeric(
        regex_replace(
            f"translate(upper({text}), {accented}, {unaccented})", r"\p{M}", ""
        )
    )


def normalize_party_name(name: str) -> str:
    """Normalize the case and whitespace of a client name; '' for null."""
    return f"coalesce({normalize_text(clean_text(name))}, '')"


def vessel_key(name: str) -> str:
    """Build a join key from a vessel name, ignoring case, punctuation and the "M/V" prefix; '' for null."""
    without_prefix = regex_replace(
        f"upper({clean_text(name)})", with_word_boundaries("M/?V"), " "
    )
    is_clean = (
        regex_matches(name, r"^[A-Z0-9 ]*\z")
        + f" AND NOT {contains_any(name, ['MV', '  '])}"
    )
    return f"IF({is_clean}, trim({name}), coalesce({keep_alphanumeric(without_prefix)}, ''))"


def normalize_document_id(document_id: str) -> str:
    """Clean and trim a document ID, removing the trailing '.0' that spreadsheets add."""
    is_clean = regex_matches(document_id, r"^\d*\z")
    cleaned_id = regex_replace(clean_and_trim(document_id), r"\.0\z", "")
    return f"IF({is_clean}, {document_id}, {cleaned_id})"


def document_join_key(document_id: str) -> str:
    """Build a join key with ``normalize_document_id``, converting blanks to null so they never match."""
    return f"nullif({normalize_document_id(document_id)}, '')"
