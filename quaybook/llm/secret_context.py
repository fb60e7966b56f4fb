"""Find candidate secrets in a text from their context, for scoring by the compression test.

A *keyword* is a sensitive word, either alone or as part of an identifier. There are three kinds of candidate: a value
assigned to a name containing a keyword, on the same line or the next; any long token in a keyword's statement or
nested under it, at any distance; and the body of a PEM private key.
"""

import re
from collections.abc import Iterator

MIN_VALUE_LENGTH = 8

# An unquoted word is treated as a variable if it also occurs within this many preceding characters.
_VARIABLE_LOOKBACK_CHARS = 2000

# Unambiguous keywords match as any substring; the others must be a whole component of an identifier.
_SUBSTRING_KEYWORDS = r"passw(?:or)?d|passphrase|credential|(?:api|access|auth|secret|private|session)(?:key|token)|sessionid"
_WORD_PART_KEYWORDS = "pwd|pass|secret|token|key|auth|authorization|oauth|bearer|signature|session|cookie|jwt"
# Cheap prefilter that matches every text containing a keyword or a password in a URL.
KEYWORD_PREFILTER = r"(?i)pass|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|jwt|://[^\s/:@]{0,64}:"
KEYWORD_PATTERN = re.compile(
    rf"(?<!(?i:public))(?<!(?i:public).)(?:(?i:{_SUBSTRING_KEYWORDS})|(?<![A-Z])(?:{_WORD_PART_KEYWORDS.upper()})S?(?![A-Z])"
    rf"|(?:(?<![A-Za-z])(?:{_WORD_PART_KEYWORDS})|{_WORD_PART_KEYWORDS.title()})s?(?![a-z]))[\w-]*+",
    re.ASCII,
)

# Matches the separator between a name and its value.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?: ["',]{0,2} \s+ ["']? value (?=["']?[:=]) )?                      # a filler, as in 'name: KEY, value: ...'
    (?: ["'`\]]{0,2} (?: :\x20\w+ (?=\x20=) )? [\x20\t]* (?P<assigned> => | [:=]=* )
      | ["'], (?=\s*["']) | ["']?> | \( | \x20is\b | (?=\x20) )       # or a next argument, a tag, a call, a space
    (?: \s | [|>][-+]? (?=\r?\n) | [\\(\[] (?=\s) )*+ (?: [bru] (?=["']) )?  # the opening of a block or of a literal
    """,
    re.VERBOSE,
)
# A value is either quoted or ends at whitespace, a quote, a closing tag or the next field name.
_VALUE_PATTERN = re.compile(
    r"""(["'`])((?:\\.|(?!\1).)*+)\1|["'`]?((?:(?![;&,?(][A-Za-z_]{3,}=|</)[^\s"'`])*+)"""
)
_URL_PASSWORD_PATTERN = re.compile(
    r"""://[^\s/:@]*:(?![0-9]+/)((?:(?!://)[^\s"'`])+)@"""
)
_PEM_PRIVATE_KEY_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----\s*+((?:\s*+(?!-----)\S)++)\s*-----END"
)
_PASSWORD_NAME_PATTERN = re.compile(r"passw(?:or)?d|passphrase|pwd", re.IGNORECASE)
_LONG_TOKEN_PATTERN = re.compile(
    r"(?<![\w+/.~\\%-])(?!//)(?>[\w+/-][\w+/.~-]{14,}[\w+/-])(?!\()=*", re.ASCII
)
# A statement ends at a blank line, or at the next assignment to a name other than "value", "data" or "default".
_STATEMENT_BOUNDARY_PATTERN = re.compile(
    r"""\n (?= (?P<indent> [\x20\t]*+ ) (?P<blank> \r?\n )? )
    | (?: ^[\x20\t]*+ (?: -\x20 | \w++\x20 )? | (?<=[,;{&?]) \x20? )
      ["']? (?! (?:value|data|default)\b ) [\w.-]{1,64}+ ["']? \x20*+ [:=] (?=\x20*+[^\s=])""",
    re.VERBOSE | re.MULTILINE,
)
_NEXT_WORD_PATTERN = re.compile(r"\x20\w")
_ALPHANUMERIC_RUN_PATTERN = re.compile(r"[^\W_]+")
_NUMBER_PATTERN = re.compile(r"\d++(?:[A-Za-z]\d*+)?|0x\w{1,16}")
_IDENTIFIER_PATTERN = re.compile(
    r"(?:[A-Z]+(?![a-z])|[A-Z]?[a-z]++)?+(?:[A-Z][a-z]{2,}+|(?<=[a-z]{3})(?:[A-Z][a-z]|[A-Z]{2,}))*+\d*+"
)
_PASSWORD_SYMBOL_PATTERN = re.compile(r"\w[!#$&?@^~]+\w")
_WORD_LIKE_PATTERN = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])")
_UNPRONOUNCEABLE_PATTERN = re.compile(r"(?i)[^\W\d_aeiouy]{6}|\A[^aeiouy]*\Z", re.ASCII)


def find_candidate_spans(text: str) -> set[tuple[int, int]]:
    """Return the spans of candidate secrets with at least ``MIN_VALUE_LENGTH`` characters. Spans may overlap."""
    keywords = list(KEYWORD_PATTERN.finditer(text))
    pem_spans = (match.span(1) for match in _PEM_PRIVATE_KEY_PATTERN.finditer(text))
    spans = (*_values(text, keywords), *_find_long_tokens(text, keywords), *pem_spans)
    return {
        span
        for span in spans
        if span[1] - span[0] >= MIN_VALUE_LENGTH
        and not _PASSWORD_NAME_PATTERN.fullmatch(text, *span)
    }


def _values(text: str, keywords: list[re.Match]) -> Iterator[tuple[int, int]]:
    """Yield the spans of URL passwords and assigned values of any characters, excluding quotes and trailing punctuation."""
    url_mask = bytearray(len(text))
    for url_match in _URL_PASSWORD_PATTERN.finditer(text):
        url_mask[url_match.start() : url_match.end()] = b"\1" * len(url_match[0])
        yield url_match.span(1)
    cursor = 0
    for keyword in keywords:
        if (
            keyword.end() < cursor
            or url_mask[keyword.start()]
            or not (assignment := _ASSIGNMENT_PATTERN.match(text, keyword.end()))
        ):
            continue
        match = _VALUE_PATTERN.match(text, assignment.end())
        value, start = (
            (match[2], match.start(2))
            if match[1]
            else (match[3].rstrip(".,;:)]}>"), match.start(3))
        )
        # A quoted value, such as a connection string, may contain further assignments, as may the next word or line.
        cursor = (
            start
            if match[1] or not assignment[0].strip() or "\n" in assignment[0]
            else start + len(value)
        )
        is_standalone_value = assignment["assigned"] and not _NEXT_WORD_PATTERN.match(
            text, match.end()
        )
        is_password_assignment = (
            is_standalone_value or text.endswith("--", 0, keyword.start())
        ) and _PASSWORD_NAME_PATTERN.fullmatch(keyword[0])
        is_password = is_password_assignment and (
            match[1] or (value.isalnum() and not _is_variable(text, start, value))
        )
        if "://" not in value and (is_password or not _is_plain_text(value)):
            yield start, start + len(value)


def _is_variable(text: str, start: int, word: str) -> bool:
    return word in text[max(0, start - _VARIABLE_LOOKBACK_CHARS) : start]


def _find_long_tokens(text: str, keywords: list[re.Match]) -> Iterator[tuple[int, int]]:
    """Yield the spans of long tokens in a keyword's statement or on lines indented under a keyword's line."""
    tokens = (
        [
            token
            for token in _LONG_TOKEN_PATTERN.finditer(text)
            if not _is_word(token[0])
        ]
        if keywords
        else []
    )
    tokens = [token for token in tokens if not _is_plain_text(token[0])]
    events = (
        sorted(
            [*tokens, *_STATEMENT_BOUNDARY_PATTERN.finditer(text), *keywords],
            key=re.Match.start,
        )
        if tokens
        else []
    )
    indent = 0
    keyword_indent = None
    in_statement = False
    for event in events:
        if event.re is _LONG_TOKEN_PATTERN:
            if in_statement or (keyword_indent is not None and indent > keyword_indent):
                yield event.span()
        elif event.re is KEYWORD_PATTERN:
            keyword_indent = indent if keyword_indent is None else keyword_indent
            in_statement = True
        elif event["indent"] is None or event["blank"] is not None:
            in_statement = False
        else:
            indent = len(event["indent"])
            keyword_indent = (
                None
                if keyword_indent is None or indent <= keyword_indent
                else keyword_indent
            )


def _is_word(token: str) -> bool:
    return all(
        run.isalpha() and run in (run.lower(), run.title(), run.upper())
        for run in _ALPHANUMERIC_RUN_PATTERN.findall(token)
    )


def _is_plain_text(value: str) -> bool:
    """Check whether a value is mostly words and numbers, like prose or code, which can compress as poorly as a key."""
    is_identifier = (
        _is_word
        if _PASSWORD_SYMBOL_PATTERN.search(value)
        else _IDENTIFIER_PATTERN.fullmatch
    )

    def count_plain_chars(run: str) -> int:
        is_pronounceable = len(run) < 16 or not _UNPRONOUNCEABLE_PATTERN.search(run)
        if (
            not run.isascii()
            or _NUMBER_PATTERN.fullmatch(run)
            or (is_identifier(run) and is_pronounceable)
        ):
            return len(run)
        return sum(
            len(word)
            for word in _WORD_LIKE_PATTERN.findall(run)
            if not _UNPRONOUNCEABLE_PATTERN.search(word)
        )

    runs = _ALPHANUMERIC_RUN_PATTERN.findall(value)
    return sum(map(count_plain_chars, runs)) >= 0.7 * sum(map(len, runs))
