"""Detect credentials using regex rules and a compression test.

A random key shares nothing with the surrounding code, unlike a variable name or placeholder. Each string in a
sensitive context (see ``secret_context``) is therefore compressed with Zstandard, primed with a dictionary of the
corpus's identifier words and with the string's context. Its *novelty* is the number of compressed bytes it adds,
divided by the number added by a random string of the same length and character classes. Strings near 1 are reported.
"""

import random
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from math import sqrt
from statistics import median

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import decode_texts, split_text_batches, with_computed_columns
from quaybook.llm.secret_context import (
    KEYWORD_PREFILTER,
    KEYWORD_PATTERN,
    MIN_VALUE_LENGTH,
    find_candidate_spans,
)
from quaybook.llm.spans import (
    DetectionRule,
    prefilter_texts,
    mask_spans,
    find_rule_matches,
)

MIN_NOVELTY = 0.6
DICTIONARY_WORDS = 8000
NOVEL_KIND = "novel"
MASK = "[SECRET]"

# Patterns that are always reported: assignments to a credential name, cloud access key ids, and long hex strings.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
SECRET_RULES = {
    "assign": DetectionRule(
        re.compile(
            rf"""({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        lambda match: len(match[2]) >= 6,
        f"(?i){_SECRET_KEYWORDS}",
    ),
    "access": DetectionRule(
        re.compile("AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20, "AKIA"
    ),
    "hex": DetectionRule(re.compile("[0-9a-f]{24,}"), bool, "[0-9a-f]{24}"),
}

# Characters taken on each side of a keyword to build the dictionary, and of a candidate to prime the compressor.
_KEYWORD_WINDOW = 40
_CONTEXT_SIZE = 256
# Short strings compress poorly even when ordinary, so the threshold rises by this penalty / sqrt(length in bytes).
_SHORT_VALUE_PENALTY = 0.4
_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
# Zstandard may skip a small saving on the context alone but apply it once a value follows, which hides the cost
# of a short value. The cost is therefore measured with three suffixes and the median is used.
_PADDING_SUFFIXES = (b"", bytes(range(0xF8, 0x100)), bytes(range(0xE0, 0x100)))

# Words commonly used in identifiers and placeholders, to seed the dictionary for corpora with little code.
_COMMON_WORDS = """
    access account admin api application authentication authorization bearer cache certificate change client config
    configuration connection context cookie credential current data database default development dummy encryption
    environ environment error example factory file from function generate handler header here identifier insert load
    local manager message name options parameters password path placeholder primary private process production
    provider public read refresh replace request response sample secret server service session settings signature
    storage store string test token user value variable with your
""".split()

_RESULT_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, novelty: double>>, redacted string"


def build_identifier_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> bytes:
    """Build a compression dictionary from the ``max_words`` most frequent words near sensitive keywords in the corpus.

    Identifiers are split into words and context windows are deduplicated, so copies of a leaked key cannot make it
    look ordinary.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            texts = decode_texts(
                rows["text"].take(
                    pa.array(
                        prefilter_texts(rows["text"], KEYWORD_PREFILTER), pa.int64()
                    )
                )
            )
            keyword_offsets = (
                (text, keyword.start())
                for text in texts
                for keyword in KEYWORD_PATTERN.finditer(text)
            )
            windows = {
                text[max(0, offset - _KEYWORD_WINDOW) : offset + _KEYWORD_WINDOW]
                for text, offset in keyword_offsets
            }
            yield pa.record_batch({"near": pa.array(windows, pa.string())})

    contexts = (
        docs.select(F.col("text").cast("string").alias("text"))
        .mapInArrow(extract_contexts, "near string")
        .distinct()
    )
    context_words = F.regexp_extract_all(
        "near", F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])"), 0
    )
    word_counts = (
        contexts.select(F.explode(F.array_distinct(context_words)).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        word_counts.filter("count >= 3")
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .collect()
    )
    seed_words = [
        variant
        for word in _COMMON_WORDS
        for variant in (word.upper(), word.title(), word)
    ]
    # Put the most frequent words last, because Zstandard references the end of a dictionary most cheaply.
    return "_".join(
        [*seed_words, *(row["word"] for row in reversed(top_words))]
    ).encode()


def scan_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add ``secrets``, the detected spans ordered by start and then kind, and ``redacted``, the masked text.

    A secret's ``kind`` is a key of ``SECRET_RULES``, or ``novel`` if it was detected only by its ``novelty``. The
    threshold approaches ``min_novelty`` for very long strings and rises for shorter ones, by 0.14 at eight bytes.
    Spans of different kinds may overlap. A null text has no secrets and stays null. The dictionary is built from
    ``docs`` unless one is provided.
    """
    primer = build_identifier_dictionary(docs) if dictionary is None else dictionary
    return with_computed_columns(
        docs,
        partial(_scan_texts, primer=primer, min_novelty=min_novelty),
        _RESULT_SCHEMA,
        "text",
        size=1 << 21,
    )


def _scan_texts(texts: pa.Array, primer: bytes, min_novelty: float) -> list[tuple]:
    compress = _make_compressor(primer)
    strings = decode_texts(texts)
    keyword_rows = set(prefilter_texts(texts, KEYWORD_PREFILTER))
    results = []
    for row_idx, (text, rule_matches) in enumerate(
        zip(strings, find_rule_matches(texts, strings, SECRET_RULES))
    ):
        score_span = partial(_score_novelty, compress, text)
        # The secret value is the pattern's last group, or the whole match if it has no groups.
        findings = [
            (kind, *match.span(), score_span(*match.span(match.re.groups)))
            for kind, match in rule_matches
        ]
        if row_idx in keyword_rows:
            scored = (
                (text[start:end], score_span(start, end))
                for start, end in _find_uncovered_candidates(text, findings)
            )
            with_thresholds = (
                (
                    value,
                    score,
                    min_novelty + _SHORT_VALUE_PENALTY / sqrt(len(value.encode())),
                )
                for value, score in scored
            )
            findings += _find_value_occurrences(
                text,
                {
                    value: score
                    for value, score, threshold in with_thresholds
                    if score >= threshold
                },
            )
        redacted = mask_spans(
            text, ((start, end, MASK) for _, start, end, _ in findings)
        )
        results.append(
            (
                sorted(findings, key=lambda secret: secret[1]),
                redacted if texts[row_idx].is_valid else None,
            )
        )
    return results


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        19, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress


def _find_uncovered_candidates(
    text: str, rule_findings: list[tuple]
) -> list[tuple[int, int]]:
    covered = bytearray(len(text))
    for _, start, end, _ in rule_findings:
        covered[start:end] = b"\1" * (end - start)
    return sorted(
        (start, end)
        for start, end in find_candidate_spans(text)
        if not all(covered[start:end])
    )


def _find_value_occurrences(
    text: str, novelty_by_value: dict[str, float]
) -> list[tuple]:
    """Find all occurrences of the novel values, even without a preceding keyword, skipping those nested in another."""
    lengths_by_prefix: dict[str, set[int]] = {}
    for value in novelty_by_value:
        lengths_by_prefix.setdefault(value[:MIN_VALUE_LENGTH], set()).add(len(value))
    occurrences, last_end = [], 0
    for start in range(len(text) if novelty_by_value else 0):
        if (prefix := text[start : start + MIN_VALUE_LENGTH]) in lengths_by_prefix:
            substrings = (
                text[start : start + length] for length in lengths_by_prefix[prefix]
            )
            value = max(
                filter(novelty_by_value.__contains__, substrings), key=len, default=""
            )
            if value and start + len(value) > last_end:
                last_end = start + len(value)
                occurrences.append(
                    (NOVEL_KIND, start, last_end, novelty_by_value[value])
                )
    return occurrences


def _score_novelty(
    compress: Callable[[bytes], bytes], text: str, start: int, end: int
) -> float:
    """Return the candidate's compression cost relative to a random baseline.

    Copies of the candidate are removed from its context; otherwise a repeated key would cost nothing.
    """
    candidate = text[start:end]
    window_size = _CONTEXT_SIZE + len(candidate)
    before = text[max(0, start - window_size) : start].replace(candidate, "")[
        -_CONTEXT_SIZE:
    ]
    after = text[end : end + window_size].replace(candidate, "")[:_CONTEXT_SIZE]
    context = f"{after}\n{before}".encode()
    base_sizes = {
        suffix: len(compress(context + suffix)) for suffix in _PADDING_SUFFIXES
    }

    def count_added_bytes(value: bytes) -> int:
        return max(
            1,
            median(
                len(compress(context + value + suffix)) - size
                for suffix, size in base_sizes.items()
            ),
        )

    return count_added_bytes(candidate.encode()) / count_added_bytes(
        _generate_random_baseline(candidate)
    )


def _generate_random_baseline(value: str) -> bytes:
    """Replace each byte with a random one of its class: lower-case, upper-case, digit or other. Hex values stay hex."""
    rng = random.Random(value)
    is_hex = not re.search("[g-zG-Z]", value)
    alphabet_by_byte = {
        ord(char): char_class[: 6 if is_hex and char_class.isalpha() else None]
        for char_class in _CHARACTER_CLASSES
        for char in char_class
    }
    return "".join(
        rng.choice(alphabet_by_byte.get(byte, string.punctuation))
        for byte in value.encode()
    ).encode()
