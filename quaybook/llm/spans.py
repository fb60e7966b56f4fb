"""Utilities for matching, masking and formatting text spans. Offsets are in code points, with an exclusive end."""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.llm.batches import as_bytes


class DetectionRule(NamedTuple):
    """A regex and a match validator. ``hint`` is a cheaper prefilter that must match every text with a valid match."""

    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]
    hint: str


def prefilter_texts(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of the texts that match an ASCII pattern, in linear time."""
    return np.flatnonzero(
        pc.match_substring_regex(as_bytes(texts), pattern).to_numpy(
            zero_copy_only=False
        )
    ).tolist()


def find_rule_matches(
    texts: pa.Array, decoded_texts: list[str], rules: Mapping[str, DetectionRule]
) -> list[list[tuple[str, re.Match]]]:
    """Return, per text, each rule's leftmost non-overlapping matches that pass validation, by kind and then start."""
    matches: list[list] = [[] for _ in decoded_texts]
    for kind, rule in rules.items():
        for row_idx in prefilter_texts(texts, rule.hint):
            matches[row_idx] += [
                (kind, match)
                for match in rule.pattern.finditer(decoded_texts[row_idx])
                if rule.accepts(match)
            ]
    return matches


def mask_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace spans in the text. Overlapping spans are merged and use the replacement of the earliest, then longest."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda span: (span[0], -span[1])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Filter spans to the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
