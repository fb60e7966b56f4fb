"""Redact personal data (PII) and the terms that could re-identify it.

The *protected entities* are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus, plus
any names supplied by the caller. Masking them is not enough if a nickname or street always co-occurs with them.
Following Sánchez and Batet ("C-sanitized", 2016), a term's *disclosure* of an entity is their pointwise mutual
information divided by the entity's information content: 0 if they are independent, 1 if the term occurs only with it.
All probabilities are relative document frequencies; the ``disclosure`` module computes them and tests significance.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.batches import (
    decode_texts,
    sorted_distinct,
    split_text_batches,
    with_computed_columns,
)
from quaybook.llm.disclosure import (
    DisclosureCriteria,
    compute_disclosures,
    group_near_duplicates,
    filter_by_min_support,
    sketch,
)
from quaybook.llm.spans import DetectionRule, mask_spans, find_rule_matches
from quaybook.llm.tables import (
    join_null_safe,
    document_key_columns,
    select_keyed_texts,
    store,
    temp_column_name,
)
from quaybook.llm.words import tokenize_with_offsets, terms
from quaybook.relational.frames import null_safe_join

GENERALISED, REMOVED = "generalised", "removed"
MAX_BROADCAST_TERMS = 500_000

_RESULT_SCHEMA = "personal_data array<struct<kind: string, start: long, end: long, disclosure: double>>, sanitised string"


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_digits = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


# Detection rules for protected entities. Runs that cannot start a match are skipped whole to keep matching linear.
PII_RULES = {
    "email": DetectionRule(
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda m: bool(m[1]),
        "@",
    ),
    "ip": DetectionRule(
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4_address,
        r"[0-9]\.[0-9]",
    ),
    "card": DetectionRule(
        re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
        _is_card_number,
        r"(?:[0-9][\x20-]?){13}",
    ),
    "phone": DetectionRule(
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
        r"\+[0-9]",
    ),
}


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the disclosure thresholds for terms.

    Co-occurrence is counted per document. A term must co-occur with an entity in at least ``min_contexts`` unrelated
    documents, so duplicates and near-duplicates add no evidence. More frequent entities require more support, which
    keeps the probability of flagging any unrelated term for an entity below ``significance``. At or above
    ``generalise_at``, a term is replaced by its entry in ``broader`` (keyed by lower-case term), falling back to its
    class: number, name or term. At or above ``remove_at``, it is removed.
    """

    names: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    min_contexts: int = 3
    generalise_at: float = 0.9
    remove_at: float = 0.99
    significance: float = 0.01

    def rules(self) -> dict[str, DetectionRule]:
        """Return ``PII_RULES``, plus a case-insensitive, whole-word ``name`` rule if any names are configured."""
        names_pattern = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        name_rule = DetectionRule(
            re.compile(rf"(?<!\w)(?:{names_pattern})(?!\w)", re.IGNORECASE), bool, ""
        )
        return PII_RULES | ({"name": name_rule} if names_pattern else {})


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each hashed ``term`` whose maximum ``disclosure`` of any entity reaches the policy's lower threshold."""
    entity_docs = store(_find_docs_with_entities(docs, policy))
    min_support = policy.min_contexts
    mentions = entity_docs.select("context", F.explode("entities").alias("entity"))
    mentions = mentions.groupBy("context", "entity").agg(F.count("*").alias("copies"))
    mentions = store(filter_by_min_support(mentions, "entity", "context", min_support))
    texts = (
        null_safe_join(
            entity_docs, mentions.select("context"), ["context"], "left_semi"
        )
        .select("context", "text")
        .distinct()
    )
    contexts = store(_with_terms_and_sketch(texts, policy))
    mentions = store(
        filter_by_min_support(
            null_safe_join(mentions, group_near_duplicates(contexts), ["context"]),
            "entity",
            "group",
            min_support,
        )
    )
    if mentions.isEmpty():
        return docs.sparkSession.range(0).selectExpr("id AS term", "0D AS disclosure")

    context_terms = contexts.join(mentions.drop("entity").distinct(), "context")
    context_terms = context_terms.select(
        "context", "group", "copies", F.explode("terms").alias("term")
    )
    context_terms = store(
        filter_by_min_support(context_terms, "term", "group", min_support)
    )
    criteria = DisclosureCriteria(
        docs.count(),
        min(policy.generalise_at, policy.remove_at),
        min_support,
        policy.significance,
    )
    return compute_disclosures(
        mentions,
        context_terms,
        store(
            _count_document_frequencies(docs, context_terms.select("term").distinct())
        ),
        criteria,
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``personal_data``, the detected spans ordered by kind and then start, and ``sanitised``, the redacted text.

    The kinds are those of ``SanitisationPolicy.rules``, masked as ``[EMAIL]`` and so on, followed by ``generalised``
    and ``removed`` for disclosing terms. Disclosing terms are redacted in every document, even where their entity is
    absent. Spans of different kinds may overlap. A null text has no spans and stays null. Duplicate rows count as
    separate documents.
    """
    rules = policy.rules()
    disclosures_col = temp_column_name()

    def sanitise_batch(texts: pa.Array, disclosing_terms: pa.Array) -> list[tuple]:
        strings, results = decode_texts(texts), []
        findings = zip(
            strings,
            find_rule_matches(texts, strings, rules),
            disclosing_terms.to_pylist(),
        )
        for row_idx, (text, rule_matches, disclosures) in enumerate(findings):
            spans = [(kind, *match.span(), 1.0) for kind, match in rule_matches]
            if disclosures:
                spans += _find_risky_term_spans(
                    text,
                    rule_matches,
                    {entry["term"]: entry["disclosure"] for entry in disclosures},
                    policy,
                )
            replacements = (
                (start, end, _get_replacement(kind, text[start:end], policy))
                for kind, start, end, _ in spans
            )
            results.append(
                (
                    spans,
                    mask_spans(text, replacements) if texts[row_idx].is_valid else None,
                )
            )
        return results

    occurrences = _find_term_occurrences(docs, find_disclosing_terms(docs, policy))
    terms_by_doc = occurrences.groupBy("doc", "variant").agg(
        F.collect_set(F.struct("term", "disclosure")).alias(disclosures_col)
    )
    terms_by_doc = store(terms_by_doc)
    entries = terms_by_doc.agg(F.sum(F.size(disclosures_col))).first()[0] or 0
    docs_with_terms = join_null_safe(
        docs, _broadcast_if_small(terms_by_doc, entries), **document_key_columns()
    )
    return with_computed_columns(
        docs_with_terms,
        sanitise_batch,
        _RESULT_SCHEMA,
        "text",
        disclosures_col,
        size=1 << 21,
    ).drop(disclosures_col)


def _find_docs_with_entities(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``text``, its hash (``context``) and distinct hashed ``entities`` for each document containing an entity."""
    rules = policy.rules()
    row_type = pa.struct({"text": pa.string(), "entities": pa.list_(pa.string())})

    def normalise_entity(kind: str, match: re.Match) -> str:
        return f"{kind}:{_extract_digits(match) if kind in ('card', 'phone') else match[0].lower()}"

    def extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            strings = decode_texts(rows["text"])
            text_matches = zip(strings, find_rule_matches(rows["text"], strings, rules))
            records = [
                (
                    text,
                    list(
                        {normalise_entity(*rule_match) for rule_match in rule_matches}
                    ),
                )
                for text, rule_matches in text_matches
                if rule_matches
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, row_type))

    texts = docs.select(F.col("text").cast("string").alias("text"))
    entity_docs = texts.mapInArrow(
        extract_entities, "text string, entities array<string>"
    )
    entity_hashes = F.transform("entities", lambda entity: F.xxhash64(entity))
    return entity_docs.withColumns(
        {"entities": entity_hashes, "context": F.xxhash64("text")}
    )


def _with_terms_and_sketch(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Replace ``text`` with its distinct non-entity ``terms`` and a ``sketch`` of the full text."""
    rules = policy.rules()

    def compute_terms_and_sketch(text_batch: pa.Array) -> list[tuple]:
        strings = decode_texts(text_batch)
        tokens = terms(text_batch)
        rows = zip(
            strings,
            find_rule_matches(text_batch, strings, rules),
            np.split(tokens.hashes, tokens.bounds[1:-1]),
        )
        return [
            (
                sorted_distinct(_extract_non_entity_terms(text, rule_matches)[0]),
                sketch(hashes),
            )
            for text, rule_matches, hashes in rows
        ]

    return with_computed_columns(
        texts, compute_terms_and_sketch, "terms array<long>, sketch array<int>", "text"
    ).drop("text")


def _count_document_frequencies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the document frequency (``with_term``) of each ``term`` in ``wanted``, pre-aggregating per batch."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_sets = [
                term_set
                for rows in split_text_batches([batch])
                for term_set in _build_term_sets(rows["text"])
            ]
            unique_terms, doc_counts = np.unique(
                np.concatenate(term_sets), return_counts=True
            )
            yield pa.record_batch({"term": unique_terms, "documents": doc_counts})

    partial_counts = (
        select_keyed_texts(docs)
        .select("text")
        .mapInArrow(count_terms, "term long, documents long")
    )
    return (
        _join_on_terms(partial_counts, wanted)
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )


def _find_term_occurrences(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return each row of ``wanted`` once per document that contains its ``term``."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            term_sets = _build_term_sets(rows["text"])
            doc_keys = rows.drop_columns("text").take(
                np.repeat(
                    np.arange(len(rows)), [len(term_set) for term_set in term_sets]
                )
            )
            yield doc_keys.append_column("term", pa.array(np.concatenate(term_sets)))

    return _join_on_terms(
        select_keyed_texts(docs).mapInArrow(
            explode_terms, "doc long, variant long, term long"
        ),
        wanted,
    )


def _build_term_sets(texts: pa.Array) -> list[np.ndarray]:
    tokens = terms(texts)
    return [
        sorted_distinct(hashes)
        for hashes in np.split(tokens.hashes.view(np.int64), tokens.bounds[1:-1])
    ]


def _join_on_terms(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    wanted = store(wanted)
    entries = wanted.count()
    return (rows if entries else rows.limit(0)).join(
        _broadcast_if_small(wanted, entries), "term"
    )


def _broadcast_if_small(df: DataFrame, entries: int) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Larger tables use a shuffle join, with the same result."""
    return F.broadcast(df) if entries <= MAX_BROADCAST_TERMS else df


def _extract_non_entity_terms(
    text: str, rule_matches: Iterable[tuple[str, re.Match]]
) -> tuple[np.ndarray, ...]:
    """Return the hashes, start offsets and end offsets of the terms that do not overlap an entity."""
    tokens = tokenize_with_offsets(text)
    is_non_entity = np.ones(len(tokens.hashes), bool)
    for _, match in rule_matches:
        is_non_entity[
            tokens.ends.searchsorted(
                match.start(), "right"
            ) : tokens.starts.searchsorted(match.end())
        ] = False
    return (
        tokens.hashes.view(np.int64)[is_non_entity],
        tokens.starts[is_non_entity],
        tokens.ends[is_non_entity],
    )


def _find_risky_term_spans(
    text: str,
    rule_matches: list[tuple[str, re.Match]],
    disclosure_by_term: dict[int, float],
    policy: SanitisationPolicy,
) -> list[tuple]:
    term_spans = zip(
        *(values.tolist() for values in _extract_non_entity_terms(text, rule_matches))
    )
    return sorted(
        (
            REMOVED if disclosure_by_term[term] >= policy.remove_at else GENERALISED,
            start,
            end,
            disclosure_by_term[term],
        )
        for term, start, end in term_spans
        if term in disclosure_by_term
    )


def _get_replacement(kind: str, matched_text: str, policy: SanitisationPolicy) -> str:
    if kind != GENERALISED:
        return "" if kind == REMOVED else f"[{kind.upper()}]"
    placeholder = (
        "[NUMBER]"
        if matched_text.isdigit()
        else "[NAME]" if matched_text[0].isupper() else "[TERM]"
    )
    return policy.broader.get(matched_text.lower(), placeholder)
