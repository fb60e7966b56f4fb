"""Score how strongly terms disclose entities, and test the scores for statistical significance.

A *context* is a distinct text with a count of its ``copies``, and a *group* is a cluster of near-duplicate contexts.
An *occurrence* is an entity or a term in a context. Disclosure is measured over documents, but evidence is counted
over groups, since near-duplicates are not independent observations.

A page may contain thousands of entities and terms, so they are never cross joined. Those with identical context sets
form one equivalence class. Prefix filtering joins classes only in their contexts with the fewest entities, for as
long as the remaining contexts could still meet the threshold and significance level. Co-occurrences are counted only
for the resulting candidate pairs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.tables import store
from quaybook.llm.words import mix64
from quaybook.relational.components import find_component_roots
from quaybook.relational.frames import aggregate, with_columns, null_safe_join
from quaybook.relational.ranking import top

# MinHash LSH with 16 bands of 3 hashes. Texts that share a band and 40% of all hashes are near-duplicates.
_BANDS, _BAND_WIDTH, _NEAR_COPY = 16, 3, 0.4
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, _BANDS * _BAND_WIDTH + 1, dtype=np.uint64)) | 1
).astype(np.uint32)
_PAIR_BATCH_SIZE = 1 << 14

# Size of a context set's bitset in 64-bit words. A bit set only for the term implies a context without the entity.
_BITSET_WORDS = 4
# Contexts with more entities than this are salted across several tasks to limit skew.
_ENTITIES_PER_TASK = 1000
# An entity's baseline co-occurrence rate is the median over this many of the most frequent words that occur with it.
_ORDINARY_WORDS = 9


@dataclass(frozen=True)
class DisclosureCriteria:
    """Criteria for deciding that a term discloses an entity. ``documents`` is the corpus size."""

    documents: int
    threshold: float
    min_groups: int
    significance: float

    def disclosure(self, together: str, with_entity: str = "with_entity") -> str:
        """Return a SQL expression for pointwise mutual information divided by the entity's information content."""
        # Add one to the document count so that an entity present in every document has nonzero information content.
        entity_prob = f"({with_entity} / {self.documents + 1})"
        return (
            f"round(ln({together} / with_term / {entity_prob}) / -ln({entity_prob}), 6)"
        )

    def is_proven(self, together: str, groups: str) -> str:
        """Return a SQL predicate for whether a pair meets the threshold and is significant relative to ``chance``.

        ``together`` and ``groups`` count the documents and groups in which the pair co-occurs. Each group with the
        pair, and each document with only the term, is a trial. The binomial tail uses a Chernoff bound, with a
        Bonferroni correction for the number of terms ``tried``. More co-occurrences never make the predicate false.
        """
        misses = f"(with_term - {together})"
        rate = f"try_divide({groups}, {groups} + {misses})"
        chernoff_exponent = f"{groups} * ln({rate} / chance) + coalesce({misses} * ln(try_divide(1 - {rate}, 1 - chance)), 0)"
        is_significant = f"{rate} > chance AND {chernoff_exponent} >= ln(tried / {self.significance}D)"
        return f"{groups} >= {self.min_groups} AND {is_significant} AND {self.disclosure(together)} >= {self.threshold}"


def sketch(terms: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a text's term bigrams."""
    bigrams = (mix64(mix64(terms[:-1]) + terms[1:]) >> 32).astype(np.uint32)
    signature = np.full(len(_HASH_MULTIPLIERS), 2**32 - 1, np.uint32)
    for start in range(0, len(bigrams), _PAIR_BATCH_SIZE):
        signature = np.minimum(
            signature,
            (
                _HASH_MULTIPLIERS[:, None] * bigrams[start : start + _PAIR_BATCH_SIZE]
            ).min(axis=1),
        )
    return signature.view(np.int32)


def group_near_duplicates(contexts: DataFrame) -> DataFrame:
    """Assign each ``context`` a ``group``, comparing its ``sketch`` only with the first context in each LSH bucket."""
    band_hash = f"xxhash64(at, slice(sketch, at * {_BAND_WIDTH} + 1, {_BAND_WIDTH}))"
    bands = contexts.selectExpr(
        "context",
        f"explode(transform(sequence(0, {_BANDS - 1}), at -> {band_hash})) AS band",
    )
    shared_buckets = aggregate(
        bands, ["band"], leader="min(context)", last="max(context)"
    ).filter("leader < last")
    candidates = (
        null_safe_join(bands, shared_buckets, ["band"], "inner")
        .filter("context <> leader")
        .select("context", "leader")
        .distinct()
    )
    leader_sketches = contexts.selectExpr("context AS leader", "sketch AS leading")
    sketch_pairs = null_safe_join(
        candidates.join(contexts.select("context", "sketch"), "context"),
        leader_sketches,
        ["leader"],
    )
    matching_hashes = "size(filter(sketch, (value, at) -> value = leading[at]))"
    near_duplicates = sketch_pairs.filter(
        f"{matching_hashes} >= {_NEAR_COPY} * size(sketch)"
    )
    roots = find_component_roots(
        near_duplicates.selectExpr("context AS a", "leader AS b")
    )
    grouped = contexts.select("context").join(
        roots.withColumnRenamed("node", "context"), "context", "left"
    )
    return grouped.selectExpr("context", "coalesce(root, context) AS group")


def filter_by_min_support(
    occurrences: DataFrame, name: str, unit: str, min_support: int
) -> DataFrame:
    """Keep rows whose entity or term (column ``name``) has at least ``min_support`` distinct values of ``unit``."""
    frequent = aggregate(occurrences, [name], seen=f"count(DISTINCT {unit})").filter(
        f"seen >= {min_support}"
    )
    return null_safe_join(occurrences, frequent.select(name), [name], "left_semi")


def compute_disclosures(
    mentions: DataFrame,
    held: DataFrame,
    term_counts: DataFrame,
    evidence: DisclosureCriteria,
) -> DataFrame:
    """Return each ``term`` with its highest statistically significant ``disclosure``.

    ``mentions`` and ``held`` contain the ``entity`` and ``term`` occurrences respectively, with ``context``, ``group``
    and ``copies``. ``term_counts`` has each term's document frequency in the whole corpus as ``with_term``.
    """
    entities = _assign_equivalence_classes(
        _aggregate_context_sets(mentions, "entity"), "entity", "with_entity"
    ).filter("entity = class")
    terms = _assign_equivalence_classes(
        _aggregate_context_sets(held, "term")
        .drop("with_term")
        .join(term_counts, "term"),
        "term",
        "with_term",
    )
    representative_terms = terms.filter("term = class").drop("class")
    mentions = store(
        null_safe_join(mentions, entities.drop("class"), ["entity"], "inner")
    )
    held = store(null_safe_join(held, representative_terms, ["term"], "inner"))

    baselines = store(
        _estimate_chance_cooccurrence(
            mentions, held, representative_terms.count(), evidence.documents
        )
    )
    pairs = candidate_pairs(
        null_safe_join(mentions, baselines, ["entity"], "inner"), held, evidence
    ).distinct()
    pair_counts = null_safe_join(
        _count_cooccurrences(
            null_safe_join(held, store(pairs), ["term"], "inner"), mentions
        ),
        baselines,
        ["entity"],
    )
    significant = pair_counts.filter(
        evidence.is_proven("together", "groups")
    ).withColumnRenamed("term", "class")
    max_disclosures = aggregate(
        significant, ["class"], disclosure=f"max({evidence.disclosure('together')})"
    )
    return null_safe_join(terms, max_disclosures, ["class"], "inner").select(
        "term", "disclosure"
    )


def candidate_pairs(
    mentions: DataFrame, held: DataFrame, evidence: DisclosureCriteria
) -> DataFrame:
    """Generate candidate (``entity``, ``term``) pairs by prefix filtering.

    A pair is emitted for each context that could be the first of enough shared contexts to satisfy ``evidence``.
    Contexts are ranked by the logarithm of their entity count and then by hash bucket, so the window over ranks stays
    small even for very common terms.
    """
    size_aggs = {
        "parts": f"ceil(count(*) / {_ENTITIES_PER_TASK})",
        "level": "ceil(log2(count(*)))",
    }
    context_stats = aggregate(mentions, ["context"], **size_aggs)
    context_stats = store(
        with_columns(context_stats, rank="16 * level + pmod(context, 16)")
    )

    def filter_to_prefix(
        occurrences: DataFrame, name: str, condition: str
    ) -> DataFrame:
        ranked = null_safe_join(occurrences, context_stats, ["context"])
        suffix_sum_expr = (
            f"sum(copies) OVER (PARTITION BY {name} ORDER BY rank DESC) AS {name}_rest"
        )
        suffix_sums = aggregate(
            ranked, [name, f"with_{name}", "rank"], copies="sum(copies)"
        ).selectExpr("*", suffix_sum_expr)
        prefix = suffix_sums.filter(
            f"{name}_rest >= {evidence.min_groups} AND {condition}"
        ).drop(f"with_{name}", "copies")
        return null_safe_join(ranked, prefix, [name, "rank"], "inner")

    entities = filter_to_prefix(mentions, "entity", "true").selectExpr(
        "*", "pmod(entity, parts) AS part"
    )
    terms = filter_to_prefix(
        held,
        "term",
        f"{evidence.disclosure('term_rest', 'term_rest')} >= {evidence.threshold}",
    )
    min_misses = " + ".join(
        f"bit_count(term_bits[{word}] & ~entity_bits[{word}])"
        for word in range(_BITSET_WORDS)
    )
    upper_bound = f"least(entity_rest, term_rest, with_term - ({min_misses}))"
    joined = entities.join(
        terms.selectExpr("*", "explode(sequence(0L, parts - 1)) AS part"),
        ["context", "part"],
    )
    return joined.filter(evidence.is_proven(upper_bound, upper_bound)).select(
        "entity", "term"
    )


def _aggregate_context_sets(occurrences: DataFrame, name: str) -> DataFrame:
    """Aggregate each entity or term into a document count, and a 128-bit fingerprint and bitset of its contexts."""
    word_index = f"pmod(shiftright(context, 16), {_BITSET_WORDS})"
    bit_mask = "shiftleft(1L, int(pmod(shiftright(context, 8), 64)))"
    bitset_words = ", ".join(
        f"bit_or(IF({word_index} = {word}, {bit_mask}, 0L))"
        for word in range(_BITSET_WORDS)
    )
    aggs = {f"with_{name}": "sum(copies)", f"{name}_bits": f"array({bitset_words})"}
    return aggregate(
        occurrences,
        [name],
        **aggs,
        high="bit_xor(context)",
        low="bit_xor(xxhash64(context))",
    )


def _assign_equivalence_classes(
    context_sets: DataFrame, name: str, count: str
) -> DataFrame:
    """Add ``class``, the smallest entity or term ID among those with the same context set and count."""
    class_keys = ["high", "low", count]
    return store(
        null_safe_join(
            context_sets,
            aggregate(context_sets, class_keys, **{"class": f"min({name})"}),
            class_keys,
        ).drop("high", "low")
    )


def _count_cooccurrences(candidates: DataFrame, others: DataFrame) -> DataFrame:
    """Count the documents and groups in which each candidate pair co-occurs.

    ``candidates`` has one side's occurrences joined with their candidate partners; ``others`` has the other side's.
    """
    join_keys = ["context", "entity" if "entity" in others.columns else "term"]
    cooccurrences = null_safe_join(
        candidates, others.drop("group", "copies"), join_keys, "inner"
    )
    pair_keys = ["entity", "term", "with_entity", "with_term"]
    return aggregate(
        cooccurrences, pair_keys, together="sum(copies)", groups="count(DISTINCT group)"
    )


def _estimate_chance_cooccurrence(
    mentions: DataFrame, held: DataFrame, terms: int, documents: int
) -> DataFrame:
    """Estimate, per entity, how many of all ``terms`` are ``tried`` and the ``chance`` that an unrelated one co-occurs.

    The chance is the entity's share of the corpus or, if higher, its share of the documents containing the common
    words around it. For example, an address in the footer of every page in one language should not make that
    language's words significant.
    """
    with_term_counts = null_safe_join(
        mentions, aggregate(held, ["context"], terms="count(*)"), ["context"], "inner"
    )
    entity_aggs = {
        "tried": f"least(sum(terms), {terms})",
        "context": "max_by(context, struct(terms, context))",
    }
    entities = store(aggregate(with_term_counts, ["entity"], **entity_aggs))

    longest_context_terms = null_safe_join(
        held, entities.select("context").distinct(), ["context"], "left_semi"
    )
    top_terms = top(
        longest_context_terms,
        _ORDINARY_WORDS,
        [F.desc("with_term"), "term"],
        ["context"],
    ).select("context", "term")
    baseline_pairs = null_safe_join(entities, top_terms, ["context"], "inner").select(
        "entity", "term"
    )
    pair_counts = _count_cooccurrences(
        null_safe_join(mentions, baseline_pairs, ["entity"], "inner"), held
    )
    median_rate = f"get(sort_array(collect_list(together / with_term), false), {_ORDINARY_WORDS // 2})"
    baselines = aggregate(
        pair_counts,
        ["entity"],
        chance=f"greatest(max(with_entity) / {documents + 1}, {median_rate})",
    )
    return baselines.join(entities.drop("context"), "entity")
