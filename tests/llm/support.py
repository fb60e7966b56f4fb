"""Helpers for building small synthetic test corpora."""

import random
from math import inf, nan

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo du fa ge pi lo zu an er in".split()
INVALID_VECTORS = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf]]


def words(seed, count, syllables=SYLLABLES):
    """Generate random synthetic words. Shorter words repeat more often."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count, syllables=SYLLABLES):
    return " ".join(words(seed, count, syllables))


def replace_words(text, seed, num_replacements):
    """Replace up to ``num_replacements`` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_replacements):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(40)}"
    return " ".join(tokens)


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "xx", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def make_embeddings(spark, vectors, element_type="float"):
    """Build an embeddings DataFrame from vectors (assigned IDs from 0) or ``(vec_id, vector)`` pairs."""
    pairs = [
        vector if isinstance(vector, tuple) else (i, vector)
        for i, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(
        pairs, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


def with_clashing_columns(df, names):
    return df.select("*", *(F.lit("mine").alias(name) for name in names.split()))
