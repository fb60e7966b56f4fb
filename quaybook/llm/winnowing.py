"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in DataFrame functions alone.

Every run of ``k`` words is hashed, and of every ``window`` consecutive hashes the smallest is kept with its
position. Two texts that share ``k + window - 1`` words in a row are certain to share a fingerprint, and a shared
run of fewer than ``k`` words never gives one. All of it happens within a row, so nothing is shuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.errors import ConfigError
from quaybook.llm.tables import WORD_PATTERN

NGRAM_SIZE = 5
WINDOW_SIZE = 8


def fingerprint_documents(
    docs: DataFrame,
    k: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
    token: str = WORD_PATTERN,
) -> DataFrame:
    """Add ``fingerprints``, the result of ``winnow`` on each text. Equal texts get equal fingerprints."""
    return docs.withColumn("fingerprints", winnow(F.col("text"), k, window, token))


def winnow(
    text: Column,
    k: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
    token: str = WORD_PATTERN,
) -> Column:
    """The selected ``hash`` and ``position`` (of its first word, from 0) pairs of a text, in order.

    Words are the matches of ``token`` in lower case; pass ``\\S`` to winnow characters. A text of fewer than ``k``
    words is one k-gram, and one of fewer than ``window`` k-grams is one window. A null or blank text has none.
    """
    if not 1 <= k <= 32 or window < 1:
        raise ConfigError("k must be from 1 to 32, and window at least 1")
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(token), 0)
    grams = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _rolling_hashes(hashes, k),
    )
    return _evaluate_once(grams, lambda hashes: _window_minima(hashes, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of the hashes of two texts' fingerprints; 1 if neither has any."""
    shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(shared, F.size(F.array_union(left["hash"], right["hash"]))),
        F.lit(1.0),
    )


def shared_positions(left: Column, right: Column) -> Column:
    """The word positions in the left text of the fingerprints that the right text has too."""
    shared = F.array_intersect(left["hash"], right["hash"])
    return _evaluate_once(
        shared,
        lambda hashes: F.filter(
            left, lambda mark: F.array_contains(hashes, mark["hash"])
        ),
    )["position"]


def format_fingerprints(fingerprints: Column) -> Column:
    """Fingerprints written as ``position:hash``, with the hash in hexadecimal, joined by commas."""
    written = F.transform(
        fingerprints,
        lambda mark: F.concat_ws(":", mark["position"], F.hex(mark["hash"])),
    )
    return F.array_join(written, ",")


def _rolling_hashes(words: Column, k: int) -> Column:
    """The shift-and-xor polynomial of each ``k`` word hashes. Array functions cannot carry a value from one
    position to the next, so the hash is rolled over its own ``k`` words, which gives the same number.
    """

    def gram(first: Column, position: Column) -> Column:
        following = (
            F.coalesce(F.get(words, position + step), F.lit(0)) for step in range(1, k)
        )
        return reduce(
            lambda rolled, word: F.shiftleft(rolled, 1).bitwiseXOR(word),
            following,
            first,
        )

    return F.transform(_window_start_values(words, k), gram)


def _window_minima(hashes: Column, window: int) -> Column:
    def smallest(first: Column, start: Column) -> Column:
        return (
            F.least(first, *(F.get(hashes, start + step) for step in range(1, window)))
            if window > 1
            else first
        )

    def rightmost(minimum: Column, start: Column) -> Column:
        later = (start + step for step in range(window - 1, 0, -1))
        return F.coalesce(
            *(
                F.when(F.get(hashes, position) == minimum, position)
                for position in later
            ),
            start
        )

    positions = F.array_distinct(
        F.transform(
            F.transform(_window_start_values(hashes, window), smallest), rightmost
        )
    )
    return F.transform(
        positions,
        lambda at: F.struct(F.get(hashes, at).alias("hash"), at.alias("position")),
    )


def _window_start_values(values: Column, width: int) -> Column:
    """The values at which a run of ``width`` starts; the first one alone if the array is shorter."""
    return F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(1)))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once a row, although ``use`` refers to it for every element of an array."""
    return F.transform(F.array(value), use)[0]
