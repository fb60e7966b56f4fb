"""Detect verbatim or paraphrased benchmark items in a corpus.

Items and documents are split into passages and embedded in the same latent semantic space (see ``latent``). Each pair
of adjacent document passages is compared with the item passages by cosine similarity. That can miss an item shorter
than a passage, or a short quote from a long item, so these are also searched for with sliding windows of their own
size. Each hit is verified by checking the surrounding text for the item's words in order (longest common subsequence)
and for the item's answer.

Scripts without spaces are tokenized into character n-grams, which count as words.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quaybook.llm.batches import (
    sizes_to_offsets,
    positions_within_runs,
    run_start_mask,
    split_text_batches,
)
from quaybook.llm.latent import (
    PASSAGE_WORDS,
    RANK,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
)
from quaybook.llm.tables import (
    join_null_safe,
    document_key_columns,
    select_keyed_texts,
    store,
    temp_column_name,
)
from quaybook.llm.words import TokenBatch, mix64, tokenize_with_char_ngrams

SHARD_BYTES = 4 << 20

_TILE_PASSAGES = 100_000
_SIMILARITY_CELLS = 1 << 21
# For an item without an answer, this fraction of its terms' squared IDF weight must match instead.
_RARE_TERM_SHARE = 0.45
# Term frequency is floored at one in a thousand passages, so small and large corpora behave alike.
# An item is distinctive if its terms are jointly as rare as two terms at that floor.
_MIN_TERM_FREQUENCY = 1e-3
_DISTINCTIVENESS_THRESHOLD = -2 * log(_MIN_TERM_FREQUENCY) - 1e-9
_PROJECTION_SCALE = 2**40
_FILTER_SLOTS = 1 << 18
_SLOTS_PER_NGRAM = 16

_EVIDENCE_FIELDS = {
    "item_id": pa.int64(),
    "start_word": pa.int64(),
    "end_word": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
    "rare_share": pa.float64(),
}
# A match that counts only if its item is distinctive also carries its number of ``copies`` and, for each of the
# item's terms, the occurrence counts in the corpus and in the item.
_MATCH_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        **_EVIDENCE_FIELDS,
        "item": pa.int64(),
        "copies": pa.int64(),
        "terms": pa.list_(
            pa.struct({"in_corpus": pa.float64(), "in_item": pa.int64()})
        ),
    }
)

# (text index, item index, approximate start of the item in the text, cosine similarity, whether it is an exact quote)
Hit = tuple[int, int, int, float, bool]


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    A document passage that contains ``min_share`` of an item passage has a cosine similarity of roughly that fraction
    times the ratio of their vector norms. It is a candidate at or above that similarity, but never below
    ``min_cosine``, which is scaled down for items shorter than a passage. A leak requires ``sure_overlap`` of the
    item's words in order, or ``paraphrase_overlap`` of them plus the item's answer.

    Fewer than ``min_words`` words can match in order by chance. They count as a leak only if they are a contiguous
    match of the whole item, and either its answer is nearby or the item is distinctive: its two or more terms would
    co-occur by chance in one passage in a million. This estimate excludes the item's own copies from the corpus, so
    it does not depend on how often the item has leaked.

    A contiguous quote of ``quote_words`` words is a leak regardless of the item's length. If the item has an answer,
    the answer must be nearby, since questions often share their instructions.
    """

    min_cosine: float = 0.35
    min_share: float = 0.55
    sure_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    min_words: int = 8
    quote_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = RANK,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with the evidence for each matched item, by ``item_id``.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``. ``has_answer`` is true if the
    answer's words appear contiguously near the match. For an item without an answer, about half of its term weight
    must be present instead (``rare_share``), since paraphrases preserve rare terms. Case and punctuation are ignored.

    Null or blank documents and items never match, and duplicate items count once. The documents are scanned four
    times, regardless of benchmark size. A benchmark with up to ``shard_bytes`` of text is sent to every task. A larger
    one stays distributed and is split into shards of about that size, which are joined with tiles of the corpus.
    """
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id",
        "string(text) AS text",
        f"string({answer_expr}) AS answer",
    )
    items = store(
        items.distinct().withColumn("item", F.xxhash64(F.to_json(F.struct("*"))))
    )
    space = fit_latent_space(
        docs, items.withColumnRenamed("item_id", "doc_id"), rank
    ).evened()
    matches = store(
        _search_benchmark_shards(
            select_keyed_texts(docs), items, space, thresholds, shard_bytes
        )
    )

    key_col = temp_column_name()
    leaks_col = temp_column_name()
    evidence = F.sort_array(F.collect_set(F.struct(*_EVIDENCE_FIELDS))).alias(leaks_col)
    leaks_by_doc = store(
        _filter_significant_matches(matches, space.corpus_passages)
        .groupBy("doc", "variant")
        .agg(evidence)
    )
    # Precompute the join keys as a column so the text can be pruned from the join unless the caller uses it.
    keyed_docs = docs.withColumn(
        key_col,
        F.struct(
            *(value.alias(name) for name, value in document_key_columns().items())
        ),
    )
    joined = join_null_safe(
        keyed_docs,
        leaks_by_doc,
        doc=F.col(key_col)["doc"],
        variant=F.col(key_col)["variant"],
    )
    output_columns = {
        "leaks": F.coalesce(leaks_col, F.array()),
        "contaminated": F.col(leaks_col).isNotNull(),
    }
    return joined.withColumns(output_columns).drop(key_col, leaks_col)


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, bit-parallel over the words of ``left`` (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word_mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def _search_benchmark_shards(
    texts: DataFrame,
    items: DataFrame,
    space: LatentSpace,
    thresholds: LeakThresholds,
    shard_bytes: int,
) -> DataFrame:
    """Search all texts for all items and return the matches as ``_MATCH_SCHEMA`` rows."""
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 1)
        ).first()[0]
        or 0
    )
    num_shards = ceil(total_bytes / shard_bytes)
    schema = from_arrow_schema(_MATCH_SCHEMA)
    if num_shards <= 1:
        items_table = items.toArrow()
        counted_texts = texts.withColumn("rows", F.lit(1))
        return counted_texts.mapInArrow(
            lambda batches: _BenchmarkShardIndex(items_table, space, thresholds).search(
                batches
            ),
            schema,
        )

    def search_tile(tile: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _BenchmarkShardIndex(shard, space, thresholds).search(tile.to_batches()),
            _MATCH_SCHEMA,
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_tiles = ceil(
        max(space.corpus_passages / _TILE_PASSAGES, parallelism / num_shards)
    )
    distinct_texts = (
        texts.where("text <> ''")
        .groupBy(*texts.columns)
        .agg(F.count("*").alias("rows"))
    )
    tiled = distinct_texts.select(
        "*",
        F.pmod(F.xxhash64(*document_key_columns()), num_tiles).alias("tile"),
        explode_range(num_shards).alias("shard"),
    )
    sharded = items.withColumn("shard", F.pmod("item", num_shards)).withColumn(
        "tile", explode_range(num_tiles)
    )
    return (
        tiled.groupBy("tile", "shard")
        .cogroup(sharded.groupBy("tile", "shard"))
        .applyInArrow(search_tile, schema)
    )


def _filter_significant_matches(matches: DataFrame, corpus_passages: int) -> DataFrame:
    """Drop matches of short items whose terms are common even after excluding all copies of the item."""

    def add_surprisal(acc: Column, term: Column) -> Column:
        background_freq = (
            term["in_corpus"] - term["in_item"] * F.col("all_copies")
        ) / max(1, corpus_passages)
        return acc - F.log(
            F.least(F.greatest(background_freq, F.lit(_MIN_TERM_FREQUENCY)), F.lit(1.0))
        )

    unconfirmed = matches.where("terms IS NOT NULL")
    copy_counts = unconfirmed.groupBy("item", "terms").agg(
        F.sum("copies").alias("all_copies")
    )
    distinctive_items = copy_counts.where(
        F.aggregate("terms", F.lit(0.0), add_surprisal) >= _DISTINCTIVENESS_THRESHOLD
    ).select("item")
    return matches.where("terms IS NULL").unionByName(
        join_null_safe(unconfirmed, distinctive_items, "inner", item=F.col("item"))
    )


class _NgramIndex:
    """Index of each item's distinct n-grams of ``length`` words, with their ``items`` and ``offsets`` within them."""

    def __init__(self, words: TokenBatch, length: int):
        self.length = length
        self._weights = mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
        counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
        items = np.repeat(np.arange(len(counts)), counts)
        offsets = positions_within_runs(counts)
        digests = self._digests_at(words.hashes, words.bounds[items] + offsets)
        order = np.lexsort((offsets, items, digests))
        order = order[run_start_mask(digests[order]) | run_start_mask(items[order])]
        self.items = items[order]
        self.offsets = offsets[order]
        self._digests = digests[order]

    def quoted(
        self, words: TokenBatch, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, start, item, offset) for windows that match an n-gram, keeping only the first of a long quote."""
        texts = words.bounds.searchsorted(starts, "right") - 1
        digests = self._digests_at(words.hashes, starts)
        lows, highs = (
            self._digests.searchsorted(digests, side) for side in ("left", "right")
        )
        counts = (highs - lows) * (starts + self.length <= words.bounds[texts + 1])
        windows = np.repeat(np.arange(len(starts)), counts)
        ngrams = np.repeat(lows, counts) + positions_within_runs(counts)
        match_keys = self.items[ngrams] * len(words.hashes) + starts[windows]
        matches = (
            texts[windows],
            starts[windows],
            self.items[ngrams],
            self.offsets[ngrams],
        )
        is_first = ~np.isin(match_keys - 1, match_keys)
        return zip(*(values[is_first].tolist() for values in matches))

    def _digests_at(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sum(
            hashes[starts + offset] * weight
            for offset, weight in enumerate(self._weights)
        )


class _BenchmarkShardIndex:
    """Search index over one shard of the benchmark."""

    def __init__(self, items: pa.Table, space: LatentSpace, thresholds: LeakThresholds):
        self.space = space
        self.rules = thresholds
        self.ids = items.select(["item_id", "item"]).to_pylist()
        words, answers = (
            tokenize_with_char_ngrams(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        term_ids = space.vocabulary.numbers(words.hashes)
        lengths = np.diff(words.bounds)
        self.words = np.split(words.hashes, words.bounds[1:-1])
        self.numbers = np.split(term_ids, words.bounds[1:-1])
        self.answers = [
            answer.tobytes()
            for answer in np.split(answers.hashes, answers.bounds[1:-1])
        ]

        passages = split_passages(term_ids, words.bounds)
        self.passages = Passages(
            *(
                values[lengths[passages.owners] >= thresholds.min_words]
                for values in passages
            )
        )
        vectors = space.embed(self.passages)
        self.norms = np.maximum(np.linalg.norm(vectors, axis=1), np.float32(1e-6))
        self.probes = np.ascontiguousarray(vectors.T / self.norms**2)
        self.min_cosines = thresholds.min_cosine * np.sqrt(
            np.minimum(lengths / PASSAGE_WORDS, 1)[self.passages.owners]
        )

        direction = np.random.default_rng(0).standard_normal(
            space.term_vectors.shape[1]
        )
        self.projections = (space.term_vectors @ direction * _PROJECTION_SCALE).astype(
            np.int64
        )
        self.short_items: dict[int, dict[int, list[int]]] = {}
        self.is_sought = np.zeros(_FILTER_SLOTS, bool)
        for item in np.flatnonzero(
            (lengths > 0) & (lengths < max(PASSAGE_WORDS, thresholds.min_words))
        ).tolist():
            prefix = self.numbers[item][: thresholds.min_words]
            projection = int(self.projections[prefix].sum())
            self.short_items.setdefault(len(prefix), {}).setdefault(
                projection, []
            ).append(item)
            self.is_sought[projection % _FILTER_SLOTS] = True

        self.runs = _NgramIndex(
            words, max(thresholds.quote_words, thresholds.min_words)
        )
        prefix_sums = sizes_to_offsets(self.projections[term_ids])
        ngram_starts = words.bounds[self.runs.items] + self.runs.offsets
        self.is_run = np.zeros(
            max(_FILTER_SLOTS, _SLOTS_PER_NGRAM << len(ngram_starts).bit_length()), bool
        )
        self.is_run[
            (prefix_sums[ngram_starts + self.runs.length] - prefix_sums[ngram_starts])
            % len(self.is_run)
        ] = True

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best match for each (text, item) pair. ``rows`` is the number of input rows a text represents."""
        for batch in filter(len, batches):
            matches = [
                leak
                for texts in split_text_batches([batch])
                for leak in self._leaks(texts)
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    def _leaks(self, texts: pa.RecordBatch) -> Iterator[dict]:
        words = tokenize_with_char_ngrams(texts["text"])
        term_ids = self.space.vocabulary.numbers(words.hashes)
        bounds = words.bounds.tolist()
        best_leaks, copies = {}, Counter()
        prefix_sums = sizes_to_offsets(self.projections[term_ids])
        window_hits = chain(
            self._equal_windows(term_ids, words.bounds, prefix_sums),
            self._quotes(term_ids, words, prefix_sums),
        )
        for text, item, start, cosine, is_quoted in chain(
            self._near_passages(term_ids, words.bounds), window_hits
        ):
            if leak := self._checked(
                item,
                start,
                cosine,
                is_quoted,
                words.hashes[bounds[text] : bounds[text + 1]],
            ):
                best_leaks[text, item] = max(
                    best_leaks.get((text, item), leak),
                    leak,
                    key=lambda x: (x["overlap"], x["cosine"]),
                )
                copies[text, item] += 1
        for (text, item), leak in best_leaks.items():
            doc, variant, row_count = (
                texts[name][text].as_py() for name in ("doc", "variant", "rows")
            )
            yield {
                "doc": doc,
                "variant": variant,
                **self.ids[item],
                **leak,
                "copies": row_count * copies[text, item],
            }

    def _near_passages(self, term_ids: np.ndarray, bounds: np.ndarray) -> Iterator[Hit]:
        """Yield a hit for each pair of adjacent passages that is similar to an item passage."""
        passages = split_passages(term_ids, bounds)
        windows = self.space.embed(passages)
        windows[:-1] += (
            windows[1:] * (passages.owners[1:] == passages.owners[:-1])[:, None]
        )
        window_norms = np.sqrt(np.vecdot(windows, windows))
        batch_size = _SIMILARITY_CELLS // (len(self.norms) + 1) + 1
        for offset in range(0, len(windows), batch_size):
            shares = windows[offset : offset + batch_size] @ self.probes
            rows, cols = np.divmod(
                np.flatnonzero(shares >= self.rules.min_share), len(self.norms)
            )
            cosines = (
                shares[rows, cols] * self.norms[cols] / window_norms[offset + rows]
            )
            starts = passages.firsts[offset + rows] - self.passages.firsts[cols]
            texts = passages.owners[offset + rows]
            items = self.passages.owners[cols]
            hits = (texts, items, starts, cosines, np.zeros_like(rows, bool))
            yield from zip(
                *(values[cosines >= self.min_cosines[cols]].tolist() for values in hits)
            )

    def _equal_windows(
        self, term_ids: np.ndarray, bounds: np.ndarray, prefix_sums: np.ndarray
    ) -> Iterator[Hit]:
        """Yield a hit for each window whose vector equals that of a short item's prefix.

        Equal vectors have equal projections in any direction, so windows are prefiltered on one random projection
        using integer prefix sums. Cosine similarity is computed only where the projections match.
        """
        for length, items_by_projection in self.short_items.items():
            projections = prefix_sums[length:] - prefix_sums[:-length]
            starts = np.flatnonzero(self.is_sought[projections & (_FILTER_SLOTS - 1)])
            for start, text in zip(
                starts.tolist(), (bounds.searchsorted(starts, "right") - 1).tolist()
            ):
                for item in items_by_projection.get(projections[start], ()):
                    cosine = self._cosine(term_ids[start:], self.numbers[item], length)
                    yield text, item, start - int(bounds[text]), cosine, False

    def _quotes(
        self, term_ids: np.ndarray, words: TokenBatch, prefix_sums: np.ndarray
    ) -> Iterator[Hit]:
        """Yield hits for windows that match an item n-gram in both vector and word order."""
        length = self.runs.length
        starts = np.flatnonzero(
            self.is_run[
                (prefix_sums[length:] - prefix_sums[:-length]) & (len(self.is_run) - 1)
            ]
        )
        for text, start, item, offset in self.runs.quoted(words, starts):
            cosine = self._cosine(term_ids[start:], self.numbers[item][offset:], length)
            yield text, item, start - int(words.bounds[text]) - offset, cosine, True

    def _cosine(self, left: np.ndarray, right: np.ndarray, length: int) -> float:
        left_vec, right_vec = (
            self.space.term_vectors[term_ids[:length]].sum(axis=0)
            for term_ids in (left, right)
        )
        return float(
            left_vec
            @ right_vec
            / max(np.linalg.norm(left_vec) * np.linalg.norm(right_vec), 1e-12)
        )

    def _checked(
        self, item: int, start: int, cosine: float, is_quoted: bool, hashes: np.ndarray
    ) -> dict | None:
        words = self.words[item].tolist()
        thresholds = self.rules
        answer = self.answers[item]
        is_short = len(words) < thresholds.min_words
        if is_short and hashes[start : start + len(words)].tolist() != words:
            return None
        padding = len(words) // 2 + PASSAGE_WORDS // 2 + len(answer) // hashes.itemsize
        start, end = max(0, start - padding), min(
            len(hashes), start + len(words) + PASSAGE_WORDS + padding
        )
        context = hashes[start:end].tolist()
        lcs_len = lcs_length(words, context)
        if not is_quoted and lcs_len < max(
            thresholds.paraphrase_overlap * len(words),
            min(len(words), thresholds.min_words),
        ):
            return None
        has_answer = bool(answer) and answer in hashes[start:end].tobytes()
        weights = dict(zip(words, (self.space.idf[self.numbers[item]] ** 2).tolist()))
        rare_share = sum(weights[word] for word in weights.keys() & context) / sum(
            weights.values()
        )
        is_corroborated = (
            has_answer if answer else is_quoted or rare_share >= _RARE_TERM_SHARE
        )
        if lcs_len < thresholds.sure_overlap * len(words) and not is_corroborated:
            return None
        terms_to_check = (
            Counter(self.numbers[item].tolist()) if is_short and not has_answer else {}
        )
        return {
            "start_word": start,
            "end_word": end,
            "cosine": round(min(cosine, 1.0), 3),
            "overlap": lcs_len / len(words),
            "has_answer": has_answer,
            "rare_share": round(rare_share, 3),
            "terms": [
                (self.space.occurrences[term], count)
                for term, count in terms_to_check.items()
            ]
            or None,
        }
