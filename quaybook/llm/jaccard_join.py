"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Count shingles across the corpus and sort each document's shingles rarest first. Prune documents that have too
   many unique shingles to match anything, and deduplicate the remaining shingle sets into one node each.
2. Index each node's prefix: rare shingles individually, frequent ones in pairs and very frequent ones in triples,
   extending the prefix to compensate (Wang et al., "Local Similarity Search for Unstructured Text", 2016).
   Nodes that meet the similarity threshold are guaranteed to share a signature.
3. Group the nodes that share a signature under the smallest node id, and verify each candidate group in tiles of
   bounded size. Candidate pairs are never materialised as rows.
4. Large groups whose members share a template, but are not similar enough to match outright, are split further
   before verification; see ``crowds``.

Shingles are compared by their 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from hashlib import blake2b
from itertools import combinations, pairwise
from math import ceil, isqrt
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quaybook.errors import ConfigError
from quaybook.llm.batches import sizes_to_offsets, slice_by_bytes, sorted_distinct
from quaybook.llm.counting import FrequencyLevelLookup, map_with_frequencies
from quaybook.llm.crowds import split_candidate_groups
from quaybook.llm.tables import (
    join_null_safe,
    document_key_columns,
    select_keyed_texts,
    store,
)
from quaybook.llm.words import mix64, tokenize_whitespace
from quaybook.relational.components import find_component_roots
from quaybook.relational.frames import null_safe_join

# Shingles in over 2**5 documents are indexed in pairs, and those in over 2**10 in triples.
CLASS_LEVELS = (5, 10)
TILE_SHINGLES = 300_000

# Per-node overhead added to its shingle count when sizing tiles. This bounds the size of a tile's overlap matrix.
_NODE_WEIGHT = 300
# Number of members at which a tile justifies a separate UDF call.
_SMALL_TILE = 64
_MATRIX_CELLS = 1 << 22
_DOCUMENTS_PER_FILE = 20_000

_PROFILE_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "levels": pa.binary(),
    }
)

EdgeSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct n-grams of
    ``shingle_words`` words; a shorter text is a single shingle, and a null or blank text has no shingles and
    matches nothing. Rows with the same id and text are one document. Null ids sort last, and rows with the same
    id but different text are separate documents. ``class_levels`` and ``tile_shingles`` affect only speed and
    memory use. The constructor eagerly runs the indexing jobs.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        class_levels: tuple[int, ...] = CLASS_LEVELS,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if shingle_words < 1 or not 0.001 <= threshold <= 1:
            raise ConfigError(
                "shingle_words must be at least 1, and threshold from 0.001 to 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_shingles = tile_shingles
        self._profiles = store(_profiles(docs, shingle_words, self._threshold))
        self._files = self._profiles.count() // _DOCUMENTS_PER_FILE + 1
        shingle_sets = self._profiles.where("shared IS NOT NULL").select(
            "digest", "size", "shared", "levels"
        )
        self._nodes = store(
            shingle_sets.dropDuplicates(["digest"]).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        self._members = self._store_ids(
            _build_candidate_groups(self._nodes, self._threshold, class_levels)
        )

    def components(self) -> DataFrame:
        """Return all rows with ``n_shingles`` and ``component_id``, the smallest id in their connected component."""
        assignments = self._with_first().select(
            "doc",
            "variant",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
        )
        return join_null_safe(self._docs, assignments, **document_key_columns())

    def representatives(self) -> DataFrame:
        """Return the input row with the smallest id from each connected component, unchanged."""
        representative_keys = (
            self._with_first()
            .where("doc = first.doc AND variant = first.variant")
            .select("doc", "variant")
        )
        keyed = select_keyed_texts(self._docs, F.struct("*").alias("row")).drop("text")
        dedup_window = Window.partitionBy("doc", "variant").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        # Spark drops duplicate rows within each task before the shuffle, and the join reuses that shuffle.
        deduplicated = keyed.withColumn(
            "turn", F.row_number().over(dedup_window)
        ).where("turn = 1")
        return deduplicated.join(
            self._store_ids(representative_keys), ["doc", "variant"], "left_semi"
        ).select("row.*")

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with ``class_id``, the smallest id among documents with the same shingle set.

        This method, ``links`` and ``link_counts`` identify classes by document id, so they require unique ids.
        """
        matchable = self._profiles.where("digest IS NOT NULL").join(
            self._class_ids(), "digest"
        )
        singletons = self._profiles.where("digest IS NULL").select(
            "doc_id", F.col("doc_id").alias("class_id")
        )
        return matchable.select("doc_id", "class_id").unionByName(singletons)

    def links(self) -> DataFrame:
        """Return every matching pair of ``classes`` as ``left_id`` and ``right_id``.

        The number of pairs is quadratic in the number of near-duplicates; ``components`` avoids enumerating them.
        """
        tiles = self._tile_pairs(self._members.withColumn("is_settled", F.lit(False)))
        pairs = self._verified(tiles, _select_all_edges).distinct()
        node_classes = self._nodes.join(self._class_ids(), "digest").select(
            "node", "class_id"
        )
        for endpoint in ("a", "b"):
            pairs = join_null_safe(
                pairs,
                node_classes.withColumnRenamed("class_id", endpoint),
                node=F.col(endpoint),
            )
        return pairs.select(
            F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id")
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``, the number of other documents it matches."""
        classes = store(self.classes())
        links = store(self.links())
        class_sizes = classes.groupBy("class_id").agg(F.count("*").alias("n_links"))
        symmetric_edges = links.toDF("class_id", "other").union(
            links.select("right_id", "left_id")
        )
        matched_sizes = (
            join_null_safe(symmetric_edges, class_sizes, class_id=F.col("other"))
            .drop("other")
            .unionByName(class_sizes)
        )
        counts = matched_sizes.groupBy("class_id").agg(
            (F.sum("n_links") - 1).alias("n_links")
        )
        return join_null_safe(classes, counts, class_id=F.col("class_id"))

    def _store_ids(self, df: DataFrame) -> DataFrame:
        """Materialise a narrow table, basing its file count on the document count instead of the text partitioning."""
        return store(df.coalesce(self._files))

    def _class_ids(self) -> DataFrame:
        return self._profiles.groupBy("digest").agg(F.min("doc_id").alias("class_id"))

    def _with_first(self) -> DataFrame:
        """Return each document with ``first``, the smallest document key in its connected component."""
        doc_key = F.struct("doc", "variant", "doc_id")
        documents = self._profiles.select("doc", "variant", "doc_id", "size", "digest")
        roots = _with_root(self._nodes.select("digest", "node"), self._roots())
        matchable = self._store_ids(
            null_safe_join(documents.where("digest IS NOT NULL"), roots, ["digest"])
        )
        matchable = null_safe_join(
            matchable,
            matchable.groupBy("root").agg(F.min(doc_key).alias("first")),
            ["root"],
        )
        return matchable.drop("node", "root").unionByName(
            documents.where("digest IS NULL").withColumn("first", doc_key)
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the nodes.

        A candidate group that fits in one small tile is fully verified there. In a larger group, each member is
        first verified in two random tiles, which connects near-duplicates in linear time. Any remaining edge must
        involve a member outside the group's largest component. If there are few such members, they are compared
        with the whole group; otherwise the group is split.
        """
        load_factor = F.greatest(
            F.sum("weight") / self._tile_shingles, F.count("*") / _SMALL_TILE
        )
        tile_counts = self._members.groupBy("leader").agg(
            F.when(load_factor > 1, F.ceil(2 * load_factor)).otherwise(1).alias("tiles")
        )
        members = null_safe_join(self._members, tile_counts, ["leader"])
        tile_ids = (
            F.pmod(F.xxhash64("leader", "node", F.lit(salt)), "tiles")
            for salt in range(2)
        )
        tiles = members.select(
            "leader", "node", F.array_distinct(F.array(*tile_ids)).alias("tiles")
        )
        roots = find_component_roots(
            self._verified(tiles, _select_spanning_edges), self._store_ids
        )

        large_groups = _with_root(members.where("tiles > 1"), roots)
        component_sizes = large_groups.groupBy("leader", "root").count()
        largest_components = component_sizes.groupBy("leader").agg(
            F.max(F.struct("count", "root"))["root"].alias("main")
        )
        merged = null_safe_join(large_groups, largest_components, ["leader"]).select(
            F.col("main").alias("leader"),
            "node",
            "weight",
            "root",
            F.expr("root = main AS is_settled"),
        )
        merged = self._store_ids(merged.distinct())
        if merged.where("NOT is_settled").isEmpty():
            return roots
        edges = roots.toDF("a", "b")
        remaining = merged.drop("root")
        groups_to_split = (
            merged.where("NOT is_settled")
            .groupBy("leader")
            .count()
            .where(F.col("count") > _SMALL_TILE)
        )
        if not groups_to_split.isEmpty():
            members_to_split = null_safe_join(
                merged, groups_to_split, ["leader"], "left_semi"
            )
            new_edges, subgroups = split_candidate_groups(
                members_to_split, self._nodes, self._threshold, self._store_ids
            )
            edges = edges.union(new_edges)
            remaining = self._store_ids(
                null_safe_join(
                    remaining, groups_to_split, ["leader"], "left_anti"
                ).union(subgroups)
            )
        return find_component_roots(
            self._verified(self._tile_pairs(remaining), _select_spanning_edges).union(
                edges
            ),
            self._store_ids,
        )

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign tiles so that every pair in a candidate group shares one, unless both members have ``is_settled``.

        A tile is a pair of member chunks. The chunk count is chosen to bound tile size and give every task a tile.
        """
        chunks_for_parallelism = isqrt(
            2 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

        def count_chunks(condition: Column) -> Column:
            chunks_for_size = F.ceil(
                F.sum(F.when(condition, F.col("weight"))) / self._tile_shingles
            )
            return F.greatest(
                chunks_for_size,
                F.least(
                    F.ceil(2 * F.count_if(condition) / _SMALL_TILE),
                    F.lit(chunks_for_parallelism),
                ),
            )

        is_settled = F.col("is_settled")
        chunk_counts = members.groupBy("leader").agg(
            count_chunks(~is_settled).alias("open"),
            count_chunks(is_settled).alias("settled"),
        )
        chunk_id = F.expr(
            "IF(is_settled, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open))"
        )
        paired_chunk_ids = F.expr(
            "sequence(0, IF(is_settled, open, open + settled) - 1)"
        )
        num_chunks = F.col("open") + F.col("settled")
        tiles = F.transform(
            paired_chunk_ids,
            lambda other: F.least(chunk_id, other) * num_chunks
            + F.greatest(chunk_id, other),
        )
        pending_members = null_safe_join(
            members, chunk_counts.where("open > 0"), ["leader"], "inner"
        )
        return pending_members.select("leader", "node", tiles.alias("tiles"))

    def _verified(self, members: DataFrame, select_edges: EdgeSelector) -> DataFrame:
        """Verify similarity within each tile and return the edges ``(a, b)`` chosen by ``select_edges``."""
        threshold = self._threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            shingle_sets = [
                np.frombuffer(shared, np.int64) for shared in tile["shared"].to_pylist()
            ]
            nodes = tile["node"].to_numpy()
            sizes = tile["size"].to_numpy()
            overlaps = _compute_intersection_sizes(shingle_sets)
            unions = sizes[:, None] + sizes - overlaps
            left, right = select_edges(
                overlaps * threshold.denominator >= unions * threshold.numerator
            )
            return pa.table(
                {
                    "a": np.minimum(nodes[left], nodes[right]),
                    "b": np.maximum(nodes[left], nodes[right]),
                }
            )

        members_with_shingles = members.join(self._nodes, "node")
        tiled = members_with_shingles.select(
            "leader", F.explode("tiles").alias("tile"), "node", "size", "shared"
        )
        return tiled.groupBy("leader", "tile").applyInArrow(
            verify_tile, "a long, b long"
        )


def signatures(
    size: int,
    shared: list[int],
    arities: list[int],
    threshold: Fraction,
    max_arity: int,
) -> Iterator[int]:
    """Yield the prefix signatures of a set of ``size`` shingles.

    ``shared`` lists the shingles that also occur in other documents, rarest first. A shingle of arity k is indexed
    with every combination of k - 1 earlier shingles in its frequency class. Each shingle that completes a
    combination implies one more missing shingle in any set with no common signature; the prefix ends when that
    count exceeds what the threshold allows. Classes are hash-partitioned so that the number of combinations grows
    linearly with the prefix. Both sets in a pair must use the same partitioning, so it is derived from the smaller
    size rounded down to a power of two, and signatures are generated for every possible such size band.
    """
    min_overlap = ceil(threshold * size)
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        band_min_size = 1 << (band - 1)
        # Each partition of each class extends the prefix by arity - 1 shingles. Smaller sets use single shingles.
        max_partitions = (ceil(threshold * band_min_size) - 1) // max(
            1, sum(range(max_arity))
        )
        num_partitions = max(
            1, min(max_partitions, ceil((1 - threshold) * band_min_size))
        )
        partitions = defaultdict(list)
        remaining_coverage = len(shared) - min_overlap + 1
        for shingle, arity in zip(shared, arities):
            if remaining_coverage <= 0:
                break
            num_others = arity - 1 if max_partitions else 0
            partition = partitions[arity, shingle % num_partitions]
            for others in combinations(partition, num_others):
                yield reduce(xor, others, shingle ^ band)
            remaining_coverage -= len(partition) >= num_others
            partition.append(shingle)


def _profiles(docs: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Compute each document's shingle set ``size``, plus a ``digest`` if it could match another document.

    The ``shared`` shingles are emitted only once per digest in each block.
    """

    def profile_block(block: pa.Table, lookup_levels: FrequencyLevelLookup) -> pa.Table:
        shingle_sets = _build_shingle_sets(block, shingle_words)
        levels_per_doc = np.split(
            lookup_levels(np.concatenate(shingle_sets)),
            sizes_to_offsets([len(shingle_set) for shingle_set in shingle_sets])[1:-1],
        )
        keys = zip(*(block[name].to_pylist() for name in ("doc", "variant", "doc_id")))
        rows, seen_digests = {}, set()
        for key, shingles, levels in zip(keys, shingle_sets, levels_per_doc):
            digest = shared = shared_levels = None
            n_shared = np.count_nonzero(levels)
            if (
                n_shared
                and n_shared * threshold.denominator
                >= len(shingles) * threshold.numerator
            ):
                digest = blake2b(shingles, digest_size=16).digest()
                if digest not in seen_digests:
                    seen_digests.add(digest)
                    order = np.argsort(levels, kind="stable")[-n_shared:]
                    shared = shingles[order].tobytes()
                    shared_levels = levels[order].tobytes()
            rows.setdefault(key, (*key, len(shingles), digest, shared, shared_levels))
        return pa.Table.from_struct_array(
            pa.array(rows.values(), pa.struct(_PROFILE_SCHEMA))
        )

    texts = select_keyed_texts(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return map_with_frequencies(
        texts,
        lambda block: np.concatenate(_build_shingle_sets(block, shingle_words)),
        profile_block,
        from_arrow_schema(_PROFILE_SCHEMA),
    )


def _build_shingle_sets(block: pa.Table, shingle_words: int) -> list[np.ndarray]:
    texts = block["text"].combine_chunks()
    shingle_sets = []
    for row_slice in slice_by_bytes(texts):
        words = tokenize_whitespace(texts[row_slice])
        words_remaining = np.repeat(
            words.bounds[1:], np.diff(words.bounds)
        ) - np.arange(len(words.hashes))
        shingles = words.hashes
        for shift in range(1, shingle_words):
            shingles = mix64(shingles) + np.roll(words.hashes, -shift) * (
                words_remaining > shift
            )
        for start, end in pairwise(words.bounds.tolist()):
            shingle_sets.append(
                sorted_distinct(
                    shingles[start : min(end, max(start + 1, end - shingle_words + 1))]
                )
            )
    return shingle_sets


def _build_candidate_groups(
    nodes: DataFrame, threshold: Fraction, class_levels: tuple[int, ...]
) -> DataFrame:
    """Assign each ``node`` to the ``leader`` of every signature it shares. Matching nodes have a common leader."""
    generate_signatures = partial(
        signatures, threshold=threshold, max_arity=len(class_levels) + 1
    )

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["shared"])
        ):
            signature_arrays = []
            for row in rows.to_pylist():
                arities = (
                    np.searchsorted(class_levels, np.frombuffer(row["levels"], np.int8))
                    + 1
                )
                shared = np.frombuffer(row["shared"], np.int64)
                signature_arrays.append(
                    np.fromiter(
                        generate_signatures(
                            row["size"], shared.tolist(), arities.tolist()
                        ),
                        np.int64,
                    )
                )
            exploded_rows = rows.select(["node", "size"]).take(
                np.repeat(
                    np.arange(len(rows)), [len(array) for array in signature_arrays]
                )
            )
            yield exploded_rows.append_column(
                "signature", pa.array(np.concatenate(signature_arrays))
            )

    index_entries = nodes.drop("digest").mapInArrow(
        build_index, "node long, size long, signature long"
    )
    buckets = index_entries.groupBy("signature").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    members = null_safe_join(
        index_entries, buckets.where("leader < last"), ["signature"], "inner"
    )
    return members.select(
        "leader", "node", (F.col("size") + _NODE_WEIGHT).alias("weight")
    ).distinct()


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return null_safe_join(df, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying a binary incidence matrix in column blocks.

    Only the off-diagonal entries are valid.
    """
    row_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_indices, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    column_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_indices]
    num_columns = np.count_nonzero(is_shared)
    block_width = max(1, _MATRIX_CELLS // len(sets))
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_columns, block_width):
        in_block = (column_indices >= start) & (column_indices < start + block_width)
        matrix = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        matrix[row_indices[in_block], column_indices[in_block] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def _select_all_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.triu(linked, 1))


def _select_spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(node, root)`` edges that form a forest with the same components as the adjacency matrix ``linked``."""
    nodes = np.arange(len(linked))
    roots = np.full(len(linked), -1)
    for start in nodes:
        frontier = nodes[start : start + 1] if roots[start] < 0 else nodes[:0]
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    return nodes[roots != nodes], roots[roots != nodes]
