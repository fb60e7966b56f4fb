"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Each hash function is a random projection, stored as a sorted array. A vector *collides* with a query in every array
where it falls in a window centred on the query's projected value. Near vectors collide more often than distant ones, so
exact distances are computed only for those that reach a collision threshold. Increasing the search radius needs no
rehashing: the windows widen and only newly covered entries are counted. This is virtual rehashing (Gan et al.,
"Locality-Sensitive Hashing Scheme Based on Dynamic Collision Counting", 2012; Huang et al., "Query-Aware LSH", 2015).

Rows are hash-partitioned into shards regardless of similarity, so many duplicates of one vector do not cause skew. Each
task searches one shard for one block of queries, and Spark merges the per-shard results. Shards are searched in rounds
of geometrically increasing size. A query starts each round with the radius that covers its current top-k, so its
windows narrow as the table grows and most shards return no results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, comb, erf, exp, inf, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quaybook.errors import ConfigError
from quaybook.llm.tables import join_null_safe, store
from quaybook.llm.vectors import vectors_to_matrix, is_finite
from quaybook.relational.ranking import top

SHARD_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 16

# Window half-width as a multiple of the search radius. Collision counts best separate similar distances near this value.
_RADIUS_FACTOR = 1.15
# Initial radius, relative to the query's largest component. It is well above the rounding error of a projection.
_INITIAL_RADIUS = 1e-6
_MIN_RADIUS_GROWTH = 1.05
_QUERY_BATCH_SIZE = 256
_WAVE_GROWTH = 16
# If the windows grow by more than this fraction of all entries, a full recount is faster than an incremental update.
_RECOUNT_SHARE = 1 / 16
_PROJECTION_BATCH_SIZE = 16

_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "variant": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "collisions": pa.int32(),
    }
)


@dataclass(frozen=True)
class LshParams:
    """LSH settings: the number of projections and the allowed probability of missing a true neighbour.

    More projections leave fewer candidates to verify. A ``miss_rate`` of 0 verifies every vector, giving exact results.
    """

    projections: int = 256
    miss_rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if self.projections < 1 or not 0 <= self.miss_rate <= 0.5:
            raise ConfigError(
                "projections must be at least 1, and miss_rate from 0 to 0.5"
            )

    def threshold(self) -> int:
        """Return the highest collision threshold that an in-radius vector fails with probability below ``miss_rate``."""
        trials = self.projections
        prob = erf(_RADIUS_FACTOR / sqrt(2))
        log_pmf = (
            log(comb(trials, n)) + n * log(prob) + (trials - n) * log(1 - prob)
            for n in range(trials)
        )
        return sum(cdf < self.miss_rate for cdf in accumulate(map(exp, log_pmf)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    lsh_params: LshParams = LshParams(),
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query, or all vectors if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id``, the exact Euclidean distance as ``score``, and the pair's collision count as ``collisions``.
    Ties are broken by ascending id, nulls last. A query never matches a row with its own id.

    Vectors that are null, empty or zero, or have a null or non-finite component, are ignored. A query is compared only
    with vectors of the same dimension. Rows with the same id and vector are deduplicated; queries that share only an id
    are ranked separately. An empty input gives an empty result. Shard and block sizes bound the memory used per task.
    """
    if min(count, shard_vectors, block_queries) < 1:
        raise ConfigError("count, shard_vectors and block_queries must be at least 1")
    valid_vectors = store(_select_valid_vectors(vectors))
    valid_queries = store(_select_valid_vectors(queries))
    num_shards = max(1, ceil(valid_vectors.count() / shard_vectors))
    min_blocks = ceil(valid_queries.count() / block_queries)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    tile_keys = ("length", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, block, count, lsh_params) if len(shard) else (),
            _NEIGHBOUR_SCHEMA,
        )

    def search_shards(shard_ids: range, bounded_queries: DataFrame) -> DataFrame:
        num_blocks = max(min_blocks, ceil(parallelism / len(shard_ids)))
        vector_rows = valid_vectors.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).where(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        vector_rows = vector_rows.withColumn(
            "block", _explode_partition_ids(range(num_blocks))
        ).groupBy(*tile_keys)
        query_rows = (
            bounded_queries.withColumn("shard", _explode_partition_ids(shard_ids))
            .withColumn("block", _hash_partition_id(num_blocks))
            .groupBy(*tile_keys)
        )
        return vector_rows.cogroup(query_rows).applyInArrow(
            search_tile, from_arrow_schema(_NEIGHBOUR_SCHEMA)
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top(
            candidates,
            count,
            ["score", F.asc_nulls_last("vec_id")],
            ["query_id", "variant"],
            "rank",
        )

    shard_ids = range(1)
    top_k = select_top_k(
        search_shards(shard_ids, valid_queries.withColumn("bound", F.lit(inf)))
    )
    while shard_ids := range(
        shard_ids.stop, min(num_shards, shard_ids.stop * _WAVE_GROWTH)
    ):
        top_k = store(top_k)
        bounds = top_k.where(F.col("rank") == count).select(
            "query_id", "variant", F.col("score").alias("bound")
        )
        bounded_queries = join_null_safe(
            valid_queries, bounds, query_id=F.col("vec_id"), variant=F.col("variant")
        ).fillna(inf, "bound")
        top_k = select_top_k(
            search_shards(shard_ids, bounded_queries).unionByName(top_k.drop("rank"))
        )
    return top_k.select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score", "collisions"
    )


class SortedProjections:
    """LSH index for one shard: its vectors, the sorted values of each projection, and their row indices (``members``)."""

    def __init__(self, vectors: np.ndarray, lsh_params: LshParams):
        self.vectors = vectors
        self.threshold = lsh_params.threshold()
        self.directions = np.random.default_rng(lsh_params.seed).standard_normal(
            (lsh_params.projections, vectors.shape[1])
        )
        self._values = self.directions @ vectors.T
        members = self._values.argsort(axis=1).astype(np.min_scalar_type(len(vectors)))
        self.members = members.ravel()
        self._ranks = np.empty_like(members)
        np.put_along_axis(self._ranks, members, np.arange(len(vectors))[None], axis=1)
        self._values.sort(axis=1)

    def search(
        self,
        queries: np.ndarray,
        excluded_rows: list[np.ndarray],
        count: int,
        bounds: np.ndarray | float = inf,
    ) -> list["Probe"]:
        """Return a completed probe for each query. Probes widen in lockstep so their binary searches can be batched."""
        bounds = np.broadcast_to(bounds, len(queries))
        probes = [
            Probe(self, query, excluded, count, bound)
            for query, excluded, bound in zip(queries, excluded_rows, bounds)
        ]
        centres = self.directions @ queries.T
        while active := [i for i, probe in enumerate(probes) if not probe.is_done]:
            half_widths = _RADIUS_FACTOR * np.array([probes[i].radius for i in active])
            lows = self._places(centres[:, active] - half_widths)
            highs = self._places(centres[:, active] + half_widths)
            for i, low, high in zip(active, lows, highs):
                probes[i].widen(low, high)
        return probes

    def collisions(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Count how many of the given windows (one per projection) contain each vector."""
        num_vectors = len(self.vectors)
        dtype = self._ranks.dtype
        starts = (lows - np.arange(len(lows)) * num_vectors).astype(dtype)
        widths = (highs - lows).astype(dtype)
        counts = np.zeros(num_vectors, np.int32)
        for batch in (
            slice(i, i + _PROJECTION_BATCH_SIZE)
            for i in range(0, len(lows), _PROJECTION_BATCH_SIZE)
        ):
            # Ranks are unsigned, so a rank below the window start wraps around and fails the width check.
            is_inside = self._ranks[batch] - starts[batch, None] < widths[batch, None]
            counts += is_inside.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return counts

    def _places(self, ends: np.ndarray) -> np.ndarray:
        """Return the position in ``members`` of the given window endpoint for each query and projection."""
        positions = np.stack(
            [values.searchsorted(end) for values, end in zip(self._values, ends)],
            axis=1,
        )
        return positions + np.arange(len(self._values)) * len(self.vectors)


class Probe:
    """Search state for one query on one shard: the current ``nearest`` rows, their ``distances``, and all ``collisions``.

    Rows further away than ``bound`` are discarded. A finite bound is also used as the initial radius.
    """

    def __init__(
        self,
        index: SortedProjections,
        query: np.ndarray,
        excluded_rows: np.ndarray,
        count: int,
        bound: float,
    ):
        self._index = index
        self._query = query
        self._bound = bound
        self._covered = None
        self._is_other = np.ones(len(index.vectors), bool)
        self._is_other[excluded_rows] = False
        self._wanted = min(count, len(index.vectors) - len(excluded_rows))
        self.collisions = np.zeros(len(index.vectors), np.int32)
        self.is_verified = np.zeros(len(index.vectors), bool)
        self.nearest = np.empty(0, np.int64)
        self.distances = np.empty(0)
        self.radius = max(
            _INITIAL_RADIUS * np.abs(query).max(),
            np.finfo(float).tiny,
            bound if bound < inf else 0,
        )
        self.is_done = not self._wanted

    def widen(self, lows: np.ndarray, highs: np.ndarray) -> None:
        """Update collision counts for the widened windows, verify new candidates, then stop or choose the next radius."""
        old_lows, old_highs = self._covered or (lows, lows)
        self._covered = lows, highs
        starts = np.concatenate([lows, old_highs])
        ends = np.concatenate([old_lows, highs])
        members = self._index.members
        non_empty = starts < ends
        if np.sum(ends - starts) > _RECOUNT_SHARE * len(members):
            self.collisions = self._index.collisions(lows, highs)
        elif new_members := [
            members[start:end]
            for start, end in zip(starts[non_empty].tolist(), ends[non_empty].tolist())
        ]:
            self.collisions += np.bincount(
                np.concatenate(new_members), minlength=len(self.collisions)
            )
        self.collisions *= self._is_other
        self._verify(
            np.flatnonzero(
                (self.collisions >= self._index.threshold)
                & self._is_other
                & ~self.is_verified
            )
        )

        max_distance = (
            self.distances[-1] if len(self.distances) == self._wanted else self._bound
        )
        self.is_done = max_distance <= self.radius or np.array_equal(
            self.is_verified, self._is_other
        )
        # Collisions grow no faster than the windows, so a smaller step could not bring enough rows to the threshold.
        kth_collisions = np.partition(self.collisions, -self._wanted)[-self._wanted]
        self.radius = min(
            max_distance,
            self.radius
            * max(_MIN_RADIUS_GROWTH, self._index.threshold / max(kth_collisions, 1)),
        )

    def _verify(self, rows: np.ndarray) -> None:
        self.is_verified[rows] = True
        new_distances = np.sqrt(
            np.square(self._index.vectors[rows] - self._query).sum(axis=1)
        )
        rows = np.concatenate([self.nearest, rows])
        distances = np.concatenate([self.distances, new_distances])
        top_k = np.lexsort((rows, distances))[
            : min(self._wanted, np.count_nonzero(distances <= self._bound))
        ]
        self.nearest, self.distances = rows[top_k], distances[top_k]


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int")


def _explode_partition_ids(parts: range) -> Column:
    return F.explode(F.sequence(F.lit(parts[0]), F.lit(parts[-1])))


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    valid = df.where(
        is_finite(vector) & F.exists(vector, lambda component: component != 0)
    )
    deduplicated = valid.select(F.col("vec_id").cast("long"), "embedding").distinct()
    return deduplicated.select(
        "*", F.xxhash64(vector).alias("variant"), F.size(vector).alias("length")
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, lsh_params: LshParams
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].combine_chunks()
    index = SortedProjections(vectors_to_matrix(shard["embedding"]), lsh_params)
    for queries in filter(len, block.to_batches(_QUERY_BATCH_SIZE)):
        excluded_rows = [
            pc.indices_nonzero(pc.equal(ids, query_id)).to_numpy()
            for query_id in queries["vec_id"]
        ]
        query_matrix = vectors_to_matrix(queries["embedding"]).astype(float)
        probes = index.search(
            query_matrix, excluded_rows, count, queries["bound"].to_numpy()
        )
        query_keys = queries.select(["vec_id", "variant"])
        query_keys = query_keys.take(
            np.repeat(np.arange(len(probes)), [len(probe.nearest) for probe in probes])
        )
        results = (
            (probe.nearest, probe.distances, probe.collisions[probe.nearest])
            for probe in probes
        )
        rows, distances, collisions = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            [*query_keys.columns, ids.take(rows), distances, collisions],
            schema=_NEIGHBOUR_SCHEMA,
        )
