"""Exact k-means on integer vectors, using a vector-approximation file (VA-file) for cluster assignment.

Each dimension is quantised into a few cells, and a vector's *approximation* is its bit-packed cell indices (Weber,
Schek and Blott, 1998). In each iteration, a lookup table holds the minimum and maximum contribution to the squared
distance for every dimension, cell and centroid. Summing over dimensions gives a lower and upper bound per centroid.
If one centroid's interval lies below all others, the vector is assigned from its approximation alone. The full vector
is fetched only when intervals overlap, and exact distances are then computed for those candidate centroids only.

The bounds exclude the squared distance to the mean of the centroids. That term is common to all of a vector's
distances, so it does not affect their ranking, and its quantisation error would only widen every interval.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.errors import ConfigError
from quaybook.llm.batches import sizes_to_offsets, flatten_texts
from quaybook.llm.tables import store
from quaybook.llm.vectors import vectors_to_matrix, matrix_to_vectors, is_finite

CELL_BITS = 6

# Cells have equal width within this many standard deviations of the mean; the two outer cells cover the tails.
_UNIFORM_RANGE_STDDEVS = 3.0
_BATCH_ROWS = 2048
_VECTOR_TYPE = "array<long>"


class ClusteringResult(NamedTuple):
    """The output of k-means.

    ``rows`` holds the input rows with their cluster assignments. ``clusters`` has the columns ``cluster``,
    ``centroid``, ``members`` and ``cluster_inertia``.
    """

    rows: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class QuantisationGrid:
    """The inclusive lower (``lows``) and upper (``highs``) bounds of each dimension's cells.

    Bounds are stored as Python integers when squared distances could overflow 64 bits, which is slower but exact.
    """

    bits: int
    lows: np.ndarray
    highs: np.ndarray

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a byte row of packed cell indices, using ``bits`` bits per dimension."""
        cells = np.stack(
            [
                lows[1:].searchsorted(values, "right")
                for lows, values in zip(self.lows, vectors.T)
            ],
            axis=1,
        )
        bits = np.unpackbits(
            cells.astype(np.uint8)[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(bits.reshape(len(vectors), -1), axis=1, bitorder="little")

    def intervals(
        self, approximations: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the relative squared distance for each vector and centroid."""
        centroid_mean = centroids.sum(axis=0) // len(centroids)
        bounds = np.zeros((len(approximations), 2, len(centroids)), self.lows.dtype)
        for dimension, cells in enumerate(self._cells(approximations)):
            edges = np.stack([self.lows[dimension], self.highs[dimension]])[:, :, None]
            # The difference of the two squares is linear in the value, so its extrema are at the cell edges.
            contributions = (edges - centroids[:, dimension]) ** 2 - (
                edges - centroid_mean[dimension]
            ) ** 2
            bounds += np.stack(
                [contributions.min(axis=0), contributions.max(axis=0)], axis=1
            ).take(cells, axis=0)
        return bounds[:, 0], bounds[:, 1]

    def _cells(self, approximations: np.ndarray) -> Iterator[np.ndarray]:
        padded = np.pad(approximations.T, ((0, 1), (0, 0))).astype(np.intp)
        for dimension in range(len(self.lows)):
            byte, shift = divmod(dimension * self.bits, 8)
            yield (padded[byte] | padded[byte + 1] << 8) >> shift & (1 << self.bits) - 1


def cluster_vectors(
    vectors_df: DataFrame,
    length: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    cell_bits: int = CELL_BITS,
) -> ClusteringResult:
    """Run k-means on rows with a ``vec_id`` and an integer ``embedding``; see ``vectors.quantise_vector`` for floats.

    Centroids are numbered from 0 and initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    Duplicate ids are ordered by vector, and null ids sort last. With fewer rows than ``clusters``, there are fewer
    centroids. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates
    each centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final assignment follows
    the last iteration.

    Adds ``cluster``, the squared ``distance``, and ``contenders``, the number of candidate centroids whose intervals
    overlapped. A distance or inertia that overflows a long is null. Duplicate rows are counted separately. Rows are
    dropped if their vector is null, contains a null or does not match ``length``; if none remain, both results are
    empty. ``cell_bits`` only affects performance. The driver and every task hold all centroids in memory.
    """
    if min(length, clusters) < 1 or rounds < 0 or not 1 <= cell_bits <= 8:
        raise ConfigError(
            "length and clusters must be at least 1, rounds at least 0, and cell_bits from 1 to 8"
        )
    input_df = vectors_df.select(
        F.struct("*").alias("row"), "vec_id", F.col("embedding").alias("vector")
    )
    input_df = input_df.filter(
        is_finite(F.col("vector")) & (F.size("vector") == length)
    )
    valid_df = input_df.withColumns(
        {
            "row": F.col("row").dropFields("embedding"),
            "vector": F.col("vector").cast(_VECTOR_TYPE),
        }
    )
    grid = fit_grid(valid_df, cell_bits)
    encoded_df = store(valid_df.withColumn("cells", _encode_grid_cells(grid)))

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        encoded_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .select("vector")
        .take(clusters)
    )
    centroids = np.array(
        [row["vector"] for row in initial_rows], grid.lows.dtype
    ).reshape(-1, length)
    for _ in range(rounds):
        centroids, prev_centroids = (
            _update_centroids(centroids, _assign_clusters(encoded_df, grid, centroids)),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return _build_clustering_result(
        _assign_clusters(encoded_df, grid, centroids), centroids
    )


def fit_grid(vectors_df: DataFrame, bits: int) -> QuantisationGrid:
    """Fit a quantisation grid that covers the ``vector`` column. A few outliers only widen the outer cells."""
    by_dimension = vectors_df.select(
        F.posexplode("vector").alias("dimension", "value")
    ).groupBy("dimension")
    stats = sorted(
        by_dimension.agg(
            F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value")
        ).collect()
    )
    lows, highs = [], []
    for _, min_value, max_value, mean, stddev in stats:
        edges = (
            mean
            + stddev
            * np.linspace(
                -_UNIFORM_RANGE_STDDEVS, _UNIFORM_RANGE_STDDEVS, (1 << bits) + 1
            )[1:-1]
        )
        edges = [min(max(round(edge), min_value), max_value) for edge in edges.tolist()]
        lows.append([min_value, *edges])
        highs.append([*(edge - 1 for edge in edges), max_value])
    max_magnitude = max(
        (max(-min_value, max_value) + 1 for _, min_value, max_value, *_ in stats),
        default=0,
    )
    dtype = np.int64 if len(stats) * (2 * max_magnitude) ** 2 < 2**63 else object
    return QuantisationGrid(bits, np.array(lows, dtype), np.array(highs, dtype))


def _encode_grid_cells(grid: QuantisationGrid) -> Column:
    def encode_batch(vectors: pa.Array) -> pa.Array:
        packed = grid.approximate(vectors_to_matrix(vectors))
        encoded = pa.Array.from_buffers(
            pa.binary(packed.shape[1]), len(packed), [None, pa.py_buffer(packed)]
        )
        return encoded.cast(pa.binary())

    return F.arrow_udf(encode_batch, "binary")("vector")


def _assign_clusters(
    encoded_df: DataFrame, grid: QuantisationGrid, centroids: np.ndarray
) -> DataFrame:
    """Add the candidate centroids (``contenders``) using only ``cells``, then the nearest one (``cluster``).

    The full vector is sent to the UDF only for rows with multiple candidates.
    """

    def find_candidates(cells: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(cells), _BATCH_ROWS):
            batch = cells[start : start + _BATCH_ROWS]
            lower, upper = grid.intervals(
                flatten_texts(batch)[0].reshape(len(batch), -1), centroids
            )
            overlaps = lower <= upper.min(axis=1, keepdims=True)
            candidate_ids = np.nonzero(overlaps)[1].astype(np.int32)
            chunks.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(overlaps.sum(axis=1)), candidate_ids
                )
            )
        return pa.concat_arrays(chunks)

    def select_nearest(candidates: pa.Array, vectors: pa.Array) -> pa.Array:
        cluster_ids = pc.list_element(candidates, 0).to_numpy().copy()
        ambiguous_rows = pc.indices_nonzero(vectors.is_valid()).to_numpy()
        for start in range(0, len(ambiguous_rows), _BATCH_ROWS):
            rows = ambiguous_rows[start : start + _BATCH_ROWS]
            cluster_ids[rows] = _find_nearest_centroids(
                vectors_to_matrix(vectors.take(rows)), candidates.take(rows), centroids
            )
        return pa.array(cluster_ids)

    # Mark the UDFs as nondeterministic so the optimiser does not re-evaluate them for each use of their output.
    candidates_udf = F.arrow_udf(find_candidates, "array<int>")
    nearest_udf = F.arrow_udf(select_nearest, "int")
    candidates_df = encoded_df.withColumn(
        "contenders", candidates_udf.asNondeterministic()("cells")
    )
    vector_if_ambiguous = F.when(F.size("contenders") > 1, F.col("vector"))
    return candidates_df.withColumn(
        "cluster", nearest_udf.asNondeterministic()("contenders", vector_if_ambiguous)
    )


def _find_nearest_centroids(
    vectors: np.ndarray, candidates: pa.Array, centroids: np.ndarray
) -> np.ndarray:
    """Return the nearest centroid from each vector's ascending list of candidate ids.

    Loops over list positions, vectorising the distance computation across rows.
    """
    sizes = pc.list_value_length(candidates).to_numpy()
    candidate_ids = candidates.flatten().to_numpy()
    offsets = sizes_to_offsets(sizes)[:-1]
    best_ids = candidate_ids[offsets]
    min_distances = ((vectors - centroids[best_ids]) ** 2).sum(axis=1)
    for position in range(1, sizes.max()):
        rows = np.flatnonzero(sizes > position)
        current_ids = candidate_ids[offsets[rows] + position]
        distances = ((vectors[rows] - centroids[current_ids]) ** 2).sum(axis=1)
        is_closer = distances < min_distances[rows]
        best_ids[rows[is_closer]], min_distances[rows[is_closer]] = (
            current_ids[is_closer],
            distances[is_closer],
        )
    return best_ids


def _update_centroids(centroids: np.ndarray, assigned_df: DataFrame) -> np.ndarray:
    """Recompute the centroids. Map-side partial aggregation keeps large clusters from causing skew."""
    values_df = assigned_df.select(
        "cluster", F.posexplode("vector").alias("dimension", "value")
    )
    value = F.col("value").cast(
        "decimal(38, 0)" if centroids.dtype == object else "long"
    )
    sums_df = values_df.groupBy("cluster", "dimension").agg(F.sum(value), F.count("*"))
    new_centroids = centroids.copy()
    for cluster, dimension, total, count in sums_df.collect():
        new_centroids[cluster, dimension] = int(total) // count
    return new_centroids


def _build_clustering_result(
    assigned_df: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    vectors = matrix_to_vectors(centroids.astype(np.int64))
    centroids_df = assigned_df.sparkSession.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": vectors})
    )
    diffs = F.zip_with("vector", "centroid", F.try_subtract)
    distance = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    row = (
        F.col("row")
        .withField("embedding", F.col("vector"))
        .withField("cluster", F.col("cluster"))
    )
    row = row.withField("distance", distance).withField(
        "contenders", F.size("contenders")
    )
    rows_df = store(
        assigned_df.join(F.broadcast(centroids_df), "cluster")
        .select(row.alias("row"))
        .select("row.*")
    )

    inertia = F.when(F.count("distance") == F.count("*"), F.try_sum("distance"))
    stats_df = rows_df.groupBy("cluster").agg(
        F.count("*").alias("members"), inertia.alias("cluster_inertia")
    )
    filled_cols = {
        "members": F.expr("coalesce(members, 0)"),
        "cluster_inertia": F.expr("nvl2(members, cluster_inertia, 0)"),
    }
    return ClusteringResult(
        rows_df, centroids_df.join(stats_df, "cluster", "left").withColumns(filled_cols)
    )
