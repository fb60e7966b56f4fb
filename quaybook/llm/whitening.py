"""PCA whitening of embeddings using MLlib block matrices.

The distinct vectors are centred and hash-partitioned into row blocks. Multiplying the transpose of that matrix by
the matrix itself gives the scatter matrix, whose eigenvectors are computed on the driver. A second multiplication,
by the whitening matrix, projects the rows.

MLlib sends all input blocks that contribute to one output block to the same task, and partitions tasks over the
output grid. With all blocks in a single grid column, the whole dataset would be shuffled to one task. The blocks are
therefore *staggered*: each keeps its own grid row, but they are spread across several grid columns. Each output
block then depends on a single block of vectors, and the output blocks fill a square grid.

PySpark serializes a block to MLlib element by element, which costs far more than the multiplication. The centred
blocks are therefore transferred once, through Arrow, and every multiplication reuses that DataFrame.
"""

from dataclasses import dataclass
from math import ceil, isqrt
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quaybook.errors import ConfigError
from quaybook.llm.tables import join_null_safe, store, temp_column_name
from quaybook.llm.vectors import vectors_to_matrix, matrix_to_vectors, is_finite
from quaybook.storage.scratch import checkpoint

BLOCK_CELLS = 1 << 19

_BLOCKS_PER_TASK = 4
# A variance below this fraction of the largest is rounding error, so its component cannot be scaled to unit variance.
_MIN_VARIANCE = 1e-11
_DIGEST_SORT_KEYS = [("high", "ascending"), ("low", "ascending")]
_PACKED_BLOCK_SCHEMA = "block long, cells binary"
_MATRIX_BLOCK_SCHEMA = StructType().add("block", "long").add("matrix", MatrixUDT())


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors with per-dimension sums ``totals``.

    The columns of ``axes`` are unit eigenvectors of the population covariance (divisor ``count``), sorted by
    descending ``variances``. The largest-magnitude entry of each is positive. Ties in variance have no defined order.
    """

    count: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.totals / max(self.count, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred rows."""
        return self.axes / np.sqrt(self.variances)


class WhiteningResult(NamedTuple):
    """The whitened ``rows``, and the max absolute error of their distinct vectors' covariance from the identity."""

    rows: DataFrame
    identity_error: float


class VectorMatrix:
    """The distinct vectors in a DataFrame's ``embedding`` column, split into blocks of about ``block_cells`` values.

    Vectors are deduplicated, so a frequent vector neither biases the components nor skews a block. Only vectors of
    the given ``length`` are included; it defaults to the most common length, preferring the larger on a tie. Null
    vectors and those with a null or non-finite component are excluded. The constructor materializes the vectors.
    The driver holds one covariance matrix and, as MLlib requires, the block coordinates.
    """

    def __init__(
        self, df: DataFrame, length: int | None = None, block_cells: int = BLOCK_CELLS
    ):
        self._table = df
        self._vector = F.col("embedding").cast("array<double>")
        # A plain filter would be pushed down, causing a derived vector to be recomputed for every reference.
        valid_vectors = F.filter(
            F.array(self._vector),
            lambda vector: is_finite(vector) & (F.size(vector) > 0),
        )
        valid_df = df.select(F.explode(valid_vectors).alias("vector"))
        distinct_df = store(
            valid_df.distinct().withColumns(
                {**_digest_columns(F.col("vector")), "length": F.size("vector")}
            )
        )
        length_counts = (
            (
                distinct_df
                if length is None
                else distinct_df.where(F.col("length") == length)
            )
            .groupBy("length")
            .count()
        )
        self.length, self.count = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (length or 0, 0)

        self._side = isqrt(max(1, ceil(self.count * self.length / block_cells)) - 1) + 1
        block_id = F.pmod("high", F.lit(self._side**2))
        self._vectors = distinct_df.where(F.col("length") == self.length).withColumn(
            "block", block_id
        )
        self._height = (
            self._vectors.groupBy("block").count().agg(F.max("count")).first()[0]
        )
        sums = (
            self._vectors.select(F.posexplode("vector"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        self._totals = (
            np.array([total for _, total in sorted(sums)])
            if sums
            else np.zeros(self.length)
        )
        self._blocks_by_mean: dict[bytes, DataFrame] = {}

    def fit(self, components: int | None = None) -> WhiteningModel:
        """Fit the top ``components`` (default all). Zero-variance components are dropped, so one vector yields none."""
        if components is not None and components < 1:
            raise ConfigError("components must be at least 1")
        if self.count < 2:
            return WhiteningModel(
                self.count, self._totals, np.zeros((self.length, 0)), np.zeros(0), 0.0
            )
        covariance = self._scatter() / self.count
        variances, eigenvectors = np.linalg.eigh(covariance)
        top_idx = np.flatnonzero(variances > _MIN_VARIANCE * variances[-1])[::-1][
            :components
        ]
        signs = np.sign(
            eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(self.length)]
        )
        return WhiteningModel(
            self.count,
            self._totals,
            (eigenvectors * signs)[:, top_idx],
            variances[top_idx],
            covariance.trace(),
        )

    def whiten(self, model: WhiteningModel) -> WhiteningResult:
        """Add ``whitened`` to every input row: its projection onto each component, or null if its vector is excluded.

        The model may be fitted on another DataFrame. Equal vectors get equal values, and empty input stays empty.
        """
        if self.count and len(model.totals) != self.length:
            raise ConfigError(
                f"The model is for vectors of length {len(model.totals)}, not {self.length}"
            )
        if self.count and len(model.variances):
            projected, error = self._projected(model)
        else:
            projected = self._vectors.select(
                "high", "low", F.array().cast("array<double>")
            )
            error = 0.0
        result_col = temp_column_name()
        joined = join_null_safe(
            self._table,
            projected.toDF("high", "low", result_col),
            **_digest_columns(self._vector),
        )
        # Hashing skips null components, so a vector containing one could collide with a shorter vector.
        return WhiteningResult(
            joined.withColumn(
                "whitened", F.when(is_finite(self._vector), F.col(result_col))
            ).drop(result_col),
            error,
        )

    def _centred(self, mean: np.ndarray) -> DataFrame:
        """Return each ``block`` with its ``matrix`` of centred rows, sorted by digest.

        Blocks are padded with zero rows, which contribute nothing to any matrix product.
        """
        rows_per_block = self._height
        num_blocks = self._side**2
        num_partitions = max(
            min(num_blocks, self._table.sparkSession.sparkContext.defaultParallelism),
            num_blocks // _BLOCKS_PER_TASK,
        )

        def centre_block(vectors: pa.Table) -> pa.Table:
            rows = (
                vectors_to_matrix(vectors.sort_by(_DIGEST_SORT_KEYS)["vector"]) - mean
            )
            matrix = _to_matrix_udt_array(
                np.pad(rows, ((0, rows_per_block - len(rows)), (0, 0)))
            )
            return pa.table({"block": vectors["block"][:1], "matrix": matrix})

        return checkpoint(
            self._vectors.repartition(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(centre_block, _MATRIX_BLOCK_SCHEMA)
        )

    def _staggered(self, mean: np.ndarray, grid_column_expr: str) -> BlockMatrix:
        """Build a block matrix of centred rows, placing each ``block`` in the grid column given by a SQL expression."""
        if (cache_key := mean.tobytes()) not in self._blocks_by_mean:
            self._blocks_by_mean[cache_key] = self._centred(mean)
        indexed_blocks = self._blocks_by_mean[cache_key].selectExpr(
            f"struct(block, {grid_column_expr})", "matrix"
        )
        shape = (
            self._height,
            self.length,
            self._height * self._side**2,
            self.length * self._side,
        )
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", indexed_blocks, *shape), *shape
        )

    def _scatter(self) -> np.ndarray:
        mean = self._totals / self.count
        left = self._staggered(mean, f"block DIV {self._side}")
        right = self._staggered(mean, f"block % {self._side}")
        return (
            left.transpose()
            .multiply(right)
            .blocks.values()
            .map(DenseMatrix.toArray)
            .treeReduce(add)
        )

    def _projected(self, model: WhiteningModel) -> tuple[DataFrame, float]:
        """Return the whitened vector for each digest, and the max deviation of their covariance from the identity."""
        spark = self._table.sparkSession
        grid_size = self._side
        num_components = len(model.variances)
        whitening_matrix = _to_dense_matrix(model.matrix)
        diagonal_blocks = spark.sparkContext.range(grid_size, numSlices=grid_size).map(
            lambda i: ((i, i), whitening_matrix)
        )
        block_diagonal = BlockMatrix(
            diagonal_blocks,
            self.length,
            num_components,
            self.length * grid_size,
            num_components * grid_size,
        )
        product = self._staggered(model.mean, f"block % {grid_size}").multiply(
            block_diagonal
        )
        serialized_blocks = product.blocks.map(
            lambda entry: (entry[0][0], entry[1].toArray().tobytes())
        )
        blocks = store(spark.createDataFrame(serialized_blocks, _PACKED_BLOCK_SCHEMA))

        def deserialize_block(buffer: bytes) -> np.ndarray:
            return np.frombuffer(buffer).reshape(-1, num_components)

        def attach_digests(digests: pa.Table, block: pa.Table) -> pa.Table:
            vectors = matrix_to_vectors(
                deserialize_block(block["cells"][0].as_py())[: len(digests)]
            )
            return (
                digests.select(["high", "low"])
                .sort_by(_DIGEST_SORT_KEYS)
                .append_column("whitened", vectors)
            )

        whitened = blocks.rdd.map(lambda block: deserialize_block(block["cells"]))
        moments = (
            whitened.map(
                lambda rows: np.vstack([rows.T @ rows, rows.sum(axis=0)])
            ).treeReduce(add)
            / self.count
        )
        error = np.abs(
            moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(num_components)
        ).max()
        cogrouped = (
            self._vectors.select("block", "high", "low")
            .groupBy("block")
            .cogroup(blocks.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            attach_digests, "high long, low long, whitened array<double>"
        ), float(error)


def _digest_columns(vector: Column) -> dict[str, Column]:
    """Return a 128-bit digest of a vector as two 64-bit hash columns."""
    return {"high": F.xxhash64(vector), "low": F.xxhash64(F.size(vector), vector)}


def _to_matrix_udt_array(matrix: np.ndarray) -> pa.Array:
    """Encode a dense matrix as a single-element Arrow array in the SQL layout of MLlib's ``MatrixUDT``."""
    struct_type = to_arrow_type(MatrixUDT.sqlType())
    metadata = {
        "type": 1,
        "numRows": matrix.shape[0],
        "numCols": matrix.shape[1],
        "isTransposed": False,
    }
    fields = {
        field.name: pa.array([metadata.get(field.name)], field.type)
        for field in struct_type
    }
    fields["values"] = matrix_to_vectors(matrix.reshape(1, -1, order="F")).cast(
        struct_type["values"].type
    )
    return pa.StructArray.from_arrays(list(fields.values()), fields=list(struct_type))


def _to_dense_matrix(matrix: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*matrix.shape, matrix.ravel("F"))
