import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from quaybook.errors import ConfigError
from quaybook.llm import queries
from quaybook.llm.whitening import VectorMatrix
from tests.llm.support import INVALID_VECTORS, make_embeddings, with_clashing_columns


def reference_whitening(points, n_components):
    """Return the whitened rows and explained variance ratios, using an SVD of the distinct rows."""
    distinct = np.unique(points, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    whitened = (
        (points - distinct.mean(axis=0))
        @ axes.T
        / singular_values
        * np.sqrt(len(distinct))
    )
    return (
        whitened[:, :n_components],
        (singular_values**2 / np.sum(singular_values**2))[:n_components],
    )


def values(df):
    return [row.whitened for row in df.orderBy("vec_id").collect()]


def test_query_matches_reference_svd(spark, data_dir, tmp_path):
    vectors = pq.read_table(f"{data_dir}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:1] * 250
    make_embeddings(spark, vectors + INVALID_VECTORS).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    actual = result_df.orderBy("vec_id", "component").toArrow().to_pydict()

    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct, (whitened, explained) = np.unique(points, axis=0), reference_whitening(
        points, 4
    )
    deviations = ((len(distinct) * points - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert actual["vec_id"] == np.repeat(range(len(points)), 4).tolist()
    assert actual["component"] == [1, 2, 3, 4] * len(points)
    assert (
        set(actual["n"]) == {len(distinct)}
        and actual["deviation"] == np.repeat(deviations, 4).tolist()
    )
    assert np.allclose(actual["whitened"], whitened.ravel(), atol=1e-9)
    assert np.allclose(actual["explained"], np.tile(explained, len(points)), rtol=1e-10)
    assert (
        len(set(actual["identity_error"])) == 1 and actual["identity_error"][0] < 1e-10
    )


def test_block_multiply_is_distributed_and_stable_with_large_offset(
    cluster_like, monkeypatch
):
    partition_sizes = []
    original_multiply = BlockMatrix.multiply

    def multiply_spy(left, right):
        product = original_multiply(left, right)
        partition_sizes.append(product.blocks.glom().map(len).collect())
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    rng = np.random.default_rng(0)
    points = 1e6 + rng.normal(size=(1200, 6)) @ rng.normal(size=(6, 6))
    matrix = VectorMatrix(
        make_embeddings(cluster_like, points.tolist(), "double"), block_cells=200
    )
    whitened_df, error = matrix.whiten(matrix.fit())

    assert (
        np.allclose(values(whitened_df), reference_whitening(points, 6)[0], atol=1e-6)
        and error < 1e-9
    )
    assert [sum(sizes) for sizes in partition_sizes] == [36, 36] and max(
        map(max, partition_sizes)
    ) <= 4


def test_fitted_model_whitens_new_data(spark):
    model = VectorMatrix(
        make_embeddings(spark, [[-3.0, 0.0], [3.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    ).fit()
    whitened_df, error = VectorMatrix(make_embeddings(spark, [[3.0, 1.0]])).whiten(
        model
    )
    assert np.allclose(
        values(whitened_df), [[2**0.5, 2**0.5]]
    ) and error == pytest.approx(1)
    assert model.explained == pytest.approx([0.9, 0.1])
    with pytest.raises(ConfigError):
        VectorMatrix(make_embeddings(spark, [[1.0]])).whiten(model)


def test_preserves_invalid_rows_and_drops_zero_variance_component(spark):
    vectors = [
        [0.0, 5.0],
        [-0.0, 5.0],
        [2.0, 5.0],
        *INVALID_VECTORS,
        [1.0] * 20_000,
        [2.0, None, 5.0],
    ]
    input_df = with_clashing_columns(
        make_embeddings(spark, vectors),
        "high low block vector length whitened folder a.b",
    )
    matrix = VectorMatrix(input_df)
    whitened_df = matrix.whiten(matrix.fit(2)).rows
    assert values(whitened_df) == [[-1.0], [-1.0], [1.0], *[None] * 7]
    assert (
        whitened_df.columns == input_df.columns
        and whitened_df.filter("block = 'mine' AND high = 'mine'").count() == 10
    )


@pytest.mark.parametrize(
    "vectors, expected", [([], []), ([None], [None]), ([[1.0, 2.0]] * 2, [[], []])]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(
    spark, tmp_path, vectors, expected
):
    matrix = VectorMatrix(make_embeddings(spark, vectors))
    assert values(matrix.whiten(matrix.fit()).rows) == expected
    make_embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitens_tied_variances_and_returns_null_on_deviation_overflow(spark, tmp_path):
    corners = [[x, y] for x in (-1e9, 1e9) for y in (-1e9, 1e9)]
    make_embeddings(spark, corners).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 8 and {(row.deviation, row.explained) for row in rows} == {
        (None, 0.5)
    }
    assert rows[0].identity_error < 1e-12
