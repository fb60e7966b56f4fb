"""Helpers for running NumPy code over a DataFrame's Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quaybook.llm.tables import temp_column_name

SLICE_BYTES = 1 << 18


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., list[tuple]],
    schema: str,
    *inputs: Column | str,
    size: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` in an Arrow UDF.

    ``compute`` receives a slice of each input column and returns one tuple per row. The first input must be the text.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0], size)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for a filter on its output.
    compute_udf = F.arrow_udf(compute_batch, result_schema).asNondeterministic()
    temp_col = temp_column_name()
    computed_df = df.withColumn(temp_col, compute_udf(*inputs))
    return computed_df.withColumns(
        {field: F.col(temp_col)[field] for field in result_schema.names}
    ).drop(temp_col)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most ``size`` bytes each, not counting each slice's last text."""
    lengths = pc.binary_length(as_bytes(texts)).to_numpy() + 1
    byte_offsets = np.cumsum(lengths) - lengths
    slice_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return (
        combined.cast(pa.large_binary()).fill_null(b"")
        if combined.null_count
        else combined.cast(pa.large_binary())
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = as_bytes(texts)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
