"""Merge sort for the suffixes within one task. Each comparison takes a logarithmic number of hash lookups."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from quaybook.llm.batches import positions_within_runs

_HASH_MODULUS = 2**61 - 1
HASH_BASES = (
    0x1B873593CC9E2D51,
    0x0AF251AF3B0F025B,
    0x165667B19E3779F9,
    0x127D4EB2F165667C,
)


class SuffixArray(NamedTuple):
    """The ``rank`` of each suffix, and the longest common prefix (LCP) array ``common``, indexed by rank."""

    rank: np.ndarray
    common: np.ndarray

    def classes(self, length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids, shared by suffixes in a bucket whose first ``length`` symbols match."""
        return np.cumsum(self.common < length)[self.rank[suffixes]]


def sort_suffixes(
    symbols: np.ndarray, bucket_sizes: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> SuffixArray:
    """Stably sort the rows of ``symbols`` within consecutive buckets of the given sizes.

    Adjacent rows in the result are then verified symbol by symbol. If a hash collision corrupted the sort, it is
    retried with the next base, so the result is always exact.
    """
    terminated = np.pad(symbols, ((0, 0), (0, 1)))
    non_first_idx = np.flatnonzero(positions_within_runs(bucket_sizes))
    for base in bases:
        hashed = _HashedSuffixes(terminated, base)
        order = _merge_sort(hashed, bucket_sizes)
        lower = order[non_first_idx - 1]
        upper = order[non_first_idx]
        lcp_lengths = hashed.common_extension(lower, upper)
        if _verify_sort_order(terminated[lower], terminated[upper], lcp_lengths):
            rank = np.empty_like(order)
            lcp_array = np.zeros_like(order)
            rank[order], lcp_array[non_first_idx] = np.arange(len(order)), lcp_lengths
            return SuffixArray(rank, lcp_array)
    raise ArithmeticError("The polynomial hashes collided for every base")


class _HashedSuffixes:
    """Suffixes terminated by a 0 sentinel, with the polynomial hash of every prefix."""

    def __init__(self, terminated: np.ndarray, base: int):
        self.stride = terminated.shape[1]
        self.symbols = terminated.ravel()
        powers = np.array(
            [pow(base, exponent, _HASH_MODULUS) for exponent in range(1, self.stride)],
            np.int64,
        )
        hashes = np.zeros(terminated.shape, np.int64)
        np.multiply(terminated[:, :-1], powers, out=hashes[:, 1:])
        self.hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Binary search for the length of the longest prefix with equal hashes, for each pair of suffixes."""
        left = left * self.stride
        right = right * self.stride
        max_length = self.stride - 1
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(max_length.bit_length())):
            candidate = np.minimum(length + (1 << bit), max_length)
            length = np.where(
                self.hashes[left + candidate] == self.hashes[right + candidate],
                candidate,
                length,
            )
        return length

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the first symbols after the common prefix, returning a negative, zero or positive value per pair."""
        length = self.common_extension(left, right)
        return (
            self.symbols[left * self.stride + length]
            - self.symbols[right * self.stride + length]
        )


def _merge_sort(suffixes: _HashedSuffixes, bucket_sizes: np.ndarray) -> np.ndarray:
    """Bottom-up merge sort of all buckets at once. Each merge binary searches a suffix's rank in the other run."""
    positions = positions_within_runs(bucket_sizes)
    sizes = np.repeat(bucket_sizes, bucket_sizes)
    order, run_length = np.arange(len(positions)), 1
    while len(merge_idx := np.flatnonzero(sizes > run_length)):
        position = positions[merge_idx]
        suffix_ids = order[merge_idx]
        bucket_start = merge_idx - position
        run_offset = position & -run_length
        other_run_start = bucket_start + (run_offset ^ run_length)
        is_right_run = (position & run_length) > 0
        low = other_run_start.copy()
        high = np.minimum(other_run_start + run_length, bucket_start + sizes[merge_idx])
        while len(search_idx := np.flatnonzero(low < high)):
            middle = (low[search_idx] + high[search_idx]) >> 1
            sorts_after = (
                suffixes.compare(order[middle], suffix_ids[search_idx])
                < is_right_run[search_idx]
            )
            low[search_idx[sorts_after]] = middle[sorts_after] + 1
            high[search_idx[~sorts_after]] = middle[~sorts_after]
        order[bucket_start + (position & ~run_length) + low - other_run_start] = (
            suffix_ids
        )
        run_length *= 2
    return order


def _verify_sort_order(
    lower: np.ndarray, upper: np.ndarray, lcp_lengths: np.ndarray
) -> bool:
    is_mismatch = lower != upper
    is_mismatch[:, -1] = True
    pair_idx = np.arange(len(lower))
    is_sorted = lower[pair_idx, lcp_lengths] <= upper[pair_idx, lcp_lengths]
    return bool(np.all((is_mismatch.argmax(axis=1) == lcp_lengths) & is_sorted))
