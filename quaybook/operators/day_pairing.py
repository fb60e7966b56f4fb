"""Greedily match left days to right days, earliest first: the only sequential step of a date-tolerant comparison.

It operates on daily counts rather than rows, so input size is bounded by the number of distinct dates. This
module imports nothing from the rest of the package, so it can be pickled by value and sent to the executors.
"""

from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa

# A run pairs ``size`` rows of ``left_day`` with ``size`` rows of ``right_day``, offset by the rows already matched.
RUN_FIELDS = ("left_day", "left_used", "right_day", "right_used", "size")


def pair_groups(groups: pa.Array, tolerance: int) -> pa.Array:
    """Compute the runs for each group from its ``(day, lefts, rights)`` list, which must be in ascending day order."""
    result_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN_FIELDS]))
    return pa.array(
        [list(pair_days(days, tolerance)) for days in groups.to_pylist()], result_type
    )


def pair_days(days: list[dict[str, int]], tolerance: int) -> Iterator[tuple[int, ...]]:
    """Yield runs that match each left row to the earliest unmatched right row within ``tolerance`` days."""
    right_counts = {entry["day"]: entry["rights"] for entry in days if entry["rights"]}
    right_queue = deque(right_counts)
    right_used = Counter()
    for entry in days:
        left_day, left_used = entry["day"], 0
        while (
            right_queue
            and left_used < entry["lefts"]
            and right_queue[0] <= left_day + tolerance
        ):
            right_day = right_queue[0]
            size = (
                min(
                    entry["lefts"] - left_used,
                    right_counts[right_day] - right_used[right_day],
                )
                if right_day >= left_day - tolerance
                else 0
            )
            if size:
                yield left_day, left_used, right_day, right_used[right_day], size
                left_used += size
                right_used[right_day] += size
            else:
                right_queue.popleft()
