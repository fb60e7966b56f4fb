"""Minimum-cost binary labelling of a page's blocks, solved as a max-flow/min-cut problem."""

from collections import deque
from collections.abc import Iterable


def source_side(gains: list[int], edges: Iterable[tuple[int, int, int]]) -> list[bool]:
    """Return a mask of the node set that maximises total gain minus cut edge weight. Ties go to the smallest set.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the sink. Each node
    pushes its excess along shortest augmenting paths. If excess remains, all nodes reachable from it are on the source
    side. No later augmenting path can pass through them, so every search stays local.
    """
    excess = list(gains)
    in_source = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for left, right, weight in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + weight
        )
    for start in range(len(gains)):
        while excess[start] > 0 and not in_source[start]:
            parents, sink = _find_augmenting_path(start, excess, residual, in_source)
            if sink is None:
                for node in parents:
                    in_source[node] = True
            else:
                _augment_flow(start, sink, parents, excess, residual)
    return in_source


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], in_source: list[bool]
) -> tuple[dict, int | None]:
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not in_source[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment_flow(
    start: int,
    sink: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict],
) -> None:
    path, node = [], sink
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[sink], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[sink] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
