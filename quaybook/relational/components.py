"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in about log n iterations even for a chain of n nodes, and uses only min aggregations, so a
node's adjacency list is never collected in a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaybook.relational.frames import aggregate, null_safe_join, project, union_by_name
from quaybook.storage.scratch import materialize


def find_component_roots(
    input_edges: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``materialize_fn`` stores the edges after each iteration and returns the stored DataFrame.
    """
    edges = materialize_fn(
        project(
            input_edges.filter("a <> b"), node="greatest(a, b)", root="least(a, b)"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_fn(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["node"], smallest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return project(
        null_safe_join(edges, min_neighbours, ["root"]),
        "node",
        root="coalesce(smallest, root)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = null_safe_join(
        edges, aggregate(edges, ["node"], smallest="min(root)"), ["node"]
    )
    return project(
        edges_with_min, node="IF(root = smallest, node, root)", root="smallest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has an outgoing edge."""
    endpoints = union_by_name(
        project(edges, "node", points="true"),
        project(edges, node="root", points="false"),
    )
    degrees = aggregate(
        endpoints, ["node"], roots="count_if(points)", degree="count(*)"
    )
    return degrees.filter("roots > 0 AND degree > 1").isEmpty()
