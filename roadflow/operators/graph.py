"""Connected components."""

from pyspark.sql import DataFrame

from roadflow.functions.expressions import named_columns
from roadflow.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes get no row of their own. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the number of edges never grows, and
    a path graph converges in a logarithmic number of iterations.
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = _with_smallest_neighbour(edges, of="root")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = _with_smallest_neighbour(edges, of="node")
    return joined.select(
        *named_columns(node="if(root = smallest, node, root)", root="smallest")
    ).distinct()


def _with_smallest_neighbour(edges: DataFrame, of: str) -> DataFrame:
    """Add the ``smallest`` neighbour of the endpoint in column ``of``, or null if none is smaller.

    The join key is the bitwise complement of the id. This forces a separate shuffle on the
    aggregated side, which Spark needs to split a high-degree node's skewed partition across tasks.
    """
    min_neighbours = edges.groupBy("node").agg(*named_columns(smallest="min(root)"))
    inverted = min_neighbours.selectExpr("~node AS inverted", "smallest")
    return edges.selectExpr("*", f"~{of} AS inverted").join(
        inverted, "inverted", "left"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    per_node = endpoints.groupBy("id").agg(
        *named_columns(is_unsettled="bool_or(has_root) AND count(*) > 1")
    )
    return per_node.filter("is_unsettled").isEmpty()
