"""Connected components by iterative graph contraction.

Each iteration reorders the nodes and merges every node into the lowest-ranked of itself and its
neighbours. The graph shrinks by a constant factor on average, so a path of any length needs only
a logarithmic number of iterations, each cheaper than the last (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the id of one member node.

    ``edges`` links the bigint nodes ``a`` and ``b``. Node ids are scoped to ``group_cols``.
    """
    contractions = []
    edges = _simplify_edges(edges, group_cols)
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, group_cols, len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = edges.join(
                leaders.withColumnRenamed("node", endpoint), [*group_cols, endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _simplify_edges(edges, group_cols)

    labels = edges.selectExpr(*group_cols, "a AS node", "b AS component").limit(0)
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(leader_labels, [*group_cols, "leader"], "left").select(
            *group_cols, "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _simplify_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate edges, drop self-loops and materialize to truncate lineage between iterations."""
    ordered = edges.filter("a <> b").selectExpr(
        *group_cols, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _elect_leaders(
    edges: DataFrame, group_cols: Sequence[str], iteration: int
) -> DataFrame:
    def rank(node_col: str) -> Column:
        # Rank by id first, so any component whose hub is its lowest id contracts in one iteration.
        return xxhash64(lit(iteration), node_col) if iteration else col(node_col)

    both_directions = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    min_neighbours = edges.selectExpr(*group_cols, both_directions).groupBy(
        *group_cols, "node"
    )
    min_neighbours = min_neighbours.agg(min_by("other", rank("other")).alias("other"))
    leader = when(rank("other") < rank("node"), col("other")).otherwise(col("node"))
    return materialize(
        min_neighbours.select(*group_cols, "node", leader.alias("leader"))
    )
