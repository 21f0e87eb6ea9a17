"""Multi-source breadth-first search on one graph, with different sources per snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lullcast.operators.reuse import materialize

_NODE_KEY = ["snapshot", "node"]


def find_nearest_sources(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nearest `source` and its distance in `hops` for each snapshot's non-source nodes.

    `states` has one row per bigint `snapshot` and string `node`, with `is_source`. `edges` has the
    two endpoints of each undirected edge. Paths may cross nodes missing from the snapshot. Ties
    go to the smallest source ID. `hops` and `source` are null if no source is reachable.

    All snapshots advance together, with one join per hop. A snapshot leaves the search once all
    its non-source nodes have been visited.
    """
    edges = edges.toDF("a", "b")
    adjacency = materialize(edges.union(edges.select("b", "a")).toDF("node", "_next"))
    targets = unvisited = states.filter(~col("is_source")).select(*_NODE_KEY)
    frontier = states.filter("is_source").selectExpr(
        *_NODE_KEY, "0 as hops", "node as source"
    )
    visited = recent_frontiers = frontier
    while not frontier.isEmpty():
        neighbours = (
            frontier.join(unvisited, "snapshot", "left_semi")
            .join(adjacency, "node")
            .groupBy("snapshot", col("_next").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("source").alias("source"))
        )
        # In an undirected graph, a hop can only revisit nodes from the last two frontiers.
        next_frontier = materialize(
            neighbours.join(recent_frontiers, _NODE_KEY, "left_anti")
        )
        unvisited = materialize(unvisited.join(next_frontier, _NODE_KEY, "left_anti"))
        recent_frontiers = frontier.union(next_frontier)
        frontier = next_frontier
        visited = visited.union(frontier)
    return targets.join(visited, _NODE_KEY, "left")
