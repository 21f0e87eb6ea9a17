"""Single-machine reference implementations of the graph searches, used to verify the Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency(edges: Iterable[tuple]) -> dict:
    """Map each node of an undirected graph to its set of neighbours."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(start, adjacency: dict) -> dict:
    """Return the hop count from `start` to every reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    adjacency = build_adjacency(edges)
    unvisited = set(nodes)
    result = set()
    while unvisited:
        component = frozenset(shortest_path_lengths(unvisited.pop(), adjacency))
        result.add(component)
        unvisited -= component
    return result


def nearest_sources(states: list[tuple], edges: Iterable[tuple]) -> list[tuple]:
    """Find the nearest source for each non-source node in each snapshot.

    Takes (snapshot, node, is_source) tuples and returns (snapshot, node, hops, source) tuples.
    """
    adjacency = build_adjacency(edges)
    sources = defaultdict(list)
    for snapshot, node, is_source in states:
        if is_source:
            sources[snapshot].append(node)
    distances = {
        node: shortest_path_lengths(node, adjacency)
        for node in {state[1] for state in states}
    }

    def find_nearest(snapshot, node) -> tuple:
        reachable = (
            source for source in sources[snapshot] if source in distances[node]
        )
        return min(
            ((distances[node][source], source) for source in reachable),
            default=(None, None),
        )

    return [
        (snapshot, node, *find_nearest(snapshot, node))
        for snapshot, node, is_source in states
        if not is_source
    ]
