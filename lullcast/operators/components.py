"""Connected components by iterative graph contraction."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from lullcast.operators.reuse import materialize

# Maximum edges a task holds in memory at once: about 50 MB during labelling.
EDGES_PER_CHUNK = 500_000

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a `component` column with the ID of each node's connected component.

    `nodes` has a bigint `node`. `edges` has endpoints `a` and `b`, and a `neighbourhood` key that
    groups edges likely to be connected, such as a space-time tile; it affects only performance.

    Each task first contracts its local components, leaving a much smaller graph of the boundary
    edges between tasks. While that graph exceeds one chunk, every node merges into a pseudo-randomly
    chosen neighbour, which removes a constant fraction of the nodes per iteration regardless of
    path length (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions"). High-degree nodes are reduced only through aggregations.
    """
    partitioned_edges = edges.hint("rebalance", "neighbourhood").select("a", "b")
    local_labels = materialize(_label_chunks(partitioned_edges, edges_per_chunk))
    labels = local_labels.groupBy("node").agg(F.min("label").alias("label"))
    boundary_edges = _normalize_edges(
        local_labels.toDF("node", "a").join(labels.toDF("node", "b"), "node")
    )

    contractions = [labels]
    while (edge_count := boundary_edges.count()) > edges_per_chunk:
        new_labels = materialize(
            _compute_contraction_labels(boundary_edges, seed=len(contractions))
        )
        contractions.append(new_labels)
        boundary_edges = _normalize_edges(
            _relabel(_relabel(boundary_edges, "a", new_labels), "b", new_labels)
        )
    if edge_count:
        contractions.append(_label_chunks(boundary_edges.coalesce(1), edges_per_chunk))

    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "label", labels)
    return _relabel(nodes.withColumn("component", col("node")), "component", labels)


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique `node` ID, checkpointed so that task retries cannot reassign it."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select("node", "label").toDF(column, "_new"), column, "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _label_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            nodes, labels = _find_local_components(
                chunk["a"].to_numpy(), chunk["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "label": labels})

    return edges.mapInArrow(label_partition, "node bigint, label bigint")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows > chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None:
        yield buffer


def _find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge endpoints and, for each, the smallest node ID in its component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
