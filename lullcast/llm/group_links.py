"""Connected components from a pairwise predicate within groups, without materializing all pairs.

Group members are compared inside tasks, in tiles of bounded size. Each task skips pairs that are
already connected and returns only a spanning forest. A group that fits in one tile needs no more
work. Larger groups are hash-partitioned into tiles with two different salts, which connects their
mutually similar members in linear time. Only the unmatched members, those outside the group's
largest component, are then compared with all the others. No connection is missed, and the extra
cost is the number of unmatched members times the size of their group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from lullcast.llm.documents import Materializer
from lullcast.operators.components import connected_components

# Takes a batch of tiles and returns a function that maps two arrays of row indices to a match mask.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_BYTES_PER_BATCH = 1 << 22


def approximate_components(
    members: DataFrame, features: DataFrame, test: PairPredicate, store: Materializer
) -> DataFrame:
    """Approximate `linked_components` in linear time by connecting multi-tile groups untested."""
    grouped_df = _assign_tile_counts_and_hubs(members, store)
    tile_assignments = grouped_df.filter("tiles = 1").selectExpr(
        "`group` as tile", "node", "node as component"
    )
    star_edges = grouped_df.filter("tiles > 1").select("hub", "node")
    return store(
        _components_from_edges(
            store(
                _build_spanning_forests(tile_assignments, features, test).union(
                    star_edges
                )
            )
        )
    )


def linked_components(
    members: DataFrame,
    features: DataFrame,
    test: PairPredicate,
    store: Materializer,
    hub_by: str = "node",
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge.

    `members` has one row per `group` and `node` (both bigint), where `load` is the fraction of a
    tile that the node occupies. `features` has one row per `node` with the columns `test` reads.
    The member with the smallest `hub_by` is replicated to every tile of its group, so choose a
    column that favours well-connected nodes.
    """
    grouped_df = _assign_tile_counts_and_hubs(members, store, hub_by)
    salts = sequence(lit(1), least(col("tiles"), lit(2)))
    hub_tiles = when(col("node") == col("hub"), sequence(lit(0), col("tiles") - 1))
    tile_assignments = (
        grouped_df.withColumn("deal", explode(salts))
        .withColumn(
            "part",
            explode(hub_tiles.otherwise(array(_salted_tile_index("tiles", "deal")))),
        )
        .selectExpr(
            "xxhash64(`group`, deal, part) as tile", "node", "node as component"
        )
    )
    edges = store(_build_spanning_forests(tile_assignments, features, test))
    components = store(_components_from_edges(edges))
    if grouped_df.filter("tiles > 1").isEmpty():
        return components

    unmatched_tiles = _tile_unmatched_members(
        grouped_df.filter("tiles > 1"), components, store
    )
    extra_edges = store(_build_spanning_forests(unmatched_tiles, features, test))
    return (
        components
        if extra_edges.isEmpty()
        else store(_components_from_edges(edges.union(extra_edges)))
    )


def _assign_tile_counts_and_hubs(
    members: DataFrame, store: Materializer, hub_by: str = "node"
) -> DataFrame:
    """Drop singleton groups and add each group's tile count (`tiles`) and `hub` node."""
    groups = members.groupBy("group").agg(
        count("*").alias("size"),
        ceil(F.sum("load")).alias("tiles"),
        min_by("node", hub_by).alias("hub"),
    )
    return store(members.join(store(groups.filter("size > 1").drop("size")), "group"))


def _salted_tile_index(tile_count_col: str, salt_col: str) -> Column:
    return pmod(xxhash64("group", salt_col, "node"), col(tile_count_col))


def _tile_unmatched_members(
    members: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Build tiles that pair each partition of unmatched members with every one in its group."""
    member_components = store(
        members.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_loads = member_components.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    main_load = F.max("load")
    unmatched_load = F.sum("load") - F.max("load")
    partition_counts = store(
        component_loads.groupBy("group")
        .agg(
            max_by("component", "load").alias("main"),
            ceil(main_load).alias("main_parts"),
            ceil(unmatched_load).alias("stray_parts"),
        )
        .filter("stray_parts > 0")
    )
    # Unmatched members get non-negative partition indices; the main component gets negative ones.
    is_unmatched = col("component") != col("main")
    partition_index = when(is_unmatched, _salted_tile_index("stray_parts", "main"))
    min_partner_index = when(is_unmatched, -col("main_parts")).otherwise(0)
    return (
        member_components.join(partition_counts, "group")
        .withColumn(
            "part",
            partition_index.otherwise(-1 - _salted_tile_index("main_parts", "main")),
        )
        .withColumn(
            "partner", explode(sequence(min_partner_index, col("stray_parts") - 1))
        )
        .select(
            xxhash64("group", sort_array(array("part", "partner"))).alias("tile"),
            "node",
            "component",
        )
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.distinct()
    nodes = distinct_edges.select(explode(array("a", "b")).alias("node")).distinct()
    return connected_components(
        nodes, distinct_edges.withColumn("neighbourhood", col("a"))
    )


def _build_spanning_forests(
    tile_assignments: DataFrame, features: DataFrame, test: PairPredicate
) -> DataFrame:
    """Return spanning edges (`a`, `b`) connecting components with matching rows in each tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_ids = batch["tile"].to_numpy()
            components = batch["component"].to_numpy()
            is_component_start = np.append(
                True, (np.diff(tile_ids) != 0) | (np.diff(components) != 0)
            )
            row_indices = np.arange(len(batch))
            roots = _union_find_tiles(
                tile_ids,
                np.maximum.accumulate(row_indices * is_component_start),
                test(batch),
            )
            is_merged = is_component_start & (roots != row_indices)
            yield pa.record_batch(
                {"a": components[roots[is_merged]], "b": components[is_merged]}
            )

    tiled_df = tile_assignments.join(features, "node").repartition("tile")
    return tiled_df.sortWithinPartitions("tile", "component").mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def _union_find_tiles(
    tile_ids: np.ndarray,
    roots: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run vectorized union-find over all tiles, comparing rows at increasing offsets."""
    left, offset = np.arange(len(tile_ids)), 1
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    while len(left := left[left + offset < tile_ends[left]]):
        candidates = left[roots[left] != roots[left + offset]]
        matches = candidates[is_match(candidates, candidates + offset)]
        edge_roots = roots[np.stack([matches, matches + offset])]
        while edge_roots.size:
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(compressed_roots := roots[roots], roots):
                roots = compressed_roots
            edge_roots = roots[edge_roots]
            edge_roots = edge_roots[:, edge_roots[0] != edge_roots[1]]
        offset += 1
    return roots


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of a few megabytes without splitting any tile."""
    buffer = None
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * _BYTES_PER_BATCH // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
            tile_ids = buffer["tile"].to_numpy()
            if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
                yield buffer[:last_tile_start]
                buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer
