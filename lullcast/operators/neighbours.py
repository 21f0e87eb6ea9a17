"""Exact 2D k-nearest-neighbour search without a cross join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    row_number,
    sequence,
    when,
)

from lullcast.functions.stats import clamp
from lullcast.operators.reuse import materialize

_SQUARE_KEY = ("_level", "_column", "_row")
# Pads the search radius so floating-point error and distance rounding cannot exclude a tie.
_DISTANCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class GridPyramid:
    """Multi-resolution grid over a square extent, with 2**n cells per side at level n.

    Points outside the extent are clamped to the edge cells, which is slower but still exact.
    """

    origin: float
    side: float
    levels: Sequence[int]

    def index(self, coordinate: Column | str) -> Column:
        """Return the coordinate's cell index along one axis, at the row's `_level`."""
        cells_per_side = F.pow(lit(2.0), col("_level"))
        position = col(coordinate) if isinstance(coordinate, str) else coordinate
        return floor(
            clamp(
                (position - self.origin) / self.side * cells_per_side,
                0.0,
                cells_per_side - 1,
            )
        )

    def level_for(self, radius: Column) -> Column:
        """Return the finest level at which the search radius spans only a few cells."""
        eligible_levels = (
            when(radius <= 3 * self.side / 2**level, level) for level in self.levels
        )
        return greatest(lit(0), *eligible_levels)

    def place(self, points: DataFrame, x_col: str, y_col: str) -> DataFrame:
        """Assign points to grid cells, one row per point and level. Level 0 is always included."""
        levels = array(*map(lit, sorted({0, *self.levels})))
        return points.withColumn("_level", explode(levels)).withColumns(
            {"_column": self.index(x_col), "_row": self.index(y_col)}
        )


def knn_join(
    targets: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    count: int,
    ties: Sequence[Column | str],
    pyramid: GridPyramid,
    decimals: int | None = None,
) -> DataFrame:
    """Join each target to its `count` nearest candidates with the same keys, adding `distance`.

    Targets are distinct rows at (`x`, `y`); candidates are at (`candidate_x`, `candidate_y`).
    Distances are rounded to `decimals` (eight or more) if given, and `ties` lists the tie-breakers.

    A cell with at least `count` candidates bounds a target's search radius by the distance to the
    farthest corner of their bounding box. Each target uses the tightest bound from its surrounding
    cells at any level, and is compared only with candidates in the cells within that radius.
    """
    location_window = Window.partitionBy(*keys, "candidate_x", "candidate_y").orderBy(
        *ties
    )
    # Only the first `count` candidates at the same coordinates can ever be selected.
    pruned_candidates = materialize(_select_top_k(candidates, location_window, count))
    candidate_cells = pyramid.place(pruned_candidates, "candidate_x", "candidate_y")

    distance = hypot(col("x") - col("candidate_x"), col("y") - col("candidate_y"))
    pairs = (
        _find_search_squares(
            targets, _build_candidate_boxes(candidate_cells, keys, count), keys, pyramid
        )
        .join(candidate_cells, [*keys, *_SQUARE_KEY])
        .filter(distance <= col("_reach"))
        .withColumn(
            "distance", distance if decimals is None else F.round(distance, decimals)
        )
        .drop("_reach", *_SQUARE_KEY)
    )
    distance_window = Window.partitionBy(*targets.columns).orderBy("distance", *ties)
    return _select_top_k(pairs, distance_window, count)


def _select_top_k(df: DataFrame, window: WindowSpec, count: int) -> DataFrame:
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") <= count).drop("_rank")


def _build_candidate_boxes(
    candidate_cells: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Build bounding boxes for cells with enough candidates, replicated to the 8 adjacent cells."""
    boxes = (
        candidate_cells.groupBy(*keys, *_SQUARE_KEY)
        .agg(
            F.count("*").alias("_held"),
            F.min("candidate_x").alias("_left"),
            F.max("candidate_x").alias("_right"),
            F.min("candidate_y").alias("_bottom"),
            F.max("candidate_y").alias("_top"),
        )
        .filter((col("_held") >= count) | (col("_level") == 0))
    )
    for axis in ("_column", "_row"):
        boxes = boxes.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    return boxes


def _find_search_squares(
    targets: DataFrame, boxes: DataFrame, keys: Sequence[str], pyramid: GridPyramid
) -> DataFrame:
    x = col("x")
    y = col("y")
    radius = col("_reach")
    max_corner_distance = hypot(
        greatest(x - col("_left"), col("_right") - x),
        greatest(y - col("_bottom"), col("_top") - y),
    )

    def explode_cells_in_radius(centre: Column) -> Column:
        return explode(
            sequence(pyramid.index(centre - radius), pyramid.index(centre + radius))
        )

    return (
        pyramid.place(targets, "x", "y")
        .join(boxes, [*keys, *_SQUARE_KEY])
        .groupBy(*targets.columns)
        .agg((F.min(max_corner_distance) + _DISTANCE_TOLERANCE).alias("_reach"))
        .withColumn("_level", pyramid.level_for(radius))
        .withColumn("_column", explode_cells_in_radius(x))
        .withColumn("_row", explode_cells_in_radius(y))
    )
