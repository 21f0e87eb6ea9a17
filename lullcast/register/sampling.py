"""Select forecast points based on installed capacity instead of a regular grid.

Runs a capacity-weighted k-means, where k is the number of cells in the half-degree grid. The map
is partitioned into tiles that are clustered in parallel. Each tile computes the marginal gain of
every additional point, points are allocated to the highest gains across all tiles, and each tile
then places its allocated points.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit

from lullcast.functions.geo import CELL_DEGREES, cell_centre
from lullcast.functions.stats import magnitude_bucket, weighted_mean
from lullcast.operators.neighbours import GridPyramid, knn_join
from lullcast.operators.prefix import sum_before
from lullcast.operators.reuse import materialize

# The length of a degree of longitude in degrees of latitude, at the latitude of central Europe.
LON_SCALE = 0.63
# A tile has 6 x 6 cells of 12 x 12 patches, so a task never clusters more than 5,184 patches.
CELLS_PER_TILE_SIDE = 6
PATCHES_PER_CELL_SIDE = 12
REFINEMENT_ITERATIONS = 20

_TILE_KEY = ["tile_row", "tile_column"]
_POINT_COLUMNS = ["lat", "lon"]
# Grid resolutions range from 8 degrees down to 0.25 degrees.
_PYRAMID = GridPyramid(origin=-128.0, side=256.0, levels=(5, 7, 9, 10))

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def select_sampling_points(units: DataFrame) -> DataFrame:
    """Return points with their nearest units' count, capacity and weighted squared distance."""
    sites = materialize(
        units.where(col("capacity_mw") > 0)
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("units"), F.sum("capacity_mw").alias("capacity_mw"))
    )
    patches = materialize(_aggregate_patches(sites))
    points = (
        patches.join(_allocate_extra_points(patches), _TILE_KEY, "left")
        .fillna(0, ["extra_points"])
        .groupBy(*_TILE_KEY)
        .applyInPandas(_place_points, "lat double, lon double")
    )
    assigned_sites = knn_join(
        sites.withColumns({"x": col("longitude") * LON_SCALE, "y": col("latitude")}),
        points.withColumns(
            {"candidate_x": col("lon") * LON_SCALE, "candidate_y": col("lat")}
        ),
        keys=[],
        count=1,
        ties=_POINT_COLUMNS,
        pyramid=_PYRAMID,
    )
    point_stats = materialize(
        assigned_sites.groupBy(*_POINT_COLUMNS).agg(
            F.sum("units").alias("units"),
            F.sum("capacity_mw").alias("capacity_mw"),
            F.sum(col("capacity_mw") * F.pow("distance", 2)).alias("spread"),
        )
    )
    numbered = sum_before(
        point_stats, lit(1), "point_no", [], floor("lat"), _POINT_COLUMNS
    )
    return numbered.select(col("point_no").cast("int"), *point_stats.columns)


def _aggregate_patches(sites: DataFrame) -> DataFrame:
    """Aggregate sites into small patches, each located at its capacity-weighted centroid.

    Aggregates are rounded to single precision so that results do not depend on summation order.
    """
    lat, lon = col("latitude"), col("longitude")
    dlat = lat - col("cell_lat")
    dlon = lon - col("cell_lon")
    capacity = col("capacity_mw")
    patch_degrees = CELL_DEGREES / PATCHES_PER_CELL_SIDE
    tile_degrees = CELL_DEGREES * CELLS_PER_TILE_SIDE

    def round_to_float32(value: Column) -> Column:
        return value.cast("float").cast("double")

    return (
        sites.withColumns({"cell_lat": cell_centre(lat), "cell_lon": cell_centre(lon)})
        .groupBy(
            "cell_lat",
            "cell_lon",
            *(floor(axis / patch_degrees) for axis in (dlat, dlon)),
        )
        .agg(
            (col("cell_lat") + round_to_float32(weighted_mean(dlat, capacity))).alias(
                "lat"
            ),
            (col("cell_lon") + round_to_float32(weighted_mean(dlon, capacity))).alias(
                "lon"
            ),
            round_to_float32(F.sum(capacity)).alias("weight"),
        )
        .select(
            floor(col("cell_lat") / tile_degrees).alias("tile_row"),
            floor(col("cell_lon") / tile_degrees).alias("tile_column"),
            "cell_lat",
            "cell_lon",
            *_POINT_COLUMNS,
            "weight",
        )
    )


def _allocate_extra_points(patches: DataFrame) -> DataFrame:
    """Return the number of points allocated to each tile in addition to its first."""
    budget = patches.agg(
        count_distinct("cell_lat", "cell_lon") - count_distinct(*_TILE_KEY)
    )
    split_gains = materialize(
        patches.groupBy(*_TILE_KEY).applyInPandas(
            _compute_split_gains,
            "tile_row bigint, tile_column bigint, split_no int, gain double",
        )
    )
    loss = -col("gain")
    ranked_splits = sum_before(
        split_gains,
        lit(1),
        "better",
        [],
        magnitude_bucket(loss),
        [loss, *_TILE_KEY, "split_no"],
    )
    top_splits = ranked_splits.where(col("better") < budget.scalar())
    return top_splits.groupBy(*_TILE_KEY).agg(count("*").alias("extra_points"))


def _compute_split_gains(key: tuple[int, int], patches: pd.DataFrame) -> pd.DataFrame:
    clusterer = _TileClusterer(patches)
    # Make gains non-increasing so that a split never outranks the earlier splits it depends on.
    gains = np.minimum.accumulate([clusterer.split() for _ in range(len(patches) - 1)])
    return pd.DataFrame(
        {**dict(zip(_TILE_KEY, key)), "split_no": range(len(gains)), "gain": gains}
    )


def _place_points(patches: pd.DataFrame) -> pd.DataFrame:
    clusterer = _TileClusterer(patches)
    for _ in range(patches["extra_points"].iat[0]):
        clusterer.split()
    return pd.DataFrame(
        clusterer.refined_centres() / (1.0, LON_SCALE), columns=_POINT_COLUMNS
    )


class _TileClusterer:
    """Divisive clustering of the patches in one tile, one split at a time."""

    def __init__(self, patches: pd.DataFrame):
        sorted_patches = patches.sort_values(_POINT_COLUMNS)
        self._places = sorted_patches[_POINT_COLUMNS].to_numpy() * (1.0, LON_SCALE)
        limits = np.finfo(np.float32)
        self._weights = (
            sorted_patches["weight"].to_numpy().clip(limits.tiny, limits.max)
        )
        self._cluster = np.zeros(len(sorted_patches), dtype=np.int64)
        self._gains = np.full(len(sorted_patches), -1.0)
        self._cut_off: dict[int, np.ndarray] = {}
        self._find_cut(0)

    def split(self) -> float:
        """Apply the highest-gain split and return the reduction in weighted squared distance."""
        parent_id = int(self._gains.argmax())
        new_id = len(self._cut_off)
        gain = self._gains[parent_id]
        self._cluster[self._cut_off[parent_id]] = new_id
        self._find_cut(parent_id)
        self._find_cut(new_id)
        return gain

    def refined_centres(self) -> np.ndarray:
        """Return the cluster centres after a bounded number of k-means (Lloyd) iterations."""
        labels = self._cluster
        for _ in range(REFINEMENT_ITERATIONS):
            moments = [
                np.bincount(labels, self._weights * axis) for axis in self._places.T
            ]
            centres = (
                np.column_stack(moments) / np.bincount(labels, self._weights)[:, None]
            )
            offsets = (
                chunk[:, None] - centres for chunk in np.array_split(self._places, 16)
            )
            nearest = np.concatenate(
                [(offset**2).sum(axis=2).argmin(axis=1) for offset in offsets]
            )
            if np.array_equal(nearest, labels):
                break
            labels = np.unique(nearest, return_inverse=True)[1]
        return centres

    def _find_cut(self, cluster_id: int) -> None:
        """Store the cluster's best axis-aligned split; a single patch cannot be split."""
        members = np.flatnonzero(self._cluster == cluster_id)
        self._gains[cluster_id], self._cut_off[cluster_id] = -1.0, members[:0]
        if len(members) < 2:
            return
        for axis in self._places[members].T:
            order = members[axis.argsort(kind="stable")]
            weights = self._weights[order, None]
            moments = weights * (self._places[order] - self._places[order[0]])
            left, right = _prefix_suffix_sums(weights)
            left_moment, right_moment = _prefix_suffix_sums(moments)
            centre_diff = left_moment / left - right_moment / right
            gains = (centre_diff**2 * left * right / (left + right)).sum(axis=1)
            if gains.max() > self._gains[cluster_id]:
                self._gains[cluster_id] = gains.max()
                self._cut_off[cluster_id] = order[gains.argmax() + 1 :]


def _prefix_suffix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix and suffix sums for each split position between consecutive rows."""
    return values.cumsum(axis=0)[:-1], values[::-1].cumsum(axis=0)[-2::-1]
