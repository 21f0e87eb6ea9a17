"""Low-wind regions tracked across grid cells and over time, regardless of zone boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    struct,
    when,
    xxhash64,
)

from lullcast.functions.clock import HOUR, WEEK, period_index, add_micros
from lullcast.functions.geo import CELL_DEGREES
from lullcast.operators.components import connected_components, assign_node_ids

CALM_KMH = 15
# Side length of the spatial tiles that group nearby edges so the same task labels them.
NEIGHBOURHOOD_DEGREES = 8

_POINT_KEY = ["valid_time", "lat", "lon"]
_FORWARD_OFFSETS = ((HOUR, 0.0, 0.0), (0, CELL_DEGREES, 0.0), (0, 0.0, CELL_DEGREES))


def find_calm_regions(weather: DataFrame, calm_kmh: float = CALM_KMH) -> DataFrame:
    """Return one row per connected component of calm cell-hours in each cell's latest forecast."""
    points = assign_node_ids(_find_calm_points(weather, calm_kmh))
    regions = connected_components(points, _build_adjacency_edges(points))

    # Grouping sets count each region's points by hour and by cell in one pass, at any region size.
    by_hour = ["component", "valid_time"]
    by_cell = ["component", "lat", "lon"]
    is_hour_group = col("valid_time").isNotNull()
    start_point = F.min(when(is_hour_group, struct("valid_time", "corner")))
    return (
        regions.withColumn("corner", struct("lat", "lon"))
        .groupingSets([by_hour, by_cell], "component", *_POINT_KEY)
        .agg(count("*").alias("points"), F.min("corner").alias("corner"))
        .groupBy("component")
        .agg(
            start_point["valid_time"].alias("start_time"),
            start_point["corner"]["lat"].alias("start_lat"),
            start_point["corner"]["lon"].alias("start_lon"),
            F.max("valid_time").alias("last_time"),
            F.sum(when(is_hour_group, col("points"))).alias("cell_hours"),
            count_if(~is_hour_group).alias("cells"),
            F.max(when(is_hour_group, col("points"))).alias("peak_cells"),
        )
        .drop("component")
    )


def _find_calm_points(weather: DataFrame, calm_kmh: float) -> DataFrame:
    """Return the cell-hours whose latest pull is calm in at least one zone.

    The pull must have a wind speed below `calm_kmh` for that cell-hour and none at or above it.
    """
    is_calm = col("wind_speed_120m") < calm_kmh
    ingest_ts = col("ingest_ts")

    def any_in_latest_pull(condition: Column) -> Column:
        return F.max(when(condition, ingest_ts)).eqNullSafe(F.max(ingest_ts))

    return (
        weather.filter(col("valid_time").isNotNull())
        .groupBy("zone", *_POINT_KEY)
        .agg(
            (any_in_latest_pull(is_calm) & ~any_in_latest_pull(~is_calm)).alias(
                "is_calm"
            )
        )
        .filter("is_calm")
        .select(*_POINT_KEY)
        .distinct()
    )


def _build_adjacency_edges(points: DataFrame) -> DataFrame:
    lat, lon = col("lat"), col("lon")
    neighbours = (
        struct(
            add_micros("valid_time", time_offset).alias("valid_time"),
            (lat + lat_offset).alias("lat"),
            (lon + lon_offset).alias("lon"),
        )
        for time_offset, lat_offset, lon_offset in _FORWARD_OFFSETS
    )
    neighbourhood = xxhash64(
        period_index("valid_time", WEEK),
        floor(lat / NEIGHBOURHOOD_DEGREES),
        floor(lon / NEIGHBOURHOOD_DEGREES),
    )
    return (
        points.select(col("node").alias("a"), inline(array(*neighbours)))
        .join(points.withColumnRenamed("node", "b"), _POINT_KEY)
        .select("a", "b", neighbourhood.alias("neighbourhood"))
    )
