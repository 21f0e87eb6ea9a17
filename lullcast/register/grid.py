"""The capacity grid: the points for which forecasts are requested, and their weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from lullcast.functions.geo import (
    cell_centre,
    great_circle_km,
    is_valid_coordinate,
    to_cartesian_km,
)
from lullcast.functions.stats import sum_where
from lullcast.operators.prefix import sum_before
from lullcast.operators.reuse import materialize
from lullcast.sources.csv_files import read_grids, write_grid, write_grids
from lullcast.sources.stored import StoredTable

MAX_DISTANCE_KM = 50.0

_TOTAL_COLUMNS = ("wind_mw", "solar_mw", "units")
_CUBE_KEY = ["cube_x", "cube_y", "cube_z"]


def build_grid(units: DataFrame, folder: str) -> DataFrame:
    """Aggregate the units into half-degree cells and overwrite the grid CSV in `folder`."""
    cells = materialize(
        units.groupBy(
            cell_centre(col("latitude")).alias("lat"),
            cell_centre(col("longitude")).alias("lon"),
        ).agg(*_capacity_aggregates())
    )
    indexed_cells = sum_before(cells, lit(1), "cell_no", [], col("lat"), ["lon"])
    grid = indexed_cells.select(
        "lat", "lon", col("cell_no").cast("int"), *_TOTAL_COLUMNS
    )
    write_grid(grid, folder)
    return grid


def update_grid_weights(capacity_grid: DataFrame, folder: str) -> None:
    """Update the weights in each zone's grid file from `capacity_grid`; unmatched cells get 0.

    Row order and coordinates are preserved because forecast documents are matched by position.
    """
    weight_columns = ["wind_mw", "solar_mw"]
    cells = read_grids(capacity_grid.sparkSession, folder).drop(*weight_columns)
    weighted_cells = cells.join(
        capacity_grid.select("lat", "lon", *weight_columns), ["lat", "lon"], "left"
    )
    write_grids(weighted_cells.fillna(0.0, weight_columns), folder)


def load_grids(spark: SparkSession, csv_folder: str, table_path: str) -> DataFrame:
    """Overwrite the grid table with the per-zone CSV files, preserving each cell's position."""
    cells = read_grids(spark, csv_folder).withColumnRenamed("cell_no", "cell_position")
    return StoredTable(spark, table_path).replace(cells)


def capacity_by_nearest_cell(
    units: DataFrame, grid: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Aggregate units by nearest grid cell; those with no cell in range go into one null-cell row.

    The spatial join buckets points into cubes with side `max_distance_km`, so each site is only
    compared with cells in the 27 cubes around it. Unlike latitude/longitude buckets, cubes also
    work at the poles and the antimeridian.
    """
    # Many units share a postcode centroid, so pre-aggregate to look up each location only once.
    sites = units.groupBy("latitude", "longitude").agg(*_capacity_aggregates())
    lat, lon = col("latitude"), col("longitude")
    cube_size_km = max_distance_km + 0.001
    grid_points = grid.groupBy("lat", "lon").agg(
        F.min(struct("zone", "cell_no")).alias("cell")
    )
    for axis, cube_index in _cube_coordinates(
        col("lat"), col("lon"), cube_size_km
    ).items():
        grid_points = grid_points.withColumn(
            axis, explode(sequence(cube_index - 1, cube_index + 1))
        )

    distance_m = floor(great_circle_km(lat, lon, col("lat"), col("lon")) * 1000 + 0.5)
    is_in_range = is_valid_coordinate(lat, lon) & (
        col("metres") <= max_distance_km * 1000
    )
    return (
        sites.withColumns(_cube_coordinates(lat, lon, cube_size_km))
        .join(grid_points, _CUBE_KEY, "left")
        .withColumn("metres", distance_m)
        .groupBy(*sites.columns)
        .agg(F.min(when(is_in_range, struct("metres", "cell"))).alias("nearest"))
        .groupBy("nearest.cell.zone", "nearest.cell.cell_no")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("units", "wind_mw", "solar_mw")
            ),
            F.max("nearest.metres").alias("max_distance_m"),
        )
    )


def _capacity_aggregates() -> list[Column]:
    technology = col("technology")
    capacity = col("capacity_mw")
    return [
        sum_where(technology == "wind", capacity).alias("wind_mw"),
        sum_where(technology == "solar", capacity).alias("solar_mw"),
        count("*").alias("units"),
    ]


def _cube_coordinates(
    lat: Column, lon: Column, cube_size_km: float
) -> dict[str, Column]:
    return {
        axis: floor(km / cube_size_km)
        for axis, km in zip(_CUBE_KEY, to_cartesian_km(lat, lon))
    }
