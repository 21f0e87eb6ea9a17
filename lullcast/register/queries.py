"""Register jobs and reports that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.register import capacity, grid, load, sampling, units
from lullcast.sources.register_xml import parse_export
from lullcast.sources.tables import Tables
from lullcast.sources.workspace import new_scratch_path


def unit_register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the operating wind and solar units from the register export."""
    tables = Tables(spark, data_dir)
    centroids = units.postcode_centroids(tables.postcode_centroids)
    return load.load_units(
        tables.register_records, centroids, new_scratch_path(spark, "units")
    ).units


def register_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept, recovered and dropped records in each register file."""
    return units.build_file_report(_load_assessed_records(spark, data_dir))


def capacity_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the half-degree capacity grid as CSV and return its cells."""
    return grid.build_grid(
        _load_valid_units(spark, data_dir), new_scratch_path(spark, "grid")
    )


def capacity_by_location_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installed capacity by technology and location source."""
    return capacity.by_location_source(_load_valid_units(spark, data_dir))


def installed_capacity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity growth of currently operating units by commissioning month."""
    return capacity.capacity_by_start_month(_load_valid_units(spark, data_dir))


def postcode_fallback_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance from units with known coordinates to their postcode centroids."""
    return capacity.measure_fallback_error(_load_valid_units(spark, data_dir))


def nearest_cell_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate capacity by nearest forecast point and report any uncovered capacity."""
    cells = Tables(spark, data_dir).grid_cells
    return grid.capacity_by_nearest_cell(_load_valid_units(spark, data_dir), cells)


def capacity_sampling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select forecast points closer to installed capacity than the same number of grid cells."""
    return sampling.select_sampling_points(_load_valid_units(spark, data_dir))


def _load_assessed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    centroids = units.postcode_centroids(tables.postcode_centroids)
    return units.assess_records(parse_export(tables.register_records), centroids)


def _load_valid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.filter_valid_units(_load_assessed_records(spark, data_dir))
