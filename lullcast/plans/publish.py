"""Publish units, grids and warehouse models from a register export for downstream tools."""

from pyspark.sql import DataFrame

from lullcast.ingest.forecasts import ingest_forecasts
from lullcast.plans.build import build_national_weather, build_warehouse
from lullcast.register.grid import build_grid, update_grid_weights
from lullcast.register.load import load_units
from lullcast.sources.csv_files import read_grids


def publish_register(
    records: DataFrame, centroids: DataFrame, warehouse_root: str
) -> DataFrame:
    """Overwrite the `register` Parquet tables and the `capacity_grid` CSV, and return the grid."""
    units = load_units(records, centroids, f"{warehouse_root}/register").units
    return build_grid(units, f"{warehouse_root}/capacity_grid")


def publish_warehouse(
    records: DataFrame, centroids: DataFrame, landing_root: str, warehouse_root: str
) -> None:
    """Overwrite units, grid and models at their fixed paths, and register the models as views."""
    publish_register(records, centroids, warehouse_root)
    build_warehouse(records.sparkSession, landing_root, warehouse_root)


def refresh_grids(
    records: DataFrame,
    centroids: DataFrame,
    payloads: DataFrame,
    grids_folder: str,
    landing_root: str,
    warehouse_root: str,
) -> DataFrame:
    """Propagate a new register export to the forecasts and return the rebuilt national weather.

    Each zone's grid file is updated with the export's capacities, and new pulls are ingested with
    those weights. Previously landed pulls keep their weights. Having no new pulls is not an error.
    """
    spark = records.sparkSession
    update_grid_weights(
        publish_register(records, centroids, warehouse_root), grids_folder
    )
    ingest_forecasts(payloads, read_grids(spark, grids_folder), landing_root)
    return build_national_weather(spark, landing_root, warehouse_root)
