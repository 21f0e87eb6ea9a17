"""Warehouse models over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.sources.workspace import new_scratch_path
from lullcast.warehouse import actuals, matching, weather
from lullcast.warehouse.store import Warehouse


def weather_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the capacity-weighted weather for every forecast version."""
    tables = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return warehouse.weather_national.replace(tables.national)


def latest_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported wind and solar generation per zone and timestamp."""
    return DerivedTables(spark, data_dir).actuals


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every forecast version joined to the actual generation for its hour."""
    tables = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return warehouse.forecast_vs_actual.replace(tables.matched)


def quarter_hour_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to all actuals, interpolating for sub-hourly timestamps."""
    tables = DerivedTables(spark, data_dir)
    return matching.match_interpolated_forecasts(tables.national, tables.actuals)


def forecast_reweighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the full forecast history using the current capacity grid."""
    tables = DerivedTables(spark, data_dir)
    return weather.reweighted_weather(tables.weather, tables.grid_cells)


def actuals_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each generation reading with its validity interval."""
    return actuals.build_version_history(DerivedTables(spark, data_dir).generation)


def actuals_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision frequency and delay per zone, to size the ingestion lookback window."""
    return actuals.summarize_revisions(actuals_version_history(spark, data_dir))


def actuals_known_at_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest generation reading available as of each forecast pull."""
    tables = DerivedTables(spark, data_dir)
    return actuals.get_actuals_as_of_pull(tables.weather, tables.generation)
