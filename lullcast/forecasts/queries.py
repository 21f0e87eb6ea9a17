"""Forecast reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.forecasts import cells, skill, tracking, versions


def power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected wind and solar capacity factors for each forecast version."""
    return DerivedTables(spark, data_dir).power


def latest_cell_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each grid cell and hour."""
    return cells.get_latest_cell_forecasts(DerivedTables(spark, data_dir).weather)


def cell_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind speed errors per cell and lead day against the latest lead day 0 forecast."""
    return cells.compute_wind_error_by_cell(DerivedTables(spark, data_dir).weather)


def cell_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hub-height wind quantiles per cell and per zone."""
    return cells.estimate_wind_quantiles(DerivedTables(spark, data_dir).weather)


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national forecast for each hour as of noon on the previous day."""
    return versions.select_day_ahead_forecasts(DerivedTables(spark, data_dir).national)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each hour's power forecast changed between consecutive pulls."""
    return versions.compute_revision_stats(DerivedTables(spark, data_dir).power)


def lagged_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time-lagged ensemble from the last five forecasts for each hour."""
    return versions.build_lagged_ensemble(DerivedTables(spark, data_dir).power)


def weighting_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate capacity-weighted, unweighted and single-point wind speed with wind output."""
    tables = DerivedTables(spark, data_dir)
    return tracking.compare_averaging_methods(tables.weather, tables.actuals)


def hub_height_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind at each height and each radiation variable with generation, by lead day."""
    return tracking.compare_weather_variables(DerivedTables(spark, data_dir).matched)


def skill_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the wind, solar and combined forecasts by zone and lead day."""
    return skill.score_by_lead_day(DerivedTables(spark, data_dir).outcomes)


def skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast against a persistence baseline by zone and lead day."""
    tables = DerivedTables(spark, data_dir)
    return skill.score_against_persistence(tables.power, tables.factors)


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast error quantiles by zone and lead day."""
    return skill.estimate_error_quantiles(DerivedTables(spark, data_dir).outcomes)


def lull_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits, misses and false alarms for low-generation hours."""
    return skill.compute_hit_rates(DerivedTables(spark, data_dir).outcomes)


def rolling_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each power forecast by the mean error of the latest week available at pull time."""
    tables = DerivedTables(spark, data_dir)
    return skill.apply_bias_correction(tables.power, tables.factors)
