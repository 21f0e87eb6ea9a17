"""Generation reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.generation import extremes, faults, hourly


def capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind and solar output as a fraction of installed capacity."""
    return DerivedTables(spark, data_dir).factors.drop("installed_mw")


def hourly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current hourly generation for all 17 series in long format."""
    return hourly.unpivot_series(DerivedTables(spark, data_dir).hourly)


def generation_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generated energy and the wind and solar share, with subtotals."""
    return hourly.compute_energy_mix(DerivedTables(spark, data_dir).hourly)


def generation_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind and solar series with a row for every hour and short gaps interpolated."""
    return faults.fill_gaps(DerivedTables(spark, data_dir).actuals)


def generation_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of wind readings stuck at a constant value."""
    return faults.detect_flatlines(DerivedTables(spark, data_dir).actuals)


def duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of the hourly capacity factor, per zone and overall."""
    return extremes.duration_curve(DerivedTables(spark, data_dir).factors)


def worst_rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-output 24-, 48- and 120-hour rolling windows per zone and month."""
    return extremes.find_lowest_output_windows(DerivedTables(spark, data_dir).factors)


def steepest_output_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten steepest three-hour drops in wind and solar output per zone."""
    return extremes.find_steepest_drops(DerivedTables(spark, data_dir).factors)
