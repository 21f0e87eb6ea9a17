"""Lull report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.forecasts.power import power_forecast
from lullcast.lulls import backup, calm, climate, events, return_periods


def lull_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least 24 hours with wind and solar output below 10% of capacity."""
    return DerivedTables(spark, data_dir).lulls


def forecast_lull_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lulls predicted by each forecast pull, flagging those from the latest pull."""
    tables = DerivedTables(spark, data_dir)
    return events.mark_current(events.find_forecast_lulls(tables.power), tables.weather)


def lull_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed lull's warning lead time and the number of pulls that predicted it."""
    tables = DerivedTables(spark, data_dir)
    return events.compute_warning_lead_times(
        tables.lulls, events.find_forecast_lulls(tables.power)
    )


def lull_definition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lull counts and durations for each threshold and minimum duration."""
    return events.sweep_lull_definitions(DerivedTables(spark, data_dir).factors)


def lull_backup_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backup generation mix during lulls, by plant type."""
    tables = DerivedTables(spark, data_dir)
    return backup.backup_mix(tables.hourly, tables.lulls)


def storage_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage each zone needs to maintain supply at 10% of capacity."""
    return backup.compute_required_storage(DerivedTables(spark, data_dir).factors)


def lull_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's 10-year and 50-year return levels for lull duration and severity."""
    tables = DerivedTables(spark, data_dir)
    archive = climate.compute_archive_factors(tables.generation_history)
    factors = climate.backfill_from_archive(tables.factors, archive, tables.grid_cells)
    return return_periods.estimate_return_levels(factors)


def outlook_vs_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upcoming day of a zone's latest forecast with the same month in past years."""
    tables = DerivedTables(spark, data_dir)
    power = power_forecast(climate.get_latest_pulls(tables.weather))
    return climate.compare_outlook_to_climate(
        power, climate.compute_archive_factors(tables.generation_history)
    )


def calm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-wind regions that are connected in space and time."""
    return calm.find_calm_regions(DerivedTables(spark, data_dir).weather)
