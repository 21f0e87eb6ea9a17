"""Queries that fit models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.learning import (
    analogs,
    anomalies,
    lull_probability,
    regimes,
    wind_power,
    zone_fits,
)
from lullcast.sources.workspace import new_scratch_path


def wind_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wind model on the earlier hours and return its predictions for the later ones."""
    tables = DerivedTables(spark, data_dir)
    examples = wind_power.build_wind_examples(tables.matched, tables.grid_cells)
    return wind_power.backtest_wind_model(
        examples, new_scratch_path(spark, "model")
    ).predictions


def lull_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lull model on the earlier hours and return probabilities for the later ones."""
    tables = DerivedTables(spark, data_dir)
    examples = lull_probability.build_lull_examples(tables.outcomes)
    return lull_probability.backtest_lull_model(
        examples, new_scratch_path(spark, "model")
    ).predictions


def solar_yield_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's solar output per unit of direct and of diffuse radiation."""
    return zone_fits.fit_solar_yields(DerivedTables(spark, data_dir).matched)


def zone_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing curve from forecast wind speed to actual output for each zone."""
    return zone_fits.fit_power_curves(DerivedTables(spark, data_dir).matched)


def analog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the outcomes of the ten past forecasts nearest to each zone's latest one."""
    tables = DerivedTables(spark, data_dir)
    return analogs.analog_forecast(tables.power, tables.factors)


def generation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which reported wind or solar output is inconsistent with the weather."""
    tables = DerivedTables(spark, data_dir)
    return anomalies.find_anomalies(tables.power, tables.actuals, tables.grid_cells)


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather regime's mean wind, mean radiation and lull frequency per zone."""
    tables = DerivedTables(spark, data_dir)
    daily = regimes.aggregate_daily_weather(tables.national, tables.grid_cells)
    return regimes.build_regime_profiles(
        daily, regimes.assign_regimes(daily), tables.factors
    )


def weather_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather regime of every historical and forecast day."""
    tables = DerivedTables(spark, data_dir)
    return regimes.assign_regimes(
        regimes.aggregate_daily_weather(tables.national, tables.grid_cells)
    )
