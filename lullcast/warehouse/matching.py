"""Joins between national forecasts and actual generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, struct, when

from lullcast.functions.clock import HOUR, elapsed, hour_start, lead_seconds
from lullcast.functions.stats import interpolate
from lullcast.schemas import INSTANT_KEY, PULL_KEY, VERSION_KEY
from lullcast.warehouse.actuals import ACTUAL_COLUMNS
from lullcast.warehouse.weather import NATIONAL_VALUE_COLUMNS

INTERPOLATED_COLUMNS = ("wind_speed_120m_weighted", "shortwave_radiation_weighted")


def match_forecasts(
    forecasts: DataFrame, actuals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each forecast version to the latest actual at its exact timestamp and add lead time."""
    return forecasts.join(actuals.drop("ingest_ts"), [*by, *INSTANT_KEY]).select(
        *VERSION_KEY,
        lead_seconds().alias("lead_seconds"),
        *NATIONAL_VALUE_COLUMNS,
        *ACTUAL_COLUMNS
    )


def match_interpolated_forecasts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join forecasts to actuals, interpolating within each forecast version for sub-hourly rows."""
    pull_window = Window.partitionBy(*PULL_KEY).orderBy("hour")
    hourly_forecasts = (
        forecasts.filter(col("valid_time") == hour_start("valid_time"))
        .withColumnRenamed("valid_time", "hour")
        .withColumn(
            "next", lead(struct("hour", *INTERPOLATED_COLUMNS)).over(pull_window)
        )
    )
    readings = actuals.drop("ingest_ts").withColumn("hour", hour_start("valid_time"))
    hour_fraction = elapsed("hour", "valid_time") / HOUR
    is_on_hour = hour_fraction == 0
    values = (
        when(is_on_hour, col(name))
        .otherwise(interpolate(col(name), col("next")[name], hour_fraction))
        .alias(name)
        for name in INTERPOLATED_COLUMNS
    )
    return (
        hourly_forecasts.join(readings, ["zone", "hour"])
        .filter(is_on_hour | (elapsed("hour", "next.hour") == HOUR))
        .select(
            *VERSION_KEY,
            (~is_on_hour).alias("is_interpolated"),
            *values,
            *ACTUAL_COLUMNS
        )
    )
