"""Forecast history analysis per grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from lullcast.functions.clock import lead_day
from lullcast.functions.stats import error_metrics, quantile_estimates
from lullcast.operators.spread import repartition_by_key
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import WEATHER_VARIABLES

CELL_KEY = ["zone", "lat", "lon"]
CELL_HOUR_KEY = [*CELL_KEY, "valid_time"]


def get_latest_cell_forecasts(
    weather: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Return the latest forecast per cell and hour. Nulls are not filled from older versions."""
    with_valid_time = weather.select(*CELL_HOUR_KEY, "ingest_ts", *variables).filter(
        "valid_time is not null"
    )
    return (
        repartition_by_key(with_valid_time, CELL_HOUR_KEY)
        .groupBy(*CELL_HOUR_KEY, "ingest_ts")
        .agg(*(F.max(variable).alias(variable) for variable in variables))
        .groupBy(*CELL_HOUR_KEY)
        .agg(
            F.max("ingest_ts").alias("ingest_ts"),
            count("*").alias("versions"),
            *(max_by(variable, "ingest_ts").alias(variable) for variable in variables),
        )
    )


def compute_wind_error_by_cell(weather: DataFrame) -> DataFrame:
    """Compute wind speed errors per cell and lead day against the latest lead day 0 forecast.

    There are no per-cell wind measurements, so that forecast is the best available proxy.
    """
    speeds = weather.select(
        *CELL_HOUR_KEY, "ingest_ts", col("wind_speed_120m").alias("speed")
    ).filter(col("speed").isNotNull() & (col("valid_time") >= col("ingest_ts")))
    reference_speeds = get_max_per_key(
        speeds.filter(lead_day() == 0), CELL_HOUR_KEY, ["ingest_ts", "speed"]
    )
    return (
        speeds.groupBy(*CELL_HOUR_KEY, "ingest_ts")
        .agg(F.max("speed").alias("speed"))
        .join(
            reference_speeds.toDF(*CELL_HOUR_KEY, "last_pull", "last_speed"),
            CELL_HOUR_KEY,
        )
        .filter(col("ingest_ts") < col("last_pull"))
        .groupBy(*CELL_KEY, lead_day().alias("lead_day"))
        .agg(*error_metrics(col("speed") - col("last_speed")))
    )


def estimate_wind_quantiles(weather: DataFrame) -> DataFrame:
    """Estimate hub-height wind quantiles per cell and per zone. Zone rows have null coordinates."""
    speed = col("wind_speed_120m")
    return (
        weather.filter(speed.isNotNull())
        .groupingSets([CELL_KEY, ["zone"]], *CELL_KEY)
        .agg(
            count("*").alias("value_count"),
            *quantile_estimates(speed, {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
    )
