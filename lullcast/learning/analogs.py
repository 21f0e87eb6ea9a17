"""Analog forecasting: predict output from the actuals of the most similar past forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from lullcast.forecasts.power import filter_future_hours
from lullcast.forecasts.skill import join_actual_factors
from lullcast.generation.factors import FACTOR_DECIMALS
from lullcast.operators.neighbours import GridPyramid, knn_join
from lullcast.operators.reuse import materialize
from lullcast.schemas import VERSION_KEY

NUM_ANALOGS = 10

_PYRAMID = GridPyramid(origin=0.0, side=1.0, levels=range(2, 15, 2))


def analog_forecast(
    power: DataFrame, factors: DataFrame, num_analogs: int = NUM_ANALOGS
) -> DataFrame:
    """Predict each future hour of a zone's latest pull as the mean actual of its nearest analogs.

    Distance is measured on the wind and solar factors. Candidates are the zone's lead day 0
    forecasts for hours before that pull. Ties are broken by most recent first.
    """
    forecasts = materialize(
        power.select(*VERSION_KEY, "lead_day", "wind_factor", "solar_factor")
        .fillna(0.0)
        .withColumnsRenamed({"wind_factor": "x", "solar_factor": "y"})
    )
    latest_pulls = forecasts.groupBy("zone").agg(F.max("ingest_ts").alias("newest"))
    joined = forecasts.join(latest_pulls, "zone")
    targets = (
        filter_future_hours(joined)
        .filter("ingest_ts = newest")
        .select(*VERSION_KEY, "x", "y")
    )
    candidates = join_actual_factors(
        joined.filter("lead_day = 0 and valid_time < newest"), factors
    ).select(
        "zone",
        col("x").alias("candidate_x"),
        col("y").alias("candidate_y"),
        col("valid_time").alias("past_time"),
        col("ingest_ts").alias("past_pull"),
        "actual.capacity_factor",
        "actual.is_low",
    )
    tie_breakers = [desc("past_time"), desc("past_pull")]
    neighbours = knn_join(
        targets,
        candidates,
        ["zone"],
        num_analogs,
        tie_breakers,
        _PYRAMID,
        FACTOR_DECIMALS,
    )
    return neighbours.groupBy(*VERSION_KEY).agg(
        count("*").cast("int").alias("analogs"),
        avg("capacity_factor").alias("predicted_factor"),
        avg(col("is_low").cast("double")).alias("low_probability"),
    )
