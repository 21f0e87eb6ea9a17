"""Compare weather variables and averaging methods by their correlation with actual generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from lullcast.functions.clock import lead_day
from lullcast.functions.stats import correlation, weighted_mean
from lullcast.schemas import INSTANT_KEY, VERSION_KEY
from lullcast.warehouse.weather import WEIGHT_COLUMNS


def compare_averaging_methods(weather: DataFrame, actuals: DataFrame) -> DataFrame:
    """Correlate weighted, unweighted and single-point wind at lead day 0 with output, per zone."""
    speed = col("wind_speed_120m")
    capacity = col("wind_mw")
    methods = {
        "weighted": weighted_mean(speed, capacity),
        "plain": avg(speed),
        "single_point": F.max(struct(capacity, speed))["wind_speed_120m"],
    }
    wind_actuals = actuals.select(*INSTANT_KEY, "actual_wind_mw").dropna()
    return (
        weather.filter(speed.isNotNull() & (lead_day() == 0))
        .groupBy(*VERSION_KEY)
        .agg(
            F.sum(capacity).alias("total_mw"),
            *(expr.alias(name) for name, expr in methods.items()),
        )
        .filter(col("total_mw") > 0)
        .join(wind_actuals, list(INSTANT_KEY))
        .unpivot(["zone", "actual_wind_mw"], list(methods), "method", "speed")
        .groupBy("zone", "method")
        .agg(
            count("*").alias("pairs"),
            correlation(col("speed"), col("actual_wind_mw")).alias("correlation"),
        )
    )


def compare_weather_variables(matched: DataFrame) -> DataFrame:
    """Correlate each weighted variable with its technology's output, per zone and lead day."""
    pairs = (
        struct(
            lit(variable).alias("variable_name"),
            col(f"{variable}_weighted").alias("forecast"),
            col(f"actual_{capacity_col}").alias("actual"),
        )
        for variable, capacity_col in WEIGHT_COLUMNS.items()
    )
    return (
        matched.filter(col("lead_seconds") >= 0)
        .select("zone", lead_day().alias("lead_day"), inline(array(*pairs)))
        .dropna(subset=["forecast", "actual"])
        .groupBy("zone", "lead_day", "variable_name")
        .agg(
            count("*").alias("pairs"),
            correlation(col("forecast"), col("actual")).alias("correlation"),
        )
    )
