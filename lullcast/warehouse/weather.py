"""Zone-level weather: means over grid cells, weighted by installed capacity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from lullcast.schemas import (
    RADIATION_COLUMNS,
    WEATHER_VARIABLES,
    VERSION_KEY,
    WIND_SPEED_COLUMNS,
)

WEIGHT_COLUMNS = dict.fromkeys(WIND_SPEED_COLUMNS, "wind_mw") | dict.fromkeys(
    RADIATION_COLUMNS, "solar_mw"
)
TOTAL_WEIGHT_COLUMNS = ("total_wind_mw", "total_solar_mw")
SUM_COLUMNS = (
    *(f"{variable}_sum" for variable in WEATHER_VARIABLES),
    *TOTAL_WEIGHT_COLUMNS,
)
NATIONAL_VALUE_COLUMNS = (
    *(f"{variable}_weighted" for variable in WEATHER_VARIABLES),
    *TOTAL_WEIGHT_COLUMNS,
)


def national_weather(weather: DataFrame) -> DataFrame:
    """Compute seven weighted means and the total weights per zone, hour and forecast version.

    Null values are excluded from the sum but their weights still count, so missing cells bias the
    mean downward. A mean is null if all its values are null or the total weight is 0.
    """
    return with_weighted_means(weighted_sums(weather)).select(
        *VERSION_KEY, *NATIONAL_VALUE_COLUMNS
    )


def weighted_sums(
    weather: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sums for `national_weather`. Unlike means, they are additive across batches."""
    product_sums = (
        F.sum(col(variable) * col(weight)).alias(f"{variable}_sum")
        for variable, weight in WEIGHT_COLUMNS.items()
    )
    total_weights = (
        F.sum(name.removeprefix("total_")).alias(name) for name in TOTAL_WEIGHT_COLUMNS
    )
    return weather.groupBy(*VERSION_KEY, *by).agg(
        *product_sums, *total_weights, *extra_aggs
    )


def with_weighted_means(sums: DataFrame) -> DataFrame:
    """Add the seven weighted mean columns to the output of `weighted_sums`."""
    return sums.withColumns(
        {
            f"{variable}_weighted": try_divide(f"{variable}_sum", f"total_{weight}")
            for variable, weight in WEIGHT_COLUMNS.items()
        }
    )


def reweighted_weather(weather: DataFrame, grid: DataFrame) -> DataFrame:
    """Recompute `national_weather` with the current grid so old and new pulls are comparable.

    Rows whose cell is no longer in the grid get zero weight and are counted in `unmatched_rows`.
    """
    cell_key = ["zone", "lat", "lon"]
    weights = ["wind_mw", "solar_mw"]
    current_capacity = grid.groupBy(*cell_key).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    reweighted_df = (
        weather.drop(*weights)
        .join(current_capacity, cell_key, "left")
        .withColumn("is_unmatched", col("wind_mw").isNull())
        .fillna(0.0, weights)
    )
    sums = weighted_sums(
        reweighted_df, count_if("is_unmatched").alias("unmatched_rows")
    )
    return with_weighted_means(sums).select(
        *VERSION_KEY, *NATIONAL_VALUE_COLUMNS, "unmatched_rows"
    )
