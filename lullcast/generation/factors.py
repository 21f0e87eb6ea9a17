"""Capacity factors: actual wind and solar output as a fraction of installed capacity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from lullcast.functions.clock import hour_start
from lullcast.warehouse.actuals import ACTUAL_COLUMNS

# Output is low when the combined wind and solar capacity factor is below this threshold.
LOW_FACTOR_THRESHOLD = 0.1
# Round factors before comparing so that floating-point summation order cannot change the result.
FACTOR_DECIMALS = 9


def is_below(
    factor: Column | str, threshold: Column | float = LOW_FACTOR_THRESHOLD
) -> Column:
    """Check whether the rounded capacity factor is below the threshold."""
    return F.round(factor, FACTOR_DECIMALS) < threshold


def output_mw() -> Column:
    """Return the combined wind and solar output of a `capacity_factors` row."""
    return col("mean_wind_mw") + col("mean_solar_mw")


def firm_mw() -> Column:
    """Return the low-output threshold in MW for a `capacity_factors` row."""
    return col("installed_mw") * LOW_FACTOR_THRESHOLD


def compute_installed_capacity(grid: DataFrame) -> DataFrame:
    """Sum the installed wind, solar and combined capacity per zone."""
    return (
        grid.groupBy("zone")
        .agg(
            *(
                F.sum(column).alias(f"installed_{column}")
                for column in ("wind_mw", "solar_mw")
            )
        )
        .withColumn(
            "installed_mw", col("installed_wind_mw") + col("installed_solar_mw")
        )
    )


def capacity_factors(actuals: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute hourly output and factors per zone from readings with both wind and solar values."""
    hourly = (
        actuals.dropna(subset=list(ACTUAL_COLUMNS))
        .groupBy("zone", hour_start("valid_time").alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg("actual_wind_mw").alias("mean_wind_mw"),
            avg("actual_solar_mw").alias("mean_solar_mw"),
        )
    )
    combined_factor = try_divide(output_mw(), "installed_mw")
    return hourly.join(
        compute_installed_capacity(grid).filter(col("installed_mw") > 0), "zone"
    ).select(
        *hourly.columns,
        try_divide("mean_wind_mw", "installed_wind_mw").alias("wind_factor"),
        try_divide("mean_solar_mw", "installed_solar_mw").alias("solar_factor"),
        combined_factor.alias("capacity_factor"),
        is_below(combined_factor).alias("is_low"),
        "installed_mw",
    )
