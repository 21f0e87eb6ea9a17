"""Convert weather forecasts into expected wind and solar capacity factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, try_divide, when

from lullcast.functions.clock import lead_day
from lullcast.functions.stats import clamp
from lullcast.generation.factors import is_below
from lullcast.schemas import VERSION_KEY

# Cut-in, rated and cut-out wind speeds at hub height for a generic turbine.
CUT_IN_KMH = 10
RATED_KMH = 45
CUT_OUT_KMH = 90
# The radiation at which a solar panel delivers its rated power.
RATED_RADIATION_WM2 = 1000


def wind_capacity_factor(speed: Column) -> Column:
    """Return a turbine's capacity factor at the given wind speed."""
    speed_ratio = speed / RATED_KMH
    operating_factor = least(speed_ratio * speed_ratio * speed_ratio, lit(1.0))
    return when(speed.between(CUT_IN_KMH, CUT_OUT_KMH), operating_factor).otherwise(0.0)


def solar_capacity_factor(radiation: Column) -> Column:
    """Return a solar panel's capacity factor at the given radiation."""
    return clamp(radiation / RATED_RADIATION_WM2, 0.0, 1.0)


def power_forecast(weather: DataFrame) -> DataFrame:
    """Compute the expected capacity factors for each forecast version.

    The power curve is highly nonlinear, so it is applied to each cell before averaging.
    """
    wind_output = F.sum(col("wind_mw") * wind_capacity_factor(col("wind_speed_120m")))
    solar_output = F.sum(
        col("solar_mw") * solar_capacity_factor(col("shortwave_radiation"))
    )
    wind_mw = F.sum("wind_mw")
    solar_mw = F.sum("solar_mw")
    is_complete = (
        col("valid_time").isNotNull()
        & col("wind_speed_120m").isNotNull()
        & col("shortwave_radiation").isNotNull()
    )
    return (
        weather.filter(is_complete)
        .groupBy(*VERSION_KEY)
        .agg(
            lead_day().alias("lead_day"),
            try_divide(wind_output, wind_mw).alias("wind_factor"),
            try_divide(solar_output, solar_mw).alias("solar_factor"),
            try_divide(wind_output + solar_output, wind_mw + solar_mw).alias(
                "capacity_factor"
            ),
            (wind_mw + solar_mw).alias("installed_mw"),
        )
        .filter(col("installed_mw") > 0)
        .drop("installed_mw")
        .withColumn("is_low", is_below("capacity_factor"))
    )


def filter_future_hours(power: DataFrame) -> DataFrame:
    """Keep rows with a non-negative lead time; a pull also covers earlier hours of the same day."""
    return power.filter(col("lead_day") >= 0)
