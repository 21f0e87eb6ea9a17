"""Historical capacity factors and comparison of forecasts against climatology."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, month, try_divide, when

from lullcast.functions.clock import hour_start, utc_date
from lullcast.generation.factors import (
    FACTOR_DECIMALS,
    compute_installed_capacity,
    is_below,
)
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import INSTANT_KEY, PULL_KEY
from lullcast.warehouse.actuals import ACTUAL_COLUMNS

_FACTOR_COLUMNS = ("zone", "hour_start", "capacity_factor", "is_low", "installed_mw")


def compute_archive_factors(history: DataFrame) -> DataFrame:
    """Compute `capacity_factor` per archived zone and `hour_start`, using capacity at that time.

    Rows are deduplicated to the latest pull, with ties broken by the larger values. The hour is
    dropped if that row has a missing value or no positive capacity.
    """
    on_the_hour = history.filter(col("valid_time") == hour_start("valid_time"))
    latest_records = get_max_per_key(
        on_the_hour, INSTANT_KEY, ["ingest_ts", *ACTUAL_COLUMNS, "installed_mw"]
    )
    factor = (col("actual_wind_mw") + col("actual_solar_mw")) / col("installed_mw")
    return (
        latest_records.filter(col("installed_mw") > 0)
        .dropna(subset=list(ACTUAL_COLUMNS))
        .select(
            "zone",
            col("valid_time").alias("hour_start"),
            factor.alias("capacity_factor"),
        )
    )


def backfill_from_archive(
    factors: DataFrame, archive: DataFrame, grid: DataFrame
) -> DataFrame:
    """Backfill hours missing from `factors` with archived ones, restated at current capacity."""
    current_capacity = compute_installed_capacity(grid).filter(col("installed_mw") > 0)
    restated = archive.join(current_capacity, "zone").withColumn(
        "is_low", is_below("capacity_factor")
    )
    recent = factors.select(*_FACTOR_COLUMNS)
    backfill = restated.join(recent, ["zone", "hour_start"], "left_anti")
    return recent.union(backfill.select(*_FACTOR_COLUMNS))


def get_latest_pulls(weather: DataFrame) -> DataFrame:
    """Return the rows of each zone's latest forecast pull."""
    latest_pulls = weather.groupBy("zone").agg(F.max("ingest_ts").alias("ingest_ts"))
    return weather.join(latest_pulls, list(PULL_KEY))


def compare_outlook_to_climate(power: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each complete UTC day after the pull date with archived days of that calendar month.

    Expects one pull per zone. `weaker_share` is the fraction of those `past_days` with lower
    output. Forecast and historical days (about 30 per year of history) are ranked in one window
    to avoid a pairwise join.
    """
    on_the_hour = power.filter(col("valid_time") == hour_start("valid_time"))
    hourly = on_the_hour.withColumnRenamed("valid_time", "hour_start")
    forecast_days = _aggregate_complete_days(hourly, *PULL_KEY).filter(
        col("day") > utc_date("ingest_ts")
    )
    all_days = forecast_days.unionByName(
        _aggregate_complete_days(archive, "zone"), allowMissingColumns=True
    )

    historical_factor = when(isnull("ingest_ts"), col("factor"))
    month_window = Window.partitionBy("zone", month("day"))
    rank_window = month_window.orderBy(
        F.round("factor", FACTOR_DECIMALS), isnull("ingest_ts")
    )
    return all_days.select(
        "zone",
        col("day").alias("outlook_day"),
        "ingest_ts",
        col("factor").alias("forecast_factor"),
        count(historical_factor).over(month_window).alias("past_days"),
        avg(historical_factor).over(month_window).alias("normal_factor"),
        try_divide(
            count(historical_factor).over(rank_window),
            count(historical_factor).over(month_window),
        ).alias("weaker_share"),
    ).dropna(subset="ingest_ts")


def _aggregate_complete_days(hourly: DataFrame, *keys: str) -> DataFrame:
    return (
        hourly.groupBy(*keys, utc_date("hour_start").alias("day"))
        .agg(avg("capacity_factor").alias("factor"), count("*").alias("hours"))
        .filter(col("hours") == 24)
    )
