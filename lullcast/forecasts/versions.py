"""Select and compare successive forecast versions for the same hour.

Each hour has one version per pull that covers it, so window partitions are bounded by the forecast
horizon. Duplicates are removed by an aggregation before any window function runs.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lag,
    lit,
    max_by,
    min_by,
)

from lullcast.forecasts.power import filter_future_hours
from lullcast.functions.clock import market_date, market_instant
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import INSTANT_KEY, VERSION_KEY
from lullcast.warehouse.weather import NATIONAL_VALUE_COLUMNS

# The day-ahead auction closes at noon, market time.
AUCTION_HOUR = 12
ENSEMBLE_MEMBERS = 5


def select_day_ahead_forecasts(national: DataFrame) -> DataFrame:
    """Return the latest national forecast per zone and hour as of the day-ahead auction close."""
    cutoff = market_instant(date_sub(market_date("valid_time"), 1), AUCTION_HOUR)
    eligible = national.withColumn("cutoff_ts", cutoff).filter("ingest_ts <= cutoff_ts")
    return get_max_per_key(
        eligible, [*INSTANT_KEY, "cutoff_ts"], ["ingest_ts", *NATIONAL_VALUE_COLUMNS]
    )


def compute_revision_stats(power: DataFrame) -> DataFrame:
    """Summarize each hour's power forecast changes and `is_low` flips between consecutive pulls."""
    change = F.abs(
        col("capacity_factor") - lag("capacity_factor").over(_pull_order_window())
    )
    flipped = col("is_low") != lag("is_low").over(_pull_order_window())
    return (
        filter_future_hours(power)
        .withColumns({"change": coalesce(change, lit(0.0)), "flipped": flipped})
        .groupBy(*INSTANT_KEY)
        .agg(
            count("*").alias("versions"),
            min_by("capacity_factor", "ingest_ts").alias("first_factor"),
            max_by("capacity_factor", "ingest_ts").alias("last_factor"),
            F.sum("change").alias("total_change"),
            F.max("change").alias("max_change"),
            count_if("flipped").alias("flips"),
        )
    )


def build_lagged_ensemble(
    power: DataFrame, ensemble_size: int = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Compute the ensemble mean, range and `is_low` probability over a rolling window of pulls."""
    ensemble_window = _pull_order_window().rowsBetween(
        1 - ensemble_size, Window.currentRow
    )
    return filter_future_hours(power).select(
        *VERSION_KEY,
        count("*").over(ensemble_window).cast("int").alias("members"),
        avg("capacity_factor").over(ensemble_window).alias("mean_factor"),
        F.min("capacity_factor").over(ensemble_window).alias("min_factor"),
        F.max("capacity_factor").over(ensemble_window).alias("max_factor"),
        avg(col("is_low").cast("double"))
        .over(ensemble_window)
        .alias("low_probability"),
    )


def _pull_order_window() -> WindowSpec:
    return Window.partitionBy(*INSTANT_KEY).orderBy("ingest_ts")
