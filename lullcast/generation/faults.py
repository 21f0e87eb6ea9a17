"""Gap filling and stuck-meter detection for reported generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from lullcast.functions.clock import HOUR, elapsed, floor_div, period_index
from lullcast.functions.stats import interpolate
from lullcast.operators.prefix import max_before
from lullcast.operators.runs import BLOCK_DURATION, find_runs

MAX_INTERPOLATED_HOURS = 6
MIN_FLATLINE_HOURS = 4
MW_DECIMALS = 6


def fill_gaps(
    actuals: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Resample wind and solar hourly, interpolating short gaps and leaving longer ones null."""
    series_key = ["zone", "technology"]
    observed = (
        actuals.groupBy("zone", period_index("valid_time", HOUR).alias("hour"))
        .agg(avg("actual_wind_mw").alias("wind"), avg("actual_solar_mw").alias("solar"))
        .unpivot(["zone", "hour"], ["wind", "solar"], "technology", "mw")
        .filter(col("mw").isNotNull())
    )
    hour = col("hour")
    slot = col("slot")
    mw = col("mw")
    block = floor_div(hour, BLOCK_DURATION // HOUR)
    lagged = max_before(
        observed, struct("hour", "mw"), "previous", series_key, block, [hour]
    )

    # Explode each observation into its own row plus one row per hour of the preceding gap.
    prev_hour = coalesce("previous.hour", hour - 1)
    is_short_gap = hour - prev_hour - 1 <= max_gap_hours
    interpolated_mw = interpolate(
        col("previous.mw"), mw, (slot - prev_hour) / (hour - prev_hour)
    )
    fill_kind = when(slot == hour, "observed").when(is_short_gap, "interpolated")
    return lagged.withColumn("slot", explode(sequence(prev_hour + 1, hour))).select(
        *series_key,
        timestamp_micros(slot * HOUR).alias("hour_start"),
        when(slot == hour, mw).when(is_short_gap, interpolated_mw).alias("mw"),
        fill_kind.otherwise("missing").alias("fill_kind"),
    )


def detect_flatlines(
    actuals: DataFrame, min_hours: int = MIN_FLATLINE_HOURS, technology: str = "wind"
) -> DataFrame:
    """Find runs of a constant positive value, which do not occur in real wind or solar output."""
    mw = F.round(f"actual_{technology}_mw", MW_DECIMALS)
    runs = find_runs(
        actuals, ["zone"], "valid_time", when(mw > 0, mw), mw, lambda step: step <= HOUR
    )
    return runs.filter(elapsed("first_time", "last_time") >= min_hours * HOUR).select(
        "zone",
        "first_time",
        "last_time",
        "readings",
        col("state").alias(f"{technology}_mw"),
    )
