"""Lull detection: at least 24 consecutive hours of wind and solar output below 10% of capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from lullcast.forecasts.power import filter_future_hours
from lullcast.functions.clock import HOUR, elapsed, add_micros
from lullcast.generation.factors import is_below
from lullcast.operators.intervals import overlap_join
from lullcast.operators.runs import find_runs
from lullcast.schemas import PULL_KEY

MIN_LULL_HOURS = 24
SWEEP_THRESHOLD_PERCENTS = (5, 10, 15, 20)
SWEEP_MIN_HOURS = (6, 12, 24, 48, 72)
SPAN_COLUMNS = ("start_time", "end_time")


def find_observed_lulls(
    factors: DataFrame, min_hours: int = MIN_LULL_HOURS
) -> DataFrame:
    """Find lulls in observed generation. A missing hour ends a lull; `end_time` is exclusive."""
    return _find_low_spells(factors, ["zone"], "hour_start", min_hours)


def find_forecast_lulls(power: DataFrame, min_hours: int = MIN_LULL_HOURS) -> DataFrame:
    """Find the lulls predicted by each forecast pull."""
    return _find_low_spells(
        filter_future_hours(power), PULL_KEY, "valid_time", min_hours
    ).drop("min_factor")


def mark_current(predicted: DataFrame, weather: DataFrame) -> DataFrame:
    """Add `is_current`: whether a forecast lull comes from its zone's latest pull."""
    latest_pulls = weather.groupBy("zone").agg(F.max("ingest_ts").alias("newest"))
    is_current = col("ingest_ts") == col("newest")
    return predicted.join(latest_pulls, "zone").select(
        *predicted.columns, is_current.alias("is_current")
    )


def lull_hours(lulls: DataFrame) -> DataFrame:
    """Explode each lull into one row per `hour_start`, so an equi-join can replace a range join."""
    offset = explode(sequence(lit(0), col("duration_hours") - 1))
    exploded = lulls.withColumn("hour_start", offset)
    return exploded.withColumn(
        "hour_start", add_micros("start_time", col("hour_start") * HOUR)
    )


def compute_warning_lead_times(observed: DataFrame, predicted: DataFrame) -> DataFrame:
    """Compute each observed lull's lead time and how many prior pulls forecast an overlapping lull."""
    lulls = observed.select("zone", *SPAN_COLUMNS)
    forecast_lulls = predicted.select(*PULL_KEY, *SPAN_COLUMNS).toDF(
        *PULL_KEY, "from_time", "to_time"
    )
    overlap = elapsed(greatest("start_time", "from_time"), least("end_time", "to_time"))
    warnings = (
        overlap_join(
            lulls, forecast_lulls, ["zone"], SPAN_COLUMNS, ("from_time", "to_time")
        )
        .filter(col("ingest_ts") < col("start_time"))
        .groupBy("zone", "start_time")
        .agg(
            count_distinct("ingest_ts").alias("warning_pulls"),
            F.min("ingest_ts").alias("first_warning_ts"),
            (elapsed(F.min("ingest_ts"), "start_time") / HOUR).alias("warning_hours"),
            (F.max(overlap) / HOUR).alias("best_overlap_hours"),
        )
    )
    return lulls.join(warnings, ["zone", "start_time"], "left").fillna(
        0, ["warning_pulls"]
    )


def sweep_lull_definitions(
    factors: DataFrame,
    threshold_percents: Sequence[int] = SWEEP_THRESHOLD_PERCENTS,
    min_hours: Sequence[int] = SWEEP_MIN_HOURS,
) -> DataFrame:
    """Compute lull counts and durations per zone for every threshold and minimum duration."""
    keys = ["zone", "threshold_percent"]
    factors_by_threshold = factors.withColumn(
        "threshold_percent", explode(lit(list(threshold_percents)))
    )
    below_threshold = is_below("capacity_factor", col("threshold_percent") / 100)
    # Keep runs above the threshold so that zones without lulls still appear in the output.
    runs = find_runs(
        factors_by_threshold,
        keys,
        "hour_start",
        below_threshold,
        col("capacity_factor"),
    )
    is_lull = col("state") & (col("readings") >= col("min_hours"))
    duration_hours = when(is_lull, col("readings")).otherwise(0)
    return (
        runs.withColumn("min_hours", explode(lit(list(min_hours))))
        .groupBy(*keys, "min_hours")
        .agg(
            count_if(is_lull).alias("event_count"),
            F.sum(duration_hours).alias("total_hours"),
            F.max(duration_hours).alias("longest_hours"),
        )
    )


def _find_low_spells(
    hourly: DataFrame, keys: Sequence[str], time_col: str, min_hours: int
) -> DataFrame:
    runs = find_runs(
        hourly, keys, time_col, when(col("is_low"), True), col("capacity_factor")
    )
    return runs.filter(col("readings") >= min_hours).select(
        *keys,
        col("first_time").alias("start_time"),
        add_micros("last_time", HOUR).alias("end_time"),
        col("readings").alias("duration_hours"),
        col("mean_value").alias("mean_factor"),
        col("min_value").alias("min_factor"),
    )
