"""Estimate return levels for lull duration and energy deficit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    ln,
    sqrt,
    try_divide,
    when,
)

from lullcast.functions.stats import sum_where
from lullcast.generation.factors import LOW_FACTOR_THRESHOLD
from lullcast.operators.reuse import materialize
from lullcast.operators.runs import find_runs

RETURN_YEARS = (10, 50)
HOURS_PER_YEAR = 8766
# Duration threshold: longer than a windless night, so ordinary nights do not affect the tail fit.
TAIL_HOURS = 18
# Deficit threshold: one hour at the zone's full capacity, measured below the low-output threshold.
TAIL_FULL_LOAD_HOURS = 1.0
# Weight of the pooled all-zone estimate in each zone's estimate, as a pseudo-count of spells.
POOLED_SPELLS = 3


def estimate_return_levels(
    factors: DataFrame, return_years: Sequence[int] = RETURN_YEARS
) -> DataFrame:
    """Estimate lull duration and energy deficit for each zone and return period.

    Uses a peaks-over-threshold model: low-output spells exceed a threshold at a constant rate,
    with exponentially distributed excesses. The T-year return level is the threshold plus the
    mean excess times the log of the expected number of exceedances in T years. For zones with few
    spells, rate and excess shrink towards the all-zone estimate and the standard error is larger.

    A level is null if no zone has an exceedance, or fewer than one is expected within the period.
    Seasonality is not modelled, so check `observed_years` before relying on a level.
    """
    zone_stats = materialize(_find_exceedances(factors))
    duration_level, duration_error = _level(zone_stats, "long", TAIL_HOURS)
    deficit_level, deficit_error = _level(zone_stats, "deep", TAIL_FULL_LOAD_HOURS)
    installed_mw = col("installed_mw")
    return zone_stats.withColumn(
        "return_years", explode(lit(list(return_years)))
    ).select(
        "zone",
        "return_years",
        "observed_years",
        "long_spells",
        col("long_worst").alias("longest_seen_hours"),
        duration_level.alias("duration_hours"),
        duration_error.alias("duration_error_hours"),
        "deep_spells",
        (col("deep_worst") * installed_mw).alias("deepest_seen_mwh"),
        (deficit_level * installed_mw).alias("deficit_mwh"),
        (deficit_error * installed_mw).alias("deficit_error_mwh"),
    )


def _find_exceedances(factors: DataFrame) -> DataFrame:
    """Aggregate observed years and threshold exceedance statistics per zone."""
    keys = ["zone", "installed_mw"]
    runs = find_runs(factors, keys, "hour_start", col("is_low"), col("capacity_factor"))
    low_hours = when(col("state"), col("readings")).otherwise(0)
    deficit = greatest(LOW_FACTOR_THRESHOLD - col("mean_value"), lit(0.0)) * low_hours

    def build_tail_aggregates(
        prefix: str, metric: Column, threshold: float
    ) -> list[Column]:
        return [
            count_if(metric > threshold).alias(f"{prefix}_spells"),
            sum_where(metric > threshold, metric - threshold).alias(f"{prefix}_excess"),
            F.max(metric).alias(f"{prefix}_worst"),
        ]

    return runs.groupBy(*keys).agg(
        (F.sum("readings") / HOURS_PER_YEAR).alias("observed_years"),
        *build_tail_aggregates("long", low_hours, TAIL_HOURS),
        *build_tail_aggregates("deep", deficit, TAIL_FULL_LOAD_HOURS),
    )


def _level(
    zone_stats: DataFrame, prefix: str, threshold: float
) -> tuple[Column, Column]:
    """Compute the return level and its standard error, covering uncertainty in rate and excess."""
    effective_spells = col(f"{prefix}_spells") + POOLED_SPELLS

    def estimate_mean_per_spell(total_col: str) -> Column:
        pooled_mean = zone_stats.agg(
            try_divide(F.sum(total_col), F.sum(f"{prefix}_spells"))
        ).scalar()
        return (col(total_col) + POOLED_SPELLS * pooled_mean) / effective_spells

    mean_excess = estimate_mean_per_spell(f"{prefix}_excess")
    expected_spells = col("return_years") / estimate_mean_per_spell("observed_years")
    log_spells = when(expected_spells >= 1, ln(expected_spells))
    return threshold + mean_excess * log_spells, mean_excess * sqrt(
        (1 + log_spells * log_spells) / effective_spells
    )
