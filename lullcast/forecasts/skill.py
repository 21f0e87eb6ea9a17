"""Score power forecasts against actual capacity factors, including every forecast version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from lullcast.forecasts.power import filter_future_hours
from lullcast.functions.clock import DAY, period_index, time_of_day
from lullcast.functions.stats import (
    clamp,
    error_metrics,
    mean_squared_error,
    quantile_estimates,
)
from lullcast.operators.reuse import materialize
from lullcast.schemas import INSTANT_KEY, VERSION_KEY

SCORE_KEY = ["zone", "lead_day"]
FACTOR_COLUMNS = {
    "wind": "wind_factor",
    "solar": "solar_factor",
    "combined": "capacity_factor",
}
# Generation is pulled the next day, so actuals are only guaranteed up to two days before a pull.
REPORTING_DELAY_DAYS = 2
BIAS_HISTORY_DAYS = 7
MIN_PERSISTENCE_MSE = 1e-18


def join_actual_factors(power: DataFrame, factors: DataFrame) -> DataFrame:
    """Inner-join forecasts to their hour's actual capacity factors, held in the `actual` struct."""
    actuals = factors.select(
        "zone",
        col("hour_start").alias("valid_time"),
        struct(*FACTOR_COLUMNS.values(), "is_low").alias("actual"),
    )
    return filter_future_hours(power).join(actuals, list(INSTANT_KEY))


def score_by_lead_day(pairs: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per zone, technology and lead day."""
    errors = (
        _forecast_error(factor).alias(technology)
        for technology, factor in FACTOR_COLUMNS.items()
    )
    return (
        pairs.select(*SCORE_KEY, *errors)
        .unpivot(SCORE_KEY, list(FACTOR_COLUMNS), "technology", "error")
        .filter(col("error").isNotNull())
        .groupBy("zone", "technology", "lead_day")
        .agg(*error_metrics(col("error")))
    )


def estimate_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate error quantiles per lead day, both by zone and across all zones (null zone)."""
    return pairs.groupingSets([SCORE_KEY, ["lead_day"]], *SCORE_KEY).agg(
        count("*").alias("pairs"),
        *quantile_estimates(_forecast_error(), {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    )


def compute_hit_rates(pairs: DataFrame) -> DataFrame:
    """Compute the confusion matrix and scores for low-generation hours per zone and lead day."""
    forecast_low = col("is_low")
    actual_low = col("actual.is_low")
    hits = count_if(forecast_low & actual_low)
    misses = count_if(~forecast_low & actual_low)
    false_alarms = count_if(forecast_low & ~actual_low)
    return pairs.groupBy(*SCORE_KEY).agg(
        hits.alias("hits"),
        misses.alias("misses"),
        false_alarms.alias("false_alarms"),
        count_if(~forecast_low & ~actual_low).alias("correct_negatives"),
        try_divide(hits, hits + misses).alias("hit_rate"),
        try_divide(false_alarms, hits + false_alarms).alias("false_alarm_ratio"),
        try_divide(hits, hits + misses + false_alarms).alias("threat_score"),
    )


def score_against_persistence(power: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the MSE skill score against a persistence baseline.

    The baseline is the actual value for the same hour of the latest day available at pull time.
    """
    last_reported_day = period_index("ingest_ts", DAY) - REPORTING_DELAY_DAYS
    baseline_hour = timestamp_micros(
        last_reported_day * DAY + time_of_day("valid_time")
    )
    baseline = factors.select(
        "zone", "hour_start", col("capacity_factor").alias("guess")
    )
    forecast_mse = mean_squared_error(_forecast_error())
    persistence_mse = mean_squared_error(col("guess") - col("actual.capacity_factor"))
    skill = 1 - try_divide(forecast_mse, persistence_mse)
    return (
        join_actual_factors(power, factors)
        .withColumn("hour_start", baseline_hour)
        .join(baseline, ["zone", "hour_start"])
        .groupBy(*SCORE_KEY)
        .agg(
            count("*").alias("pairs"),
            forecast_mse.alias("forecast_mse"),
            persistence_mse.alias("persistence_mse"),
            when(persistence_mse >= MIN_PERSISTENCE_MSE, skill).alias("skill"),
        )
    )


def apply_bias_correction(power: DataFrame, factors: DataFrame) -> DataFrame:
    """Subtract the rolling mean error for the same zone and lead day from each forecast.

    The mean covers the latest week available at pull time. Errors are pre-aggregated per day and
    exploded to the seven pull days that can use them, which avoids joining forecasts to
    individual errors.
    """
    forecasts = materialize(
        filter_future_hours(power).select(*VERSION_KEY, "lead_day", "capacity_factor")
    )
    first_pull_day = col("day") + REPORTING_DELAY_DAYS
    history = (
        join_actual_factors(forecasts, factors)
        .groupBy(*SCORE_KEY, period_index("valid_time", DAY).alias("day"))
        .agg(count("*").alias("pairs"), F.sum(_forecast_error()).alias("error"))
        .withColumn(
            "pull_day",
            explode(sequence(first_pull_day, first_pull_day + BIAS_HISTORY_DAYS - 1)),
        )
        .groupBy(*SCORE_KEY, "pull_day")
        .agg(
            F.sum("pairs").alias("history_pairs"),
            (F.sum("error") / F.sum("pairs")).alias("recent_bias"),
        )
    )
    corrected = clamp(col("capacity_factor") - col("recent_bias"), 0.0, 1.0)
    return (
        forecasts.withColumn("pull_day", period_index("ingest_ts", DAY))
        .join(history, [*SCORE_KEY, "pull_day"], "left")
        .fillna(0, ["history_pairs", "recent_bias"])
        .select(*forecasts.columns, "history_pairs", "recent_bias")
        .withColumn("corrected_factor", corrected)
    )


def _forecast_error(factor_col: str = "capacity_factor") -> Column:
    return col(factor_col) - col("actual")[factor_col]
