"""Detect hours where reported wind or solar output deviates from the weather-based expectation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from lullcast.functions.clock import HOUR, hour_start, period_index
from lullcast.functions.stats import mean_squared_error
from lullcast.generation.factors import compute_installed_capacity
from lullcast.generation.faults import detect_flatlines
from lullcast.operators.reuse import materialize
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import INSTANT_KEY

MIN_FIT_HOURS = 24
TRIM_Z_SCORE = 4.0
ANOMALY_Z_SCORE = 4.0
# Deviations below this fraction of capacity are too small to flag, regardless of z-score.
MIN_DEVIATION = 0.03
# Grid capacity data lags behind new plants, so output slightly above capacity can be valid.
MAX_POSSIBLE_FACTOR = 1.05
OUTAGE_SHARE = 0.1

_ROBUST_PASSES = 2
# Converts a median absolute deviation to a standard deviation, assuming normal noise.
_MAD_TO_SIGMA = 1.4826
_MIN_NOISE = 1e-4
_TECHNOLOGIES = ("wind", "solar")
_SERIES_KEY = ["zone", "technology"]
_HOUR_KEY = ["zone", "hour_start"]


def find_anomalies(power: DataFrame, actuals: DataFrame, grid: DataFrame) -> DataFrame:
    """Return anomalous hours per zone and technology, with the expected factor and z-score.

    Each hour uses its latest forecast with a lead time of at most one day. Yield (actual / forecast
    output) and noise are estimated per series. Two median-based passes, robust to faults in up to a
    third of the hours, trim the outliers; the final fit uses the remaining inliers. `score` is the
    residual in standard deviations of that noise. It is null if the hour has no forecast or the
    series has fewer than 24 usable hours.

    Two kinds are faults regardless of the weather: "impossible" (a reading below 0 or above
    capacity) and "stuck" (part of a flatline). The others are "outage" (near-zero output),
    "shortfall" (e.g. curtailment) and "excess"; a large forecast error can also cause these.
    """
    hourly = materialize(_build_hourly_series(power, actuals, grid))
    usable = hourly.filter(col("fault").isNull() & (col("forecast") > 0))
    inliers = usable
    for _ in range(_ROBUST_PASSES):
        scored = usable.join(_robust_fit(inliers), _SERIES_KEY)
        inliers = materialize(
            scored.filter(F.abs(_z_score()) <= TRIM_Z_SCORE).select(*usable.columns)
        )

    actual = col("actual_factor")
    is_outlier = (F.abs(_z_score()) > ANOMALY_Z_SCORE) & (
        F.abs(actual - _expected_factor()) > MIN_DEVIATION
    )
    outlier_kind = (
        when(actual < _expected_factor() * OUTAGE_SHARE, "outage")
        .when(actual < _expected_factor(), "shortfall")
        .otherwise("excess")
    )
    return (
        hourly.join(_fit_yield_and_noise(inliers), _SERIES_KEY, "left")
        .select(
            *_SERIES_KEY,
            "hour_start",
            actual,
            _expected_factor().alias("expected_factor"),
            _z_score().alias("score"),
            coalesce("fault", when(is_outlier, outlier_kind)).alias("kind"),
        )
        .dropna(subset="kind")
    )


def _build_hourly_series(
    power: DataFrame, actuals: DataFrame, grid: DataFrame
) -> DataFrame:
    """Build hourly actuals per series with their `forecast` and any weather-independent `fault`."""
    readings = materialize(actuals)
    hourly_stats = readings.groupBy(
        "zone", hour_start("valid_time").alias("hour_start")
    ).agg(
        *(
            agg_func(f"actual_{technology}_mw").alias(f"{name}_{technology}")
            for technology in _TECHNOLOGIES
            for name, agg_func in (("mean", avg), ("least", F.min), ("most", F.max))
        )
    )
    short_lead = power.filter(col("lead_day") <= 0)
    forecasts = get_max_per_key(
        short_lead, INSTANT_KEY, ["ingest_ts", "wind_factor", "solar_factor"]
    )

    def build_series_struct(technology: str) -> Column:
        installed_mw = col(f"installed_{technology}_mw")
        exceeds_capacity = (
            col(f"most_{technology}") > installed_mw * MAX_POSSIBLE_FACTOR
        )
        fault = when((col(f"least_{technology}") < 0) | exceeds_capacity, "impossible")
        return struct(
            lit(technology).alias("technology"),
            col(f"{technology}_factor").alias("forecast"),
            try_divide(f"mean_{technology}", installed_mw).alias("actual_factor"),
            fault.when(array_contains("stuck", technology), "stuck").alias("fault"),
        )

    return (
        hourly_stats.join(compute_installed_capacity(grid), "zone")
        .join(
            forecasts.withColumnRenamed("valid_time", "hour_start"), _HOUR_KEY, "left"
        )
        .join(_find_flatline_hours(readings), _HOUR_KEY, "left")
        .select(*_HOUR_KEY, inline(array(*map(build_series_struct, _TECHNOLOGIES))))
        .dropna(subset="actual_factor")
    )


def _find_flatline_hours(actuals: DataFrame) -> DataFrame:
    hours = sequence(period_index("first_time", HOUR), period_index("last_time", HOUR))
    wind, solar = (
        detect_flatlines(actuals, technology=technology).select(
            "zone", lit(technology).alias("technology"), explode(hours).alias("hour")
        )
        for technology in _TECHNOLOGIES
    )
    return (
        wind.union(solar)
        .groupBy("zone", timestamp_micros(col("hour") * HOUR).alias("hour_start"))
        .agg(collect_set("technology").alias("stuck"))
    )


def _noise_scale() -> Column:
    """Return the error scale, which grows with the forecast; the offset keeps it above zero."""
    return sqrt(F.abs("forecast") + 0.02)


def _robust_fit(hourly: DataFrame) -> DataFrame:
    ratio = col("actual_factor") / col("forecast")
    yields = hourly.groupBy(*_SERIES_KEY).agg(
        percentile_approx(ratio, 0.5).alias("yield")
    )
    deviation = F.abs(col("actual_factor") - _expected_factor()) / _noise_scale()
    noise = greatest(_MAD_TO_SIGMA * percentile_approx(deviation, 0.5), lit(_MIN_NOISE))
    return (
        hourly.join(yields, _SERIES_KEY)
        .groupBy(*_SERIES_KEY, "yield")
        .agg(noise.alias("noise"))
    )


def _fit_yield_and_noise(hourly: DataFrame) -> DataFrame:
    x = col("forecast") / _noise_scale()
    y = col("actual_factor") / _noise_scale()
    slope = try_divide(avg(x * y), mean_squared_error(x))
    noise = sqrt(
        greatest(mean_squared_error(y) - slope * avg(x * y), lit(_MIN_NOISE**2))
    )
    return (
        hourly.groupBy(*_SERIES_KEY)
        .agg(count("*").alias("hours"), slope.alias("yield"), noise.alias("noise"))
        .filter(col("hours") >= MIN_FIT_HOURS)
    )


def _expected_factor() -> Column:
    return col("forecast") * col("yield")


def _z_score() -> Column:
    return (col("actual_factor") - _expected_factor()) / (col("noise") * _noise_scale())
