"""Aggregates and numeric helpers that return null instead of raising on undefined results."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

MIN_CORRELATION_PAIRS = 3
MIN_CORRELATION_RANGE = 1e-9
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean. Weights of null values still count in the denominator."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r of non-null pairs, or null for too few pairs or a constant column."""
    min_range = least(F.max(x) - F.min(x), F.max(y) - F.min(y))
    is_defined = (count("*") >= MIN_CORRELATION_PAIRS) & (
        min_range >= MIN_CORRELATION_RANGE
    )
    # In ANSI mode, `corr` raises on a constant column even when guarded by a condition.
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def mean_squared_error(error: Column) -> Column:
    """Compute the mean of the squared errors."""
    return avg(error * error)


def error_metrics(error: Column) -> list[Column]:
    """Return `pairs`, `bias`, `mae` and `rmse`; |bias| <= mae <= rmse holds despite rounding."""
    bias = avg(error)
    mae = greatest(avg(F.abs(error)), F.abs(bias))
    rmse = greatest(sqrt(mean_squared_error(error)), mae)
    return [
        count(error).alias("pairs"),
        bias.alias("bias"),
        mae.alias("mae"),
        rmse.alias("rmse"),
    ]


def quantile_estimates(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one named aggregate per quantile, all estimated from a single mergeable sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from `start` to `end` by `fraction`."""
    return start + (end - start) * fraction


def magnitude_bucket(value: Column, buckets_per_doubling: int = 32) -> Column:
    """Return a signed log-scale bucket index that is non-decreasing in `value`."""
    # The offset keeps the exponent positive even for the smallest double.
    bucket = floor((log2(F.abs(value)) + 1100) * buckets_per_doubling)
    return when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)
