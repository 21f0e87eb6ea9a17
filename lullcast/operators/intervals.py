"""Range joins on overlapping time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, sequence

from lullcast.functions.clock import DAY, period_index, add_micros

BUCKET_DURATION = 2 * DAY


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
    bucket_duration: int = BUCKET_DURATION,
) -> DataFrame:
    """Join rows with equal keys and overlapping [start, end) intervals, returning each pair once.

    The join key includes a time bucket, so cost scales with the number of overlaps rather than
    quadratically with the rows per key. A pair is kept only in the bucket where its overlap starts.
    """
    overlap_start = greatest(left_interval[0], right_interval[0])
    overlap_end = least(left_interval[1], right_interval[1])
    return (
        _explode_time_buckets(left, left_interval, bucket_duration)
        .join(
            _explode_time_buckets(right, right_interval, bucket_duration),
            [*keys, "_bucket"],
        )
        .filter(
            (overlap_start < overlap_end)
            & (period_index(overlap_start, bucket_duration) == col("_bucket"))
        )
        .drop("_bucket")
    )


def _explode_time_buckets(
    df: DataFrame, interval: tuple[str, str], bucket_duration: int
) -> DataFrame:
    start, end = interval
    buckets = sequence(
        period_index(start, bucket_duration),
        period_index(add_micros(end, -1), bucket_duration),
    )
    return df.withColumn("_bucket", explode(buckets))
