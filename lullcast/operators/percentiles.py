"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    sequence,
    struct,
    when,
)

from lullcast.functions.stats import magnitude_bucket


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute nearest-rank percentiles 0 to 100 for each group.

    Returns the keys, `percentile_no`, `row_count` and `value_col`.

    Spark's exact percentile buffers a whole group in memory. This instead counts rows per value,
    builds a cumulative histogram over narrow value buckets, and sorts only the buckets that
    contain a percentile. `value_col` must not contain nulls; keys may be null.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_place", struct(*keys, magnitude_bucket(col(value_col)).alias("_bucket"))
        )
    )
    group_window = Window.partitionBy(*(f"_place.{key}" for key in keys))
    histogram = (
        value_counts.groupBy("_place")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "row_count": F.sum("_rows").over(group_window),
                "_below": F.sum("_rows").over(group_window.orderBy("_place._bucket"))
                - col("_rows"),
            }
        )
        .filter(_first_percentile() <= _last_percentile())
        .drop("_rows")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_place").orderBy(value_col)
    )
    percentile = explode(sequence(_first_percentile(), _last_percentile()))
    return (
        value_counts.join(histogram, "_place")
        .withColumn("_below", col("_below") + cumulative_count - col("_rows"))
        .filter(_first_percentile() <= _last_percentile())
        .select(*keys, percentile.alias("percentile_no"), "row_count", value_col)
    )


def _max_percentile_for_rank(rank: Column) -> Column:
    """Return the highest percentile whose nearest rank is at most `rank`."""
    return call_function("div", rank * 100, col("row_count")).cast("int")


def _first_percentile() -> Column:
    rows_below = col("_below")
    return when(rows_below == 0, 0).otherwise(_max_percentile_for_rank(rows_below) + 1)


def _last_percentile() -> Column:
    return _max_percentile_for_rank(col("_below") + col("_rows"))
