"""Isotonic (non-decreasing) least-squares regression for short curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, least, struct


def isotonic_fit(
    bins: DataFrame,
    keys: Sequence[str],
    order_col: str,
    mean_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the non-decreasing weighted least-squares fit of `mean_col`.

    Uses the max-min formula: for each bin, take the minimum pooled mean of the segments starting
    there, then take the running maximum. Cost per curve is quadratic, so bin the samples first.
    """
    curve_window = Window.partitionBy(*keys).orderBy(order_col)
    point = struct(
        col(mean_col).alias("mean"), col(weight_col).cast("double").alias("weight")
    )
    following_points = collect_list(point).over(
        curve_window.rowsBetween(1, Window.unboundedFollowing)
    )
    initial_segment = point.withField("least", col(mean_col))
    return (
        bins.withColumn("_following", following_points)
        .withColumn(
            "_least", aggregate("_following", initial_segment, _pool_bin)["least"]
        )
        .withColumn(output_col, F.max("_least").over(curve_window))
        .drop("_following", "_least")
    )


def _pool_bin(stretch: Column, point: Column) -> Column:
    weight = stretch["weight"] + point["weight"]
    mean = (
        stretch["mean"] + (point["mean"] - stretch["mean"]) * point["weight"] / weight
    )
    return struct(
        mean.alias("mean"),
        weight.alias("weight"),
        least(stretch["least"], mean).alias("least"),
    )
