"""Backup generation and storage requirements during wind and solar lulls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from lullcast.functions.clock import period_index
from lullcast.generation.factors import firm_mw, output_mw
from lullcast.generation.hourly import unpivot_series
from lullcast.lulls.events import lull_hours
from lullcast.operators.runs import BLOCK_DURATION


def backup_mix(hourly: DataFrame, lulls: DataFrame) -> DataFrame:
    """Aggregate each series' output during and outside lulls, for zones with at least one lull."""
    intervals = lulls.select("zone", "start_time", "duration_hours")
    in_lull = col("start_time").isNotNull()
    mw = col("mean_mw")
    hourly_with_lulls = hourly.join(intervals.select("zone").distinct(), "zone").join(
        lull_hours(intervals), ["zone", "hour_start"], "left"
    )
    return (
        unpivot_series(hourly_with_lulls)
        .groupBy("zone", "series")
        .agg(
            count_if(in_lull).alias("lull_hours"),
            count_if(~in_lull).alias("other_hours"),
            avg(when(in_lull, mw)).alias("lull_mean_mw"),
            avg(when(~in_lull, mw)).alias("other_mean_mw"),
            F.max(when(in_lull, mw)).alias("lull_peak_mw"),
        )
    )


def compute_required_storage(factors: DataFrame) -> DataFrame:
    """Compute the lossless storage each zone needs to maintain supply at 10% of capacity.

    The deficit, floored at 0, equals the cumulative shortfall minus its running minimum. Time
    blocks are aggregated in parallel, as if each began with full storage, and only the block
    summaries are then combined sequentially.
    """
    zero = lit(0.0)
    block_window = Window.partitionBy("zone", "block").orderBy("hour_start")
    block_summaries = (
        factors.withColumns(
            {
                "block": period_index("hour_start", BLOCK_DURATION),
                "firm_mw": firm_mw(),
                "shortfall": firm_mw() - output_mw(),
            }
        )
        .withColumn("summed", F.sum("shortfall").over(block_window))
        .withColumn("lowest", least(F.min("summed").over(block_window), zero))
        .groupBy("zone", "block")
        .agg(
            F.max("firm_mw").alias("firm_mw"),
            count("*").alias("hours"),
            max_by("summed", "hour_start").alias("net"),
            F.min("lowest").alias("lowest"),
            F.max("summed").alias("highest"),
            F.max(col("summed") - col("lowest")).alias("own_peak"),
            F.sum(greatest("shortfall", zero)).alias("shortfall"),
        )
    )
    preceding_window = (
        Window.partitionBy("zone")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = col("start")
    carried_deficit = col("inherited")
    preceding_min = least(
        F.min(prefix_sum + col("lowest")).over(preceding_window), zero
    )
    peak_deficit = greatest("own_peak", carried_deficit + col("highest"))
    end_deficit = col("net") + greatest(carried_deficit, -col("lowest"))
    # Floating-point sums depend on order, so enforce final deficit <= storage <= total shortfall.
    storage = least(F.max(peak_deficit), F.sum("shortfall"))
    return (
        block_summaries.withColumn(
            "start", coalesce(F.sum("net").over(preceding_window), zero)
        )
        .withColumn("inherited", prefix_sum - preceding_min)
        .groupBy("zone")
        .agg(
            F.max("firm_mw").alias("firm_mw"),
            F.sum("hours").alias("hour_count"),
            storage.alias("storage_mwh"),
            least(max_by(end_deficit, "block"), storage).alias("final_deficit_mwh"),
            F.sum("shortfall").alias("shortfall_mwh"),
        )
    )
