"""Duration curves, lowest-output windows and steepest drops for wind and solar output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from lullcast.functions.clock import HOUR, elapsed, add_micros, utc_date
from lullcast.generation.factors import FACTOR_DECIMALS, output_mw
from lullcast.generation.faults import MW_DECIMALS
from lullcast.operators.percentiles import compute_exact_percentiles

WINDOW_HOURS = (24, 48, 120)


def duration_curve(factors: DataFrame) -> DataFrame:
    """Compute exact percentiles of the hourly capacity factor, per zone and overall (null zone)."""
    zone_groups = explode(array("zone", lit(None))).alias("zone")
    percentiles = compute_exact_percentiles(
        factors.select(zone_groups, "capacity_factor"), ["zone"], "capacity_factor"
    )
    return percentiles.withColumnRenamed("row_count", "hour_count")


def find_lowest_output_windows(
    factors: DataFrame, window_hours: Sequence[int] = WINDOW_HOURS
) -> DataFrame:
    """Find the gapless window with the lowest mean factor per zone, window length and UTC month.

    Rows are partitioned by zone and month. Each partition also gets a copy of the subsequent hours
    needed by windows that cross the month boundary.
    """
    row_month = trunc(utc_date("hour_start"), "month")
    first_month = trunc(
        utc_date(add_micros("hour_start", (1 - max(window_hours)) * HOUR)), "month"
    )
    months = sequence(first_month, row_month, expr("interval 1 month"))
    month_window = Window.partitionBy("zone", "month_start").orderBy("hour_start")

    def gapless_rolling_mean(hours: int) -> Column:
        span = elapsed("hour_start", lead("hour_start", hours - 1).over(month_window))
        mean = avg("capacity_factor").over(month_window.rowsBetween(0, hours - 1))
        return when(span == (hours - 1) * HOUR, mean)

    sort_key = struct(
        F.round("mean_factor", FACTOR_DECIMALS), "hour_start", "mean_factor"
    )
    means = {str(hours): gapless_rolling_mean(hours) for hours in window_hours}
    return (
        factors.withColumn("month_start", explode(months))
        .withColumns(means)
        .filter(col("month_start") == row_month)
        .unpivot(
            ["zone", "month_start", "hour_start"],
            list(means),
            "window_hours",
            "mean_factor",
        )
        .filter(col("mean_factor").isNotNull())
        .groupBy("zone", "window_hours", "month_start")
        .agg(F.min(sort_key).alias("worst"))
        .select(
            "zone",
            col("window_hours").cast("int"),
            "month_start",
            col("worst.hour_start").alias("start_time"),
            "worst.mean_factor",
        )
    )


def find_steepest_drops(
    factors: DataFrame, hours: int = 3, top_n: int = 10
) -> DataFrame:
    """Find each zone's `top_n` largest output drops over `hours`, which other plants must cover."""
    start_row = struct("hour_start", lit(True).alias("is_start"))
    end_row = struct(
        add_micros("hour_start", -hours * HOUR).alias("hour_start"),
        lit(False).alias("is_start"),
    )
    rounded_drop = F.round("drop_mw", MW_DECIMALS)
    # The rank filter below lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("zone").orderBy(rounded_drop.desc(), "hour_start")
    return (
        factors.select(
            "zone", output_mw().alias("mw"), inline(array(start_row, end_row))
        )
        .groupBy("zone", "hour_start")
        .agg(
            F.max(when(col("is_start"), col("mw"))).alias("from_mw"),
            F.max(when(~col("is_start"), col("mw"))).alias("to_mw"),
        )
        .withColumn("drop_mw", col("from_mw") - col("to_mw"))
        .filter(rounded_drop > 0)
        .withColumn("drop_rank", row_number().over(rank_window))
        .filter(col("drop_rank") <= top_n)
        .select("zone", "drop_rank", "hour_start", "from_mw", "to_mw", "drop_mw")
    )
