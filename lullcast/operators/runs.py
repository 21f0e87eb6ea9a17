"""Detect consecutive runs in time series (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, when

from lullcast.functions.clock import HOUR, WEEK, elapsed, period_index

BLOCK_DURATION = 4 * WEEK


def next_hour(step: Column) -> Column:
    """Return whether `step`, in microseconds, is exactly one hour."""
    return step == HOUR


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state: Column,
    value: Column,
    is_consecutive: Callable[[Column], Column] = next_hour,
    block_duration: int = BLOCK_DURATION,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same non-null `state` in each series.

    A run also ends when `is_consecutive` rejects the gap between two rows, in microseconds.
    `time_col` must be unique within a series. Returns the keys, `state`, `first_time`, `last_time`,
    `readings` and the `mean_value` and `min_value` of `value`.

    Runs are first found within time blocks. Only the first and last partial runs of each block are
    then merged across blocks, so a long series is never sorted in one task.
    """
    readings = df.select(
        *keys,
        period_index(time_col, block_duration).alias("_block"),
        state.alias("state"),
        col(time_col).alias("first_time"),
        col(time_col).alias("last_time"),
        lit(1).alias("readings"),
        value.alias("_total"),
        value.alias("min_value"),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("first_time")
    partial_runs = (
        readings.withColumns(
            {
                "_opens": lag("first_time").over(block_window).isNull(),
                "_closes": lead("first_time").over(block_window).isNull(),
                "_continues": _continues(block_window, is_consecutive),
            }
        )
        .withColumn("_run", _run_number(block_window))
        .filter(col("state").isNotNull() | col("_opens") | col("_closes"))
        .groupBy(*keys, "_block", "_run", "state")
        .agg(
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
            *_run_merge_aggregates(),
        )
    )
    # A run in the interior of a block is already complete, so it gets its own window partition.
    interior_run_key = when(~col("_opens") & ~col("_closes"), col("first_time"))
    boundary_window = Window.partitionBy(*keys, "_alone").orderBy("first_time")
    return (
        partial_runs.withColumn("_alone", interior_run_key)
        .withColumn(
            "_continues", col("_opens") & _continues(boundary_window, is_consecutive)
        )
        .withColumn("_run", _run_number(boundary_window))
        .filter(col("state").isNotNull())
        .groupBy(*keys, "_alone", "_run", "state")
        .agg(*_run_merge_aggregates())
        .withColumn("mean_value", col("_total") / col("readings"))
        .drop("_alone", "_run", "_total")
    )


def _continues(
    window: WindowSpec, is_consecutive: Callable[[Column], Column]
) -> Column:
    step = elapsed(lag("last_time").over(window), "first_time")
    same_state = col("state") == lag("state").over(window)
    return coalesce(same_state & is_consecutive(step), lit(False))


def _run_number(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_if(~col("_continues")).over(cumulative_window)


def _run_merge_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("readings").alias("readings"),
        F.sum("_total").alias("_total"),
        F.min("min_value").alias("min_value"),
    ]
