"""Running aggregates (prefix scans) that avoid sorting a whole group in one task.

Each group is split into ordered blocks. Each block is scanned independently, then combined with
the aggregate of the preceding blocks from a table with one row per block. `block` must therefore
be non-decreasing in `order`, and `order` must be unique within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, struct


def sum_before(
    rows: DataFrame,
    value: Column,
    name: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
) -> DataFrame:
    """Add column `name` with the sum of `value` over the group's preceding rows, or 0 if none."""
    scanned = _prefix_scan(rows, value, F.sum, keys, block, order)
    total = coalesce("_carried", lit(0)) + coalesce("_inside", lit(0))
    return scanned.select(*rows.columns, total.alias(name))


def max_before(
    rows: DataFrame,
    value: Column,
    name: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
) -> DataFrame:
    """Add column `name` with the maximum `value` over the group's preceding rows, or null if none.

    If `value` increases with `order`, this is equivalent to `lag` across gaps of any length.
    """
    scanned = _prefix_scan(rows, value, F.max, keys, block, order)
    return scanned.select(*rows.columns, greatest("_carried", "_inside").alias(name))


def _prefix_scan(
    rows: DataFrame,
    value: Column,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
) -> DataFrame:
    frame_bounds = (Window.unboundedPreceding, -1)
    prior_blocks_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame_bounds)
    )
    prior_rows_window = (
        Window.partitionBy("_place").orderBy(*order).rowsBetween(*frame_bounds)
    )
    # Null struct fields compare equal, so a struct key makes the join null-safe.
    block_key = struct(*keys, "_block").alias("_place")
    rows_with_block = rows.withColumns({"_block": block, "_value": value})
    block_prefixes = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .select(
            block_key, agg_func("_value").over(prior_blocks_window).alias("_carried")
        )
    )
    return (
        rows_with_block.select("*", block_key)
        .withColumn("_inside", agg_func("_value").over(prior_rows_window))
        .join(block_prefixes, "_place")
    )
