"""Aggregates at several grains in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, grouping_id, lit

GRAND_TOTAL = "all"


def rollup_subtotals(
    df: DataFrame, grains: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Compute rollup subtotals, labelling each level in the `grain` column.

    `grains` maps each level's name to the non-null column it adds, coarsest first. Unlike a plain
    `rollup`, this returns a grand total even for empty input. It does so by appending an all-null
    row, so measures must ignore nulls: sum a count column rather than counting rows.
    """
    keys = list(grains.values())
    grain_names = array(*map(lit, [GRAND_TOTAL, *grains]))
    grain_index = len(keys) - bit_count(grouping_id())
    null_row = df.sparkSession.range(0, 1, 1, 1).select()
    return (
        df.unionByName(null_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(grain_names[grain_index].alias("grain"), *measures)
        .filter((col("grain") == GRAND_TOTAL) | col(keys[0]).isNotNull())
    )
