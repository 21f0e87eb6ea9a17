"""Partition sizing for joins and high-cardinality aggregations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Keeps each task's aggregation hash tables to a few hundred MB.
ROWS_PER_TASK = 1_000_000
# Columns added by `copartition`: the row's group and its salt within that group.
PARTITION_COLUMNS = ("_group", "_slice")


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for `row_count` rows, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and repartition by key, scaling the partition count with the row count.

    By default, Spark partially aggregates each input split, which saves nothing for nearly unique
    keys, and sizes tasks by compressed bytes, which is a poor proxy for row count. Subsequent
    aggregations on these keys, or a superset of them, need no further shuffle.
    """
    return df.repartition(estimate_partition_count(df.sparkSession, df.count()), *keys)


def copartition(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group: Column
) -> list[DataFrame]:
    """Co-partition both join inputs by a `group` derived from the keys, adding PARTITION_COLUMNS.

    Including these columns in the join under `copartitioned_joins` keeps each group's result in one
    partition. If any group is too large for one task, all groups are salted with a hash of the keys.
    """
    group_sizes = left.select(*keys).union(right.select(*keys)).groupBy(group).count()
    total_rows, max_group_size = (
        group_sizes.agg(F.sum("count"), F.max("count")).fillna(1).first()
    )
    num_salts = lit(math.ceil(max_group_size / ROWS_PER_TASK))
    partition_exprs = dict(
        zip(PARTITION_COLUMNS, (group, pmod(xxhash64(*keys), num_salts)), strict=True)
    )
    spark = left.sparkSession
    # Spark replaces a pre-join shuffle with one on all keys if it has fewer partitions than the default.
    num_partitions = max(
        estimate_partition_count(spark, total_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return [
        df.withColumns(partition_exprs).repartition(num_partitions, *PARTITION_COLUMNS)
        for df in (left, right)
    ]
