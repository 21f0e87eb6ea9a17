"""The warehouse's stored tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from lullcast.functions.clock import WEEK, period_index
from lullcast.operators.spread import PARTITION_COLUMNS, copartition
from lullcast.schemas import INSTANT_KEY, PULL_KEY
from lullcast.session import copartitioned_joins
from lullcast.sources.stored import StoredTable
from lullcast.warehouse.actuals import (
    current_generation,
    latest_actuals,
    newest_actuals,
)
from lullcast.warehouse.matching import match_forecasts

# Determines the storage layout: changing it requires rebuilding the tables.
ZONE_BUCKETS = 4


def week_zone_partition_key(week: Column) -> Column:
    """Build a week and zone-bucket partition key, so a pull need not rewrite the full history."""
    return concat_ws("_", week, pmod(xxhash64("zone"), lit(ZONE_BUCKETS)))


def weekly_table(
    spark: SparkSession, path: str, time_column: str = "valid_time"
) -> StoredTable:
    """Return a table partitioned by the week of `time_column` and a hash of the zone."""
    return StoredTable(
        spark, path, week_zone_partition_key(period_index(time_column, WEEK))
    )


class Warehouse:
    """Tables under one root path. All models share a partitioning scheme, so partitions align."""

    def __init__(self, spark: SparkSession, root: str):
        self.weather_national = weekly_table(spark, f"{root}/weather_national")
        self.latest_actuals = weekly_table(spark, f"{root}/latest_actuals")
        self.forecast_vs_actual = weekly_table(spark, f"{root}/forecast_vs_actual")
        self.current_generation = weekly_table(spark, f"{root}/current_generation")
        self.withdrawn_pulls = StoredTable(spark, f"{root}/withdrawn_pulls")

    def not_withdrawn(self, df: DataFrame, source_name: str) -> DataFrame:
        """Filter out a source's rows that belong to withdrawn pulls."""
        return exclude_pulls(df, self.withdrawn_pulls, source_name)

    def merge_actuals(self, generation: DataFrame) -> set[str]:
        """Upsert staged pulls, in any order, into `latest_actuals`; return affected partitions."""
        return self.latest_actuals.merge(latest_actuals(generation), newest_actuals)

    def merge_generation(self, generation: DataFrame) -> set[str]:
        """Upsert all 17 series of staged pulls, in any order, into `current_generation`."""
        updates = generation.filter("valid_time is not null").drop("ingest_date")
        return self.current_generation.merge(updates, current_generation)

    def rematch(self, partitions: Collection[str]) -> None:
        """Recompute the given partitions of `forecast_vs_actual` from its two upstream tables.

        Each side is shuffled once by partition key, which serves both the join and the write.
        """
        table = self.forecast_vs_actual.without_rebalance()
        if partitions or not table.exists():
            forecasts = self.weather_national.read(partitions)
            actuals = self.latest_actuals.read(partitions)
            join_inputs = copartition(forecasts, actuals, INSTANT_KEY, table.part)
            with copartitioned_joins(forecasts.sparkSession):
                table.replace_parts(
                    match_forecasts(*join_inputs, by=PARTITION_COLUMNS), partitions
                )


def exclude_pulls(
    df: DataFrame, exclusion_table: StoredTable, source_name: str
) -> DataFrame:
    """Anti-join a source's rows against the pulls in `exclusion_table`, if that table exists."""
    if not exclusion_table.exists():
        return df
    excluded_pulls = exclusion_table.read().filter(col("source_name") == source_name)
    return df.join(excluded_pulls, list(PULL_KEY), "left_anti").select(*df.columns)
