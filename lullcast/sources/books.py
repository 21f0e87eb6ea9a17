"""Pull logs stored alongside a landed dataset."""

from pyspark.sql import Column, DataFrame

from lullcast.functions.clock import WEEK, period_index
from lullcast.sources.files import Location
from lullcast.sources.stored import create_empty_df


class PullLog:
    """Append-only log of pulls, partitioned by the week of `pulled_at`.

    A lookup reads only the partitions for the batch's own pulls, regardless of the log's size.
    """

    def __init__(self, location: Location):
        self._location = location

    def read(self) -> DataFrame | None:
        """Return all entries, or None if the log is empty."""
        if not self._location.names():
            return None
        return self._location.spark.read.parquet(self._location.uri).drop("week")

    def unrecorded(self, df: DataFrame, pull_key: list[str]) -> DataFrame:
        """Return the rows whose pull key is not yet in the log."""
        return df.join(self._keys_near(df, pull_key), pull_key, "left_anti")

    def stage(self, entries: DataFrame, staging_dir: Location) -> None:
        """Write new entries to a batch's staging directory."""
        rebalanced = entries.withColumn("week", _pull_week()).hint("rebalance", "week")
        rebalanced.write.partitionBy("week").parquet(
            (staging_dir / self._location.name).uri
        )

    def publish(self, staging_dir: Location) -> None:
        """Move a batch's staged entries into the log."""
        (staging_dir / self._location.name).merge_into(self._location)

    def _keys_near(self, df: DataFrame, pull_key: list[str]) -> DataFrame:
        """Read the logged pull keys from the week partitions covered by `df`."""
        spark = df.sparkSession
        schema = df.select(*pull_key).schema
        partitions = set(self._location.names())
        if partitions:
            partitions &= {
                f"week={week}"
                for (week,) in df.select(_pull_week()).distinct().collect()
            }
        paths = [(self._location / name).uri for name in partitions]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


def _pull_week() -> Column:
    return period_index("pulled_at", WEEK)
