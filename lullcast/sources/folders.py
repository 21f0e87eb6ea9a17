"""Read and write Parquet datasets partitioned as zone=<zone>/ingest_date=<pull date>."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lullcast.functions.clock import utc_date
from lullcast.schemas import PARTITION_KEY
from lullcast.session import parallel_small_writes, single_listing_job
from lullcast.sources import small_files
from lullcast.sources.files import Location, named_writer


@dataclass(frozen=True)
class Selection:
    """A filter on zone and ingest date. Date bounds are inclusive, and None means no restriction."""

    zones: Collection[str] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def folders(self, tree: Location) -> list[str]:
        """Return the paths of matching partitions without listing files in pruned partitions."""
        zone_dirs = [
            tree / name for name in tree.names() if self.has_zone(folder_value(name))
        ]
        if self.first_day or self.last_day:
            # Use a single glob for all zones, narrowed to the common prefix of the date bounds.
            prefix = commonprefix(
                [str(self.first_day or date.min), str(self.last_day or date.max)]
            )
            date_dirs = (
                tree.matches(f"zone=*/ingest_date={prefix}*") if zone_dirs else []
            )
            return [path.uri for path in date_dirs if self._has_folder(path.uri)]
        return (
            [tree.uri]
            if zone_dirs and self.zones is None
            else [path.uri for path in zone_dirs]
        )

    def has_zone(self, zone: str) -> bool:
        """Return whether a zone matches the filter."""
        return self.zones is None or zone in self.zones

    def has_day(self, iso_date: str) -> bool:
        """Return whether an ingest date is within the date range."""
        return (
            str(self.first_day or date.min)
            <= iso_date
            <= str(self.last_day or date.max)
        )

    def _has_folder(self, uri: str) -> bool:
        zone, ingest_date = map(folder_value, uri.split("/")[-2:])
        return self.has_zone(zone) and self.has_day(ingest_date)


ALL_PARTITIONS = Selection()


def folder_value(name: str) -> str:
    """Parse the partition value from a directory name such as zone=DE."""
    value = name.partition("=")[2]
    return "" if value == small_files.HIVE_DEFAULT_PARTITION else unquote(value)


def scan_partitions(
    base: Location, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given partitions, deriving partition columns from their paths relative to `base`."""
    with single_listing_job(base.spark):
        return (
            base.spark.read.schema(schema).option("basePath", base.uri).parquet(*paths)
        )


def write_folders(rows: DataFrame, tree: Location) -> int:
    """Write a new dataset partitioned by zone and UTC date of `ingest_ts`; return the row count.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    df = rows.withColumn("ingest_date", utc_date("ingest_ts")).hint(
        "rebalance", *PARTITION_KEY
    )
    return append_files(df, tree)


def append_files(
    rows: DataFrame,
    tree: Location,
    prefix: str = "part",
    rows_per_file: int = 0,
    order: Sequence[str] = (),
) -> int:
    """Append each task's rows to their partitions as new files, and return the row count.

    File names start with `prefix`, and rows within each file are sorted by `order`. Unless
    `rows_per_file` is set, each task writes one file per partition directory.
    """
    sorted_df = rows.sortWithinPartitions(*PARTITION_KEY, *order)
    with parallel_small_writes(rows.sparkSession):
        if small_files.can_write(rows, tree):
            return small_files.write(sorted_df, tree, prefix, rows_per_file)
        observation = Observation()
        writer = named_writer(
            sorted_df.observe(observation, count("*").alias("rows")), prefix
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            tree.uri, "append", PARTITION_KEY
        )
        return observation.get["rows"]
