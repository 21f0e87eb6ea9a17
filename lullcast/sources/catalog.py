"""Catalog views over Parquet directories that reflect changes to the underlying files.

Each view is backed by an external table with an explicit schema and listing-based partition
discovery. Both are registered in the catalog, so they are visible to other sessions and, with a
metastore, to later applications. Writes from this session are visible immediately; other writes
become visible after `spark.sql.metadataCacheTTLSeconds`.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lullcast.session import single_listing_job, temporary_settings
from lullcast.sources.files import Location


def create_view(
    name: str,
    location: Location,
    schema: str,
    partitions: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Create or replace a view selecting SQL expressions from a directory, and return its rows."""
    spark = location.spark
    table = _table_name(location)
    path = location.qualified.replace("\\", "\\\\").replace("'", "\\'")
    refresh_views(location)
    with single_listing_job(spark):
        with temporary_settings(
            spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            spark.sql(
                f"create table if not exists {table} ({schema}) using parquet "
                f"partitioned by ({', '.join(partitions)}) location '{path}'"
            )
        spark.sql(
            f"create or replace view {name} as select {', '.join(columns)} from {table}"
        )
        return spark.table(name)


def refresh_views(location: Location) -> None:
    """Refresh this session's cached file listing for a directory, if it backs any view."""
    catalog = location.spark.catalog
    table = _table_name(location)
    if catalog.tableExists(table):
        with single_listing_job(location.spark):
            catalog.refreshTable(table)
            # List files eagerly; otherwise the next reader would do so with a task per subdirectory.
            location.spark.table(table)


def _table_name(location: Location) -> str:
    return f"lullcast_folder_{hashlib.sha256(location.qualified.encode()).hexdigest()[:16]}"
