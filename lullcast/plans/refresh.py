"""Incremental warehouse refresh: process only new pulls instead of rebuilding the full history."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from lullcast.operators.reuse import materialize
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import PULL_KEY, VERSION_KEY
from lullcast.session import coalesced_small_reads, run_concurrently
from lullcast.sources.files import input_files
from lullcast.sources.folders import ALL_PARTITIONS, Selection
from lullcast.sources.landing import LandingDataset, generation_landing, weather_landing
from lullcast.sources.stored import StoredTable
from lullcast.warehouse.actuals import ACTUAL_INPUT_COLUMNS
from lullcast.warehouse.staging import (
    GENERATION_SOURCE,
    WEATHER_SOURCE,
    union_sources,
    stage_generation,
    stage_weather,
)
from lullcast.warehouse.store import Warehouse, weekly_table, exclude_pulls
from lullcast.warehouse.weather import (
    NATIONAL_VALUE_COLUMNS,
    TOTAL_WEIGHT_COLUMNS,
    national_weather,
)


def refresh_from_landing(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    partition_filter: Selection = ALL_PARTITIONS,
) -> set[str]:
    """Merge unprocessed landing files into the warehouse and return the changed partitions.

    New files are discovered by directory listing, so late-arriving pulls are found for any date
    without opening processed files. A compacted file counts as new and is read once, but its
    already processed pulls are skipped.
    """
    pull_month = regexp_extract("file", r"ingest_date=(\d+-\d+)", 1)
    processed_files = StoredTable(spark, f"{warehouse_root}/done_files", pull_month)
    weather, weather_files = _read_unprocessed_files(
        weather_landing(spark, landing_root), partition_filter, processed_files
    )
    generation, generation_files = _read_unprocessed_files(
        generation_landing(spark, landing_root), partition_filter, processed_files
    )
    changed_partitions = refresh_warehouse(
        stage_weather(weather), stage_generation(generation), warehouse_root
    )
    processed_files.merge(
        _files_to_df(spark, weather_files + generation_files), DataFrame.distinct
    )
    return changed_partitions


def refresh_warehouse(
    weather: DataFrame, generation: DataFrame, warehouse_root: str
) -> set[str]:
    """Merge a batch of complete staged pulls and return the changed partitions.

    Processed and withdrawn pulls are skipped, and batches may arrive in any order. Every step is
    idempotent and pulls are marked as processed last, so rerunning an interrupted batch completes it.
    """
    spark = weather.sparkSession
    warehouse = Warehouse(spark, warehouse_root)
    processed_pulls = weekly_table(spark, f"{warehouse_root}/done_pulls", "ingest_ts")

    def filter_pending(df: DataFrame, source_name: str) -> DataFrame:
        return warehouse.not_withdrawn(
            exclude_pulls(df, processed_pulls, source_name), source_name
        )

    def merge_weather() -> tuple[set[str], DataFrame]:
        new_national = materialize(
            national_weather(filter_pending(weather, WEATHER_SOURCE))
        )
        return (
            warehouse.weather_national.merge(new_national, _deduplicate_versions),
            new_national,
        )

    def merge_generation() -> tuple[set[str], DataFrame]:
        new_generation = materialize(
            filter_pending(generation.select(*ACTUAL_INPUT_COLUMNS), GENERATION_SOURCE)
        )
        return warehouse.merge_actuals(new_generation), new_generation

    with coalesced_small_reads(spark):
        (weather_partitions, new_national), (generation_partitions, new_generation) = (
            run_concurrently(spark, merge_weather, merge_generation)
        )
    warehouse.rematch(weather_partitions | generation_partitions)
    new_pulls = union_sources(
        new_national.select(*PULL_KEY), new_generation.select(*PULL_KEY)
    )
    processed_pulls.merge(new_pulls, DataFrame.distinct)
    return weather_partitions | generation_partitions


def _read_unprocessed_files(
    landing: LandingDataset, partition_filter: Selection, processed_files: StoredTable
) -> tuple[DataFrame, list[str]]:
    """Return the rows and paths of the landing files that have not been processed yet."""
    landing.finish_interrupted()
    landing_df = landing.read(partition_filter)
    all_paths = input_files(landing_df)
    if not processed_files.exists():
        return landing_df, all_paths
    unprocessed_files = _files_to_df(landing.spark, all_paths).join(
        processed_files.read(), "file", "left_anti"
    )
    unprocessed_paths = [row.file for row in unprocessed_files.collect()]
    return landing.read_paths(unprocessed_paths), unprocessed_paths


def _files_to_df(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))


def _deduplicate_versions(national: DataFrame) -> DataFrame:
    """Keep the most complete row per version; interrupted loads and full builds cause duplicates."""
    mean_columns = [
        column
        for column in NATIONAL_VALUE_COLUMNS
        if column not in TOTAL_WEIGHT_COLUMNS
    ]
    return get_max_per_key(
        national, VERSION_KEY, [*TOTAL_WEIGHT_COLUMNS, *mean_columns]
    ).select(*national.columns)
