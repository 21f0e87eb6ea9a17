"""Streaming jobs that incrementally update warehouse models from landed rows."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    left,
    length,
    struct,
    substring_index,
)

from lullcast.generation.hourly import hourly_actuals
from lullcast.schemas import VERSION_KEY
from lullcast.session import run_concurrently
from lullcast.sources.landing import COMPACTED
from lullcast.sources.stored import StoredTable
from lullcast.streaming.job import StreamJob
from lullcast.warehouse.actuals import ACTUAL_INPUT_COLUMNS
from lullcast.warehouse.staging import WEATHER_SOURCE, union_sources
from lullcast.warehouse.store import Warehouse, weekly_table
from lullcast.warehouse.weather import (
    NATIONAL_VALUE_COLUMNS,
    SUM_COLUMNS,
    weighted_sums,
    with_weighted_means,
)


class NationalWeatherJob(StreamJob):
    """Aggregates a weather stream into national weather. A pull may span multiple batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._national = Warehouse(spark, folder).weather_national

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the stored sums."""
        _merge_weather(self._national, batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return `national_weather` for all data processed so far."""
        return self._national.read().select(*VERSION_KEY, *NATIONAL_VALUE_COLUMNS)


class HourlyActualsJob(StreamJob):
    """Maintains hourly wind and solar means of a generation stream. Revisions replace old values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._warehouse = Warehouse(spark, folder)
        self._hourly = weekly_table(spark, f"{folder}/hourly_actuals", "hour_start")

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Select only the required columns from the generation stream."""
        return super().combine(*streams).select(*ACTUAL_INPUT_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch into the latest actuals and recompute means for affected partitions."""
        partitions = self._warehouse.merge_actuals(batch_df)
        actuals = self._warehouse.latest_actuals.read(partitions)
        self._hourly.replace_parts(hourly_actuals(actuals), partitions)

    def read(self) -> DataFrame:
        """Return `hourly_actuals` for all data processed so far."""
        return self._hourly.read()


class ForecastVsActualJob(StreamJob):
    """Joins a weather stream with a generation stream. Either side may arrive arbitrarily late."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._warehouse = Warehouse(spark, folder)

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union both streams so that a single checkpoint orders their batches."""
        weather, generation = streams
        return union_sources(weather, generation.select(*ACTUAL_INPUT_COLUMNS))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update both sides, then recompute the join for partitions affected by either."""
        warehouse = self._warehouse
        is_weather = col("source_name") == WEATHER_SOURCE
        forecast_partitions, actuals_partitions = run_concurrently(
            self.spark,
            lambda: _merge_weather(
                warehouse.weather_national, batch_df.filter(is_weather), batch_id
            ),
            lambda: warehouse.merge_actuals(batch_df.filter(~is_weather)),
        )
        warehouse.rematch(forecast_partitions | actuals_partitions)

    def read(self) -> DataFrame:
        """Return the `match_forecasts` result for all data processed so far."""
        return self._warehouse.forecast_vs_actual.read()


def _merge_weather(
    national_table: StoredTable, weather: DataFrame, batch_id: int
) -> set[str]:
    """Merge rows into a table that stores weighted means and per-file partial sums (`shares`).

    When a compacted file arrives, the partial sums of the files it replaced are retracted, so each
    row counts once however many of those files were already processed. `batch_id` guards replays.
    """
    file_sums = weighted_sums(weather, by=["file"]).persist()
    partial_sum = struct("file", *SUM_COLUMNS)

    def get_valid_partial_sums(versions: DataFrame) -> DataFrame:
        return _drop_replaced_files(
            versions.select(*VERSION_KEY, inline("shares")), file_sums
        )

    def aggregate_partial_sums(grouped: GroupedData) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in SUM_COLUMNS)
        totals_df = grouped.agg(*totals, collect_list(partial_sum).alias("shares"))
        return with_weighted_means(totals_df).select(
            *VERSION_KEY, *NATIONAL_VALUE_COLUMNS, "shares"
        )

    updates = file_sums.select(*VERSION_KEY, array(partial_sum).alias("shares"))
    try:
        return national_table.merge_groups(
            updates,
            VERSION_KEY,
            get_valid_partial_sums,
            aggregate_partial_sums,
            batch_id,
        )
    finally:
        file_sums.unpersist()


def _drop_replaced_files(partial_sums: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Drop rows whose `file` no longer exists, in folders with an incoming compacted file."""
    file_name = substring_index("file", "/", -1)
    folder = left(col("file"), length("file") - length(file_name)).alias("folder")
    compacted_folders = (
        incoming_df.filter(file_name.startswith(COMPACTED)).select(folder).distinct()
    )
    folder_paths = [unquote(row.folder) for row in compacted_folders.collect()]
    if not folder_paths:
        return partial_sums
    listing = incoming_df.sparkSession.read.format("binaryFile").load(folder_paths)
    existing_files = listing.select(col("_metadata.file_path").alias("file"))
    candidate_files = (
        partial_sums.select("file", folder)
        .distinct()
        .join(compacted_folders, "folder", "left_semi")
    )
    return partial_sums.join(
        candidate_files.join(existing_files, "file", "left_anti"), "file", "left_anti"
    )
