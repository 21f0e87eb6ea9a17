"""Stream readers and the base class for streaming jobs.

Pulls can arrive weeks late and must never be dropped, so watermarks cannot be used to evict Spark
state. Jobs keep their state in stored tables instead, and each micro-batch reads and rewrites only
the affected partitions. Spark replays the last batch after a restart, and compaction redelivers the
rows of the compacted folders; every job tolerates both.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lullcast import schemas
from lullcast.warehouse.staging import stage_generation


def payload_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream forecast payloads from the Parquet files in a folder."""
    return _read_file_stream(spark, folder, schemas.FORECAST_PAYLOADS_SCHEMA, max_files)


def weather_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream staged weather, with each row's source `file`, from a landing folder of any layout."""
    landed_df = _read_file_stream(
        spark, folder, schemas.LANDED_WEATHER_SCHEMA, max_files
    )
    return landed_df.select(
        *schemas.WEATHER_COLUMNS, col("_metadata.file_path").alias("file")
    )


def generation_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream staged generation from a partitioned or flat landing folder."""
    return stage_generation(
        _read_file_stream(spark, folder, schemas.LANDED_GENERATION_SCHEMA, max_files)
    )


class StreamJob(ABC):
    """Base streaming job. Its tables and checkpoint share one folder and must be kept together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given batch ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the inputs into the single stream whose batches are passed to `apply`."""
        (stream,) = streams
        return stream

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint; stop once caught up unless `every` sets a trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.combine(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available files, blocking until done."""
        self.start(*streams).awaitTermination()


def _read_file_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None
) -> DataFrame:
    # Compaction may delete a file after it is listed; its rows then arrive in the compacted file.
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
