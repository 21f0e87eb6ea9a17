"""Streaming ingestion of forecast documents."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.ingest.forecasts import ingest_forecasts
from lullcast.sources.landing import weather_landing
from lullcast.sources.tables import Tables
from lullcast.streaming.job import StreamJob


class ForecastIngestJob(StreamJob):
    """Ingests each pull in a payload stream exactly once, despite duplicate or late delivery."""

    def __init__(
        self, spark: SparkSession, job_dir: str, tables: Tables, landing_root: str
    ):
        super().__init__(spark, job_dir)
        self._tables = tables
        self._landing_root = landing_root

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest new pulls using the current grid. The pull log makes replays idempotent."""
        ingest_forecasts(batch_df, self._tables.grid_cells, self._landing_root)

    def read(self) -> DataFrame:
        """Read all ingested weather forecasts."""
        return weather_landing(self.spark, self._landing_root).read()
