"""Input tables for the reports, read from one directory with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lullcast import schemas
from lullcast.sources.csv_files import read_grids
from lullcast.sources.files import Location
from lullcast.sources.json_files import read_forecast_documents
from lullcast.sources.landing import LandingDataset, generation_landing, weather_landing


@dataclass(frozen=True)
class Tables:
    """Reads each table from a Parquet file or directory <name>.parquet under `folder`.

    For `raw_weather` and `raw_generation`, `folder` may instead be a landing root, so that the
    reports can run directly on the output of the ingest jobs.
    """

    spark: SparkSession
    folder: str

    @property
    def raw_weather(self) -> DataFrame:
        """Ingested forecasts: one row per pull, cell and hour."""
        landing = weather_landing(self.spark, self.folder)
        if self._is_landed("raw_weather", landing):
            return landing.read()
        return self._read("raw_weather", schemas.LANDED_WEATHER_SCHEMA)

    @property
    def raw_generation(self) -> DataFrame:
        """Ingested generation: one row per pull and timestamp, columns named by source header."""
        landing = generation_landing(self.spark, self.folder)
        if self._is_landed("raw_generation", landing):
            return landing.read()
        rename_map = {
            schemas.plain_name(header): header for header in schemas.KNOWN_HEADERS
        }
        return self._read(
            "raw_generation", schemas.PLAIN_GENERATION_SCHEMA
        ).withColumnsRenamed(rename_map)

    @property
    def forecast_payloads(self) -> DataFrame:
        """Forecast responses awaiting ingestion: one JSON document per pull."""
        return self._read("forecast_payloads", schemas.FORECAST_PAYLOADS_SCHEMA)

    @property
    def generation_reports(self) -> DataFrame:
        """Generation responses awaiting ingestion: one row per pull, timestamp and series."""
        return self._on_all_cores(
            self._read("generation_reports", schemas.GENERATION_REPORTS_SCHEMA)
        )

    @property
    def register_records(self) -> DataFrame:
        """An export of the plant register: one row per XML record."""
        return self._on_all_cores(
            self._read("register_records", schemas.REGISTER_RECORDS_SCHEMA)
        )

    @property
    def register_updates(self) -> DataFrame:
        """Register records issued after the export."""
        return self._read("register_updates", schemas.REGISTER_UPDATES_SCHEMA)

    @property
    def grid_cells(self) -> DataFrame:
        """The current capacity grid, for which forecasts are requested."""
        return self._read("grid_cells", schemas.GRID_CELLS_SCHEMA)

    @property
    def bidding_zones(self) -> DataFrame:
        """The configured zones with their area codes and neighbours."""
        return self._read("bidding_zones", schemas.BIDDING_ZONES_SCHEMA)

    @property
    def postcode_centroids(self) -> DataFrame:
        """The numbered lines of the postcode file."""
        return self._read("postcode_centroids", schemas.POSTCODE_LINES_SCHEMA)

    @property
    def interconnectors(self) -> DataFrame:
        """The transmission lines between zones, with their capacities."""
        return self._read("interconnectors", schemas.INTERCONNECTORS_SCHEMA)

    @property
    def zone_demand(self) -> DataFrame:
        """Ingested demand and dispatchable capacity: one row per pull and hour."""
        return self._read("zone_demand", schemas.ZONE_DEMAND_SCHEMA)

    @property
    def generation_history(self) -> DataFrame:
        """Historical wind and solar generation: one row per pull and hour."""
        return self._read("generation_history", schemas.GENERATION_HISTORY_SCHEMA)

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"

    def _is_landed(self, name: str, landing: LandingDataset) -> bool:
        return not self._location(name).exists() and landing.location.exists()

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name).uri)

    def _on_all_cores(self, df: DataFrame) -> DataFrame:
        """Repartition text that compresses into a few splits but is expensive to parse.

        Inputs with at least one split per core, which includes any large input, are not shuffled.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() >= parallelism
            else df.repartition(parallelism)
        )


@dataclass(frozen=True)
class PulledFiles(Tables):
    """Input tables with optional overrides from directories of saved responses and grid CSVs."""

    documents: str | None = None
    grids: str | None = None

    @property
    def forecast_payloads(self) -> DataFrame:
        """The saved responses if `documents` is set, otherwise the Parquet table."""
        if self.documents:
            return read_forecast_documents(self.spark, self.documents)
        return super().forecast_payloads

    @property
    def grid_cells(self) -> DataFrame:
        """The current grid CSV files if `grids` is set, otherwise the Parquet table."""
        return read_grids(self.spark, self.grids) if self.grids else super().grid_cells
