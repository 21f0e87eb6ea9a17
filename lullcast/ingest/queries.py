"""Ingestion jobs and reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.ingest import forecasts, generation, requests
from lullcast.schemas import KNOWN_HEADERS, STAMP_COLUMNS, plain_name
from lullcast.sources.landing import generation_landing, weather_landing
from lullcast.sources.tables import Tables
from lullcast.sources.workspace import new_scratch_path
from lullcast.warehouse.staging import stage_weather


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest forecast payloads into a new scratch directory and return the landed rows."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "landing")
    forecasts.ingest_forecasts(tables.forecast_payloads, tables.grid_cells, root)
    return stage_weather(weather_landing(spark, root).read())


def generation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest generation reports into a new scratch directory and read back the known series."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "landing")
    generation.ingest_generation(tables.generation_reports, tables.bidding_zones, root)
    column_map = {header: plain_name(header) for header in KNOWN_HEADERS}
    landed = generation_landing(spark, root).read().withColumnsRenamed(column_map)
    return landed.select(*STAMP_COLUMNS, *column_map.values())


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each forecast payload, including checks for mismatches with its zone's grid."""
    tables = Tables(spark, data_dir)
    return forecasts.validate_payloads(tables.forecast_payloads, tables.grid_cells)


def generation_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows ingestion would reject from each generation pull, by reason."""
    tables = Tables(spark, data_dir)
    return generation.summarize_rejections(
        tables.generation_reports, tables.bidding_zones
    )


def forecast_request_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast request parameters for each zone."""
    return requests.build_forecast_requests(Tables(spark, data_dir).grid_cells)


def generation_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generation pull's request window, showing the effect of DST transitions."""
    tables = Tables(spark, data_dir)
    return requests.compute_generation_windows(
        tables.generation_reports, tables.bidding_zones
    )


def generation_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected series in each zone's pulls."""
    return generation.detect_schema_drift(Tables(spark, data_dir).generation_reports)


def generation_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (zone, day) pairs whose generation data needs a backfill."""
    tables = Tables(spark, data_dir)
    return requests.build_backfill_plan(tables.raw_generation, tables.bidding_zones)
