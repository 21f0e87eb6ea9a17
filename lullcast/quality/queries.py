"""Data tests and diagnostics over a directory of input tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.plans.build import build_tables
from lullcast.plans.withdrawal import find_failing_pulls, withdraw_pulls
from lullcast.quality import coverage, data_tests, diagnostics, freshness, quarantine
from lullcast.schemas import CELL_VERSION_KEY, VERSION_KEY
from lullcast.sources.stored import StoredTable
from lullcast.sources.workspace import new_scratch_path
from lullcast.warehouse.staging import union_sources

# A fixed timestamp keeps the report reproducible; the `freshness` command uses the current time.
REPORT_AS_OF = datetime(2026, 10, 29, 2, tzinfo=UTC)


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 19 data tests on the four warehouse models."""
    tables = DerivedTables(spark, data_dir)
    return data_tests.run_data_tests_before_build(tables.weather, tables.generation)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return the freshness status of each source, overall and per zone."""
    tables = DerivedTables(spark, data_dir)
    check = partial(freshness.freshness, as_of=as_of)
    return diagnostics.check_sources(check, tables.weather, tables.generation)


def lead_time_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched forecasts whose valid time is more than 24 hours before their ingest time."""
    tables = DerivedTables(spark, data_dir)
    return data_tests.find_lead_time_violations(tables.weather, tables.generation)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that violate uniqueness, distinguishing exact duplicates from conflicts."""
    tables = DerivedTables(spark, data_dir)
    return union_sources(
        diagnostics.repeated_keys(tables.raw_weather, CELL_VERSION_KEY),
        diagnostics.repeated_keys(tables.raw_generation, VERSION_KEY),
    )


def key_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pulls that fail the not-null or accepted-zone tests."""
    tables = DerivedTables(spark, data_dir)
    return diagnostics.check_sources(
        diagnostics.offending_pulls, tables.weather, tables.generation
    )


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing cell hours, duplicate rows and missing cells in each forecast pull."""
    return diagnostics.check_pull_completeness(DerivedTables(spark, data_dir).weather)


def grid_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells where a zone's latest forecast pull does not match the current grid."""
    tables = DerivedTables(spark, data_dir)
    return diagnostics.detect_weight_drift(tables.weather, tables.grid_cells)


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed forecasts into clean and quarantined rows and count both."""
    tables = DerivedTables(spark, data_dir)
    output_path = new_scratch_path(spark, "weather")
    return quarantine.split_weather(
        tables.weather, tables.bidding_zones, output_path
    ).summary()


def landing_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per zone and ingest date and use them to estimate distinct cell hours."""
    tables = DerivedTables(spark, data_dir)
    summary_table = StoredTable(spark, new_scratch_path(spark, "coverage"))
    return coverage.estimate_coverage(
        summary_table.replace(coverage.build_coverage_summaries(tables.weather))
    )


def pull_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, withdraw the pulls that fail a data test, and return the changed rows."""
    tables = DerivedTables(spark, data_dir)
    warehouse_root = new_scratch_path(spark, "warehouse")
    build_tables(tables.weather, tables.generation, warehouse_root)
    failing_pulls = find_failing_pulls(
        tables.weather, tables.generation, tables.bidding_zones
    )
    return withdraw_pulls(failing_pulls, tables.generation, warehouse_root)
