"""Rebuild the warehouse from the landing datasets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from lullcast.functions.clock import LEAD_INTERVAL_SQL
from lullcast.schemas import STAGED_SERIES, STAMP_COLUMNS, VERSION_KEY, WEATHER_COLUMNS
from lullcast.session import coalesced_small_reads, run_concurrently
from lullcast.sources.landing import generation_landing, weather_landing
from lullcast.warehouse.actuals import latest_actuals
from lullcast.warehouse.matching import match_forecasts
from lullcast.warehouse.staging import GENERATION_SOURCE, WEATHER_SOURCE
from lullcast.warehouse.store import Warehouse
from lullcast.warehouse.weather import national_weather


def create_staging_weather_view(spark: SparkSession, landing_root: str) -> DataFrame:
    """Register a zero-copy `staging_weather` view over landed forecasts, including later loads."""
    columns = {name: name for name in WEATHER_COLUMNS}
    return weather_landing(spark, landing_root).offer("staging_weather", columns)


def create_staging_generation_view(spark: SparkSession, landing_root: str) -> DataFrame:
    """Register a zero-copy `staging_generation` view over landed generation, including later loads."""
    columns = {name: name for name in STAMP_COLUMNS} | STAGED_SERIES
    return generation_landing(spark, landing_root).offer("staging_generation", columns)


def build_warehouse(
    spark: SparkSession, landing_root: str, warehouse_root: str
) -> dict[str, DataFrame]:
    """Build the four models in dependency order, register each as a view and return them by name.

    Withdrawn pulls are excluded from the tables. A failure aborts the build. Each table is replaced
    atomically, so the build is safe to rerun.
    """
    staging_views = _create_staging_views(spark, landing_root)
    weather, generation = staging_views.values()
    return staging_views | _create_table_views(
        build_tables(weather, generation, warehouse_root)
    )


def build_tables(
    weather: DataFrame, generation: DataFrame, warehouse_root: str
) -> Warehouse:
    """Rebuild and overwrite the warehouse tables from the staged sources."""
    warehouse = Warehouse(weather.sparkSession, warehouse_root)
    active_generation = warehouse.not_withdrawn(generation, GENERATION_SOURCE)
    with coalesced_small_reads(weather.sparkSession):
        national_forecasts, actuals = run_concurrently(
            weather.sparkSession,
            lambda: _replace_national(warehouse, weather),
            lambda: warehouse.latest_actuals.replace(latest_actuals(active_generation)),
        )
    warehouse.forecast_vs_actual.replace(match_forecasts(national_forecasts, actuals))
    return warehouse


def build_national_weather(
    spark: SparkSession, landing_root: str, warehouse_root: str
) -> DataFrame:
    """Rebuild only the `weather_national` table and return it."""
    weather = weather_landing(spark, landing_root).read()
    return _replace_national(Warehouse(spark, warehouse_root), weather)


def open_warehouse(
    spark: SparkSession, landing_root: str, warehouse_root: str
) -> dict[str, DataFrame]:
    """Register and return the same four views as `build_warehouse` for an existing warehouse."""
    return _create_staging_views(spark, landing_root) | _create_table_views(
        Warehouse(spark, warehouse_root)
    )


def summarize_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, pull count and valid time range per model and zone."""
    key_dfs = (
        df.select(lit(name).alias("model"), *VERSION_KEY) for name, df in models.items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("model", "zone")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingest_ts").alias("pulls"),
            F.min("valid_time").alias("first_valid_time"),
            F.max("valid_time").alias("last_valid_time"),
        )
    )


def _replace_national(warehouse: Warehouse, weather: DataFrame) -> DataFrame:
    national_forecasts = warehouse.not_withdrawn(
        national_weather(weather), WEATHER_SOURCE
    )
    return warehouse.weather_national.replace(national_forecasts)


def _create_staging_views(
    spark: SparkSession, landing_root: str
) -> dict[str, DataFrame]:
    return {
        "staging_weather": create_staging_weather_view(spark, landing_root),
        "staging_generation": create_staging_generation_view(spark, landing_root),
    }


def _create_table_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    # Other engines read a stored interval as a plain number, so only the view has `lead_time`.
    lead_time_expr = f"{LEAD_INTERVAL_SQL} as lead_time"
    return {
        "weather_national": warehouse.weather_national.offer("weather_national"),
        "forecast_vs_actual": warehouse.forecast_vs_actual.offer(
            "forecast_vs_actual", [lead_time_expr]
        ),
    }
