"""Remove invalid pulls from an existing warehouse without modifying the landing data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from lullcast.operators.reuse import materialize
from lullcast.quality.data_tests import count_keys, find_lead_time_violations
from lullcast.schemas import CELL_VERSION_KEY, INSTANT_KEY, PULL_KEY, VERSION_KEY
from lullcast.warehouse.actuals import ACTUAL_COLUMNS, latest_actuals
from lullcast.warehouse.matching import match_forecasts
from lullcast.warehouse.staging import GENERATION_SOURCE, WEATHER_SOURCE, union_sources
from lullcast.warehouse.store import Warehouse

WITHDRAWN_PULLS_SCHEMA = (
    "source_name string, zone string, ingest_ts timestamp, reason string"
)
# Actuals that are equal when rounded to this many decimals are treated as unchanged.
MW_DECIMALS = 6

_SOURCE_PULL_KEY = ["source_name", *PULL_KEY]


def find_failing_pulls(
    weather: DataFrame, generation: DataFrame, bidding_zones: DataFrame
) -> DataFrame:
    """Return staged pulls that fail a data test, one row per `reason`, scanning each source once."""
    key_counts = materialize(
        union_sources(
            count_keys(weather, CELL_VERSION_KEY), count_keys(generation, VERSION_KEY)
        )
    )
    is_weather = col("source_name") == WEATHER_SOURCE
    stale_forecasts = find_lead_time_violations(
        key_counts.filter(is_weather), key_counts.filter(~is_weather)
    )
    failures = {
        "unknown_zone": key_counts.join(bidding_zones, "zone", "left_anti"),
        "null_valid_time": key_counts.filter(col("valid_time").isNull()),
        "repeated_key": key_counts.filter(col("repeated_keys") > 0),
        "stale": stale_forecasts.withColumn("source_name", lit(WEATHER_SOURCE)),
    }
    failure_dfs = (
        df.select(*_SOURCE_PULL_KEY, lit(reason).alias("reason"))
        for reason, df in failures.items()
    )
    return reduce(DataFrame.union, failure_dfs).distinct()


def withdraw_pulls(
    pulls: DataFrame, generation: DataFrame, warehouse_root: str
) -> DataFrame:
    """Permanently withdraw `pulls` and return the removed or restated `forecast_vs_actual` rows.

    `pulls` follows WITHDRAWN_PULLS_SCHEMA. A withdrawn actual is replaced by the latest remaining
    one in the staged `generation`. Only affected partitions are rewritten. `forecast_vs_actual` is
    written first so that, after an interruption, the other two tables still identify the remaining
    work. The operation is idempotent.
    """
    warehouse = Warehouse(pulls.sparkSession, warehouse_root)
    national_table = warehouse.weather_national
    actuals_table = warehouse.latest_actuals
    warehouse.withdrawn_pulls.merge(
        materialize(pulls.select(*_SOURCE_PULL_KEY, "reason")), DataFrame.distinct
    )

    def get_withdrawn_keys(df: DataFrame, source_name: str) -> DataFrame:
        withdrawn_pulls = warehouse.withdrawn_pulls.read().filter(
            col("source_name") == source_name
        )
        return df.join(withdrawn_pulls, list(PULL_KEY), "left_semi").select(
            *INSTANT_KEY
        )

    withdrawn_actual_keys = materialize(
        get_withdrawn_keys(actuals_table.read(), GENERATION_SOURCE)
    )
    partitions = national_table.parts_of(
        get_withdrawn_keys(national_table.read(), WEATHER_SOURCE).union(
            withdrawn_actual_keys
        )
    )
    remaining_generation = warehouse.not_withdrawn(generation, GENERATION_SOURCE)
    replacement_actuals = latest_actuals(
        remaining_generation.join(withdrawn_actual_keys, list(INSTANT_KEY), "left_semi")
    )
    unchanged_actuals = warehouse.not_withdrawn(
        actuals_table.read(partitions), GENERATION_SOURCE
    )
    new_actuals = materialize(unchanged_actuals.unionByName(replacement_actuals))
    new_national = warehouse.not_withdrawn(
        national_table.read(partitions), WEATHER_SOURCE
    )

    matched = match_forecasts(new_national, new_actuals)
    changes = materialize(
        _diff_rows(warehouse.forecast_vs_actual.read(partitions), matched)
    )
    if partitions:
        warehouse.forecast_vs_actual.replace_parts(matched, partitions)
        national_table.replace_parts(new_national, partitions)
        actuals_table.replace_parts(new_actuals, partitions)
    return changes


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    def alias_actuals(prefix: str) -> list[Column]:
        return [
            col(name).alias(name.replace("actual", prefix)) for name in ACTUAL_COLUMNS
        ]

    def is_unchanged(measure: str) -> Column:
        old_value, new_value = (
            F.round(f"{prefix}_{measure}", MW_DECIMALS) for prefix in ("old", "new")
        )
        return old_value.eqNullSafe(new_value)

    old_df = before.select(*VERSION_KEY, *alias_actuals("old"))
    new_df = after.select(*VERSION_KEY, *alias_actuals("new"), lit(True).alias("stays"))
    is_restated = ~(is_unchanged("wind_mw") & is_unchanged("solar_mw"))
    change_type = (
        when(isnull("stays"), "removed").when(is_restated, "restated").alias("change")
    )
    joined = old_df.join(new_df, list(VERSION_KEY), "left")
    measure_columns = (name for name in joined.columns if name.endswith("_mw"))
    return joined.select(*VERSION_KEY, change_type, *measure_columns).dropna(
        subset="change"
    )
