"""Data tests for the warehouse models."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from lullcast.functions.clock import lead_seconds
from lullcast.functions.stats import sum_where
from lullcast.operators.reuse import materialize
from lullcast.operators.spread import repartition_by_key
from lullcast.schemas import CELL_VERSION_KEY, INSTANT_KEY, VERSION_KEY
from lullcast.session import run_concurrently

ACCEPTED_ZONES = ("DE",)
REQUIRED_COLUMNS = VERSION_KEY
# A forecast starts at UTC midnight of its ingest date, so up to 24 hours may be in the past.
MIN_LEAD_SECONDS = -24 * 3600


@dataclass(frozen=True)
class ModelTests:
    """Test configuration for one model, in addition to the not-null tests run on every model."""

    unique_key: tuple[str, ...]
    checks_zones: bool = False
    checks_lead: bool = False


MODEL_TESTS = {
    "staging_weather": ModelTests(CELL_VERSION_KEY, checks_zones=True),
    "staging_generation": ModelTests(VERSION_KEY, checks_zones=True),
    "weather_national": ModelTests(VERSION_KEY),
    "forecast_vs_actual": ModelTests(VERSION_KEY, checks_lead=True),
}


def run_data_tests(
    models: Mapping[str, DataFrame], accepted_zones: Collection[str] = ACCEPTED_ZONES
) -> DataFrame:
    """Test the given models and return one row per test with its `failures` count.

    A failing test does not stop the others. All tests of a model share one scan of its key columns.
    """
    counts_by_model = {
        name: count_keys(df, MODEL_TESTS[name].unique_key)
        for name, df in models.items()
    }
    return _run_tests_on_counts(counts_by_model, accepted_zones)


def run_data_tests_before_build(
    weather: DataFrame,
    generation: DataFrame,
    accepted_zones: Collection[str] = ACCEPTED_ZONES,
) -> DataFrame:
    """Run the tests for all four models from the staged sources, scanning each source once.

    The tests only use key columns, so the two derived models are inferred from source key counts.
    """
    weather_counts, generation_counts = run_concurrently(
        weather.sparkSession,
        lambda: materialize(count_keys(weather, CELL_VERSION_KEY)),
        lambda: materialize(count_keys(generation, VERSION_KEY)),
    )
    national_counts = weather_counts.withColumns(
        {"copies": lit(1), "repeated_keys": lit(0)}
    )
    matched_counts = national_counts.join(
        generation_counts, list(INSTANT_KEY), "left_semi"
    )
    counts_by_model = dict(
        zip(
            MODEL_TESTS,
            (weather_counts, generation_counts, national_counts, matched_counts),
            strict=True,
        )
    )
    return _run_tests_on_counts(counts_by_model, accepted_zones)


def count_keys(df: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Count all rows (`copies`) and duplicate keys (`repeated_keys`) per zone, valid time and pull."""
    grouped = repartition_by_key(df.select(*unique_key), VERSION_KEY).groupBy(
        *unique_key
    )
    key_counts = grouped.agg(count("*").alias("copies"))
    is_duplicate = col("copies") > 1
    if len(unique_key) == len(VERSION_KEY):
        # Re-aggregating on the same key would only store every row in two more hash tables.
        return key_counts.withColumn("repeated_keys", is_duplicate.cast("bigint"))
    return key_counts.groupBy(*VERSION_KEY).agg(
        F.sum("copies").alias("copies"), count_if(is_duplicate).alias("repeated_keys")
    )


def find_lead_time_violations(weather: DataFrame, generation: DataFrame) -> DataFrame:
    """Return the rows that fail the lead time test, without building the models first."""
    return (
        weather.select(*VERSION_KEY, lead_seconds().alias("lead_seconds"))
        .filter(col("lead_seconds") < MIN_LEAD_SECONDS)
        .distinct()
        .join(generation.select(*INSTANT_KEY).distinct(), list(INSTANT_KEY))
    )


def _run_tests_on_counts(
    counts_by_model: Mapping[str, DataFrame], accepted_zones: Collection[str]
) -> DataFrame:
    results = (
        _run_model_tests(name, df, accepted_zones)
        for name, df in counts_by_model.items()
    )
    return reduce(DataFrame.union, results).withColumn("passed", col("failures") == 0)


def _run_model_tests(
    model_name: str, key_counts: DataFrame, accepted_zones: Collection[str]
) -> DataFrame:
    test_config = MODEL_TESTS[model_name]
    row_count = col("copies")
    # Each entry counts a test's failures within one zone.
    failure_exprs: dict[tuple[str, str], Column] = {
        ("not_null", column): sum_where(col(column).isNull(), row_count)
        for column in REQUIRED_COLUMNS
    }
    failure_exprs["unique_combination", ",".join(test_config.unique_key)] = F.sum(
        "repeated_keys"
    )
    if test_config.checks_zones:
        is_unaccepted = ~col("zone").isin(list(accepted_zones))
        failure_exprs["accepted_values", "zone"] = is_unaccepted.cast("bigint")
    if test_config.checks_lead:
        is_below_min_lead = lead_seconds() < MIN_LEAD_SECONDS
        failure_exprs["lead_time_floor", "lead_seconds"] = sum_where(
            is_below_min_lead, row_count
        )

    result_structs = (
        struct(
            lit(model_name).alias("model"),
            lit(test_name).alias("test_name"),
            lit(column).alias("column_name"),
            coalesce(F.sum(col("failures")[index]), lit(0)).alias("failures"),
        )
        for index, (test_name, column) in enumerate(failure_exprs)
    )
    return (
        key_counts.groupBy("zone")
        .agg(array(*failure_exprs.values()).alias("failures"))
        .agg(array(*result_structs).alias("results"))
        .select(inline("results"))
    )
