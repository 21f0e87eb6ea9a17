"""Diagnostics that identify the keys and pulls causing a data test failure."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from lullcast.functions.clock import WEEK, period_index
from lullcast.functions.stats import sum_where
from lullcast.operators.prefix import max_before
from lullcast.operators.repeats import split_duplicate_candidates
from lullcast.operators.reuse import materialize
from lullcast.quality.data_tests import ACCEPTED_ZONES
from lullcast.schemas import CELL_VERSION_KEY, PULL_KEY, WEATHER_VARIABLES, quoted
from lullcast.warehouse.staging import union_sources


def check_sources(
    check: Callable[[DataFrame], DataFrame], weather: DataFrame, generation: DataFrame
) -> DataFrame:
    """Run a check on both sources and union the results."""
    return union_sources(check(weather), check(generation))


def repeated_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys. `variants` is 1 for exact duplicates and higher for conflicting rows."""
    _, duplicate_candidates = split_duplicate_candidates(rows, key_columns)
    return (
        duplicate_candidates.groupBy(*map(quoted, rows.columns))
        .agg(count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def offending_pulls(
    rows: DataFrame, accepted_zones: Collection[str] = ACCEPTED_ZONES
) -> DataFrame:
    """Return pulls with a null `valid_time` or an unaccepted zone, one row per violated rule."""
    rules = {
        "null_valid_time": col("valid_time").isNull(),
        "unaccepted_zone": ~col("zone").isin(list(accepted_zones)),
    }
    violation_counts = (
        count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
    )
    return (
        rows.groupBy(*PULL_KEY)
        .agg(count("*").alias("pull_rows"), *violation_counts)
        .unpivot([*PULL_KEY, "pull_rows"], list(rules), "rule_name", "bad_rows")
        .filter(col("bad_rows") > 0)
        .select("rule_name", *PULL_KEY, "bad_rows", "pull_rows")
    )


def check_pull_completeness(weather: DataFrame) -> DataFrame:
    """Compare each forecast pull against the expected grain of one row per cell and hour.

    `lost_cells` counts the cells that were in the zone's previous pull but are now missing.
    """
    count_columns = ("row_count", "untimed_rows", "slots", "null_values")
    null_count = sum(
        col(variable).isNull().cast("int") for variable in WEATHER_VARIABLES
    )
    cell_stats = materialize(
        weather.groupBy(*CELL_VERSION_KEY)
        .agg(count("*").alias("copies"), F.sum(null_count).alias("null_values"))
        .groupBy(*PULL_KEY, "lat", "lon")
        .agg(
            F.sum("copies").alias("row_count"),
            sum_where(col("valid_time").isNull(), col("copies")).alias("untimed_rows"),
            count("valid_time").alias("slots"),
            F.sum("null_values").alias("null_values"),
        )
    )
    hour_counts = weather.groupBy(*PULL_KEY).agg(
        count_distinct("valid_time").alias("hour_count")
    )
    cell_hour_count = col("slots")
    return (
        cell_stats.groupBy(*PULL_KEY)
        .agg(
            count("*").alias("cells"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
        .join(hour_counts, list(PULL_KEY))
        .join(
            _count_missing_cells(cell_stats.drop(*count_columns)),
            list(PULL_KEY),
            "left",
        )
        .select(
            *PULL_KEY,
            "row_count",
            "untimed_rows",
            "cells",
            "hour_count",
            (col("cells") * col("hour_count") - cell_hour_count).alias("missing_slots"),
            (col("row_count") - col("untimed_rows") - cell_hour_count).alias(
                "surplus_rows"
            ),
            "null_values",
            coalesce("lost_cells", lit(0)).alias("lost_cells"),
        )
    )


def detect_weight_drift(weather: DataFrame, grid: DataFrame) -> DataFrame:
    """Return cells where a zone's latest pull differs from the current grid, e.g. after a grid update."""
    cell_key = ["zone", "lat", "lon"]

    def build_weight_aggs(prefix: str) -> list[Column]:
        return [
            F.max(weight).alias(f"{prefix}_{weight}")
            for weight in ("wind_mw", "solar_mw")
        ]

    latest_pulls = materialize(
        weather.groupBy("zone").agg(F.max("ingest_ts").alias("ingest_ts"))
    )
    weights_per_pull = weather.groupBy(*cell_key, "ingest_ts").agg(
        *build_weight_aggs("pulled")
    )
    latest_pull_weights = weights_per_pull.join(latest_pulls, list(PULL_KEY))
    grid_weights = (
        grid.groupBy(*cell_key)
        .agg(*build_weight_aggs("grid"))
        .join(latest_pulls, "zone", "left_semi")
    )
    drift_type = (
        when(col("grid_wind_mw").isNull(), "not_in_grid")
        .when(col("pulled_wind_mw").isNull(), "not_pulled")
        .when(col("pulled_wind_mw") != col("grid_wind_mw"), "other_weights")
        .when(col("pulled_solar_mw") != col("grid_solar_mw"), "other_weights")
    )
    joined = latest_pull_weights.drop("ingest_ts").join(grid_weights, cell_key, "full")
    value_columns = [column for column in joined.columns if column not in cell_key]
    return joined.select(*cell_key, drift_type.alias("drift"), *value_columns).dropna(
        subset="drift"
    )


def _count_missing_cells(cells: DataFrame) -> DataFrame:
    pull_time = col("ingest_ts")
    pulls = cells.select(*PULL_KEY).distinct()
    week = period_index(pull_time, WEEK)
    with_previous = max_before(
        pulls, pull_time, "previous", ["zone"], week, [pull_time]
    )
    expected_cells = with_previous.join(
        cells.withColumnRenamed("ingest_ts", "previous"), ["zone", "previous"]
    )
    return (
        expected_cells.join(cells, cells.columns, "left_anti")
        .groupBy(*PULL_KEY)
        .agg(count("*").alias("lost_cells"))
    )
