"""Quarantine landed forecast rows that would distort the national means."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from lullcast.functions.clock import lead_seconds
from lullcast.operators.repeats import split_duplicate_candidates
from lullcast.operators.reuse import materialize
from lullcast.quality.data_tests import MIN_LEAD_SECONDS
from lullcast.schemas import (
    CELL_VERSION_KEY,
    PARTITION_KEY,
    RADIATION_COLUMNS,
    WEATHER_COLUMNS,
    WIND_SPEED_COLUMNS,
)
from lullcast.session import unsorted_writes
from lullcast.sources.stored import StoredTable

MAX_WIND_KMH = 300
MAX_RADIATION_WM2 = 1400


@dataclass(frozen=True)
class WeatherSplitResult:
    """The stored clean and quarantined rows, deduplicated, with `verdict` and `copies_dropped`."""

    clean: DataFrame
    quarantine: DataFrame

    def summary(self) -> DataFrame:
        """Count rows and dropped duplicates by zone, ingest date and verdict.

        Together, the counts add up to the input row count.
        """
        return (
            self.clean.unionByName(self.quarantine)
            .groupBy(*PARTITION_KEY, "verdict")
            .agg(
                count("*").alias("row_count"),
                F.sum("copies_dropped").alias("copies_dropped"),
            )
        )


def split_weather(
    weather: DataFrame, bidding_zones: DataFrame, path: str
) -> WeatherSplitResult:
    """Overwrite the clean and quarantine outputs under `path` in a single commit.

    They are the "clean" and "quarantine" partitions of one table, each in its own directory.
    """
    partition_expr = when(col("verdict") == "clean", "clean").otherwise("quarantine")
    output_table = StoredTable(
        weather.sparkSession, path, partition_expr, rebalance=False
    )
    with unsorted_writes(weather.sparkSession):
        output_table.replace(with_verdicts(weather, bidding_zones))
    return WeatherSplitResult(
        output_table.read(["clean"]), output_table.read(["quarantine"])
    )


def with_verdicts(weather: DataFrame, bidding_zones: DataFrame) -> DataFrame:
    """Drop exact duplicates and add `verdict` (the first matching rule) and `copies_dropped`."""
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        weather, CELL_VERSION_KEY
    )
    deduplicated = materialize(
        duplicate_candidates.groupBy(*WEATHER_COLUMNS).agg(
            (count("*") - 1).alias("copies_dropped")
        )
    )
    variant_counts = deduplicated.groupBy(*CELL_VERSION_KEY).agg(
        count("*").alias("variants")
    )
    distinct_rows = (
        deduplicated.join(variant_counts, list(CELL_VERSION_KEY), "left")
        .unionByName(unique_rows, allowMissingColumns=True)
        .fillna(0, ["copies_dropped"])
    )
    has_invalid_value = _is_out_of_range(
        WIND_SPEED_COLUMNS, MAX_WIND_KMH
    ) | _is_out_of_range(RADIATION_COLUMNS, MAX_RADIATION_WM2)
    verdict = (
        when(col("area_code").isNull(), "unknown_zone")
        .when(col("valid_time").isNull(), "null_valid_time")
        .when(lead_seconds() < MIN_LEAD_SECONDS, "stale")
        .when(col("variants") > 1, "conflict")
        .when(has_invalid_value, "out_of_range")
        .otherwise("clean")
    )
    with_area_code = distinct_rows.join(
        bidding_zones.select("zone", "area_code"), "zone", "left"
    )
    return with_area_code.select(
        *WEATHER_COLUMNS, verdict.alias("verdict"), "copies_dropped"
    )


def _is_out_of_range(columns: tuple[str, ...], max_value: float) -> Column:
    return (least(*columns) < 0) | (greatest(*columns) > max_value)
