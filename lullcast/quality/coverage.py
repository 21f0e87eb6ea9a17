"""Landing data profiling: per-pull statistics and spatial and temporal coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    input_file_name,
    lit,
    xxhash64,
)

from lullcast.operators.subtotals import rollup_subtotals
from lullcast.schemas import PARTITION_KEY, PULL_KEY, WEATHER_COLUMNS

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14


def build_coverage_summaries(weather: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable HLL sketch of cell hours per zone and ingest date."""
    cell_hour_hash = xxhash64("zone", "lat", "lon", "valid_time")
    return (
        weather.filter(col("valid_time").isNotNull())
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(cell_hour_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct cell hours per ingest date, per zone and overall, using only `summaries`."""
    measures = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("cell_hours"),
    ]
    estimates = rollup_subtotals(
        summaries, {"zone": "zone", "day": "ingest_date"}, measures
    )
    return estimates.select("grain", *PARTITION_KEY, "row_count", "cell_hours")


def compute_pull_spans(landing_df: DataFrame) -> DataFrame:
    """Return the row count and the earliest and latest `valid_time` of each landed pull."""
    return landing_df.groupBy(*PARTITION_KEY, "ingest_ts").agg(
        count("*").alias("row_count"),
        F.min("valid_time").alias("first_valid_time"),
        F.max("valid_time").alias("last_valid_time"),
    )


def compute_pull_totals(weather: DataFrame) -> DataFrame:
    """Return counts, time range and control totals per forecast pull, for source reconciliation."""
    return weather.groupBy(*PULL_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("lat", "lon").alias("cells"),
        F.min("valid_time").alias("first_valid_time"),
        F.max("valid_time").alias("last_valid_time"),
        F.sum("wind_speed_120m").alias("wind_speed_120m_sum"),
        F.sum("shortwave_radiation").alias("shortwave_radiation_sum"),
    )


def compute_folder_totals(weather: DataFrame) -> DataFrame:
    """Return each partition's file count and the control totals that a rewrite must preserve.

    `weather` must be read directly from the landing files.
    """
    file_counts = (
        weather.select(*PARTITION_KEY, input_file_name().alias("file"))
        .groupBy(*PARTITION_KEY)
        .agg(count_distinct("file").alias("file_count"))
    )
    return (
        weather.groupBy(*WEATHER_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("ingest_ts").alias("pulls"),
            F.sum(col("wind_speed_120m") * col("copies")).alias("wind_speed_120m_sum"),
        )
        .join(file_counts, list(PARTITION_KEY))
    )
