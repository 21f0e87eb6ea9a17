"""Staging models: landed rows with standardized column names, without filtering or conversion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lullcast.schemas import STAGED_SERIES, STAMP_COLUMNS, WEATHER_COLUMNS, quoted

WEATHER_SOURCE = "raw_weather"
GENERATION_SOURCE = "raw_generation"


def stage_weather(landed_df: DataFrame) -> DataFrame:
    """Select the 15 weather columns from landed forecasts."""
    return landed_df.select(*WEATHER_COLUMNS)


def stage_generation(landed_df: DataFrame) -> DataFrame:
    """Select the 17 staged generation series, renaming source headers to measure names."""
    measures = (
        col(quoted(header)).alias(measure) for header, measure in STAGED_SERIES.items()
    )
    return landed_df.select(*STAMP_COLUMNS, *measures)


def union_sources(weather: DataFrame, generation: DataFrame) -> DataFrame:
    """Union weather and generation data or metadata, tagging each row with its `source_name`."""
    tagged_weather = weather.select(lit(WEATHER_SOURCE).alias("source_name"), "*")
    tagged_generation = generation.select(
        lit(GENERATION_SOURCE).alias("source_name"), "*"
    )
    return tagged_weather.unionByName(tagged_generation, allowMissingColumns=True)
