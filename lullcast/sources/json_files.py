"""Read forecast responses that a fetcher has saved as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    substring_index,
    xxhash64,
)

from lullcast.functions.clock import parse_slug


def read_forecast_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read zone=<zone>/<pull time>.json files as forecast payloads, one pull per file.

    The pull time must be formatted like 2026-10-20T06-00-00Z; other JSON file names raise an error.
    """
    files = spark.read.schema("value string, zone string").text(
        path, wholetext=True, pathGlobFilter="*.json"
    )
    name = col("_metadata.file_name")
    parse_error = raise_error(concat(lit("not named after a pull time: "), name))
    return files.select(
        xxhash64("zone", name).alias("pull_id"),
        "zone",
        coalesce(parse_slug(substring_index(name, ".", 1)), parse_error).alias(
            "pulled_at"
        ),
        col("value").alias("body"),
    )
