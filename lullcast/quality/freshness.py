"""Source freshness checks and ingestion gap detection."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros, when

from lullcast.functions.clock import (
    HOUR,
    SECOND,
    WEEK,
    elapsed,
    instant_literal,
    period_index,
)
from lullcast.operators.prefix import max_before
from lullcast.operators.subtotals import rollup_subtotals

# Pulls are daily: warn after one missed pull and error after two, each with a 2-hour grace period.
WARN_AFTER_HOURS = 26
ERROR_AFTER_HOURS = 50


def freshness(source: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the age and status of the latest pull per zone, plus a source-level row (null zone)."""
    age = elapsed(
        "last_ingest_ts", instant_literal(as_of or datetime.now(UTC), "as_of")
    )
    latest_per_zone = source.groupBy("zone").agg(F.max("ingest_ts").alias("ingest_ts"))
    latest_pulls = rollup_subtotals(
        latest_per_zone, {"zone": "zone"}, [F.max("ingest_ts").alias("last_ingest_ts")]
    )
    return latest_pulls.select(
        "zone",
        "last_ingest_ts",
        (age / SECOND).alias("age_seconds"),
        _freshness_status(age).alias("status"),
    )


def silences(pulls: DataFrame) -> DataFrame:
    """Return the ingestion gaps that exceed the warning threshold.

    `pulls` must be distinct on (source_name, zone, ingest_ts). The gap after a zone's last pull has
    a null `gap_end` and is measured up to the source's latest pull.
    """
    # Negating the timestamp reverses the order, so `max_before` finds the next pull.
    negated_ts = -unix_micros("ingest_ts")
    with_next = max_before(
        pulls,
        negated_ts,
        "next",
        ["source_name", "zone"],
        -period_index("ingest_ts", 4 * WEEK),
        [negated_ts],
    )
    latest_per_source = pulls.groupBy("source_name").agg(
        F.max("ingest_ts").alias("newest")
    )
    gap_end = timestamp_micros(-col("next"))
    gap_duration = elapsed("ingest_ts", coalesce(gap_end, "newest"))
    return (
        with_next.join(latest_per_source, "source_name")
        .select(
            "source_name",
            "zone",
            col("ingest_ts").alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_duration / HOUR).alias("gap_hours"),
            _freshness_status(gap_duration).alias("status"),
        )
        .filter(col("status") != "pass")
    )


def _freshness_status(age: Column) -> Column:
    return (
        when(age <= WARN_AFTER_HOURS * HOUR, "pass")
        .when(age <= ERROR_AFTER_HOURS * HOUR, "warn")
        .otherwise("error")
    )
