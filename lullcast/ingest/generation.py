"""Validate long-format generation reports, pivot them to one column per series and land them."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from lullcast.functions.clock import parse_offset_time
from lullcast.functions.text import flatten_header_levels
from lullcast.ingest.report import IngestReport, filter_by_zones
from lullcast.ingest.requests import DayWindow
from lullcast.operators.reuse import materialize
from lullcast.schemas import STAGED_SERIES
from lullcast.sources.landing import generation_landing

REPORT_PULL_KEY = ["zone", "pulled_at"]


def header() -> Column:
    """A report row's series, like "Solar - Actual Aggregated"; empty if it has neither level."""
    return flatten_header_levels(col("production_type"), col("direction"))


def validate_reports(
    reports: DataFrame, bidding_zones: DataFrame, window: DayWindow = DayWindow.ELAPSED
) -> DataFrame:
    """Add `valid_time`, `header` and a rejection `reason` (null for valid rows)."""
    valid_time = col("valid_time")
    reason = (
        when(col("area_code").isNull(), "unknown_zone")
        .when(valid_time.isNull(), "bad_time")
        .when(~window.holds(valid_time), "outside_window")
        .when(col("header") == "", "empty_header")
    )
    return (
        reports.join(bidding_zones.select("zone", "area_code"), "zone", "left")
        .withColumns(
            {"valid_time": parse_offset_time(col("local_time")), "header": header()}
        )
        .select(*reports.columns, "valid_time", "header", reason.alias("reason"))
    )


def summarize_rejections(reports: DataFrame, bidding_zones: DataFrame) -> DataFrame:
    """Summarize the rows ingestion would reject, by pull and reason, without writing anything."""
    return (
        validate_reports(reports, bidding_zones)
        .filter(col("reason").isNotNull())
        .groupBy(*REPORT_PULL_KEY, "reason")
        .agg(
            count("*").alias("row_count"),
            F.min("valid_time").alias("first_valid_time"),
            F.max("valid_time").alias("last_valid_time"),
        )
    )


def pivot_readings(readings: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Pivot headers to columns, one row per pull and timestamp, taking the maximum of duplicates.

    Conditional aggregation shuffles only the wide rows; `pivot` would first shuffle every reading.
    """
    series = (
        F.max(when(col("header") == header, col("mw"))).alias(name)
        for header, name in column_map.items()
    )
    key = ["zone", "valid_time", col("pulled_at").alias("ingest_ts")]
    return (
        readings.groupBy(*key).agg(*series)
        if column_map
        else readings.select(*key).distinct()
    )


def ingest_generation(
    reports: DataFrame,
    bidding_zones: DataFrame,
    landing_root: str,
    zones: Collection[str] | None = None,
    window: DayWindow = DayWindow.ELAPSED,
) -> IngestReport:
    """Ingest pulls that have not landed yet and quarantine rejected rows with their reason.

    Each header becomes a column, named by `Landing.column_names`.
    """
    landing = generation_landing(reports.sparkSession, landing_root)
    incoming = filter_by_zones(reports, zones)
    new_reports = landing.not_landed(incoming, REPORT_PULL_KEY)
    validated = validate_reports(new_reports, bidding_zones, window).persist()
    try:
        is_valid = col("reason").isNull()
        is_accepted = size("headers") > 0
        valid_headers = collect_set(when(is_valid, col("header"))).alias("headers")
        pulls = materialize(validated.groupBy(*REPORT_PULL_KEY).agg(valid_headers))
        headers, pulls_accepted, pulls_rejected = (
            pulls.select(posexplode_outer("headers"))
            .agg(collect_set("col"), count_if(col("pos") == 0), count_if(isnull("pos")))
            .first()
        )
        rows_written = landing.append_once(
            pivot_readings(
                validated.filter(is_valid), landing.column_names(sorted(headers))
            ),
            REPORT_PULL_KEY,
            pulls=pulls.filter(is_accepted).select(*REPORT_PULL_KEY),
            rejected=validated.filter(~is_valid).select(*reports.columns, "reason"),
            excused=(
                pulls.filter(~is_accepted)
                if pulls_accepted and pulls_rejected
                else None
            ),
        )
    finally:
        validated.unpersist()
    refused = not rows_written and not landing.is_replay(incoming, REPORT_PULL_KEY)
    return IngestReport(
        landing.dataset, rows_written, pulls_accepted, pulls_rejected, refused=refused
    ).logged()


def detect_schema_drift(reports: DataFrame) -> DataFrame:
    """Count the pulls with and without each staged or observed header, per zone."""
    # The zone-only grouping set (null header) holds each zone's total pull count.
    counts = materialize(
        reports.withColumn("header", header())
        .groupingSets([["zone", "header"], ["zone"]], "zone", "header")
        .agg(
            count_distinct("pulled_at").alias("pulls_with"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
    )
    observed = counts.filter(col("header") != "")
    zone_totals = counts.filter(col("header").isNull()).selectExpr(
        "zone", "pulls_with as pulls"
    )
    expected = zone_totals.select(
        "zone", explode(lit(list(STAGED_SERIES))).alias("header")
    )
    return (
        observed.join(expected, ["zone", "header"], "full")
        .fillna(0, ["pulls_with"])
        .join(zone_totals, "zone")
        .select(
            "zone",
            "header",
            col("header").isin(*STAGED_SERIES).alias("is_staged"),
            "pulls_with",
            (col("pulls") - col("pulls_with")).alias("pulls_without"),
            "first_seen",
            "last_seen",
        )
    )
