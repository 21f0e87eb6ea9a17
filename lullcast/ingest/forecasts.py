"""Validate forecast payloads, explode them into hourly rows and write them to the landing layer.

A payload is a JSON array with one object per requested location. It has no grid cell IDs, so
locations are matched by position: location i maps to the zone's cell number i.
"""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    flatten,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    size,
    transform,
    when,
)

from lullcast.functions.clock import parse_utc_minute
from lullcast.ingest.report import IngestReport, filter_by_zones
from lullcast.operators.reuse import evaluate_once, materialize
from lullcast.schemas import CELL_COLUMNS, WEATHER_VARIABLES
from lullcast.sources.landing import weather_landing

PAYLOAD_KEY = ["pull_id"]
MISMATCH_VERDICTS = ("short", "long")
ACCEPTED_VERDICTS = ("ok", *MISMATCH_VERDICTS)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate_payloads(payloads: DataFrame, grid: DataFrame) -> DataFrame:
    """Return one verdict per pull, with location and time entry counts for accepted payloads."""
    is_accepted = col("verdict").isin(*ACCEPTED_VERDICTS)
    return parse_and_validate_payloads(payloads, grid).select(
        "pull_id",
        "zone",
        "cells",
        "verdict",
        when(is_accepted, size("locations")).alias("locations"),
        when(is_accepted, _count_time_entries()).alias("time_entries"),
    )


def parse_and_validate_payloads(payloads: DataFrame, grid: DataFrame) -> DataFrame:
    """Deduplicate pulls and add the parsed `locations`, the zone's `cells` and a `verdict`."""
    cells = grid.groupBy("zone").agg(F.count("*").cast("int").alias("cells"))
    pulls = (
        payloads.dropDuplicates(PAYLOAD_KEY)
        .join(cells, "zone", "left")
        .fillna(0, ["cells"])
    )
    series_ddl = ", ".join(
        f"{variable} array<double>" for variable in WEATHER_VARIABLES
    )
    parsed = evaluate_once(
        pulls, locations=_parse_locations(f"time array<string>, {series_ddl}")
    )
    return evaluate_once(parsed, verdict=_validation_verdict())


def explode_hourly_rows(validated: DataFrame, grid: DataFrame) -> DataFrame:
    """Explode payloads accepted by `parse_and_validate_payloads` into one row per cell and hour."""
    locations = validated.filter(col("verdict").isin(*ACCEPTED_VERDICTS)).select(
        "zone",
        col("pulled_at").alias("ingest_ts"),
        posexplode("locations.hourly").alias("cell_no", "hourly"),
    )
    # `arrays_zip` pads shorter arrays, so a missing variable yields nulls as intended.
    series = (
        coalesce(f"hourly.{name}", array()).alias(name) for name in WEATHER_VARIABLES
    )
    hourly_rows = inline(arrays_zip(col("hourly.time").alias("time"), *series))
    return (
        locations.join(grid, ["zone", "cell_no"])
        .select("zone", "ingest_ts", *CELL_COLUMNS, hourly_rows)
        .withColumn("valid_time", parse_utc_minute(col("time")))
        .drop("time")
    )


def ingest_forecasts(
    payloads: DataFrame,
    grid: DataFrame,
    landing_root: str,
    zones: Collection[str] | None = None,
) -> IngestReport:
    """Ingest pulls that have not landed yet and quarantine rejected ones with their raw body.

    The landing's `pulls` log records `locations` and `cells`, so count mismatches can be traced.
    """
    landing = weather_landing(payloads.sparkSession, landing_root)
    incoming = filter_by_zones(payloads, zones)
    new_payloads = landing.not_landed(incoming, PAYLOAD_KEY)
    is_accepted = col("verdict").isin(*ACCEPTED_VERDICTS)
    rejected_body = when(~is_accepted, col("body"))
    validated = materialize(
        parse_and_validate_payloads(new_payloads, grid).withColumn(
            "body", rejected_body
        )
    )
    has_rows = is_accepted & (_count_time_entries() > 0)
    verdict_stats = (
        validated.groupBy("verdict").agg(F.count("*"), count_if(has_rows)).collect()
    )
    verdict_counts = Counter({verdict: count for verdict, count, _ in verdict_stats})
    pulls_with_rows = sum(count for _, _, count in verdict_stats)
    rows_written = landing.append_once(
        explode_hourly_rows(validated, grid),
        PAYLOAD_KEY,
        pulls=validated.filter(has_rows).select(
            *PAYLOAD_KEY,
            "zone",
            "pulled_at",
            "cells",
            size("locations").alias("locations"),
        ),
        rejected=validated.filter(~is_accepted).selectExpr(
            *payloads.columns, "verdict as reason"
        ),
        excused=(
            validated.filter(~has_rows)
            if 0 < pulls_with_rows < verdict_counts.total()
            else None
        ),
    )
    pulls_accepted = sum(verdict_counts[verdict] for verdict in ACCEPTED_VERDICTS)
    return IngestReport(
        dataset=landing.dataset,
        rows_written=rows_written,
        pulls_accepted=pulls_accepted,
        pulls_rejected=verdict_counts.total() - pulls_accepted,
        pulls_mismatched=sum(verdict_counts[verdict] for verdict in MISMATCH_VERDICTS),
        refused=not rows_written and not landing.is_replay(incoming, PAYLOAD_KEY),
    ).logged()


def _count_time_entries() -> Column:
    return size(flatten("locations.hourly.time")).cast("bigint")


def _parse_locations(hourly_fields: str) -> Column:
    """Parse `body` into locations; return null unless it is exactly one array matching the schema.

    By default, `from_json` accepts a single object as an array, ignores trailing text and silently
    nulls fields of the wrong type. Wrapping the body in an envelope makes each case detectable.
    """
    envelope = from_json(
        concat(lit('{"bodies":['), "body", lit('],"complete":true}')),
        f"bodies array<array<struct<hourly struct<{hourly_fields}>>>>, "
        "complete boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["complete"]
            & parsed["broken"].isNull()
            & (size(parsed["bodies"]) == 1)
        )
        return when(is_valid, get(parsed["bodies"], 0))

    return transform(array(envelope), unwrap)[0]


def _validation_verdict() -> Column:
    hourly = col("locations.hourly")
    location_count = size("locations")
    cell_count = col("cells")

    def is_ragged(series: Column) -> Column:
        lengths = array(
            *(array_size(series[name]) for name in ("time", *WEATHER_VARIABLES))
        )
        return array_min(lengths) != array_max(lengths)

    def extract_times(parsed: Column) -> Column:
        return flatten(array_compact(parsed["hourly"]["time"]))

    # Locations normally share the same timestamps, so parse only the distinct values.
    has_bad_time = exists(
        array_distinct(extract_times(col("locations"))),
        lambda ts: parse_utc_minute(ts).isNull(),
    )
    # Numeric timestamps were coerced to strings and count as bad times, so the body only needs
    # re-parsing to check JSON types when `has_bad_time` is true.
    has_non_string_time = exists(
        extract_times(_parse_locations("time array<variant>")),
        lambda ts: ~schema_of_variant(ts).isin("STRING", "VOID"),
    )
    return (
        when(cell_count == 0, "unknown_zone")
        .when(
            col("locations").isNull() | (has_bad_time & has_non_string_time), "bad_json"
        )
        .when(location_count == 0, "empty")
        .when(exists(hourly, lambda series: series["time"].isNull()), "no_series")
        .when(exists(hourly, is_ragged), "ragged")
        .when(has_bad_time, "bad_time")
        .when(location_count < cell_count, "short")
        .when(location_count > cell_count, "long")
        .otherwise("ok")
    )
