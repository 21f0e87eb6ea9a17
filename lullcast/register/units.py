"""Validate register records and extract operating units with a capacity and a location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    regexp_extract,
    when,
)

from lullcast.functions.clock import parse_date
from lullcast.functions.text import non_empty, pad_postcode, parse_number, strip
from lullcast.operators.prefix import sum_before
from lullcast.operators.reuse import evaluate_once, materialize

# The register's status code for a unit in operation.
OPERATING_STATUS = "35"
KW_PER_MW = 1000

UNIT_VALUE_COLUMNS = (
    "technology",
    "latitude",
    "longitude",
    "capacity_mw",
    "location_source",
)
VALID_OUTCOMES = ("exact", "plz_centroid")
UNPARSED_OUTCOMES = ("ill_formed", "wrong_tag")
# Data quality errors in the export, as opposed to units that are simply filtered out.
QUARANTINE_OUTCOMES = (*UNPARSED_OUTCOMES, "bad_number")

_NUMERIC_COLUMNS = {
    "capacity_text": "capacity_kw",
    "lat_text": "own_lat",
    "lon_text": "own_lon",
}


def postcode_centroids(lines: DataFrame) -> DataFrame:
    """Deduplicate centroids by padded postcode, keeping the last line for each."""
    return (
        lines.filter(col("plz") != "")
        .groupBy(pad_postcode(col("plz")).alias("plz"))
        .agg(
            max_by("lat", "line_no").alias("lat"),
            max_by("lng", "line_no").alias("lng"),
            count("*").alias("line_count"),
        )
    )


def assess_records(parsed_records: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add a validation `outcome` to each parsed record and derive unit attributes for valid ones.

    Most small solar units publish only a postcode. If either coordinate is missing, both fall back
    to the postcode centroid, since mixing the two sources would give a location matching neither.
    """
    postcode = pad_postcode(strip(non_empty(col("plz_text"))))
    numbers = {
        target: parse_number(col(source)) for source, target in _NUMERIC_COLUMNS.items()
    }
    valid_centroids = centroids.dropna(subset=["lat", "lng"]).select(
        "plz", col("lat").alias("centroid_lat"), col("lng").alias("centroid_lon")
    )
    outcome = col("outcome")

    def resolve_coordinate(exact_col: str, centroid_col: str) -> Column:
        return when(outcome == "exact", col(exact_col)).otherwise(col(centroid_col))

    return (
        evaluate_once(parsed_records, plz=postcode, **numbers)
        .join(valid_centroids, "plz", "left")
        .withColumn("outcome", _outcome())
        .withColumns(
            {
                "latitude": resolve_coordinate("own_lat", "centroid_lat"),
                "longitude": resolve_coordinate("own_lon", "centroid_lon"),
                "capacity_mw": col("capacity_kw") / KW_PER_MW,
                "location_source": when(outcome.isin(*VALID_OUTCOMES), outcome),
                "start_date": parse_date(col("start_text")),
            }
        )
    )


def filter_valid_units(assessed_records: DataFrame) -> DataFrame:
    """Filter assessed records to operating units with a known location."""
    return assessed_records.filter(col("outcome").isin(*VALID_OUTCOMES))


def build_file_report(assessed_records: DataFrame) -> DataFrame:
    """Count the records per file that were kept, recovered by postcode or dropped, by reason."""
    counters = {
        "unread": UNPARSED_OUTCOMES,
        "total": (
            "wrong_status",
            "missing_capacity",
            "bad_number",
            "no_location",
            *VALID_OUTCOMES,
        ),
        "wrong_status": ("wrong_status",),
        "missing_capacity": ("missing_capacity",),
        "bad_number": ("bad_number",),
        "missing_coords": ("no_location", "plz_centroid"),
        "recovered": ("plz_centroid",),
        "kept": VALID_OUTCOMES,
    }
    count_exprs = (
        count_if(col("outcome").isin(*outcomes)).alias(name)
        for name, outcomes in counters.items()
    )
    file_stats = materialize(assessed_records.groupBy("file_name").agg(*count_exprs))
    # The wind file has no suffix, and null sorts first.
    suffix = regexp_extract("file_name", r"_([0-9]+)\.", 1).try_cast("decimal(38, 0)")
    bucket = floor(suffix / 1000)
    ranked_files = sum_before(
        file_stats, lit(1), "earlier", [], bucket, [suffix, "file_name"]
    )
    file_order = (col("earlier") + 1).cast("int")
    return ranked_files.select("file_name", file_order.alias("file_order"), *counters)


def _outcome() -> Column:
    """Return a record's first failed validation check, or its location source if all pass."""
    parse_failures = array(
        *(
            non_empty(col(source)).isNotNull() & col(target).isNull()
            for source, target in _NUMERIC_COLUMNS.items()
        )
    )
    return (
        when(~col("well_formed"), "ill_formed")
        .when(col("technology").isNull(), "wrong_tag")
        .when(~col("status_text").eqNullSafe(OPERATING_STATUS), "wrong_status")
        .when(non_empty(col("capacity_text")).isNull(), "missing_capacity")
        .when(array_contains(parse_failures, True), "bad_number")
        .when(col("own_lat").isNotNull() & col("own_lon").isNotNull(), "exact")
        .when(col("centroid_lat").isNotNull(), "plz_centroid")
        .otherwise("no_location")
    )
