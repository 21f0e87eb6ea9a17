"""Actual generation models. Later pulls revise earlier ones, and the latest takes precedence.

All models are built from staged generation. Ties between conflicting rows of one pull are broken by
value, so results are deterministic across runs, batch boundaries and arrival orders.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from lullcast.functions.clock import HOUR, WEEK, elapsed, period_index
from lullcast.operators.prefix import max_before
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import INSTANT_KEY, MEASURES, PULL_KEY, VERSION_KEY

ACTUAL_COLUMNS = ("actual_wind_mw", "actual_solar_mw")
# Staged generation columns required to compute the actuals.
ACTUAL_INPUT_COLUMNS = (*VERSION_KEY, "wind_onshore_mw", "wind_offshore_mw", "solar_mw")
# Smaller differences between two pulls are floating-point error, not revisions.
REVISION_TOLERANCE_MW = 1e-6


def latest_actuals(generation: DataFrame) -> DataFrame:
    """Return the latest wind and solar generation per zone and timestamp, even if it is null."""
    return newest_actuals(_prepare_readings(generation))


def newest_actuals(actuals: DataFrame) -> DataFrame:
    """Deduplicate `latest_actuals` rows from multiple batches, keeping the latest per key."""
    return get_max_per_key(actuals, INSTANT_KEY, ["ingest_ts", *ACTUAL_COLUMNS])


def current_generation(generation: DataFrame) -> DataFrame:
    """Return the latest full row, with all 17 series, per zone and timestamp.

    Selects the same row as `latest_actuals` and can be reapplied to its own output.
    """
    order_columns = ["ingest_ts", *ACTUAL_COLUMNS, *MEASURES]
    return get_max_per_key(
        _prepare_readings(generation), INSTANT_KEY, order_columns
    ).drop(*ACTUAL_COLUMNS)


def build_version_history(generation: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per zone and timestamp, collapsing pulls with unchanged values."""
    pull_window = Window.partitionBy(*INSTANT_KEY).orderBy("ingest_ts")
    unbounded_window = pull_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    wind, solar = ACTUAL_COLUMNS
    pulls = get_max_per_key(
        _prepare_readings(generation), VERSION_KEY, ACTUAL_COLUMNS
    ).withColumns(
        {
            "pull_no": row_number().over(pull_window),
            "pull_count": count("*").over(unbounded_window),
            "is_revised": _is_revised(wind, pull_window)
            | _is_revised(solar, pull_window),
        }
    )
    next_version_start = coalesce(
        lead("pull_no").over(pull_window), col("pull_count") + 1
    )
    return pulls.filter((col("pull_no") == 1) | col("is_revised")).select(
        *INSTANT_KEY,
        row_number().over(pull_window).alias("version_no"),
        col("ingest_ts").alias("known_from"),
        lead("ingest_ts").over(pull_window).alias("known_to"),
        (next_version_start - col("pull_no")).alias("pulls"),
        *ACTUAL_COLUMNS,
    )


def summarize_revisions(history: DataFrame) -> DataFrame:
    """Summarize the frequency, size and delay of revisions to first reports, per zone."""

    def abs_net_change(column: str) -> Column:
        return F.abs(max_by(column, "version_no") - min_by(column, "version_no"))

    def if_revised(column: str) -> Column:
        return when(col("is_revised"), col(column))

    return (
        history.groupBy(*INSTANT_KEY)
        .agg(
            F.sum("pulls").alias("pulls"),
            (count("*") > 1).alias("is_revised"),
            abs_net_change("actual_wind_mw").alias("wind_change"),
            abs_net_change("actual_solar_mw").alias("solar_change"),
            (elapsed(F.min("known_from"), F.max("known_from")) / HOUR).alias("hours"),
        )
        .groupBy("zone")
        .agg(
            count("*").alias("instants"),
            count_if(col("pulls") > 1).alias("pulled_again"),
            count_if("is_revised").alias("revised"),
            avg(if_revised("wind_change")).alias("mean_wind_change_mw"),
            avg(if_revised("solar_change")).alias("mean_solar_change_mw"),
            avg(if_revised("hours")).alias("mean_settling_hours"),
            F.max(if_revised("hours")).alias("max_settling_hours"),
        )
    )


def get_actuals_as_of_pull(weather: DataFrame, generation: DataFrame) -> DataFrame:
    """Return the latest reading that had both occurred and been ingested as of each forecast pull.

    This as-of join unions pulls and readings into one timeline per zone and forward-fills the latest
    reading, instead of joining each pull to all earlier readings.
    """
    reading = struct(
        col("valid_time").alias("known_valid_time"),
        col("ingest_ts").alias("known_ingest_ts"),
        *ACTUAL_COLUMNS,
    )
    available_readings = (
        _prepare_readings(generation)
        .groupBy("zone", greatest("valid_time", "ingest_ts").alias("moment"))
        .agg(F.max(reading).alias("reading"))
    )
    pulls = (
        weather.select(*PULL_KEY).distinct().withColumnRenamed("ingest_ts", "moment")
    )
    timeline = available_readings.unionByName(pulls, allowMissingColumns=True)
    is_pull = col("reading").isNull()
    filled_df = max_before(
        timeline,
        col("reading"),
        "known",
        ["zone"],
        period_index("moment", WEEK),
        ["moment", is_pull],
    )
    return filled_df.filter(is_pull).select(
        "zone", col("moment").alias("ingest_ts"), "known.*"
    )


def _prepare_readings(generation: DataFrame) -> DataFrame:
    # Landlocked zones report no offshore wind, whereas null onshore wind means missing data.
    wind = col("wind_onshore_mw") + coalesce("wind_offshore_mw", lit(0.0))
    return generation.filter(col("valid_time").isNotNull()).withColumns(
        {"actual_wind_mw": wind, "actual_solar_mw": col("solar_mw")}
    )


def _is_revised(column: str, pull_window: WindowSpec) -> Column:
    value = col(column)
    previous = lag(column).over(pull_window)
    exceeds_tolerance = F.abs(value - previous) > REVISION_TOLERANCE_MW
    return coalesce(exceeds_tolerance, value.isNull() != previous.isNull())
