"""Request parameters for the forecast and generation sources. Fetching happens outside Spark."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from lullcast.functions.clock import (
    DAY,
    HOUR,
    elapsed,
    hour_start,
    market_date,
    market_instant,
    parse_offset_time,
    add_micros,
)
from lullcast.functions.text import plain_decimal
from lullcast.operators.reuse import materialize
from lullcast.schemas import WEATHER_VARIABLES

FORECAST_DAYS = 16
FORECAST_TIME_ZONE = "GMT"


class DayWindow(StrEnum):
    """Previous-day window for a generation pull. The two modes differ only on DST transitions."""

    ELAPSED = "elapsed"
    CALENDAR = "calendar"

    def start(self) -> Column:
        """Return the window end minus 24 hours (ELAPSED) or one market day (CALENDAR)."""
        if self is DayWindow.ELAPSED:
            return add_micros(window_end(), -DAY)
        return market_instant(report_day())

    def holds(self, timestamp: Column) -> Column:
        """Check whether the timestamp falls within the pull's [start, end) window."""
        return (timestamp >= self.start()) & (timestamp < window_end())


def report_day() -> Column:
    """Return the market day a pull covers, which is the day before `pulled_at`."""
    return date_sub(market_date("pulled_at"), 1)


def window_end() -> Column:
    """Return the exclusive end of the report day: midnight in the market time zone."""
    return market_instant(market_date("pulled_at"))


def build_forecast_requests(
    grid: DataFrame, forecast_days: int = FORECAST_DAYS
) -> DataFrame:
    """Build each zone's request parameters, ordering coordinates by cell to match responses."""

    def format_coordinates(coordinate: str) -> Column:
        return array_join(transform(f"points.{coordinate}", plain_decimal), ",")

    points = sort_array(collect_list(struct("cell_no", "lat", "lon")))
    return (
        grid.groupBy("zone")
        .agg(points.alias("points"))
        .select(
            "zone",
            size("points").alias("cells"),
            format_coordinates("lat").alias("latitudes"),
            format_coordinates("lon").alias("longitudes"),
            lit(",".join(WEATHER_VARIABLES)).alias("hourly"),
            lit(forecast_days).alias("forecast_days"),
            lit(FORECAST_TIME_ZONE).alias("time_zone"),
        )
    )


def compute_generation_windows(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each generation pull's area code, with bounds and row counts for both window modes."""
    timestamp = col("instant")
    return (
        reports.withColumn("instant", parse_offset_time(col("local_time")))
        .groupBy("zone", "pulled_at")
        .agg(
            *(
                count_if(window.holds(timestamp)).alias(f"{window}_rows")
                for window in DayWindow
            ),
            count_if(timestamp.isNull()).alias("bad_time_rows"),
        )
        .join(zones, "zone", "left")
        .select(
            "zone",
            "pulled_at",
            "area_code",
            report_day().alias("report_day"),
            DayWindow.CALENDAR.start().alias("calendar_start"),
            DayWindow.ELAPSED.start().alias("elapsed_start"),
            window_end().alias("window_end"),
            "elapsed_rows",
            "calendar_rows",
            "bad_time_rows",
        )
    )


def build_backfill_plan(generation: DataFrame, zones: DataFrame) -> DataFrame:
    """Find (zone, day) pairs with missing hours, which the daily job never re-fetches.

    Each zone is expected to have data from its first day to the latest day of any configured zone.
    """
    coverage = materialize(
        generation.filter(col("valid_time").isNotNull())
        .select("zone", hour_start("valid_time").alias("hour"))
        .distinct()
        .groupBy("zone", market_date("hour").alias("local_day"))
        .agg(count("*").cast("int").alias("covered_hours"))
        .join(zones.select("zone", "area_code"), "zone")
    )
    latest_day = coverage.agg(F.max("local_day")).scalar()
    expected_days = (
        coverage.groupBy("zone", "area_code")
        .agg(F.min("local_day").alias("first_day"))
        .withColumn("latest_day", latest_day)
        .withColumn("local_day", explode(sequence("first_day", "latest_day")))
    )
    start = market_instant("local_day")
    end = market_instant(date_add("local_day", 1))
    return (
        expected_days.join(coverage.drop("area_code"), ["zone", "local_day"], "left")
        .select(
            "zone",
            "local_day",
            "area_code",
            start.alias("window_start"),
            end.alias("window_end"),
            (elapsed(start, end) / HOUR).cast("int").alias("expected_hours"),
            coalesce("covered_hours", lit(0)).alias("covered_hours"),
        )
        .filter(col("covered_hours") < col("expected_hours"))
    )
