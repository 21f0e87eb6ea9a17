"""Streaming monitors for low-output days and source freshness gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lag, lit, unix_date, when

from lullcast.forecasts.power import filter_future_hours, power_forecast
from lullcast.functions.clock import floor_div, utc_date
from lullcast.generation.factors import is_below
from lullcast.operators.reuse import materialize
from lullcast.quality.freshness import silences
from lullcast.schemas import PULL_KEY
from lullcast.sources.stored import StoredTable
from lullcast.streaming.job import StreamJob
from lullcast.warehouse.staging import union_sources
from lullcast.warehouse.store import week_zone_partition_key, weekly_table

# A pull must forecast at least this many hours of a day to affect that day's alert state.
MIN_OUTLOOK_HOURS = 20


class LullAlertJob(StreamJob):
    """Logs alerts raised and withdrawn for low-output days, from a stream of complete weather pulls.

    The log is also the job's state: a day has an open alert if its latest entry is "raised". It is
    append-only, so a late pull is ignored for any day that already has an entry from a newer pull.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        week = floor_div(unix_date("target_day"), 7)
        self._log = StoredTable(
            spark, f"{folder}/alert_log", week_zone_partition_key(week)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the batch's daily forecasts that change a day's alert state."""
        daily_forecasts = (
            filter_future_hours(power_forecast(batch_df))
            .groupBy("zone", utc_date("valid_time").alias("target_day"), "ingest_ts")
            .agg(
                lit(None).cast("string").alias("change_kind"),
                avg("capacity_factor").alias("mean_factor"),
                count("*").alias("hours"),
            )
            .filter(col("hours") >= MIN_OUTLOOK_HOURS)
            .drop("hours")
        )
        self._log.merge(materialize(daily_forecasts), _extend_alert_log, batch_id)

    def read(self) -> DataFrame:
        """Return the alert log. Each day's entries alternate between "raised" and "withdrawn"."""
        return self._log.read()


class FreshnessGapJob(StreamJob):
    """Tracks freshness gaps in weather and generation streams. A late pull closes or splits a gap."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pulls = weekly_table(spark, f"{folder}/pulls", "ingest_ts")

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union the pull keys of both streams."""
        return union_sources(*(stream.select(*PULL_KEY) for stream in streams))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's pull keys into the stored table, dropping duplicates."""
        self._pulls.merge(materialize(batch_df.distinct()), DataFrame.distinct)

    def read(self) -> DataFrame:
        """Return the freshness gaps (see `silences`) between the pulls processed so far."""
        return silences(self._pulls.read())


def _extend_alert_log(entries: DataFrame) -> DataFrame:
    """Return the state transitions among logged entries and new forecasts (null `change_kind`)."""
    day_window = Window.partitionBy("zone", "target_day")
    is_logged = col("change_kind").isNotNull()
    last_logged_ts = F.max(when(is_logged, col("ingest_ts"))).over(day_window)
    is_outdated = ~is_logged & coalesce(col("ingest_ts") <= last_logged_ts, lit(False))
    is_low = is_below("mean_factor")
    return (
        entries.withColumn("is_outdated", is_outdated)
        .filter(~col("is_outdated"))
        .withColumn(
            "was_low", lag(is_low, default=False).over(day_window.orderBy("ingest_ts"))
        )
        .filter(is_low != col("was_low"))
        .withColumn("change_kind", when(is_low, "raised").otherwise("withdrawn"))
        .select(*entries.columns)
    )
