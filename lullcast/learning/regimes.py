"""Cluster days into weather regimes by their wind and solar radiation across all zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    map_from_entries,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from lullcast.functions.clock import utc_date
from lullcast.lulls.events import lull_hours, find_observed_lulls
from lullcast.operators.reuse import materialize
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import INSTANT_KEY

NUM_REGIMES = 4
MIN_HOURS_PER_DAY = 20
SEED = 1

_DAY_KEY = ["zone", "day"]
_VARIABLES = {
    "wind": "wind_speed_120m_weighted",
    "radiation": "shortwave_radiation_weighted",
}
# Fixed because k-means initialization depends on the partitioning. There is only one row per day.
_DAY_PARTITIONS = 4


def aggregate_daily_weather(forecasts: DataFrame, grid: DataFrame) -> DataFrame:
    """Average the latest forecasts' `wind` and `radiation` per grid zone and UTC day."""
    latest_forecasts = get_max_per_key(
        forecasts.filter(col("valid_time").isNotNull()),
        INSTANT_KEY,
        ["ingest_ts", *_VARIABLES.values()],
    )
    return materialize(
        latest_forecasts.groupBy("zone", utc_date("valid_time").alias("day"))
        .agg(
            *(
                when(count(column) >= MIN_HOURS_PER_DAY, avg(column)).alias(name)
                for name, column in _VARIABLES.items()
            )
        )
        .dropna("all", subset=list(_VARIABLES))
        .join(grid.select("zone").distinct(), "zone")
    )


def assign_regimes(daily: DataFrame, regimes: int = NUM_REGIMES) -> DataFrame:
    """Assign each `day` a `regime` using k-means; regime 1 has the lowest wind."""
    features = _build_daily_feature_vectors(daily)
    if features.isEmpty():
        return features.select("day", lit(1).alias("regime"))
    model = KMeans(k=regimes, seed=SEED).fit(features)
    # Wind and radiation values are interleaved in the feature vector.
    wind_sums = [
        centroid[:: len(_VARIABLES)].sum() for centroid in model.clusterCenters()
    ]
    clusters_by_wind = lit(sorted(range(len(wind_sums)), key=wind_sums.__getitem__))
    regime = array_position(clusters_by_wind, col("prediction")).cast("int")
    return model.transform(features).select("day", regime.alias("regime"))


def build_regime_profiles(
    daily: DataFrame, assignments: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute the mean weather and the share of lull hours per regime and zone.

    `lull_lift` is the zone's share of lull hours in the regime divided by its overall share.
    """
    hourly = materialize(
        factors.select("zone", "hour_start", "capacity_factor", "is_low")
    )
    daily_counts = (
        hourly.join(
            lull_hours(find_observed_lulls(hourly)), ["zone", "hour_start"], "left"
        )
        .groupBy("zone", utc_date("hour_start").alias("day"))
        .agg(
            count("*").alias("reported_hours"),
            count_if("is_low").alias("low_hours"),
            count("start_time").alias("lull_hours"),
        )
    )
    count_cols = [column for column in daily_counts.columns if column not in _DAY_KEY]
    zone_window = Window.partitionBy("zone")
    overall_share = try_divide(
        F.sum("lull_hours").over(zone_window), F.sum("reported_hours").over(zone_window)
    )
    return (
        daily.join(assignments, "day")
        .join(daily_counts, _DAY_KEY, "left")
        .fillna(0, count_cols)
        .groupBy("regime", "zone")
        .agg(
            count("*").alias("days"),
            avg("wind").alias("mean_wind_speed_120m"),
            avg("radiation").alias("mean_shortwave_radiation"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .withColumn("lull_share", try_divide("lull_hours", "reported_hours"))
        .withColumn("lull_lift", try_divide("lull_share", overall_share))
    )


def _build_daily_feature_vectors(daily: DataFrame) -> DataFrame:
    """Build one vector per day of every zone's weather z-scores, imputing nulls with the mean (0).

    The vector length is bounded by the number of zones in the grid.
    """
    zone_stats = daily.groupBy("zone").agg(
        *(avg(name).alias(f"{name}_mean") for name in _VARIABLES),
        *(stddev_pop(name).alias(f"{name}_spread") for name in _VARIABLES),
    )
    z_scores = (
        F.round(try_divide(col(name) - col(f"{name}_mean"), f"{name}_spread"), 6)
        for name in _VARIABLES
    )
    entry = struct("zone", array(*z_scores))
    zeros = array(*(lit(0.0) for _ in _VARIABLES))
    zone_vectors = transform(
        "zones", lambda zone: coalesce(col("by_zone")[zone], zeros)
    )
    features = transform(flatten(zone_vectors), lambda value: coalesce(value, lit(0.0)))
    return materialize(
        daily.join(zone_stats, "zone")
        .groupBy("day")
        .agg(map_from_entries(collect_list(entry)).alias("by_zone"))
        .withColumn("zones", zone_stats.agg(sort_array(collect_list("zone"))).scalar())
        .select("day", array_to_vector(features).alias("features"))
        .repartition(_DAY_PARTITIONS, "day")
        .sortWithinPartitions("day")
    )
