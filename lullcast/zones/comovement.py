"""Co-movement of output between linked zones. Only zones with a configured link are paired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    struct,
    try_divide,
)

from lullcast.functions.clock import HOUR, WEEK, floor_div, period_index
from lullcast.functions.stats import correlation
from lullcast.generation.factors import is_below, output_mw
from lullcast.lulls.events import SPAN_COLUMNS
from lullcast.operators.components import connected_components, assign_node_ids
from lullcast.operators.intervals import overlap_join
from lullcast.operators.reuse import materialize
from lullcast.zones.links import ZONE_PAIR_KEY

MAX_LAG_HOURS = 12
_HOURS_PER_BLOCK = 12


def lull_overlap(factors: DataFrame, links: DataFrame) -> DataFrame:
    """Count the hours when both linked zones have low output, and when their pooled output is low."""
    zone_hours = factors.select(
        "zone", "hour_start", struct("is_low", output_mw().alias("mw"), "installed_mw")
    )
    a, b = col("a"), col("b")
    pooled_factor = (a["mw"] + b["mw"]) / (a["installed_mw"] + b["installed_mw"])
    both_low_count = count_if(a["is_low"] & b["is_low"])
    return (
        zone_hours.toDF("zone_a", "hour_start", "a")
        .join(links, "zone_a")
        .join(zone_hours.toDF("zone_b", "hour_start", "b"), ["zone_b", "hour_start"])
        .groupBy(*ZONE_PAIR_KEY)
        .agg(
            count("*").alias("shared_hours"),
            count_if(a["is_low"]).alias("low_a_hours"),
            count_if(b["is_low"]).alias("low_b_hours"),
            both_low_count.alias("both_low_hours"),
            count_if(is_below(pooled_factor)).alias("pooled_low_hours"),
            try_divide(both_low_count, count_if(a["is_low"] | b["is_low"])).alias(
                "overlap_share"
            ),
        )
    )


def lag_correlation(
    factors: DataFrame, links: DataFrame, max_lag_hours: int = MAX_LAG_HOURS
) -> DataFrame:
    """Cross-correlate the wind output of linked zones. A positive lag means zone_b lags zone_a.

    Hourly zone_b rows are collected into short blocks padded by the maximum lag. Blocks are exploded
    after the join and partially aggregated in the same task, so per-lag rows are never shuffled.
    """
    hour = col("hour")
    wind_factors = materialize(
        factors.select(
            "zone",
            period_index("hour_start", HOUR).alias("hour"),
            col("wind_factor").alias("factor"),
        ).dropna()
    )
    blocks_in_lag_range = sequence(
        floor_div(hour - max_lag_hours, _HOURS_PER_BLOCK),
        floor_div(hour + max_lag_hours, _HOURS_PER_BLOCK),
    )
    padded_blocks = (
        wind_factors.withColumn("block", explode(blocks_in_lag_range))
        .groupBy(col("zone").alias("zone_b"), "block")
        .agg(collect_list(struct("hour", "factor")).alias("nearby"))
    )
    return (
        wind_factors.withColumnRenamed("zone", "zone_a")
        .withColumn("block", floor_div(hour, _HOURS_PER_BLOCK))
        .join(links, "zone_a")
        .join(padded_blocks, ["zone_b", "block"])
        .withColumn("b", explode("nearby"))
        .withColumn("lag_hours", (col("b.hour") - hour).cast("int"))
        .filter(F.abs("lag_hours") <= max_lag_hours)
        .groupBy(*ZONE_PAIR_KEY, "lag_hours")
        .agg(
            count("*").alias("pairs"),
            correlation(col("factor"), col("b.factor")).alias("correlation"),
        )
    )


def lull_systems(lulls: DataFrame, links: DataFrame) -> DataFrame:
    """Assign lulls to weather systems: connected components of overlapping lulls in linked zones."""
    nodes = assign_node_ids(lulls.select("zone", *SPAN_COLUMNS))
    left_df = nodes.toDF("zone_a", *SPAN_COLUMNS, "a").join(links, "zone_a")
    right_df = nodes.toDF("zone_b", "from_time", "to_time", "b")
    edges = overlap_join(
        left_df, right_df, ["zone_b"], SPAN_COLUMNS, ("from_time", "to_time")
    ).select("a", "b", period_index("start_time", WEEK).alias("neighbourhood"))
    members = materialize(connected_components(nodes, edges))
    earliest = F.min(struct("start_time", "zone"))
    systems = members.groupBy("component").agg(
        earliest["zone"].alias("system_zone"),
        earliest["start_time"].alias("system_start"),
        F.max("end_time").alias("system_end"),
        count("*").alias("system_events"),
        count_distinct("zone").alias("system_zones"),
    )
    return members.join(systems, "component").drop("component", "node", "end_time")
