"""The links between bidding zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from lullcast.functions.text import list_entries

ZONE_PAIR_KEY = ["zone_a", "zone_b"]


def zone_links(bidding_zones: DataFrame) -> DataFrame:
    """Return one row per pair of configured zones where either lists the other as a neighbour."""
    configured_zones = bidding_zones.select(col("zone").alias("neighbour"))
    neighbours = explode(array_distinct(list_entries(col("neighbours"))))
    return (
        bidding_zones.select("zone", neighbours.alias("neighbour"))
        .filter(col("zone") != col("neighbour"))
        .join(configured_zones, "neighbour", "left_semi")
        .groupBy(
            least("zone", "neighbour").alias("zone_a"),
            greatest("zone", "neighbour").alias("zone_b"),
        )
        .agg((count("*") == 2).alias("is_mutual"))
    )


def line_limits(interconnectors: DataFrame) -> DataFrame:
    """Sum interconnector `limit_mw` per zone pair, ignoring unknown limits."""
    return (
        interconnectors.filter((col("zone_a") != col("zone_b")) & (col("limit_mw") > 0))
        .groupBy(
            least(*ZONE_PAIR_KEY).alias("zone_a"),
            greatest(*ZONE_PAIR_KEY).alias("zone_b"),
        )
        .agg(F.sum("limit_mw").alias("limit_mw"))
    )


def to_bidirectional_links(links: DataFrame) -> DataFrame:
    """Expand each link into two directed (zone, neighbour) rows, preserving its other columns."""
    forward = struct(col("zone_a").alias("zone"), col("zone_b").alias("neighbour"))
    reverse = struct(col("zone_b").alias("zone"), col("zone_a").alias("neighbour"))
    return links.select("*", inline(array(forward, reverse))).drop(*ZONE_PAIR_KEY)
