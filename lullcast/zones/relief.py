"""Cross-zone relief and supply adequacy for zones with low output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    try_divide,
)

from lullcast.functions.clock import HOUR, period_index
from lullcast.generation.factors import firm_mw, output_mw
from lullcast.lulls.events import SPAN_COLUMNS, lull_hours, find_observed_lulls
from lullcast.operators.flows import allocate_max_flow
from lullcast.operators.hops import find_nearest_sources
from lullcast.operators.reuse import materialize
from lullcast.operators.versions import get_max_per_key
from lullcast.schemas import INSTANT_KEY
from lullcast.zones.links import ZONE_PAIR_KEY, to_bidirectional_links

# Links without a `limit_mw` default to this fraction of the smaller zone's installed capacity.
DEFAULT_LINK_SHARE = 0.05
_COVERED_TOLERANCE_MW = 1e-6
_ZONE_HOUR_KEY = ["zone", "hour_start"]


def nearest_relief(factors: DataFrame, links: DataFrame) -> DataFrame:
    """Find the nearest zone with normal output, and its hop count, for each low-output zone-hour."""
    node_states = factors.select(
        period_index("hour_start", HOUR).alias("snapshot"),
        col("zone").alias("node"),
        (~col("is_low")).alias("is_source"),
    )
    return find_nearest_sources(
        materialize(node_states), links.select(*ZONE_PAIR_KEY)
    ).select(
        col("node").alias("zone"),
        timestamp_micros(col("snapshot") * HOUR).alias("hour_start"),
        "hops",
        col("source").alias("relief_zone"),
    )


def relief_dispatch(
    factors: DataFrame, links: DataFrame, link_share: float = DEFAULT_LINK_SHARE
) -> DataFrame:
    """Compute how much of each lull's shortfall wind and solar from direct neighbours could cover.

    Shortfall and surplus are measured against 10% of a zone's installed capacity. `relief_mwh` comes
    from an hourly max-flow dispatch across all zones, constrained by link limits, each exporter's
    surplus and each importer's shortfall. `ceiling_mwh` is what the zone would receive with no
    competing importers. `links` may include an optional `limit_mw` column.
    """
    zone_hours = materialize(
        factors.withColumn("shortfall_mw", firm_mw() - output_mw())
    )
    shortfalls = materialize(
        lull_hours(find_observed_lulls(zone_hours)).join(zone_hours, _ZONE_HOUR_KEY)
    )
    capacities = zone_hours.groupBy("zone").agg(F.max("installed_mw"))
    links_with_capacity = links.join(capacities.toDF("zone_a", "a_mw"), "zone_a").join(
        capacities.toDF("zone_b", "b_mw"), "zone_b"
    )
    limit = least("a_mw", "b_mw") * link_share
    if "limit_mw" in links.columns:
        limit = coalesce("limit_mw", limit)
    return _aggregate_by_lull(
        _dispatch_surplus(
            shortfalls, zone_hours, links_with_capacity.withColumn("limit_mw", limit)
        )
    )


def lull_adequacy(factors: DataFrame, demand: DataFrame, links: DataFrame) -> DataFrame:
    """Assess whether local generation and imports could meet actual demand during each lull.

    Shortfall is the latest reported load minus wind, solar and dispatchable output; a negative value
    is an exportable surplus. All zones with a shortfall compete for imports, even outside a lull.
    Returns the `relief_dispatch` columns, aggregated over the hours with known demand
    (`judged_hours`), plus the largest hourly unmet demand (`peak_unmet_mw`).
    """
    zone_hours = materialize(factors)
    latest_demand = get_max_per_key(
        demand, INSTANT_KEY, ["ingest_ts", "load_mw", "dispatchable_mw"]
    )
    shortfall = col("load_mw") - col("dispatchable_mw") - output_mw()
    balances = materialize(
        zone_hours.join(
            latest_demand.withColumnRenamed("valid_time", "hour_start"), _ZONE_HOUR_KEY
        )
        .select(*_ZONE_HOUR_KEY, shortfall.alias("shortfall_mw"))
        .dropna()
    )
    shortfalls = balances.withColumn("shortfall_mw", greatest("shortfall_mw", lit(0.0)))
    dispatch = _dispatch_surplus(shortfalls, balances, links)
    lull_dispatch = lull_hours(find_observed_lulls(zone_hours)).join(
        dispatch, _ZONE_HOUR_KEY, "left"
    )
    peak_unmet = F.max(col("shortfall_mw") - col("relief_mw")).alias("peak_unmet_mw")
    return _aggregate_by_lull(
        lull_dispatch, count("shortfall_mw").alias("judged_hours"), peak_unmet
    )


def _dispatch_surplus(
    shortfalls: DataFrame, balances: DataFrame, links: DataFrame
) -> DataFrame:
    """Allocate neighbouring zones' surplus to `shortfalls`, adding `relief_mw` and `ceiling_mw`."""
    shortfall = col("shortfall_mw")
    snapshot = period_index("hour_start", HOUR).alias("snapshot")
    importers = shortfalls.select(
        snapshot, col("zone").alias("taker"), shortfall.alias("need")
    )
    exporters = balances.select(
        snapshot, col("zone").alias("giver"), (-shortfall).alias("spare")
    )
    directed_links = to_bidirectional_links(links).select(
        "zone", "neighbour", "limit_mw"
    )
    flow_edges = materialize(
        importers.filter("need > 0")
        .join(directed_links.toDF("taker", "giver", "limit"), "taker")
        .join(exporters.filter("spare > 0"), ["snapshot", "giver"])
    )
    join_key = ["snapshot", "taker"]
    max_imports = flow_edges.groupBy(*join_key).agg(
        F.sum(least("limit", "spare")).alias("alone")
    )
    return (
        shortfalls.select("*", snapshot, col("zone").alias("taker"))
        .join(
            allocate_max_flow(flow_edges).join(max_imports, join_key), join_key, "left"
        )
        .fillna(0.0, ["received", "alone"])
        .withColumn("relief_mw", least("received", shortfall))
        .withColumn("ceiling_mw", least("alone", shortfall))
    )


def _aggregate_by_lull(hourly_dispatch: DataFrame, *extra_aggs: Column) -> DataFrame:
    unmet = col("shortfall_mw") - col("relief_mw")
    return hourly_dispatch.groupBy("zone", *SPAN_COLUMNS).agg(
        F.sum("shortfall_mw").alias("shortfall_mwh"),
        F.sum("relief_mw").alias("relief_mwh"),
        F.sum("ceiling_mw").alias("ceiling_mwh"),
        F.sum(unmet).alias("unmet_mwh"),
        try_divide(F.sum("relief_mw"), F.sum("shortfall_mw")).alias("relief_share"),
        count_if(unmet < _COVERED_TOLERANCE_MW).alias("covered_hours"),
        *extra_aggs,
    )
