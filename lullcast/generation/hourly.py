"""Hourly aggregates of all staged series and the resulting energy mix."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
)

from lullcast.functions.clock import hour_start, market_date
from lullcast.operators.subtotals import rollup_subtotals
from lullcast.schemas import MEASURES

SERIES = tuple(measure.removesuffix("_mw") for measure in MEASURES)
PRODUCTION_SERIES = tuple(
    series for series in SERIES if not series.endswith("_consumption")
)
ENERGY_GROUPS = {
    "total_mwh": PRODUCTION_SERIES,
    "wind_mwh": ("wind_onshore", "wind_offshore"),
    "solar_mwh": ("solar",),
    "fossil_mwh": tuple(series for series in SERIES if series.startswith("fossil_")),
}


def compute_hourly_means(generation: DataFrame) -> DataFrame:
    """Aggregate to one row per zone and UTC hour, with a (readings, mean_mw) struct per series.

    Joins and sums are 17 times cheaper in this wide format, so apply `unpivot_series` last.
    """
    means = (
        struct(count(measure).alias("readings"), avg(measure).alias("mean_mw")).alias(
            series
        )
        for series, measure in zip(SERIES, MEASURES)
    )
    return generation.groupBy("zone", hour_start("valid_time").alias("hour_start")).agg(
        *means
    )


def unpivot_series(hourly: DataFrame) -> DataFrame:
    """Unpivot `compute_hourly_means` to one row per series with readings, keeping other columns."""
    passthrough_columns = [
        column for column in hourly.columns if column not in ("zone", *SERIES)
    ]
    readings = array(
        *(col(series).withField("series", lit(series)) for series in SERIES)
    )
    return (
        hourly.select("zone", *passthrough_columns, inline(readings))
        .filter(col("readings") > 0)
        .select("zone", "series", *passthrough_columns, "readings", "mean_mw")
    )


def compute_energy_mix(hourly: DataFrame) -> DataFrame:
    """Roll up energy and the wind and solar share by market day, month, zone and overall."""

    def sum_energy(group: Iterable[str]) -> Column:
        return sum(coalesce(f"{series}.mean_mw", lit(0.0)) for series in group)

    daily = (
        hourly.filter(
            coalesce(*(f"{series}.mean_mw" for series in PRODUCTION_SERIES)).isNotNull()
        )
        .groupBy("zone", market_date("hour_start").alias("local_day"))
        .agg(
            *(
                F.sum(sum_energy(group)).alias(name)
                for name, group in ENERGY_GROUPS.items()
            )
        )
        .withColumn("month_start", trunc("local_day", "month"))
    )
    grains = {"zone": "zone", "month": "month_start", "day": "local_day"}
    totals = [coalesce(F.sum(name), lit(0.0)).alias(name) for name in ENERGY_GROUPS]
    share = try_divide(col("wind_mwh") + col("solar_mwh"), "total_mwh")
    return rollup_subtotals(daily, grains, totals).select(
        "grain", *grains.values(), *ENERGY_GROUPS, share.alias("wind_solar_share")
    )


def hourly_actuals(actuals: DataFrame) -> DataFrame:
    """Average the latest wind and solar actuals by hour, ignoring nulls per column."""
    return actuals.groupBy("zone", hour_start("valid_time").alias("hour_start")).agg(
        count("*").alias("readings"),
        avg("actual_wind_mw").alias("mean_wind_mw"),
        avg("actual_solar_mw").alias("mean_solar_mw"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
