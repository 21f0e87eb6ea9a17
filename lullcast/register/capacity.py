"""Reports on the installed capacity of the register's units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    trunc,
    try_divide,
)

from lullcast.functions.geo import cell_centre, great_circle_km
from lullcast.functions.stats import sum_where


def by_location_source(units: DataFrame) -> DataFrame:
    """Aggregate capacity by technology and location source, showing the postcode fallback's share."""
    technology_total_mw = F.sum("capacity_mw").over(Window.partitionBy("technology"))
    return (
        units.groupBy("technology", "location_source")
        .agg(count("*").alias("units"), F.sum("capacity_mw").alias("capacity_mw"))
        .withColumn("capacity_share", try_divide("capacity_mw", technology_total_mw))
    )


def capacity_by_start_month(units: DataFrame) -> DataFrame:
    """Return added and cumulative capacity of current units by technology and start month.

    Units without a start date sort first.
    """
    cumulative_window = Window.partitionBy("technology").orderBy(
        asc_nulls_first("start_month")
    )
    return (
        units.groupBy("technology", trunc("start_date", "month").alias("start_month"))
        .agg(count("*").alias("units"), F.sum("capacity_mw").alias("added_mw"))
        .withColumn("installed_mw", F.sum("added_mw").over(cumulative_window))
    )


def measure_fallback_error(units: DataFrame) -> DataFrame:
    """Measure the postcode fallback's location error using the units with exact coordinates."""
    lat, lon = col("latitude"), col("longitude")
    centroid_lat = col("centroid_lat")
    centroid_lon = col("centroid_lon")
    error_km = great_circle_km(lat, lon, centroid_lat, centroid_lon)
    is_cell_mismatch = (cell_centre(lat) != cell_centre(centroid_lat)) | (
        cell_centre(lon) != cell_centre(centroid_lon)
    )
    return (
        units.filter((col("location_source") == "exact") & centroid_lat.isNotNull())
        .groupBy("technology")
        .agg(
            count("*").alias("units"),
            F.sum("capacity_mw").alias("capacity_mw"),
            avg(error_km).alias("mean_error_km"),
            F.max(error_km).alias("max_error_km"),
            count_if(is_cell_mismatch).alias("misplaced_units"),
            sum_where(is_cell_mismatch, col("capacity_mw")).alias("misplaced_mw"),
        )
    )
