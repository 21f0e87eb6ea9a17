"""Geospatial expressions for grid cells and distances. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, rint, sin, sqrt

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 0.5


def cell_centre(degrees: Column) -> Column:
    """Round to the nearest half degree, breaking ties toward positive infinity.

    Uses floating-point arithmetic because `floor` would overflow on extreme coordinates.
    """
    steps = degrees / CELL_DEGREES
    nearest = rint(steps)
    return (nearest + (steps - nearest == 0.5).cast("double")) * CELL_DEGREES


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether the latitude and longitude are in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points in km."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(F.abs(haversine), lit(1.0))))


def to_cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates (x, y, z) in km."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )
