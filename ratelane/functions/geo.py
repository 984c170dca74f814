"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius and the km-to-miles conversion factor.
EARTH_RADIUS_KM = 6371.0
MILES_PER_KM = 0.621371


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def great_circle_miles(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in miles between two points given in degrees, or null if any coordinate is null."""
    delta_lat = to_lat - from_lat
    delta_lon = to_lon - from_lon
    hav_angle = _haversine(delta_lat) + F.cos(F.radians(from_lat)) * F.cos(
        F.radians(to_lat)
    ) * _haversine(delta_lon)
    # Clamp to [0, 1]: near antipodal points, rounding can push the sum out of range and produce NaN.
    central_angle = 2 * F.asin(
        F.sqrt(F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0)))
    )
    return F.when(
        delta_lat.isNotNull() & delta_lon.isNotNull(),
        central_angle * EARTH_RADIUS_KM * MILES_PER_KM,
    )
