"""Geospatial expressions for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt

from civic_metrics.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_point(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether both coordinates are non-null and non-zero. Upstream systems use 0 for a missing coordinate."""
    return coalesce((as_column(lat) != 0) & (as_column(lon) != 0), lit(False))


def distance_km(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat, lon, other_lat, other_lon = (
        radians(degrees) for degrees in (lat, lon, other_lat, other_lon)
    )
    lat_term = sin((other_lat - lat) / 2) ** 2
    lon_term = cos(lat) * cos(other_lat) * sin((other_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(lat_term + lon_term))
