"""Coordinates, distances and grids on a spherical earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, regexp_extract, sin, sqrt, when

from milepost.functions import ColumnOrName, as_column
from milepost.functions.parsing import parse_double_in_range

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def parse_latitude(text: ColumnOrName) -> Column:
    """Parse a latitude in degrees. Return null unless the text is a plain decimal from -90 to 90."""
    return parse_double_in_range(text, -90, 90)


def parse_longitude(text: ColumnOrName) -> Column:
    """Parse a longitude in degrees. Return null unless the text is a plain decimal from -180 to 180."""
    return parse_double_in_range(text, -180, 180)


# (parser, source column) pairs for accident coordinates, as expected by `deduplicate_by_id`.
COORDINATE_PARSERS = {
    "lat": (parse_latitude, "start_lat"),
    "lng": (parse_longitude, "start_lng"),
}


def to_ecef(lat: ColumnOrName = "lat", lng: ColumnOrName = "lng") -> dict[str, Column]:
    """Convert latitude and longitude to earth-centred (ECEF) x, y and z columns, in km.

    Spatial searches in these coordinates need no special case for the poles or the antimeridian.
    """
    lat, lng = radians(lat), radians(lng)
    xy_radius = cos(lat) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lng),
        "y": xy_radius * sin(lng),
        "z": sin(lat) * EARTH_RADIUS_KM,
    }


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def haversine_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Compute the haversine distance in km between two points given in degrees."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlng = sin(radians(as_column(lng_b) - as_column(lng_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * F.pow(sin_half_dlng, 2)
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_grid_index(degrees_text: ColumnOrName) -> Column:
    """Compute floor(100 * coordinate) from the decimal digits, since in floating point 100 * 0.29 is below 29."""
    text = as_column(degrees_text)
    truncated = regexp_extract(text, r"\A-?[0-9]+(?:\.[0-9]{1,2})?", 0).try_cast(
        "decimal(5,2)"
    )
    was_rounded_up = text.rlike(r"\A-[0-9]+\.[0-9]{2}0*+[1-9]")
    return (truncated * 100).cast("int") - was_rounded_up.cast("int")
