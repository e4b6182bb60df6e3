"""Point expressions: plain-decimal text, WKT and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8

SRID_NAD83 = 4269
SRID_WGS84 = 4326


def plain_number(x: Column) -> Column:
    """A number as plain decimal text: no exponent, no trailing zeros, no trailing point."""
    text = x.cast("double").cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def point_wkt(x: Column, y: Column) -> Column:
    """``POINT(x y)`` text of a point, each coordinate as plain decimal text."""
    return F.concat(F.lit("POINT("), plain_number(x), F.lit(" "), plain_number(y), F.lit(")"))


def parsed_point(text: Column) -> Column:
    """x and y of ``POINT(x y)`` text: POINT in any case, two plain decimal numbers, white space around any part. Else NULL."""
    number = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
    pattern = rf"^\s*(?i:POINT)\s*\(\s*{number}\s+{number}\s*\)\s*$"
    axes = [F.regexp_extract(text, pattern, i).try_cast("double").alias(axis) for i, axis in enumerate("xy", 1)]
    return F.when(text.rlike(pattern), F.struct(*axes))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two (latitude, longitude) positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
