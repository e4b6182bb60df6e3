"""Column expressions used across the registry and the traffic jobs."""

from stationfold.functions.geo import EARTH_RADIUS_M, haversine_m, plain_number, point_wkt
from stationfold.functions.lanes import lanes_reporting, mean_occupancy, observed_fraction, total_volume
from stationfold.functions.postmile import postmile_numeric, travel_order_postmile, trim_postmile
from stationfold.functions.text import (
    date_from_name,
    facility_label,
    file_basename,
    key_text,
    station_name,
)

__all__ = [
    "EARTH_RADIUS_M",
    "date_from_name",
    "facility_label",
    "file_basename",
    "haversine_m",
    "key_text",
    "lanes_reporting",
    "mean_occupancy",
    "observed_fraction",
    "plain_number",
    "point_wkt",
    "postmile_numeric",
    "station_name",
    "total_volume",
    "travel_order_postmile",
    "trim_postmile",
]
