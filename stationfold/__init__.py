"""Spark-native registry and analytics for freeway detector stations.

Dated, per-district station snapshot files are folded into a versioned station
registry (attributes, lane history, districts, freeways, types and frozen point
geometry), and the registry answers questions about the detectors' readings:
which stations are current, active or retired, how they line up along a
freeway, which lane configuration applied when a reading was taken, and how
many vehicle miles were travelled each year.

Everything is a DataFrame transform: functions take DataFrames and return
DataFrames, so Catalyst sees the whole plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
