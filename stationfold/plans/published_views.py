"""Saved views for front ends, rebuilt from the published registry after each load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.operators import traffic, views
from stationfold.operators.flat_table import refreshed_flat_stations
from stationfold.plans.registry import PublishedRegistry, RegistryFrames
from stationfold.plans.store import RegistryStore


def registry_views(reg: RegistryFrames, flat: DataFrame, has_data: DataFrame, daily_counts: DataFrame) -> dict[str, DataFrame]:
    """Every view of the registry by its name."""
    current = views.current_stations(reg.stations, reg.versions, reg.wgs84, reg.latest)
    geoview = views.station_geoview(flat, reg.wgs84)
    full = views.station_geoview_full(geoview, reg.freeways, reg.types, reg.districts)
    yearly = traffic.yearly_counts(daily_counts)
    return {
        "current_stations": current,
        "current_stations_ts": views.current_stations_ts(current),
        "current_ordered": views.current_ordered(current),
        "distinct_facilities": views.distinct_facilities(current),
        "latest_stations": views.latest_stations(reg.stations, reg.versions, reg.wgs84),
        "active_stations": views.active_stations(reg.stations, reg.lifespans, reg.wgs84, reg.latest),
        "retired_stations": views.retired_stations(reg.stations, reg.lifespans, reg.wgs84, reg.retirements),
        "station_geoview": geoview,
        "station_geoview_full": full,
        "stations_with_data": views.stations_with_data(full, has_data),
        "annual_mainline_vmt": traffic.annual_mainline_vmt(yearly, flat, reg.wgs84, reg.freeways, reg.districts, reg.types),
    }


def refresh_published_views(
    spark: SparkSession, root: str, flat: DataFrame, has_data: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Save all views of the newest published registry under ``root`` and publish them together.

    Snapshot files are not read. Returns each view's name with its numbers of rows
    and of distinct stations (NULL where it has none). A saved view is read with
    :meth:`RegistryStore.published` (kind ``views``).
    """
    store = RegistryStore(spark, root)
    found = registry_views(PublishedRegistry(spark, root), flat, has_data, daily_counts)
    store.publish_tables("views", found)
    saved = RegistryStore(spark, root, store.generations())

    def told(name: str) -> DataFrame:
        view = saved.published("views", name)
        key = next((c for c in ("id", "vds_id") if c in view.columns), None)
        stations = F.count_distinct(key) if key else F.lit(None).cast("bigint")
        return view.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("n_rows"), stations.alias("n_stations"))

    return reduce(DataFrame.unionByName, [told(name) for name in found])


def refresh_flat_stations(spark: SparkSession, reg: RegistryFrames, flat: DataFrame, root: str) -> DataFrame:
    """Bring the flat station table up to date and publish it under ``root``; returns its rows with what changed.

    Readers of the published table keep the former one until the new one is complete.
    """
    store = RegistryStore(spark, root)
    store.publish_tables("flat", {"stations": refreshed_flat_stations(flat, reg.stations, reg.versions)})
    return store.published("flat", "stations")
