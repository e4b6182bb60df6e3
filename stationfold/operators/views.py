"""Analytic views over the registry: current, latest, active and retired stations, geoviews and corridors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationfold.functions.postmile import postmile_numeric, travel_order_postmile

CURRENT_COLUMNS = [
    "id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "lanes", "segment_length", "version",
    "freeway_id", "freeway_dir", "vdstype", "district", "gid", "geom", "cal_pm_numeric",
]

FLAT_COLUMNS = [
    "id", "name", "freeway_dir", "lanes", "length", "cal_pm", "abs_pm", "latitude", "longitude", "last_modified",
]


def _star(stations: DataFrame, chosen_versions: DataFrame, points: DataFrame) -> DataFrame:
    """Registry attributes x one chosen version per station x its WGS84 point (inner joins)."""
    return (
        stations.join(chosen_versions, "station_id")
        .join(points, "station_id")
        .select(
            F.col("station_id").alias("id"),
            "name",
            "cal_pm",
            "abs_pm",
            "latitude",
            "longitude",
            "lanes",
            "segment_length",
            "version",
            "freeway_id",
            "freeway_dir",
            "vdstype",
            "district",
            "gid",
            "geom",
            postmile_numeric(F.col("cal_pm")).alias("cal_pm_numeric"),
        )
    )


def current_stations(stations: DataFrame, versions: DataFrame, points: DataFrame, latest: DataFrame) -> DataFrame:
    """Located stations present in their district's newest snapshot.

    ``latest`` has one row per district, so it is small; the join is left to the
    adaptive planner, which broadcasts it once its size is known.
    """
    at_latest = versions.join(
        stations.select("station_id", "district"), "station_id"
    ).join(latest, "district").where(F.col("version") == F.col("latest_version")).select(
        "station_id", "lanes", "segment_length", "version"
    )
    return _star(stations, at_latest, points)


def current_stations_ts(current: DataFrame) -> DataFrame:
    """Current stations as an older front end reads them: ``version_ts``, no numeric postmile."""
    return current.withColumnRenamed("version", "version_ts").drop("cal_pm_numeric")


def current_ordered(current: DataFrame) -> DataFrame:
    """Current stations plus ``ord_pm``, a key rising in the direction of travel."""
    return current.withColumn("ord_pm", travel_order_postmile(F.col("freeway_dir"), F.col("abs_pm")))


def distinct_facilities(current: DataFrame) -> DataFrame:
    """Freeway and direction pairs with at least one current station."""
    return current.select("freeway_id", "freeway_dir").distinct()


def latest_stations(stations: DataFrame, versions: DataFrame, points: DataFrame) -> DataFrame:
    """Every located station at its own last version, retired ones included."""
    last = versions.groupBy("station_id").agg(
        F.max_by(F.struct("lanes", "segment_length", "version"), "version").alias("v")
    ).select("station_id", "v.lanes", "v.segment_length", "v.version")
    return _star(stations, last, points)


def _lifecycle(stations: DataFrame, lifespans: DataFrame, points: DataFrame) -> DataFrame:
    """Lifespans with registry attributes and the point, kept when a station was never located."""
    return (
        lifespans.drop("district")
        .join(stations, "station_id")
        .join(points, "station_id", "left")
        .withColumn("cal_pm_numeric", postmile_numeric(F.col("cal_pm")))
        .withColumnRenamed("station_id", "id")
    )


def active_stations(stations: DataFrame, lifespans: DataFrame, points: DataFrame, latest: DataFrame) -> DataFrame:
    """Stations whose last sighting is their district's newest snapshot, located or not."""
    rows = _lifecycle(stations, lifespans, points).join(latest, "district").where(
        F.col("latest_update") == F.col("latest_version")
    )
    return rows.select(
        "id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "freeway_id", "freeway_dir", "vdstype",
        "deployed", "latest_update", "deployed_lanes", "deployed_length", "latest_lanes", "latest_length",
        "district", "gid", "geom", "cal_pm_numeric",
    ).orderBy("id")


def retired_stations(stations: DataFrame, lifespans: DataFrame, points: DataFrame, retirements: DataFrame) -> DataFrame:
    """Stations no longer in their district's newest snapshot, with their retirement date."""
    rows = _lifecycle(stations, lifespans, points).join(
        retirements.select(F.col("station_id").alias("id"), "retired"), "id"
    )
    return rows.select(
        "id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "freeway_id", "freeway_dir", "vdstype",
        "deployed", "retired", "deployed_lanes", "deployed_length",
        F.col("latest_lanes").alias("retired_lanes"), F.col("latest_length").alias("retired_length"),
        "district", "gid", "geom", "cal_pm_numeric",
    ).orderBy("id", "retired")


def station_geoview(flat: DataFrame, points: DataFrame) -> DataFrame:
    """The older flat station table joined to each station's WGS84 registry point."""
    return flat.join(points, "station_id").select(
        F.col("station_id").alias("id"),
        "name", "freeway_dir", "lanes", "length", "cal_pm", "abs_pm", "latitude", "longitude", "last_modified",
        "gid", "geom",
    )


def station_geoview_full(geoview: DataFrame, freeways: DataFrame, types: DataFrame, districts: DataFrame) -> DataFrame:
    """The flat geoview with the registry's freeway, type and district (inner joins)."""
    return (
        geoview.join(freeways.select(F.col("station_id").alias("id"), "freeway_id"), "id")
        .join(types.select(F.col("station_id").alias("id"), F.col("vdstype").alias("type_id")), "id")
        .join(districts.select(F.col("station_id").alias("id"), F.col("district").alias("district_id")), "id")
        .select(*FLAT_COLUMNS, "gid", "geom", "freeway_id", "type_id", "district_id")
    )


def stations_with_data(geoview_full: DataFrame, has_data: DataFrame) -> DataFrame:
    """Rows of the full geoview listed as having five-minute data; repeated listings count once."""
    listed = has_data.select(F.col("station_id").alias("id"))
    return geoview_full.join(listed, "id", "left_semi").select(*FLAT_COLUMNS, "gid", "geom", "type_id", "district_id")


def corridor_neighbors(ordered: DataFrame) -> DataFrame:
    """For each current mainline station, the next one downstream on the same facility.

    The window is partitioned by facility, which holds one row per current
    station on it, so its size is bounded by the stations of one freeway.
    """
    ml = ordered.where(F.col("vdstype") == "ML")
    w = Window.partitionBy("freeway_id", "freeway_dir").orderBy("ord_pm", "id")
    out = ml.select(
        "id",
        "freeway_id",
        "freeway_dir",
        "ord_pm",
        F.row_number().over(w).cast("bigint").alias("position"),
        F.lead("id").over(w).alias("next_id"),
        F.lead("ord_pm").over(w).alias("next_ord_pm"),
    )
    return out.withColumn("gap_miles", F.col("next_ord_pm") - F.col("ord_pm"))
