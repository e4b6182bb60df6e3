"""Station point geometry: built once when both coordinates are first known.

A point has a surrogate ``gid``, its reference system (4269 NAD83 or 4326 WGS84,
with a zero datum shift between them), ``x`` longitude and ``y`` latitude, and WKT
text. The ids of points from snapshots are four times the station id, plus 0 for 4269
and 1 for 4326, so they are stable across runs. Points from corrections and surveys
are new geometry: their ids are four times the number of the stored entry, plus 2 or 3.
The product wraps around in 64 bits, so no station id is too large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationfold.functions.geo import EARTH_RADIUS_M, SRID_NAD83, SRID_WGS84, haversine_m, point_wkt
from stationfold.operators.cascade import Link, delete_cascade
from stationfold.operators.components import connected_components
from stationfold.operators.rows import load_order

POINT_COLUMNS = ["station_id", "srid", "gid", "x", "y", "wkt"]


# Points and the stations' links to them both go with their geometry id.
GEOMETRY_TABLES = ("geometry_ids", "points", "point_links")
GEOMETRY_LINKS = (Link("points", "gid", "geometry_ids", "gid"), Link("point_links", "gid", "geometry_ids", "gid"))


def point_id(owner: Column, srid: Column, corrected: bool = False) -> Column:
    """Id of the point that a station, or a stored correction, has in a reference system."""
    return F.shiftleft(owner.cast("bigint"), 2).bitwiseOR(F.when(srid == SRID_WGS84, F.lit(1)).otherwise(F.lit(0)) + 2 * corrected)


def explode_points(located: DataFrame, lon: str = "lon", lat: str = "lat", extra: tuple[str, ...] = ()) -> DataFrame:
    """Two point rows (NAD83 and WGS84, same coordinates) per located station."""
    srids = F.explode(F.array(F.lit(SRID_NAD83), F.lit(SRID_WGS84))).alias("srid")
    pts = located.select("station_id", F.col(lon).cast("double").alias("x"), F.col(lat).cast("double").alias("y"), *extra, srids)
    return pts.select(
        "station_id",
        "srid",
        point_id(F.col("station_id"), F.col("srid")).alias("gid"),
        "x",
        "y",
        point_wkt(F.col("x"), F.col("y")).alias("wkt"),
        *extra,
    )


def locate_stations(accepted: DataFrame) -> DataFrame:
    """The frozen position of each station: the carried coordinates at the first complete row.

    Walking a station's rows in load order and carrying each axis forward, the
    station is located at the first row where both carried values are present,
    which is the later of the first row with a latitude and the first with a
    longitude. The coordinates are the last values of each axis at or before
    that row. This is two keyed aggregates around a join, not a per-station
    window, so a station with very many rows is still split across tasks.
    """
    ord_ = load_order()
    firsts = accepted.groupBy("station_id").agg(
        F.min(F.when(F.col("latitude").isNotNull(), ord_)).alias("first_lat"),
        F.min(F.when(F.col("longitude").isNotNull(), ord_)).alias("first_lon"),
    ).where(F.col("first_lat").isNotNull() & F.col("first_lon").isNotNull())
    located_at = firsts.select("station_id", F.greatest("first_lat", "first_lon").alias("located_at"))
    upto = accepted.select("station_id", "latitude", "longitude", ord_.alias("ord")).join(
        located_at, "station_id"
    ).where(F.col("ord") <= F.col("located_at"))
    return upto.groupBy("station_id").agg(
        F.max_by("latitude", F.when(F.col("latitude").isNotNull(), F.col("ord"))).alias("lat"),
        F.max_by("longitude", F.when(F.col("longitude").isNotNull(), F.col("ord"))).alias("lon"),
        F.max("located_at").getField("version").alias("located_on"),
    )


def station_points(accepted: DataFrame) -> DataFrame:
    """Both points of every located station, with the version it was located on."""
    return explode_points(locate_stations(accepted), extra=("located_on",)).select(*POINT_COLUMNS, "located_on")


def wgs84_points(points: DataFrame) -> DataFrame:
    """The WGS84 point of each station as (station_id, gid, geom)."""
    return points.where(F.col("srid") == SRID_WGS84).select("station_id", "gid", F.col("wkt").alias("geom"))


def geometry_tables(points: DataFrame) -> dict[str, DataFrame]:
    """Station points as three tables: geometry ids, their points, and the stations' links to them."""
    return {
        "geometry_ids": points.select("gid"),
        "points": points.select("gid", "srid", "x", "y", "wkt"),
        "point_links": points.select("station_id", "srid", "gid"),
    }


def linked_points(tables: dict[str, DataFrame]) -> DataFrame:
    """The inverse of :func:`geometry_tables`."""
    return tables["point_links"].join(tables["points"].drop("srid"), "gid").select(*POINT_COLUMNS)


def fixed_positions(fixes: DataFrame, carried: DataFrame) -> DataFrame:
    """station_id, entry, lat and lon of each station that ``fixes`` give a full position.

    Each axis is the last one given (by ``entry``), or else the station's carried
    coordinate. Stations without both, and unknown stations, are left out.
    """
    last = {
        axis: F.max_by(F.col(axis).cast("double"), F.when(F.col(axis).isNotNull(), F.col("entry"))) for axis in ("latitude", "longitude")
    }
    given = fixes.groupBy("station_id").agg(F.max("entry").alias("entry"), last["latitude"].alias("fix_lat"), last["longitude"].alias("fix_lon"))
    return given.join(carried.select("station_id", "latitude", "longitude"), "station_id").select(
        "station_id",
        "entry",
        F.coalesce("fix_lat", F.col("latitude").cast("double")).alias("lat"),
        F.coalesce("fix_lon", F.col("longitude").cast("double")).alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def corrected_geometry(points: DataFrame, positions: DataFrame) -> dict[str, DataFrame]:
    """The geometry tables after stations moved to ``positions`` (see :func:`fixed_positions`).

    Both points of a moved station are new geometry; its former geometry ids are
    deleted with their points and links. A station that had no point gains two.
    """
    tables = geometry_tables(points)
    replaced = tables["point_links"].join(positions.select("station_id"), "station_id", "left_semi")
    kept = {name: d.kept for name, d in delete_cascade(tables, GEOMETRY_LINKS, "geometry_ids", "gid", replaced).items()}
    moved = explode_points(positions, extra=("entry",)).withColumn("gid", point_id(F.col("entry"), F.col("srid"), corrected=True))
    return {name: kept[name].unionByName(added) for name, added in geometry_tables(moved).items()}


def is_corrected(gid: Column) -> Column:
    """Whether a point came from a correction or survey."""
    return gid.bitwiseAND(F.lit(2)) != 0


def frozen_geometry_drift(points: DataFrame, carried: DataFrame) -> DataFrame:
    """Located stations whose latest coordinates differ from their frozen WGS84 point."""
    p = points.where(F.col("srid") == SRID_WGS84).select(
        "station_id", F.col("x").alias("point_x"), F.col("y").alias("point_y")
    )
    joined = p.join(carried, "station_id").select(
        "station_id",
        "point_x",
        "point_y",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )
    differs = ~F.col("latitude").eqNullSafe(F.col("point_y")) | ~F.col("longitude").eqNullSafe(F.col("point_x"))
    return joined.where(differs).withColumn(
        "distance_m", haversine_m(F.col("point_y"), F.col("point_x"), F.col("latitude"), F.col("longitude"))
    )


def _unit_sphere(lon: Column, lat: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return [r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)]


def colocated_station_groups(spark: SparkSession, points: DataFrame, radius_m: float = 30.0) -> DataFrame:
    """Stations whose WGS84 points lie within ``radius_m`` of one another, closed transitively.

    Stations at exactly the same position are first collapsed onto one
    representative (a star, not all pairs). Distinct positions are placed on a 3-D
    grid whose cell edge is the chord length of ``radius_m``, so any two points
    within the radius lie in the same or adjacent cells; candidates come from an
    equi-join on cell keys and are kept when their great-circle distance is within
    the radius. Groups are the connected components of those links; each station
    of a group of two or more gets the group's smallest id and size.
    """
    pts = points.where(F.col("srid") == SRID_WGS84).select("station_id", "x", "y")
    positions = pts.groupBy("x", "y").agg(F.min("station_id").alias("rep"))
    same_spot = pts.join(positions, ["x", "y"]).where(F.col("station_id") != F.col("rep")).select(
        F.col("rep").alias("src"), F.col("station_id").alias("dst")
    )
    chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    xyz = _unit_sphere(F.col("x"), F.col("y"))
    cells = positions.select(
        "rep", "x", "y", *[F.floor(c / F.lit(chord)).cast("long").alias(f"c{i}") for i, c in enumerate(xyz)]
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = (
        cells.select("rep", "x", "y", "c0", "c1", "c2", F.explode(offsets).alias("d0"))
        .select("*", F.explode(offsets).alias("d1"))
        .select("*", F.explode(offsets).alias("d2"))
        .select(
            F.col("rep").alias("a"),
            F.col("x").alias("ax"),
            F.col("y").alias("ay"),
            (F.col("c0") + F.col("d0")).alias("c0"),
            (F.col("c1") + F.col("d1")).alias("c1"),
            (F.col("c2") + F.col("d2")).alias("c2"),
        )
    )
    home = cells.select(F.col("rep").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"), "c0", "c1", "c2")
    near = (
        around.join(home, ["c0", "c1", "c2"])
        .where(F.col("a") < F.col("b"))
        .where(haversine_m(F.col("ay"), F.col("ax"), F.col("by"), F.col("bx")) <= F.lit(radius_m))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    labels = connected_components(spark, near.unionByName(same_spot))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        F.col("vertex").alias("station_id"), F.col("label").alias("group_id"), "group_size"
    )


def _within_reach(stations: DataFrame, spots: DataFrame) -> DataFrame:
    """``stations`` plus ``reach``, the distance to some site of the same freeway: the best of those next to it by longitude or latitude.

    A window holds the stations and sites of one freeway.
    """
    spot, nowhere = F.struct("x", "y"), F.lit(None).cast("struct<x: double, y: double>")
    along = stations.select("*", nowhere.alias("spot")).unionByName(spots.select("*", spot.alias("spot")), allowMissingColumns=True)
    distances = []
    for i, order in enumerate([F.asc("x"), F.desc("x"), F.asc("y"), F.desc("y")]):
        passed = Window.partitionBy("freeway_id").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        along = along.withColumn(f"spot{i}", F.last("spot", ignorenulls=True).over(passed))
        distances.append(haversine_m(F.col("y"), F.col("x"), F.col(f"spot{i}.y"), F.col(f"spot{i}.x")))
    return along.where("spot is null").select("station_id", "freeway_id", "x", "y", F.least(*distances).alias("reach"))


def nearest_sites(stations: DataFrame, sites: DataFrame) -> DataFrame:
    """The nearest of ``sites`` (site_id, freeway_id, x, y) on the freeway of each of ``stations`` (station_id, freeway_id, x, y).

    ``site_id`` and ``distance_m`` are NULL without a site on that freeway. Of sites
    at one position the smallest id is taken. Some site near each station is found
    first. Its distance chooses a grid whose cells are at least as wide, so the
    nearest site lies in the station's cell or next to it, however far away it is.
    """
    stations = stations.select("station_id", "freeway_id", "x", "y")
    spots = sites.where(F.col("freeway_id").isNotNull()).groupBy("freeway_id", "x", "y").agg(F.min("site_id").alias("site_id"))
    reach = _within_reach(stations.where(F.col("freeway_id").isNotNull()), spots.drop("site_id")).where(F.col("reach").isNotNull())
    # Cells are 2 ** level metres wide; at the last level one is wider than the Earth.
    levels = F.explode(F.sequence(F.lit(0), F.lit(25)))
    cell = [F.floor(c / F.pow(F.lit(2.0), "level")).cast("long").alias(f"c{i}") for i, c in enumerate(_unit_sphere(F.col("x"), F.col("y")))]
    around = reach.withColumn("level", F.ceil(F.log2(F.col("reach") + 1)).cast("int")).select("station_id", "freeway_id", "level", "x", "y", *cell)
    for axis in ("c0", "c1", "c2"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    at = spots.select("*", levels.alias("level")).select(
        "site_id", "freeway_id", "level", F.col("x").alias("site_x"), F.col("y").alias("site_y"), *cell
    )
    near = around.join(at, ["freeway_id", "level", "c0", "c1", "c2"]).select(
        "station_id", haversine_m(F.col("y"), F.col("x"), F.col("site_y"), F.col("site_x")).alias("distance_m"), "site_id"
    )
    nearest = near.groupBy("station_id").agg(F.min(F.struct("distance_m", "site_id")).alias("nearest"))
    return stations.join(nearest, "station_id", "left").select("station_id", "freeway_id", "nearest.site_id", "nearest.distance_m")
