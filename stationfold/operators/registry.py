"""The registry fold: station attributes, version history, links and dimensions.

Every winner is chosen by an order-aware aggregate over the accepted rows keyed by
station, with the load order (version, file_path, line_no) as the ordering key.
``min_by``/``max_by`` aggregate partially on the map side, so a station holding a
large share of the rows does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.operators.rows import STATION_TYPES, load_order

REGISTRY_COLUMNS = [
    "station_id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "district", "freeway_id", "freeway_dir",
    "vdstype", "first_version", "last_version", "n_versions",
]


def _last_present(col: str):
    """Value of ``col`` from the last row (in load order) where it is not NULL."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), load_order()))


def fold_stations(accepted: DataFrame) -> DataFrame:
    """One row per station from its accepted rows, in a single keyed aggregate.

    Name, postmiles and type come from the last row; district, freeway and
    direction (as a pair) from the first; each coordinate from the last row that
    supplied it. Also carries the first and last version, the number of distinct
    versions, and the load-order keys where each coordinate first appeared, which
    the point builder needs.
    """
    ord_ = load_order()
    last = F.max_by(F.struct("name", "cal_pm", "abs_pm", "vdstype"), ord_)
    first = F.min_by(F.struct("district", "freeway_id", "freeway_dir"), ord_)
    agg = accepted.groupBy("station_id").agg(
        last.alias("last"),
        first.alias("first"),
        _last_present("latitude").alias("latitude"),
        _last_present("longitude").alias("longitude"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count_distinct("version").alias("n_versions"),
    )
    return agg.select(
        "station_id",
        "last.name",
        "last.cal_pm",
        "last.abs_pm",
        "latitude",
        "longitude",
        "first.district",
        "first.freeway_id",
        "first.freeway_dir",
        "last.vdstype",
        "first_version",
        "last_version",
        "n_versions",
    )


def deciding_rows(accepted: DataFrame) -> DataFrame:
    """The few rows that decide a station's attributes and its point; only its versions need all rows.

    These are its first and last row, the last row with each coordinate, and the rows
    with a coordinate up to the one that locates it. Further rows can be folded with
    them instead of with all earlier rows, whatever their dates.
    """
    ord_ = load_order()
    lat, lon = [F.when(F.col(axis).isNotNull(), ord_) for axis in ("latitude", "longitude")]
    ends = accepted.groupBy("station_id").agg(
        F.min(ord_).alias("first"),
        F.max(ord_).alias("last"),
        F.min(lat).alias("first_lat"),
        F.max(lat).alias("last_lat"),
        F.min(lon).alias("first_lon"),
        F.max(lon).alias("last_lon"),
    )
    unlocated = F.col("first_lat").isNull() | F.col("first_lon").isNull()
    locates = F.coalesce("latitude", "longitude").isNotNull() & (unlocated | (ord_ <= F.greatest("first_lat", "first_lon")))
    at_end = [ord_.eqNullSafe(F.col(end)) for end in ("first", "last", "last_lat", "last_lon")]
    decides = at_end[0] | at_end[1] | at_end[2] | at_end[3] | locates
    return accepted.join(ends, "station_id").where(decides).select(*accepted.columns)


def latest_attributes(accepted: DataFrame) -> DataFrame:
    """Name and postmiles of each station's last accepted row in load order."""
    last = F.max_by(F.struct("name", "cal_pm", "abs_pm"), load_order()).alias("last")
    return accepted.groupBy("station_id").agg(last).select("station_id", "last.name", "last.cal_pm", "last.abs_pm")


def carry_coordinates(accepted: DataFrame) -> DataFrame:
    """Latest known latitude and longitude per station, each axis from the last row that supplied it."""
    return accepted.groupBy("station_id").agg(
        _last_present("latitude").alias("latitude"), _last_present("longitude").alias("longitude")
    )


def station_versions(accepted: DataFrame) -> DataFrame:
    """Lanes and segment length per (station, version), from the first row of that pair.

    Unchanged consecutive versions are kept: presence in a snapshot is itself data.
    """
    first = F.min_by(F.struct("lanes", "segment_length"), load_order()).alias("first")
    return accepted.groupBy("station_id", "version").agg(first).select(
        "station_id", "version", "first.lanes", "first.segment_length"
    )


def station_district(accepted: DataFrame) -> DataFrame:
    """The district of each station's first accepted row, kept for good."""
    return accepted.groupBy("station_id").agg(F.min_by("district", load_order()).alias("district"))


def station_freeway(accepted: DataFrame) -> DataFrame:
    """Freeway and direction of each station's first accepted row, taken as a pair."""
    first = F.min_by(F.struct("freeway_id", "freeway_dir"), load_order()).alias("first")
    return accepted.groupBy("station_id").agg(first).select("station_id", "first.freeway_id", "first.freeway_dir")


def station_type_table(spark: SparkSession) -> DataFrame:
    """The seven station type codes with their descriptions."""
    return spark.createDataFrame(STATION_TYPES, "id string, description string")


def station_type_codes(spark: SparkSession, existing: DataFrame) -> DataFrame:
    """An existing type table plus whichever of the seven codes it lacks; descriptions are not overwritten."""
    missing = station_type_table(spark).join(existing.select("id"), "id", "left_anti")
    return existing.select("id", "description").unionByName(missing)


def station_type(accepted: DataFrame, types: DataFrame) -> DataFrame:
    """Current type of each station (its last accepted row) with the code's description."""
    last = accepted.groupBy("station_id").agg(F.max_by("vdstype", load_order()).alias("vdstype"))
    return last.join(
        types.select(F.col("id").alias("vdstype"), "description"), "vdstype", "left"
    ).select("station_id", "vdstype", "description")


def freeway_dimension(accepted: DataFrame) -> DataFrame:
    """Every freeway number seen in accepted rows, named by its number."""
    return (
        accepted.select("freeway_id")
        .distinct()
        .select("freeway_id", F.col("freeway_id").cast("string").alias("name"))
    )


def district_moves(accepted: DataFrame) -> DataFrame:
    """Stations whose rows name more than one district, with the district they are kept under.

    ``moved_on`` is the version of the first row whose district differs from the
    kept (first) district. Needs the kept district first, so it is two keyed
    aggregates around a join on station id.
    """
    ord_ = load_order()
    summary = accepted.groupBy("station_id").agg(
        F.min_by("district", ord_).alias("kept_district"),
        F.max_by("district", ord_).alias("last_district"),
        F.count_distinct("district").alias("n_districts"),
    ).where(F.col("n_districts") >= 2)
    moved = (
        accepted.join(summary.select("station_id", "kept_district"), "station_id")
        .where(F.col("district") != F.col("kept_district"))
        .groupBy("station_id")
        .agg(F.min_by("version", ord_).alias("moved_on"))
    )
    return summary.join(moved, "station_id").select(
        "station_id", "kept_district", "last_district", "n_districts", "moved_on"
    )


def registry_as_of(accepted: DataFrame, as_of) -> DataFrame:
    """The registry as it stood on ``as_of``: the fold of rows dated up to then."""
    return fold_stations(accepted.where(F.col("version") <= F.lit(as_of).cast("date"))).select(*REGISTRY_COLUMNS)
