"""Time in the registry: district calendars, lifespans, retirement, validity intervals and as-of lookups.

A district's calendar is seen through its stations' versions, each station
counted under its first-seen district; file names play no part. These frames
are small (districts by snapshot dates, or one row per station), while the
readings they are joined to are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _versions_by_district(versions: DataFrame, districts: DataFrame) -> DataFrame:
    return versions.join(districts, "station_id")


def district_latest_version(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Newest version per district over the versions of its (first-seen) stations."""
    return _versions_by_district(versions, districts).groupBy("district").agg(F.max("version").alias("latest_version"))


def district_calendar(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct (district, version) pairs, each with the district's next later date.

    The window is partitioned by district over distinct dates only, so each
    partition holds at most one row per snapshot date.
    """
    dates = _versions_by_district(versions, districts).select("district", "version").distinct()
    nxt = F.lead("version").over(Window.partitionBy("district").orderBy("version"))
    return dates.withColumn("next_version", nxt)


def station_lifespans(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """First and last version of each station with lanes and length at both ends."""
    first = F.min_by(F.struct("version", "lanes", "segment_length"), "version")
    last = F.max_by(F.struct("version", "lanes", "segment_length"), "version")
    spans = versions.groupBy("station_id").agg(first.alias("f"), last.alias("l"))
    return spans.join(districts, "station_id", "left").select(
        "station_id",
        "district",
        F.col("f.version").alias("deployed"),
        F.col("l.version").alias("latest_update"),
        F.col("f.lanes").alias("deployed_lanes"),
        F.col("f.segment_length").alias("deployed_length"),
        F.col("l.lanes").alias("latest_lanes"),
        F.col("l.segment_length").alias("latest_length"),
    )


def retirement_dates(lifespans: DataFrame, latest: DataFrame, calendar: DataFrame) -> DataFrame:
    """Retired stations, dated by their district's first snapshot after their last sighting.

    A station's last version is one of its district's calendar dates, so the
    retirement date is that calendar row's next date: an equi-join, not a range join.
    """
    retired = lifespans.join(latest, "district").where(F.col("latest_update") < F.col("latest_version"))
    cal = calendar.select("district", F.col("version").alias("latest_update"), F.col("next_version").alias("retired"))
    return retired.join(cal, ["district", "latest_update"], "left").select(
        "station_id", "district", "latest_update", "retired"
    )


def station_version_intervals(versions: DataFrame) -> DataFrame:
    """Validity of every version: from its date until the station's next version (NULL: open-ended)."""
    nxt = F.lead("version").over(Window.partitionBy("station_id").orderBy("version"))
    return versions.select(
        "station_id",
        F.col("version").alias("valid_from"),
        nxt.alias("valid_to"),
        "lanes",
        "segment_length",
    )


def lane_configuration_changes(versions: DataFrame) -> DataFrame:
    """Versions whose lanes or segment length differ from the station's previous version."""
    w = Window.partitionBy("station_id").orderBy("version")
    prev = versions.select(
        "station_id",
        "version",
        F.lag("version").over(w).alias("previous_version"),
        F.lag("lanes").over(w).alias("old_lanes"),
        F.col("lanes").alias("new_lanes"),
        F.lag("segment_length").over(w).alias("old_length"),
        F.col("segment_length").alias("new_length"),
    )
    changed = ~F.col("old_lanes").eqNullSafe(F.col("new_lanes")) | ~F.col("old_length").eqNullSafe(F.col("new_length"))
    return prev.where(F.col("previous_version").isNotNull() & changed)


def version_at(versions: DataFrame, as_of) -> DataFrame:
    """Each station's newest version at or before ``as_of`` (a timestamp), with its configuration."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    chosen = versions.where(F.col("version").cast("timestamp_ntz") <= cutoff).groupBy("station_id").agg(
        F.max_by(F.struct("version", "lanes", "segment_length"), "version").alias("v")
    )
    return chosen.select("station_id", "v.version", "v.lanes", "v.segment_length")


def with_version_in_force(rows: DataFrame, versions: DataFrame, day: str) -> DataFrame:
    """``rows`` (station_id, ...) with the latest version dated on or before their ``day`` column, NULLs when none.

    A version applies from its midnight. Each station's versions and rows are
    walked once in date order, carrying the last version forward, so ``rows``
    should have few rows per station and day, such as daily sums.
    """
    dated = versions.select(
        "station_id", F.col("version").alias("_on"), F.struct("version", "lanes", "segment_length").alias("_version")
    )
    given = rows.select("station_id", F.col(day).alias("_on"), F.struct(*rows.columns).alias("_row"))
    in_order = Window.partitionBy("station_id").orderBy("_on", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = dated.unionByName(given, allowMissingColumns=True).withColumn("_version", F.last("_version", ignorenulls=True).over(in_order))
    return carried.where(F.col("_row").isNotNull()).select("_row.*", "_version.version", "_version.lanes", "_version.segment_length")


def attach_versions(readings: DataFrame, versions: DataFrame, station_col: str = "station_id") -> DataFrame:
    """Every reading with the version in force at its time (NULLs when none), row count unchanged.

    Readings are reduced to distinct station-days before the lookup and joined
    back on (station, day), so a busy station's readings spread over many join
    partitions instead of one.
    """
    with_day = readings.withColumn("_day", F.to_date(F.col("ts")))
    days = with_day.select(F.col(station_col).alias("station_id"), F.col("_day").alias("day")).distinct()
    mapping = with_version_in_force(days, versions, "day").select(
        F.col("station_id").alias("_sid"), F.col("day").alias("_day"), "version", "lanes", "segment_length"
    )
    joined = with_day.join(
        mapping,
        (with_day[station_col] == mapping["_sid"]) & (with_day["_day"] == mapping["_day"]),
        "left",
    )
    return joined.drop("_sid", mapping["_day"]).drop("_day")


def district_station_counts(calendar: DataFrame, versions: DataFrame, lifespans: DataFrame, districts: DataFrame, latest: DataFrame) -> DataFrame:
    """Per district and snapshot date: stations present, first seen and last seen.

    ``n_last`` is 0 at the district's newest date, where nobody has left yet.
    """
    present = _versions_by_district(versions, districts).groupBy("district", "version").agg(
        F.count(F.lit(1)).alias("n_present")
    )
    firsts = lifespans.groupBy("district", F.col("deployed").alias("version")).agg(F.count(F.lit(1)).alias("n_first"))
    lasts = lifespans.groupBy("district", F.col("latest_update").alias("version")).agg(F.count(F.lit(1)).alias("n_last"))
    out = (
        calendar.select("district", "version")
        .join(present, ["district", "version"], "left")
        .join(firsts, ["district", "version"], "left")
        .join(lasts, ["district", "version"], "left")
        .join(latest, "district", "left")
    )
    return out.select(
        "district",
        "version",
        F.coalesce("n_present", F.lit(0)).alias("n_present"),
        F.coalesce("n_first", F.lit(0)).alias("n_first"),
        F.when(F.col("version") == F.col("latest_version"), F.lit(0))
        .otherwise(F.coalesce("n_last", F.lit(0)))
        .cast("bigint")
        .alias("n_last"),
    )
