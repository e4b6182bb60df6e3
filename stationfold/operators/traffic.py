"""Detector facts: readings with their configuration, yearly counts and vehicle miles travelled.

Readings are the large table, and one station can carry a large share of them.
Every job here either aggregates readings by a key that includes time (so a busy
station spreads over many groups, with partial aggregation before the shuffle)
or joins them on (station, day), never on the station alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationfold.functions.lanes import COUNT_COLUMNS, LANE_COLUMNS, SPEED_COLUMNS, lanes_reporting, mean_occupancy, observed_fraction, total_volume
from stationfold.functions.text import facility_label
from stationfold.operators.temporal import attach_versions, with_version_in_force
from stationfold.session import spread

READING_COLUMNS = ["station_id", "ts"] + LANE_COLUMNS

# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs
# that read stored tables directly; tests compare the Spark jobs with these.
YEARLY_COUNTS_SQL = """
SELECT station_id, CAST(year(obs_day) AS INTEGER) AS obs_year, sum(truckcnt) AS trucksum, sum(vehcnt) AS vehsum
FROM daily_counts
GROUP BY station_id, year(obs_day)
"""

DUPLICATE_READINGS_SQL = """
SELECT station_id, ts, count(*) AS copies
FROM readings
GROUP BY station_id, ts, n1, n2, n3, n4, n5, n6, n7, n8, o1, o2, o3, o4, o5, o6, o7, o8, s1, s2, s3, s4, s5, s6, s7, s8
HAVING count(*) > 1
"""

HOURLY_STATION_VOLUME_SQL = """
SELECT station_id, date_trunc('hour', ts) AS hour_start,
       CAST(sum(coalesce(n1, 0) + coalesce(n2, 0) + coalesce(n3, 0) + coalesce(n4, 0) + coalesce(n5, 0) + coalesce(n6, 0) + coalesce(n7, 0) + coalesce(n8, 0)) AS BIGINT) AS volume,
       count(*) AS n_readings,
       CAST(sum(CAST(n1 IS NOT NULL AS INTEGER) + CAST(n2 IS NOT NULL AS INTEGER) + CAST(n3 IS NOT NULL AS INTEGER) + CAST(n4 IS NOT NULL AS INTEGER) + CAST(n5 IS NOT NULL AS INTEGER) + CAST(n6 IS NOT NULL AS INTEGER) + CAST(n7 IS NOT NULL AS INTEGER) + CAST(n8 IS NOT NULL AS INTEGER)) AS BIGINT) AS lanes_reporting
FROM readings
GROUP BY station_id, date_trunc('hour', ts)
"""

YEARLY_STATION_SUMMARY_SQL = """
SELECT station_id AS vds_id, CAST(year(ts) AS INTEGER) AS yr, CAST(sum(n) AS BIGINT) AS n, avg(o) AS o, avg(s) AS s
FROM hourly
GROUP BY station_id, year(ts)
"""

AVERAGE_DAILY_TRAFFIC_SQL = """
WITH days AS (
    SELECT station_id, obs_day, avg(DISTINCT vehcnt) AS veh, avg(DISTINCT truckcnt) AS truck
    FROM daily_counts GROUP BY station_id, obs_day
), pairs AS (
    SELECT station_id, year(obs_day) AS y, month(obs_day) AS m, dayofweek(obs_day) AS d, avg(veh) AS veh, avg(truck) AS truck, count(veh) AS n
    FROM days GROUP BY ALL
), weekdays AS (
    SELECT station_id, y, d, avg(veh) AS veh, avg(truck) AS truck, sum(n) AS n, count(veh) AS pairs
    FROM pairs GROUP BY ALL
)
SELECT station_id, CAST(y AS INTEGER) AS obs_year, avg(veh) AS aadt, avg(truck) AS truck_aadt,
       CAST(sum(n) AS BIGINT) AS n_days, CAST(sum(pairs) AS BIGINT) AS n_pairs
FROM weekdays GROUP BY station_id, y
"""

LANE_IMBALANCE_SQL = """
WITH counts AS (
    SELECT station_id, [n1, n2, n3, n4, n5, n6, n7, n8] AS ns, list_avg(ns) AS mean
    FROM monitor_readings WHERE list_count(ns) >= 2
), lanes AS (
    SELECT station_id, mean, unnest(range(1, 9)) AS lane, unnest(ns) AS n FROM counts
), shares AS (
    SELECT station_id, lane, count(*) AS n_readings, sum(n) / sum(mean) AS share
    FROM lanes WHERE n IS NOT NULL GROUP BY station_id, lane HAVING count(*) >= 100 AND sum(mean) > 0
)
SELECT station_id, CAST(lane AS INTEGER) AS lane, n_readings, share FROM shares
WINDOW s AS (PARTITION BY station_id)
QUALIFY count(*) OVER s >= 2 AND max(share) OVER s > 0 AND max(share) OVER s >= 2 * min(share) OVER s
"""

# KLL sketch size for approximate quantiles; its rank error is well under 1%.
KLL_K = 1000


# ---- daily counts and vehicle miles --------------------------------------------------------------------------


def yearly_counts(daily_counts: DataFrame) -> DataFrame:
    """Truck and vehicle sums per station and calendar year; a sum over only NULLs stays NULL."""
    return daily_counts.groupBy("station_id", F.year("obs_day").alias("obs_year")).agg(
        F.sum("truckcnt").alias("trucksum"), F.sum("vehcnt").alias("vehsum")
    )


def average_daily_traffic(daily_counts: DataFrame) -> DataFrame:
    """Annual average daily traffic per station and year, for all vehicles and for trucks.

    Days are averaged within each month and weekday, then over months, then over
    weekdays, so months or weekdays with more counted days weigh no more. Repeated
    counts of a day are taken once, different ones are averaged.
    """
    days = daily_counts.groupBy("station_id", "obs_day").agg(
        F.expr("avg(DISTINCT vehcnt)").alias("veh"), F.expr("avg(DISTINCT truckcnt)").alias("truck")
    )
    averages = [F.avg("veh").alias("veh"), F.avg("truck").alias("truck")]
    year, month, weekday = F.year("obs_day").alias("obs_year"), F.month("obs_day").alias("month"), F.weekday("obs_day").alias("weekday")
    pairs = days.groupBy("station_id", year, month, weekday).agg(*averages, F.count("veh").alias("n_days"))
    weekdays = pairs.groupBy("station_id", "obs_year", "weekday").agg(
        *averages, F.sum("n_days").alias("n_days"), F.count("veh").alias("n_pairs")
    )
    return weekdays.groupBy("station_id", "obs_year").agg(
        F.avg("veh").alias("aadt"), F.avg("truck").alias("truck_aadt"), F.sum("n_days").alias("n_days"), F.sum("n_pairs").alias("n_pairs")
    )


def annual_mainline_vmt(
    yearly: DataFrame, flat: DataFrame, points: DataFrame, freeways: DataFrame, districts: DataFrame, types: DataFrame
) -> DataFrame:
    """Yearly truck and all-vehicle miles per located mainline station.

    Counts are summed per station and year before any join, and the flat table's
    single segment length serves every year.
    """
    counted = yearly.where(
        F.col("trucksum").isNotNull() & F.col("vehsum").isNotNull() & (F.col("trucksum") > 0) & (F.col("vehsum") > 0)
    )
    mainline = types.where(F.col("vdstype") == "ML").select("station_id", "vdstype")
    stations = (
        flat.join(points, "station_id")
        .join(freeways.select("station_id", "freeway_id"), "station_id")
        .join(districts, "station_id")
        .join(mainline, "station_id")
    )
    length = F.col("length").cast("double")
    return counted.join(stations, "station_id").select(
        "obs_year",
        (F.col("trucksum") * length).alias("annual_truck_vmt"),
        (F.col("vehsum") * length).alias("annual_veh_vmt"),
        F.col("station_id").alias("vds_id"),
        "name",
        "vdstype",
        "district",
        facility_label(F.col("freeway_id"), F.col("freeway_dir")).alias("facility"),
        "lanes",
        "cal_pm",
        "abs_pm",
        "length",
        "latitude",
        "longitude",
        "gid",
        "geom",
    )


def vmt_by_facility_year(vmt: DataFrame) -> DataFrame:
    """Mainline truck and vehicle miles per facility and year."""
    return vmt.groupBy("facility", "obs_year").agg(
        F.sum("annual_truck_vmt").alias("truck_vmt"),
        F.sum("annual_veh_vmt").alias("veh_vmt"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def vmt_by_district_year(vmt: DataFrame) -> DataFrame:
    """Mainline truck and vehicle miles per district and year, with the truck share."""
    sums = vmt.groupBy("district", "obs_year").agg(
        F.sum("annual_truck_vmt").alias("truck_vmt"), F.sum("annual_veh_vmt").alias("veh_vmt")
    )
    return sums.withColumn("truck_share", F.try_divide("truck_vmt", F.when(F.col("veh_vmt") != 0, F.col("veh_vmt"))))


def top_stations_by_vmt(vmt: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most vehicle miles per district and year (ties by id)."""
    w = Window.partitionBy("district", "obs_year").orderBy(F.col("annual_veh_vmt").desc(), F.col("vds_id").asc())
    ranked = vmt.where(F.col("annual_veh_vmt").isNotNull()).select(
        "district", "obs_year", F.row_number().over(w).alias("rank"), "vds_id", "annual_veh_vmt"
    )
    return ranked.where(F.col("rank") <= k)


def yearly_station_summary(hourly: DataFrame) -> DataFrame:
    """Total volume with unweighted mean occupancy and speed per station and year of hourly data."""
    return hourly.groupBy(F.col("station_id").alias("vds_id"), F.year("ts").alias("yr")).agg(
        F.sum("n").alias("n"), F.avg("o").alias("o"), F.avg("s").alias("s")
    )


# ---- readings with their configuration ----------------------------------------------------------------------


def readings_asof_version(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Every reading with the station version in force at its time, NULLs when none."""
    return attach_versions(readings.select("station_id", "ts"), versions).select(
        "station_id", "ts", "version", "lanes", "segment_length"
    )


def enrich(readings_with_version: DataFrame, station_col: str = "station_id") -> DataFrame:
    """Lane totals, observed lane counts and observed fraction of readings that carry ``lanes``."""
    lane_counts = lanes_reporting()
    return readings_with_version.select(
        F.col(station_col).alias("vds_id"),
        "ts",
        *LANE_COLUMNS,
        total_volume().alias("n"),
        mean_occupancy(F.col("lanes")).alias("o"),
        lane_counts.alias("lane_counts"),
        "lanes",
        "segment_length",
        "version",
        observed_fraction(lane_counts, F.col("lanes")).alias("pctobs"),
    )


def enriched_readings(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Each reading with lane totals and the lane configuration in force at the time."""
    return enrich(attach_versions(readings.select(*READING_COLUMNS), versions))


def _daily_by_lanes(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Readings summed per station, day and number of reporting lanes, with the configuration of that day.

    A version holds for whole days, so it is looked up for these few rows and not for each reading.
    """
    sums = readings.groupBy("station_id", F.to_date("ts").alias("obs_day"), lanes_reporting().alias("lane_counts")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(total_volume()).alias("volume"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return with_version_in_force(sums, versions, "obs_day")


def daily_observed_fraction(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Per station and day: readings, volume, mean observed fraction and readings with a version."""
    fraction, n = observed_fraction(F.col("lane_counts"), F.col("lanes")), F.col("n_readings")
    return _daily_by_lanes(readings, versions).groupBy(F.col("station_id").alias("vds_id"), "obs_day").agg(
        F.sum(n).alias("n_readings"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(fraction * n), F.sum(F.when(fraction.isNotNull(), n))).alias("mean_pctobs"),
        F.coalesce(F.sum(F.when(F.col("version").isNotNull(), n)), F.lit(0)).cast("bigint").alias("readings_with_version"),
    )


def over_reporting_lanes(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Stations whose readings report more lanes than configured."""
    over = F.col("lane_counts") > F.col("lanes")
    configured = _daily_by_lanes(readings, versions).where(F.col("lanes").isNotNull())
    stats = configured.groupBy(F.col("station_id").alias("vds_id")).agg(
        F.sum(F.when(over, F.col("n_readings"))).alias("n_over"),
        F.sum("n_readings").alias("n_checked"),
        F.max("lane_counts").alias("max_lane_counts"),
        F.min(F.when(over, F.col("first_ts"))).alias("first_ts"),
        F.max(F.when(over, F.col("last_ts"))).alias("last_ts"),
    )
    return stats.where(F.col("n_over") > 0)


def readings_unknown_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids that send readings but have no accepted snapshot row.

    Readings are summarised per station first, so the anti-join sees one row per id.
    """
    per_station = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_station.join(stations.select("station_id"), "station_id", "left_anti")


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once, identical in every column (NULL equal to NULL)."""
    return (
        spread(readings, "station_id", "ts")
        .groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("station_id", "ts", "copies")
    )


def daily_count_reconciliation(daily_counts: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily vehicle counts against the day's summed five-minute volumes per station."""
    daily = daily_counts.groupBy("station_id", "obs_day").agg(F.sum("vehcnt").alias("vehcnt"))
    volumes = readings.groupBy("station_id", F.to_date("ts").alias("obs_day")).agg(F.sum(total_volume()).alias("reading_volume"))
    return daily.join(volumes, ["station_id", "obs_day"], "left").select(
        "station_id", "obs_day", "vehcnt", "reading_volume", (F.col("vehcnt") - F.col("reading_volume")).alias("difference")
    )


def lane_imbalance(readings: DataFrame, factor: float = 2.0, min_readings: int = 100) -> DataFrame:
    """Lanes of stations whose lane counts diverge strongly, a sign of a faulty detector loop.

    A lane's share is its summed count over the summed mean counts of the same
    readings; readings with a single lane count say nothing and are left out.
    Lanes with fewer than ``min_readings`` readings are ignored. A station is
    listed when its largest share is at least ``factor`` times its smallest.
    """
    known = lanes_reporting()
    mean = total_volume().cast("double") / known
    compared = readings.where(known >= 2).select("station_id", *COUNT_COLUMNS, mean.alias("mean"))
    # All lanes are summed in one pass, so a busy station's rows combine before they move.
    lanes = [
        F.struct(
            F.lit(i).alias("lane"),
            F.count(c).alias("n_readings"),
            F.sum(c).alias("total"),
            F.sum(F.when(F.col(c).isNotNull(), F.col("mean"))).alias("means"),
        )
        for i, c in enumerate(COUNT_COLUMNS, 1)
    ]
    usable = F.filter("lanes", lambda x: (x["n_readings"] >= min_readings) & (x["means"] > 0))
    shares = F.transform(usable, lambda x: F.struct(x["lane"].alias("lane"), x["n_readings"].alias("n_readings"), (x["total"] / x["means"]).alias("share")))
    stations = compared.groupBy("station_id").agg(F.array(*lanes).alias("lanes")).select("station_id", shares.alias("lanes"))
    most, least = F.array_max("lanes.share"), F.array_min("lanes.share")
    uneven = stations.where((F.size("lanes") >= 2) & (most > 0) & (most >= factor * least))
    return uneven.select("station_id", F.explode("lanes").alias("l")).select("station_id", "l.*")


# ---- facility and district rollups of readings --------------------------------------------------------------


def hourly_station_volume(readings: DataFrame) -> DataFrame:
    """Volume, readings and reporting lanes per station and hour (NULL lane counts as 0)."""
    return readings.groupBy("station_id", F.date_trunc("hour", F.col("ts")).alias("hour_start")).agg(
        F.sum(total_volume().cast("bigint")).alias("volume"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(lanes_reporting().cast("bigint")).alias("lanes_reporting"),
    )


def facility_hourly_volume(readings: DataFrame, freeways: DataFrame) -> DataFrame:
    """Hourly volume per freeway facility from the readings of its registered stations.

    Readings are first reduced to station-hours, so the join to the station's
    freeway sees one row per station and hour rather than every reading.
    """
    per_station = hourly_station_volume(readings)
    return per_station.join(freeways, "station_id").groupBy("freeway_id", "freeway_dir", "hour_start").agg(
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n_readings").alias("n_readings"),
    )


def approx_speed_percentiles(readings: DataFrame, freeways: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate median and 85th percentile lane speed per facility and hour of day.

    Each station's speeds are sketched per hour of day (KLL), the sketches are
    joined to the station's freeway and merged per facility, so no group of raw
    values is ever gathered in one place.
    """
    speeds = readings.select(
        "station_id", F.hour("ts").alias("hour_of_day"), F.explode(F.array(*[F.col(c) for c in SPEED_COLUMNS])).alias("s")
    ).where(F.col("s").isNotNull())
    sketched = speeds.groupBy("station_id", "hour_of_day").agg(
        F.kll_sketch_agg_double("s", k).alias("sketch"), F.count(F.lit(1)).alias("n_values")
    )
    merged = sketched.join(freeways, "station_id").groupBy("freeway_id", "freeway_dir", "hour_of_day").agg(
        F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("n_values").alias("n_values")
    )
    return merged.select(
        "freeway_id",
        "freeway_dir",
        "hour_of_day",
        "n_values",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.85)).alias("p85"),
    )


def approx_reporting_stations(readings: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct stations reporting per district and day, with reading counts.

    Readings are reduced to station-days before the join, and each of those is
    one station of its district-day, so a plain count is exact.
    """
    per_station_day = readings.groupBy("station_id", F.to_date("ts").alias("obs_day")).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    return per_station_day.join(districts, "station_id").groupBy("district", "obs_day").agg(
        F.count(F.lit(1)).cast("double").alias("stations_estimate"),
        F.sum("n_readings").alias("n_readings"),
    )
