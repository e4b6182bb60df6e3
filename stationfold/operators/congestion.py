"""Speeds and congestion from lane readings: speed profiles, bottlenecks, delay and traffic jams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationfold.functions.lanes import COUNT_COLUMNS, SPEED_COLUMNS
from stationfold.operators.components import connected_components
from stationfold.operators.temporal import with_version_in_force
from stationfold.session import materialize, spread, with_row_numbers

# Speeds in mph that count as slow and as flowing again.
SLOW, FAST = 40.0, 55.0


def lane_speeds(readings: DataFrame, *keys: Column) -> DataFrame:
    """Every lane speed of ``readings`` that is there and a number, with ``station_id`` and ``keys``, as rows counted by value."""
    lanes = readings.select("station_id", *keys, F.array(*SPEED_COLUMNS).alias("speeds"))
    groups = lanes.columns[:-1]
    speeds = spread(lanes, *groups).select(*groups, F.explode("speeds").alias("speed"))
    speeds = speeds.where(F.col("speed").isNotNull() & ~F.isnan("speed"))
    return speeds.groupBy(*speeds.columns).agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(counts: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles per group of ``counts``, which counts rows by ``keys`` and ``value`` in ``n``.

    Returns the keys (never NULL), ``n`` and a column for each of ``percents``. The
    p-th percentile of n values is the one at rank ceil(p * n / 100); nothing is
    interpolated. Values are first counted by their nearest whole number, which
    tells where each rank lies. Only the values next to that number are then put
    in order, so no task sorts a whole group.
    """
    near = spread(counts.select(*keys, F.rint(value).alias("near"), value, "n"), *keys, "near")
    distinct = near.groupBy(*keys, "near", value).agg(F.sum("n").alias("n"))
    whole = distinct.groupBy(*keys, "near").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("n").over(group.orderBy("near").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = whole.select(*keys, "near", "n", before.alias("before"), F.sum("n").over(group).alias("total"))
    nth = {name: F.expr(f"({p} * total + 99) div 100") - F.col("before") for name, p in percents.items()}
    wanted = whole.select(*keys, "near", "total", *[F.when(r.between(1, F.col("n")), r).alias(f"nth_{name}") for name, r in nth.items()])
    wanted = wanted.where(F.coalesce(*[f"nth_{name}" for name in percents]).isNotNull())
    upto = F.sum("n").over(Window.partitionBy(*keys, "near").orderBy(value))
    # The values are passed by the few wanted numbers, so a task sorts only those that match.
    ranked = distinct.join(wanted.hint("shuffle_hash"), [*keys, "near"]).withColumn("upto", upto)
    found = [F.min(F.when(F.col("upto") >= F.col(f"nth_{name}"), F.col(value))).alias(name) for name in percents]
    return ranked.groupBy(*keys).agg(F.first("total").alias("n"), *found)


def station_speed_profile(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """Typical and slow speed per station, weekday (1 is Monday) and hour, against the station's free-flow speed.

    These are the 50th, 15th and, over all hours, 85th percentile of single lane speeds.
    """
    day, hour = (F.weekday("ts") + 1).alias("day_of_week"), F.hour("ts").alias("hour_of_day")
    counts = materialize(spark, lane_speeds(readings, day, hour), "speed-counts")
    hours = exact_percentiles(counts, ["station_id", "day_of_week", "hour_of_day"], "speed", {"typical_speed": 50, "slow_speed": 15})
    free = exact_percentiles(counts, ["station_id"], "speed", {"free_speed": 85}).select("station_id", "free_speed")
    return hours.join(free, "station_id").select(
        "station_id",
        "day_of_week",
        "hour_of_day",
        F.col("n").alias("n_speeds"),
        "typical_speed",
        "slow_speed",
        "free_speed",
        F.when(F.col("free_speed") != 0, 1 - F.col("typical_speed") / F.col("free_speed")).alias("slowdown"),
    )


def _corridors(ordered: DataFrame, measured: DataFrame) -> DataFrame:
    """Current mainline stations with speeds, each with the next one downstream.

    A window holds the stations of one freeway and direction, not their readings.
    """
    stations = ordered.where("vdstype = 'ML'").join(measured.select(F.col("station_id").alias("id")).distinct(), "id", "left_semi")
    along = Window.partitionBy("freeway_id", "freeway_dir").orderBy("ord_pm", "id")
    return stations.select(
        "id",
        "freeway_id",
        "freeway_dir",
        "ord_pm",
        F.lead("id").over(along).alias("downstream_id"),
        (F.lead("ord_pm").over(along) - F.col("ord_pm")).alias("gap_miles"),
    )


def corridor_bottlenecks(spark: SparkSession, readings: DataFrame, ordered: DataFrame) -> DataFrame:
    """Median workday speed of each current mainline station by hour, next to that of the station downstream.

    ``bottleneck`` marks where slow traffic flows again by the next station.
    """
    workdays = readings.where(F.weekday("ts") < 5)
    counts = materialize(spark, lane_speeds(workdays, F.hour("ts").alias("hour_of_day")), "speed-counts")
    medians = materialize(spark, exact_percentiles(counts, ["station_id", "hour_of_day"], "speed", {"speed": 50}).drop("n"), "median-speeds")
    stations = _corridors(ordered, medians).join(medians.withColumnRenamed("station_id", "id"), "id")
    downstream = medians.select(F.col("station_id").alias("downstream_id"), "hour_of_day", F.col("speed").alias("downstream_speed"))
    return stations.join(downstream, ["downstream_id", "hour_of_day"], "left").select(
        "id",
        "hour_of_day",
        "freeway_id",
        "freeway_dir",
        "speed",
        "downstream_id",
        "gap_miles",
        "downstream_speed",
        F.coalesce((F.col("speed") < SLOW) & (F.col("downstream_speed") >= FAST), F.lit(False)).alias("bottleneck"),
    )


def monthly_facility_delay(
    readings: DataFrame, versions: DataFrame, freeways: DataFrame, types: DataFrame, free_speed: float = 60.0
) -> DataFrame:
    """Vehicle miles and hours, and hours lost below ``free_speed``, per mainline facility and month.

    A lane counts where it has vehicles and a speed, and its segment a length at
    that time. Lengths hold for whole days, so readings are summed per station and
    day before they are looked up.
    """
    vehicles, hours, lost, lanes = F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0)
    for count, speed in zip(COUNT_COLUMNS, SPEED_COLUMNS, strict=True):
        counts = (F.col(count) > 0) & (F.col(speed) > 0) & ~F.isnan(speed)
        per_mile = F.col(count) / F.col(speed)
        vehicles += F.when(counts, F.col(count)).otherwise(0)
        hours += F.when(counts, per_mile).otherwise(0.0)
        lost += F.when(counts & (F.col(speed) < free_speed), per_mile - F.col(count) / free_speed).otherwise(0.0)
        lanes += F.coalesce(counts.cast("int"), F.lit(0))
    measures = {"vehicles": vehicles, "hours": hours, "lost": lost}
    per_reading = readings.select("station_id", F.to_date("ts").alias("obs_day"), *[m.alias(k) for k, m in measures.items()], lanes.alias("lanes_used"))
    days = per_reading.where("lanes_used > 0").groupBy("station_id", "obs_day").agg(*[F.sum(k).alias(k) for k in measures])
    measured = with_version_in_force(days, versions, "obs_day").where(F.col("segment_length").isNotNull())
    miles = F.col("segment_length").cast("double")
    months = measured.groupBy("station_id", F.trunc("obs_day", "month").alias("obs_month")).agg(*[F.sum(F.col(k) * miles).alias(k) for k in measures])
    mainline = freeways.where(F.col("freeway_id").isNotNull()).join(types.where("vdstype = 'ML'"), "station_id", "left_semi")
    sums = months.join(mainline.select("station_id", "freeway_id", "freeway_dir"), "station_id").groupBy("freeway_id", "freeway_dir", "obs_month")
    return sums.agg(
        F.sum("vehicles").alias("veh_miles"),
        F.sum("hours").alias("veh_hours"),
        F.sum("lost").alias("delay_hours"),
        (F.sum("vehicles") / F.sum("hours")).alias("mean_speed"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def traffic_jams(spark: SparkSession, readings: DataFrame, ordered: DataFrame) -> DataFrame:
    """Jams on the mainline: slow station-hours joined over successive hours and neighbouring stations.

    A station is slow in an hour whose median lane speed is below 40 mph.
    """
    counts = materialize(spark, lane_speeds(readings, F.date_trunc("hour", "ts").alias("hour")), "speed-counts")
    medians = materialize(spark, exact_percentiles(counts, ["station_id", "hour"], "speed", {"speed": 50}).drop("n"), "median-speeds")
    stations = with_row_numbers(spark, _corridors(ordered, medians), "number")
    downstream = stations.select(F.col("id").alias("downstream_id"), F.col("number").alias("downstream_number"))
    stations = stations.join(downstream, "downstream_id", "left")
    # One number for each station and hour: hours since 1970 take 24 bits.
    hours = F.datediff("hour", F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour")
    slow = medians.where(F.col("speed") < SLOW).withColumnRenamed("station_id", "id").join(stations, "id").withColumn("hours", hours)

    def node(number: str) -> Column:
        return F.shiftleft(number, 24) + F.col("hours")

    slow = materialize(spark, slow.withColumn("node", node("number")).withColumn("beside", node("downstream_number")), "slow-hours")
    reached = F.explode(F.array_compact(F.array(F.col("node") + 1, F.col("beside")))).alias("dst")
    links = slow.select(F.col("node").alias("src"), reached).join(slow.select(F.col("node").alias("dst")), "dst", "left_semi")
    alone = slow.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    jams = connected_components(spark, links.select("src", "dst").unionByName(alone))
    return slow.join(jams.withColumnRenamed("vertex", "node"), "node").groupBy("label").agg(
        F.min(F.struct("hour", "id")).getField("id").alias("first_id"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.first("freeway_id").alias("freeway_id"),
        F.first("freeway_dir").alias("freeway_dir"),
        F.min("ord_pm").alias("upstream_pm"),
        F.max("ord_pm").alias("downstream_pm"),
        F.count_distinct("id").alias("n_stations"),
        F.count(F.lit(1)).alias("station_hours"),
        F.min("speed").alias("lowest_speed"),
    ).drop("label")
