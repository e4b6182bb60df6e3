"""Filling missing daily truck counts from days where trucks were counted.

Trucks are a share of all vehicles that differs between districts and weekdays. The
share is learned for each of these groups. Where shares tell less than the usual
truck count does, that count is the estimate. Which one is better is decided on days
that the shares were not learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import materialize

# Days of the month divisible by this are never learned from, so that errors can be measured on them.
HELD_OUT_DAYS = 5
FOLDS = 5


def _number(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def _bounded(estimate: Column) -> Column:
    """At least 0, and at most the vehicle count where there is one."""
    floor = F.greatest(estimate, F.lit(0.0))
    return F.when(F.col("_veh") >= 0, F.least(floor, F.col("_veh"))).otherwise(floor)


def estimate_truck_counts(spark: SparkSession, daily_counts: DataFrame, districts: DataFrame) -> DataFrame:
    """``daily_counts`` (station_id, obs_day, vehcnt, truckcnt) plus ``truck_estimate`` and ``truck_filled``.

    Every row gets an estimate, also those with a truck count and those of stations
    without a district. Without any truck count to learn from, it is 0.
    """
    group = ["_district", "_weekday"]
    days = daily_counts.join(districts.select("station_id", "district"), "station_id", "left").select(
        "station_id", "obs_day", "vehcnt", "truckcnt",
        F.coalesce("district", F.lit(-1)).alias("_district"), F.weekday("obs_day").alias("_weekday"),
        _number("vehcnt").alias("_veh"),
        F.when(F.dayofmonth("obs_day") % HELD_OUT_DAYS != 0, _number("truckcnt")).alias("_truck"),
        F.pmod(F.xxhash64("station_id", "obs_day"), F.lit(FOLDS)).alias("_fold"),
    )
    counted = days.where(F.col("_truck").isNotNull())
    usual = counted.agg(F.percentile_approx("_truck", 0.5, F.lit(10000)), F.avg("_truck"), F.avg("_veh")).first()
    median, mean, vehicles = (float(x or 0.0) for x in usual)
    overall = F.lit(mean / vehicles if vehicles > 0 else 0.0)
    # One row for each district, weekday and fold.
    both = counted.where(F.col("_veh") > 0)
    folds = materialize(spark, both.groupBy(*group, "_fold").agg(F.sum("_truck").alias("t"), F.sum("_veh").alias("v")), "truck-shares")
    sums = folds.groupBy(*group).agg(F.sum("t").alias("all_t"), F.sum("v").alias("all_v"))
    without = folds.join(sums, group).select(
        *group, "_fold", F.try_divide(F.col("all_t") - F.col("t"), F.when(F.col("all_v") > F.col("v"), F.col("all_v") - F.col("v"))).alias("share")
    )
    tried = both.join(without, [*group, "_fold"], "left")
    by_share = _bounded(F.coalesce("share", overall) * F.col("_veh"))
    errors = tried.agg(F.avg(F.abs(by_share - F.col("_truck"))), F.avg(F.abs(_bounded(F.lit(median)) - F.col("_truck")))).first()
    shares = sums.select(*group, (F.col("all_t") / F.col("all_v")).alias("share"))
    share_is_better = errors[0] is not None and errors[0] < errors[1]
    estimate = F.coalesce(F.coalesce("share", overall) * F.col("_veh"), F.lit(median)) if share_is_better else F.lit(median)
    filled = days.join(shares, group, "left").withColumn("truck_estimate", _bounded(estimate))
    return filled.select(
        "station_id", "obs_day", "vehcnt", "truckcnt", "truck_estimate", F.coalesce("truckcnt", "truck_estimate").alias("truck_filled")
    )
