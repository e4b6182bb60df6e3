"""Detector loops that report the same count for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationfold.functions.lanes import COUNT_COLUMNS
from stationfold.session import spread


def stuck_loops(readings: DataFrame, min_hours: int = 24, min_times: int = 12) -> DataFrame:
    """Periods in which a lane reported one and the same count, at ``min_times`` times over ``min_hours`` hours or more.

    Missing and negative counts are skipped. A time with different counts ends a
    period and belongs to none. Periods are found within each week first; then
    only the first and last period of each week are joined with their neighbours,
    so no task goes through all times of a busy station.
    """
    week = F.date_trunc("week", "ts").alias("week")
    spread_out = spread(readings.select("station_id", week, "ts", *COUNT_COLUMNS), "station_id", "week")
    valid = {c: F.when(F.col(c) >= 0, F.col(c)) for c in COUNT_COLUMNS}
    limits = [f(n).alias(f"{k}_{c}") for c, n in valid.items() for k, f in (("least", F.min), ("most", F.max))]
    lanes = [F.struct(F.lit(i).alias("lane"), F.col(f"least_{c}").alias("least"), F.col(f"most_{c}").alias("most")) for i, c in enumerate(COUNT_COLUMNS, 1)]
    times = spread_out.groupBy("station_id", "week", "ts").agg(*limits).select("station_id", "week", "ts", F.inline(F.array(*lanes)))
    times = times.where("least is not null").withColumn("stuck_count", F.when(F.col("least") == F.col("most"), F.col("least")))
    lane = ["station_id", "lane"]
    in_week = Window.partitionBy(*lane, "week").orderBy("ts")
    same = F.coalesce(F.col("stuck_count") == F.lag("stuck_count").over(in_week), F.lit(False))
    times = times.withColumn("begins", (~same).cast("int"))
    periods = times.withColumn("period", F.sum("begins").over(in_week)).groupBy(*lane, "week", "period").agg(
        F.first("stuck_count").alias("stuck_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_times"),
    )
    last = F.max("period").over(Window.partitionBy(*lane, "week"))
    periods = periods.select("*", (F.col("period") == 1).alias("opens"), (F.col("period") == last).alias("closes"))
    edges = Window.partitionBy(*lane).orderBy("first_ts")
    goes_on = F.col("opens") & F.lag("closes").over(edges) & (F.col("stuck_count") == F.lag("stuck_count").over(edges))
    outer = periods.where("opens or closes").withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    joined = outer.withColumn("run", F.sum("begins").over(edges)).groupBy(*lane, "run").agg(
        F.first("stuck_count").alias("stuck_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_times").alias("n_times"),
    )
    found = joined.drop("run").unionByName(periods.where("not opens and not closes").drop("week", "period", "opens", "closes"))
    long_enough = F.col("last_ts") >= F.col("first_ts") + F.make_dt_interval(hours=F.lit(min_hours))
    return found.where(F.col("stuck_count").isNotNull() & (F.col("n_times") >= min_times) & long_enough).select(
        *lane, "stuck_count", "first_ts", "last_ts", "n_times"
    )
