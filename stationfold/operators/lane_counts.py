"""Filling missing lane counts from the lane's usual traffic and from the station's other lanes.

The usual count of a lane is its mean at that hour, on workdays or weekends. If the
other lanes carry more or less than usual, the lane probably does too. How far
to follow them is learned for each station.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationfold.functions.lanes import COUNT_COLUMNS, LANES
from stationfold.session import materialize

# Counts whose lane plus day of the month is divisible by this are never learned from, so that errors can be measured on them.
HELD_OUT = 8
# How far an estimate may follow the other lanes: 0 is not at all, 1 in full.
WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]
# Vehicles added to both sides when the other lanes are compared with their usual counts, so that few vehicles say little.
STEADY = 5.0


def _usual_counts(counts: DataFrame, slot: list[str]) -> DataFrame:
    """``usual1`` to ``usual8`` (never NULL) by ``slot``, and ``has1`` to ``has8``: whether the station has that lane.

    Slots without counts of a lane take the lane's mean, and lanes without counts that of the other lanes.
    """
    sums = [F.sum(f"learned{k}").alias(f"sum{k}") for k in LANES]
    times = [F.count(f"learned{k}").alias(f"times{k}") for k in LANES]
    known = [F.coalesce(F.max(F.col(f"n{k}") >= 0), F.lit(False)).alias(f"known{k}") for k in LANES]
    slots, station = counts.groupBy(*slot).agg(*sums, *times, *known), Window.partitionBy("station_id")
    means = [
        F.coalesce(F.try_divide(f"sum{k}", f"times{k}"), F.try_divide(F.sum(f"sum{k}").over(station), F.sum(f"times{k}").over(station)))
        for k in LANES
    ]
    found = slots.select(*slot, *[m.alias(f"mean{k}") for k, m in zip(LANES, means, strict=True)], *[F.max(f"known{k}").over(station).alias(f"has{k}") for k in LANES])
    total = reduce(add, [F.coalesce(f"mean{k}", F.lit(0.0)) for k in LANES])
    others = F.try_divide(total, reduce(add, [F.col(f"mean{k}").isNotNull().cast("int") for k in LANES]))
    return found.select(*slot, *[f"has{k}" for k in LANES], *[F.coalesce(f"mean{k}", others, F.lit(0.0)).alias(f"usual{k}") for k in LANES])


def _estimate(lane: int, weight: Column) -> Column:
    """The usual count, moved by ``weight`` as the other lanes differ from theirs."""
    others = [k for k in LANES if k != lane]
    now = reduce(add, [F.coalesce(f"learned{k}", F.lit(0)) for k in others])
    usual = reduce(add, [F.when(F.col(f"learned{k}").isNotNull(), F.col(f"usual{k}")).otherwise(0.0) for k in others])
    return F.col(f"usual{lane}") * (1 + weight * ((now + STEADY) / (usual + STEADY) - 1))


def fill_lane_counts(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """One row per reading and lane of its station: station_id, ts, lane, n as stored, estimate and filled.

    A station has the lanes that ever had a count. NULL and negative counts are
    missing; ``filled`` has the estimate for them. Every row gets an estimate.
    """
    slot = ["station_id", "weekend", "hour"]
    learned = [F.when((F.col(c) >= 0) & ((F.dayofmonth("ts") + k) % HELD_OUT != 0), F.col(c)) for k, c in zip(LANES, COUNT_COLUMNS, strict=True)]
    counts = readings.select(
        "station_id", "ts", *COUNT_COLUMNS, (F.weekday("ts") >= 5).alias("weekend"), F.hour("ts").alias("hour"),
        *[c.alias(f"learned{k}") for k, c in zip(LANES, learned, strict=True)],
    )
    usual = materialize(spark, _usual_counts(counts, slot), "usual-lane-counts")

    def error(weight: float) -> Column:
        return F.sum(reduce(add, [F.coalesce(F.abs(_estimate(k, F.lit(weight)) - F.col(f"learned{k}")), F.lit(0.0)) for k in LANES]))

    errors = counts.join(usual, slot).groupBy("station_id").agg(*[error(w).alias(f"error{i}") for i, w in enumerate(WEIGHTS)])
    best = F.array_min(F.array(*[F.struct(F.col(f"error{i}").alias("error"), F.lit(w).alias("weight")) for i, w in enumerate(WEIGHTS)]))
    # Weights join the usual counts, not the readings: those of a busy station would meet in one task.
    usual = materialize(spark, usual.join(errors.select("station_id", best.getField("weight").alias("weight")), "station_id"), "lane-weights")
    lanes = [
        F.struct(F.lit(k).alias("lane"), F.col(c).alias("n"), _estimate(k, F.col("weight")).alias("estimate"), F.col(f"has{k}").alias("has"))
        for k, c in zip(LANES, COUNT_COLUMNS, strict=True)
    ]
    rows = counts.join(usual, slot).select("station_id", "ts", F.explode(F.array(*lanes)).alias("l")).where("l.has")
    filled = F.when(F.col("l.n") >= 0, F.col("l.n").cast("double")).otherwise(F.col("l.estimate"))
    return rows.select("station_id", "ts", "l.lane", "l.n", "l.estimate", filled.alias("filled"))
