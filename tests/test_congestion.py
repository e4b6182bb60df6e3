"""Traffic jams and truck estimates on made-up readings and counts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stationfold.operators import imputation

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2016, 11, 7)


def jams_by_search(speeds, corridor):
    """Jams as sets of (station, hour): speeds by both, and the stations of a corridor in order."""
    slow, found = {k for k, v in speeds.items() if sorted(v)[(len(v) + 1) // 2 - 1] < 40}, []
    while slow:
        todo, jam = [slow.pop()], set()
        while todo:
            at = todo.pop()
            jam.add(at)
            place = corridor.index(at[0])
            beside = [(corridor[i], at[1]) for i in (place - 1, place + 1) if 0 <= i < len(corridor)]
            for near in [*beside, (at[0], at[1] + HOUR), (at[0], at[1] - HOUR)]:
                if near in slow:
                    slow.remove(near)
                    todo.append(near)
        found.append(jam)
    return found


def errors(spark, rows, districts):
    table = spark.createDataFrame(rows, "station_id long, obs_day date, vehcnt double, truckcnt double, _truth double")
    hidden = table.withColumn("truckcnt", F.when(F.dayofmonth("obs_day") % 5 != 0, F.col("truckcnt")))
    found = imputation.estimate_truck_counts(spark, hidden.drop("_truth"), spark.createDataFrame(districts, "station_id long, district int"))
    assert found.count() == len(rows)
    assert found.where("truck_estimate is null or isnan(truck_estimate) or truck_estimate < 0 or truck_estimate > vehcnt").count() == 0
    held = found.where("day(obs_day) % 5 = 0").join(table.select("station_id", "obs_day", "_truth"), ["station_id", "obs_day"])
    mean = table.where("day(obs_day) % 5 != 0").agg(F.avg("_truth")).first()[0]
    return held.where("_truth is not null").agg(F.avg(F.abs(F.col("truck_estimate") - F.col("_truth"))), F.avg(F.abs(F.col("_truth") - mean))).first()


def test_truck_estimates_learn_shares_of_districts_and_weekdays(spark):
    rng = random.Random(1)
    rows = []
    for station in range(40):
        for day in range(60):
            date, vehicles = dt.date(2016, 1, 1) + dt.timedelta(days=day), rng.uniform(1000, 50000)
            trucks = vehicles * (0.02 + 0.03 * (station % 4) + 0.01 * date.weekday())
            rows.append((station, date, vehicles, trucks, trucks))
    ours, mean = errors(spark, rows, [(s, s % 4) for s in range(36)])
    assert ours < 0.4 * mean
    unrelated = [(s, d, v, t := rng.uniform(0, 900), t) for s, d, v, _, _ in rows]
    ours, mean = errors(spark, unrelated, [(s, s % 4) for s in range(36)])
    assert ours < 1.1 * mean


def test_truck_estimates_without_anything_to_learn_from(spark):
    day = dt.date(2016, 1, 5)
    rows = [(1, day, None, 7.0), (1, day, -1.0, None), (1, day, float("nan"), float("nan")), (1, day, -1.0, None)]
    table = spark.createDataFrame(rows, "station_id long, obs_day date, vehcnt double, truckcnt double")
    found = imputation.estimate_truck_counts(spark, table, spark.createDataFrame([], "station_id long, district int")).collect()
    assert [r["truck_estimate"] for r in found] == [0.0] * 4
    assert sorted(str(r["truck_filled"]) for r in found) == ["0.0", "0.0", "7.0", "nan"]
