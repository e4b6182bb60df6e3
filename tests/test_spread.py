"""Jobs on readings group them only after they are spread over tasks, so that memory doesn't grow with the input splits."""

import collections
import datetime as dt

from stationfold.operators import congestion


def steps_before_shuffle(df):
    """The steps of the plan that run in the tasks which read the input."""
    steps, found = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        steps = [] if "Exchange" in line else [*steps, line]
        if "Scan" in line:
            found += steps
    assert found
    return found


def test_percentiles_are_found_after_the_shuffle(spark):
    counts = spark.createDataFrame([(k, float(v), 1 + v % 3) for k in range(3) for v in range(40)], "station_id bigint, speed double, n bigint")
    found = congestion.exact_percentiles(counts, ["station_id"], "speed", {"free_speed": 85})
    assert not [step for step in steps_before_shuffle(found) if "Aggregate" in step]
    speeds = sorted(float(v) for v in range(40) for _ in range(1 + v % 3))
    assert {tuple(r) for r in found.collect()} == {(k, len(speeds), speeds[-(-85 * len(speeds) // 100) - 1]) for k in range(3)}


def test_percentiles_sort_only_the_values_next_to_a_rank(spark):
    counts = spark.createDataFrame([(k, float(v), 1) for k in range(3) for v in range(40)], "station_id bigint, speed double, n bigint")
    found = congestion.exact_percentiles(counts, ["station_id"], "speed", {"slow_speed": 15, "typical_speed": 50})
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
    assert {tuple(r) for r in found.collect()} == {(k, 40, 5.0, 19.0) for k in range(3)}
