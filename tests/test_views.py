"""Lifecycle views: their invariants on stored data and hand-built district moves."""

import datetime as dt

from pyspark.sql import functions as F

from stationfold.operators import registry, temporal, views
from stationfold.plans import catalog


def test_active_and_retired_partition_stations(spark, data_root):
    d = str(data_root / "sf0.01")
    ids = {r[0] for r in catalog.reparse_snapshots(spark, d).select("station_id").collect()}
    active = {r[0] for r in catalog.active_stations(spark, d).select("id").collect()}
    retired = {r[0] for r in catalog.retired_stations(spark, d).select("id").collect()}
    assert active | retired == ids
    assert not active & retired
    current = {r[0] for r in catalog.current_stations(spark, d).select("id").collect()}
    located = {r[0] for r in catalog.station_points(spark, d).select("station_id").collect()}
    assert current == active & located


# Accepted rows below are made up for the tests.
def _row(sid, version, district, lanes=2, path="f"):
    return (path, 1, dt.date.fromisoformat(version), sid, "n", "1.", 1.0, None, None, None, district, 5, "N", "ML", lanes)


SCHEMA = (
    "file_path string, line_no bigint, version date, station_id bigint, name string, cal_pm string, abs_pm double, "
    "latitude decimal(12,8), longitude decimal(12,8), segment_length decimal(12,6), district int, freeway_id int, "
    "freeway_dir string, vdstype string, lanes int"
)


def test_a_move_to_a_later_district_retires_former_neighbours(spark):
    # Station 1 and 2 start in district 3; station 2 moves to district 4, whose files run later.
    rows = [
        _row(1, "2014-01-01", 3), _row(2, "2014-01-01", 3), _row(1, "2014-02-01", 3),
        _row(2, "2014-02-01", 4, path="g"), _row(2, "2014-03-01", 4, path="g"), _row(3, "2014-03-01", 4, path="g"),
    ]
    accepted = spark.createDataFrame(rows, SCHEMA)
    versions = registry.station_versions(accepted)
    districts = registry.station_district(accepted)
    latest = temporal.district_latest_version(versions, districts)
    assert {tuple(r) for r in latest.collect()} == {(3, dt.date(2014, 3, 1)), (4, dt.date(2014, 3, 1))}
    lifespans = temporal.station_lifespans(versions, districts)
    calendar = temporal.district_calendar(versions, districts)
    retired = temporal.retirement_dates(lifespans, latest, calendar)
    assert {(r["station_id"], r["retired"]) for r in retired.collect()} == {(1, dt.date(2014, 3, 1))}
    moves = registry.district_moves(accepted).collect()
    assert [(r["station_id"], r["kept_district"], r["last_district"], r["moved_on"]) for r in moves] == [
        (2, 3, 4, dt.date(2014, 2, 1))
    ]


def test_lane_changes_and_intervals(spark):
    rows = [_row(1, "2014-01-01", 3, 2), _row(1, "2014-02-01", 3, 2), _row(1, "2014-03-01", 3, 3)]
    versions = registry.station_versions(spark.createDataFrame(rows, SCHEMA))
    changes = temporal.lane_configuration_changes(versions).collect()
    assert [(r["version"], r["old_lanes"], r["new_lanes"]) for r in changes] == [(dt.date(2014, 3, 1), 2, 3)]
    intervals = temporal.station_version_intervals(versions).orderBy("valid_from").collect()
    assert [r["valid_to"] for r in intervals] == [dt.date(2014, 2, 1), dt.date(2014, 3, 1), None]
    at = temporal.version_at(versions, "2014-02-01 00:00:00").collect()
    assert [(r["version"], r["lanes"]) for r in at] == [(dt.date(2014, 2, 1), 2)]


def test_corridor_neighbors_order_by_direction(spark):
    rows = [(1, 101, "N", 5.0), (2, 101, "N", 1.0), (3, 101, "S", 5.0), (4, 101, "S", 1.0), (5, 101, None, 2.0)]
    df = spark.createDataFrame(rows, "id bigint, freeway_id int, freeway_dir string, abs_pm double").withColumn(
        "vdstype", F.lit("ML")
    )
    out = {r["id"]: r for r in views.corridor_neighbors(views.current_ordered(df)).collect()}
    assert out[2]["next_id"] == 1 and out[1]["next_id"] is None
    assert out[3]["next_id"] == 4 and out[3]["gap_miles"] == 4.0
    assert out[5]["position"] == 1 and out[5]["next_id"] is None
