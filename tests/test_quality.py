"""Planted violations are found and clean data yields none."""

import datetime as dt

from stationfold.operators import quality
from stationfold.operators.geometry import explode_points
from stationfold.plans import catalog


def test_clean_registry_has_no_violations(spark, data_root):
    d = str(data_root / "sf0.01")
    assert catalog.check_required_fields(spark, d).where("table_name != 'flat_stations'").count() == 0
    assert catalog.check_geometry(spark, d).count() == 0


def test_planted_duplicates_and_orphans(spark):
    parents = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    child = spark.createDataFrame([(1,), (3,), (3,), (4,)], "station_id bigint")
    dupes = quality.check_unique_keys({"child": (child, ["station_id"]), "parents": (parents, ["station_id"])}).collect()
    assert [(r["table_name"], r["key_value"], r["copies"]) for r in dupes] == [("child", "3", 2)]
    orphans = sorted((r["station_id"], r["n_rows"]) for r in quality.check_foreign_keys({"child": child}, parents).collect())
    assert orphans == [(3, 2), (4, 1)]


def test_planted_geometry_violations(spark):
    located = spark.createDataFrame([(1, -118.0, 34.0), (2, -200.0, 34.0)], "station_id bigint, lon double, lat double")
    pts = explode_points(located)
    dup = pts.where("station_id = 1 and srid = 4326")
    bad_srid = pts.where("station_id = 1 and srid = 4269").withColumn("srid", pts["srid"] * 0 + 3857)
    checked = quality.check_geometry(pts.unionByName(dup).unionByName(bad_srid))
    got = {(r["station_id"], r["srid"], r["violation"]) for r in checked.collect()}
    assert got == {(1, 4326, "duplicate_point"), (2, 4269, "out_of_range"), (2, 4326, "out_of_range"), (1, 3857, "bad_srid")}


def test_planted_required_fields(spark):
    stations = spark.createDataFrame(
        [(1, None, "1.", 1.0, 3, 5, "NNN", "ML"), (2, "x" * 65, "1.", 1.0, 3, 5, "N", "ML")],
        "station_id bigint, name string, cal_pm string, abs_pm double, district int, freeway_id int, freeway_dir string, vdstype string",
    )
    versions = spark.createDataFrame([(1, dt.date(2014, 1, 1), None)], "station_id bigint, version date, lanes int")
    flat = spark.createDataFrame([(9, "n", "NE", "1.")], "station_id bigint, name string, freeway_dir string, cal_pm string")
    got = {(r["table_name"], r["station_id"], r["column_name"], r["rule"]) for r in quality.check_required_fields(stations, versions, flat).collect()}
    assert got == {
        ("stations", 1, "name", "not_null"),
        ("stations", 1, "freeway_dir", "too_long"),
        ("stations", 2, "name", "too_long"),
        ("station_versions", 1, "lanes", "not_null"),
    }


def test_delete_is_blocked_by_links_and_cascades_otherwise(spark):
    doomed = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    history = spark.createDataFrame([(1,)], "station_id bigint")
    readings = spark.createDataFrame([(1, 5), (2, 6), (2, 7), (3, 8)], "station_id bigint, v int")
    points = explode_points(spark.createDataFrame([(i, -118.0, 34.0) for i in (1, 2, 3)], "station_id bigint, lon double, lat double"))
    report, kept = quality.delete_with_dependents(spark, doomed, {"history": history}, points, {"readings": readings})
    rep = {r["station_id"]: (r["blocked_by"], r["deleted"], r["readings_removed"], r["points_removed"]) for r in report.collect()}
    assert rep == {1: (["history", "point"], False, 0, 0), 2: ([], True, 2, 2)}
    assert sorted(r["station_id"] for r in kept["readings"].collect()) == [1, 3]
    assert sorted(r["station_id"] for r in kept["point_links"].collect()) == [1, 1, 3, 3]
    left = {name: {r["gid"] for r in kept[name].collect()} for name in ("geometry_ids", "points", "point_links")}
    assert len(left["points"]) == 4 and left["geometry_ids"] == left["points"] == left["point_links"]
