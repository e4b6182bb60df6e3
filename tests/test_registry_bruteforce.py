"""The Spark registry against the plain-Python rules on the stored snapshot listings."""

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from stationfold.plans.registry import RegistryFrames
from stationfold.sources.tables import read_table

FOLDERS = ["odd", "sf0.001", "sf0.01"]


def _files(folder):
    t = pq.read_table(str(folder / "snapshot_files.parquet"), columns=["path", "content"]).to_pylist()
    return [(r["path"], r["content"]) for r in t]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = data_root / request.param
    reg = RegistryFrames.from_tables(spark, str(folder))
    rows = bf.accepted(bf.normalize(bf.scan(_files(folder))))
    return spark, folder, reg, rows


def _tuples(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_scan_matches(case, data_root):
    spark, folder, reg, _ = case
    want = bf.scan(_files(folder))
    cols = ["file_path", "line_no", "version", "station_id", "fwy", "dir", "district", "state_pm", "abs_pm", "latitude", "longitude", "length", "type", "lanes", "name", "user_id_4"]
    got = _tuples(reg.scanned, cols)
    assert got == sorted(tuple(r[c] for c in cols) for r in want)


def test_quarantine_matches(case):
    spark, folder, reg, _ = case
    normalized = bf.normalize(bf.scan(_files(folder)))
    want = sorted((r["file_path"], r["line_no"], tuple(bf.reasons(r))) for r in normalized if bf.reasons(r))
    got = sorted((r["file_path"], r["line_no"], tuple(r["reasons"])) for r in reg.quarantined.collect())
    assert got == want


def test_stations_match(case):
    spark, folder, reg, rows = case
    want = sorted(bf.fold(rows).values())
    cols = ["station_id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "district", "freeway_id", "freeway_dir", "vdstype", "first_version", "last_version", "n_versions"]
    assert _tuples(reg.stations, cols) == want


def test_versions_match(case):
    spark, folder, reg, rows = case
    want = sorted(bf.versions(rows).values())
    assert _tuples(reg.versions, ["station_id", "version", "lanes", "segment_length"]) == want


def test_points_match(case):
    spark, folder, reg, rows = case
    want = bf.points(rows)
    got = reg.points.collect()
    assert {(r["station_id"], r["srid"]) for r in got} == {(s, srid) for s in want for srid in (4269, 4326)}
    for r in got:
        lon, lat, located_on = want[r["station_id"]]
        assert (r["x"], r["y"], r["located_on"]) == (lon, lat, located_on)
    assert len({r["gid"] for r in got}) == len(got)


def test_asof_matches(case):
    spark, folder, reg, rows = case
    from stationfold.operators import traffic

    readings = read_table(spark, str(folder), "readings").select("station_id", "ts")
    got = traffic.readings_asof_version(readings, reg.versions).collect()
    want = bf.asof([(r["station_id"], r["ts"]) for r in readings.collect()], list(bf.versions(rows).values()))
    def key(t):
        return tuple((x is None, x) for x in t)

    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)
