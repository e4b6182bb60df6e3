"""Daily sums of readings against plain Python over the single readings."""

from collections import defaultdict

import pytest

import bruteforce as bf
from stationfold.plans import catalog
from stationfold.plans.registry import RegistryFrames
from stationfold.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_root):
    """The folder, and per reading: station, time, volume, reporting lanes, version and configured lanes."""
    folder = str(data_root / request.param)
    versions = [tuple(r) for r in RegistryFrames.from_tables(spark, folder).versions.select("station_id", "version", "lanes", "segment_length").collect()]
    readings = read_table(spark, folder, "readings").collect()
    placed = bf.asof([(r["station_id"], r["ts"]) for r in readings], versions)
    rows = []
    for r, (sid, ts, version, lanes, _) in zip(readings, placed, strict=True):
        counts = [r[f"n{i}"] for i in range(1, 9) if r[f"n{i}"] is not None]
        rows.append((sid, ts, sum(counts), len(counts), version, lanes))
    return spark, folder, rows


def test_enriched_readings(case):
    spark, folder, rows = case
    got = catalog.enriched_readings(spark, folder).select("vds_id", "ts", "n", "lane_counts", "version", "lanes", "pctobs").collect()
    want = [(*r, r[3] / r[5] if r[5] else None) for r in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_daily_observed_fraction(case):
    spark, folder, rows = case
    days = defaultdict(list)
    for r in rows:
        days[r[0], r[1].date()].append(r)
    got = {(r["vds_id"], r["obs_day"]): r for r in catalog.daily_observed_fraction(spark, folder).collect()}
    assert got.keys() == days.keys()
    for key, rs in days.items():
        shares = [r[3] / r[5] for r in rs if r[5]]
        assert got[key]["mean_pctobs"] == (pytest.approx(sum(shares) / len(shares)) if shares else None)
        assert (got[key]["n_readings"], got[key]["volume"]) == (len(rs), sum(r[2] for r in rs))
        assert got[key]["readings_with_version"] == sum(r[4] is not None for r in rs)


def test_over_reporting_lanes(case):
    spark, folder, rows = case
    want = set()
    for sid in {r[0] for r in rows}:
        checked = [r for r in rows if r[0] == sid and r[5] is not None]
        over = [r[1] for r in checked if r[3] > r[5]]
        if over:
            want.add((sid, len(over), len(checked), max(r[3] for r in checked), min(over), max(over)))
    assert {tuple(r) for r in catalog.over_reporting_lanes(spark, folder).collect()} == want


def test_daily_count_reconciliation(case):
    spark, folder, rows = case
    volumes, counts = defaultdict(int), defaultdict(list)
    for r in rows:
        volumes[r[0], r[1].date()] += r[2]
    for r in read_table(spark, folder, "daily_counts").collect():
        counts[r["station_id"], r["obs_day"]].append(r["vehcnt"])
    got = {(r["station_id"], r["obs_day"]): r for r in catalog.daily_count_reconciliation(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for key, values in counts.items():
        known = [v for v in values if v is not None]
        assert got[key]["vehcnt"] == (pytest.approx(sum(known)) if known else None)
        assert got[key]["reading_volume"] == volumes.get(key)
