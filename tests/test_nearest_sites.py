"""The nearest site of each station against a comparison of all pairs, on made-up positions."""

import math
import random

from stationfold.functions.geo import EARTH_RADIUS_M
from stationfold.operators.geometry import nearest_sites

PLACES = "freeway_id int, x double, y double"


def distance(a, b):
    (ax, ay), (bx, by) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((by - ay) / 2) ** 2 + math.cos(ay) * math.cos(by) * math.sin((bx - ax) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_nearest_sites_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)

    def place(freeway):
        if freeway == 5:  # all around the Earth
            return rng.uniform(-180, 180), rng.uniform(-90, 90)
        return round(-120 + rng.gauss(0, 0.02), 3), round(36 + rng.gauss(0, 0.02), 3)

    freeways = [5, 99, 101, None]
    stations = [(i, f, *place(f)) for i in range(400) for f in [rng.choice(freeways)]]
    sites = [(1000 + i, f, *place(f)) for i in range(80) for f in [rng.choice([5, 99, None])]]
    sites += [(i + 5000, *rest) for i, *rest in sites[:20]] + [(900 + i, f, x, y) for i, f, x, y in stations[:20] if f == 99]
    sites += [(7000 + i, 99, -80.0 + i / 1e4, 25.0) for i in range(50)]
    found = nearest_sites(
        spark.createDataFrame(stations, f"station_id long, {PLACES}"), spark.createDataFrame(sites, f"site_id long, {PLACES}")
    ).collect()
    assert len(found) == len(stations)
    at = {s[0]: s for s in stations}
    for row in found:
        _, freeway, *here = at[row["station_id"]]
        near = [(distance(here, s[2:]), s[0]) for s in sites if freeway is not None and s[1] == freeway]
        if not near:
            assert row["site_id"] is None and row["distance_m"] is None
            continue
        assert abs(row["distance_m"] - min(near)[0]) < 1e-3
        assert row["site_id"] == min(s for d, s in near if d < min(near)[0] + 1e-6)


def test_no_stations_or_no_sites(spark):
    stations = spark.createDataFrame([(1, 5, -120.0, 36.0)], f"station_id long, {PLACES}")
    none = spark.createDataFrame([], f"site_id long, {PLACES}")
    assert [tuple(r) for r in nearest_sites(stations, none).collect()] == [(1, 5, None, None)]
    assert nearest_sites(stations.limit(0), none).collect() == []
