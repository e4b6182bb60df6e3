"""Co-located station groups against a brute-force pairwise check on hand-built points."""

import itertools
import math

from stationfold.functions.geo import EARTH_RADIUS_M
from stationfold.operators.components import connected_components
from stationfold.operators.geometry import colocated_station_groups


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def brute_groups(pts, radius):
    parent = {s: s for s, _, _ in pts}

    def find(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for (a, ax, ay), (b, bx, by) in itertools.combinations(pts, 2):
        if haversine(ay, ax, by, bx) <= radius:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s, _, _ in pts:
        groups.setdefault(find(s), []).append(s)
    return {s: (min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g}


def test_chains_stacks_and_loners(spark):
    # Made-up station positions.
    step = 25 / 111195.0  # about 25 m of latitude
    pts = [(10 + i, -118.0, 34.0 + i * step) for i in range(6)]  # a chain, each link under 30 m
    pts += [(30, -117.5, 33.5), (31, -117.5, 33.5), (32, -117.5, 33.5)]  # three stacked detectors
    pts += [(40, -117.0, 33.0), (41, -117.0 + 100 / 92000.0, 33.0)]  # about 100 m apart
    pts += [(50, 179.99999, 10.0), (51, -179.99999, 10.0)]  # across the antimeridian, about 2 m
    rows = [(s, srid, 2 * s + (srid == 4326), x, y, "", None) for s, x, y in pts for srid in (4269, 4326)]
    df = spark.createDataFrame(rows, "station_id bigint, srid int, gid bigint, x double, y double, wkt string, located_on date")
    got = {r["station_id"]: (r["group_id"], r["group_size"]) for r in colocated_station_groups(spark, df, 30.0).collect()}
    want = brute_groups(pts, 30.0)
    assert got == want
    assert got[15] == (10, 6) and got[32] == (30, 3) and 40 not in got and got[51] == (50, 2)


def test_long_chain_closes_whatever_its_length(spark):
    # Made-up chain 2, 3, ..., 1000, 1: the smallest id sits at the far end.
    ids = [*range(2, 1001), 1]
    edges = spark.createDataFrame([*itertools.pairwise(ids), (2000, 2000), (3000, 3001), (3001, 3000)], "src bigint, dst bigint")
    got = {r["vertex"]: r["label"] for r in connected_components(spark, edges).collect()}
    assert got == {**{i: 1 for i in ids}, 2000: 2000, 3000: 3000, 3001: 3000}


def test_no_edges(spark):
    assert connected_components(spark, spark.createDataFrame([], "src bigint, dst bigint")).collect() == []
