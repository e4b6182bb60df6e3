"""Jobs over stored tables against their reference SQL run in DuckDB."""

import math

import duckdb
import pytest

from stationfold.operators import traffic
from stationfold.plans import catalog

CASES = [
    ("yearly_counts", traffic.YEARLY_COUNTS_SQL),
    ("duplicate_readings", traffic.DUPLICATE_READINGS_SQL),
    ("hourly_station_volume", traffic.HOURLY_STATION_VOLUME_SQL),
    ("yearly_station_summary", traffic.YEARLY_STATION_SUMMARY_SQL),
    ("average_daily_traffic", traffic.AVERAGE_DAILY_TRAFFIC_SQL),
    ("lane_imbalance", traffic.LANE_IMBALANCE_SQL),
]


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = data_root / folder
    con = duckdb.connect()
    for table in ["readings", "monitor_readings", "hourly", "daily_counts"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{d / (table + '.parquet')}')")
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in getattr(catalog, name)(spark, str(d)).collect()), key=repr)
    assert got == want
