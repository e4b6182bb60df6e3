"""Plan shape: no Cartesian products, nested-loop joins, row-at-a-time Python or single-partition windows."""

import contextlib
import io

import pytest

from stationfold.plans import catalog

QUERIES = [
    "current_stations", "active_stations", "retired_stations", "latest_stations", "corridor_neighbors",
    "annual_mainline_vmt", "top_stations_by_vmt", "enriched_readings", "daily_observed_fraction",
    "facility_hourly_volume", "approx_speed_percentiles", "approx_reporting_stations", "district_station_counts",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, str(data_root / "sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan], plan
    assert "ArrowEvalPython" not in plan, "registry rows are read back from Parquet, so no Python runs here"


def test_readings_join_is_keyed_by_station_and_day(spark, data_root):
    plan = _plan(catalog.enriched_readings(spark, str(data_root / "sf0.001")))
    assert "_day" in plan and "LeftOuter" in plan
