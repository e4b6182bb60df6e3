"""Registry queries against reference SQL over rows that the plain-Python rules accept."""

import math
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
import stationfold.operators
from stationfold.operators.rows import NORMALIZED_COLUMNS
from stationfold.plans import catalog

SQL = Path(stationfold.operators.__file__).with_name("reference.sql").read_text(encoding="utf-8")
# Views that only serve others.
HELPERS = {"registry", "type_names", "versions", "points", "newest", "located_versions", "lives", "lane_speeds"}
QUERIES = [name for name in re.findall(r"CREATE VIEW (\w+)", SQL) if name not in HELPERS]
STORED = ["corrections", "daily_counts", "flat_stations", "has_data", "monitor_readings", "readings", "station_types"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def reference(request, data_root):
    folder = data_root / request.param
    files = [(r["path"], r["content"]) for r in pq.read_table(str(folder / "snapshot_files.parquet")).to_pylist()]
    done = {r["digest"] for r in pq.read_table(str(folder / "ledger.parquet")).to_pylist() if r["processed"]}
    processed = {path for path, digest, _, _ in bf.candidates(files) if digest in done}
    rows = [tuple(r[c] for c in NORMALIZED_COLUMNS) for r in bf.accepted(bf.normalize(bf.scan(files)))]
    accepted = [(*r, i, r[0] in processed) for i, r in enumerate(rows)]
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE accepted_rows (file_path VARCHAR, line_no BIGINT, version DATE, station_id BIGINT, name VARCHAR, cal_pm VARCHAR, "
        "abs_pm DOUBLE, latitude DECIMAL(12, 8), longitude DECIMAL(12, 8), segment_length DECIMAL(12, 6), district INTEGER, "
        "freeway_id INTEGER, freeway_dir VARCHAR, vdstype VARCHAR, lanes INTEGER, ord INTEGER, processed BOOLEAN)"
    )
    table = pd.DataFrame(accepted, columns=[*NORMALIZED_COLUMNS, "ord", "processed"]).astype(object)
    con.register("given_rows", table.where(table.notna(), None))
    con.execute("INSERT INTO accepted_rows SELECT * FROM given_rows")
    for name in STORED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder / (name + '.parquet')}')")
    con.execute(SQL)
    return folder, con


def told(value):
    if isinstance(value, float):
        return None if math.isnan(value) else f"{value:.9g}"
    return str(value)


@pytest.mark.parametrize("query", QUERIES)
def test_query_equals_reference_sql(spark, reference, query):
    folder, con = reference
    want = con.execute(f"SELECT * FROM {query}")
    columns = sorted(c[0] for c in want.description)
    order = [[c[0] for c in want.description].index(c) for c in columns]
    expected = sorted([[told(r[i]) for i in order] for r in want.fetchall()], key=str)
    found = getattr(catalog, query)(spark, str(folder))
    assert set(columns) >= set(found.columns) - {"gid", "wkt"}
    assert sorted([[told(r[c]) for c in columns] for r in found.select(*columns).collect()], key=str) == expected
