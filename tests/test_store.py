"""The registry store: incremental loads equal a full load; reruns and retries behave."""

import gzip

import pytest
from pyspark.sql import functions as F

from stationfold.plans import catalog, published_views, store, surveys
from stationfold.plans.registry import RegistryFrames
from stationfold.sources import snapshots
from stationfold.sources.tables import read_table

HEADER = "ID\tFwy\tDir\tDistrict\tCounty\tCity\tState_PM\tAbs_PM\tLatitude\tLongitude\tLength\tType\tLanes\tName\tUser_ID_1\tUser_ID_2\tUser_ID_3\tUser_ID_4"


# Station rows and snapshot files below are made up for the tests.
def line(sid, lanes=2, lat="34.1", lon="-118.2", name="Main St", typ="ML", fwy="101"):
    return "\t".join([str(sid), fwy, "N", "7", "", "", "1.5", "10.0", lat, lon, ".5", typ, str(lanes), name, "", "", "", ""])


def listing(spark, files):
    rows = []
    for i, (path, lines) in enumerate(files):
        data = ("\n".join([HEADER, *lines]) + "\n").encode()
        if path.endswith(".gz"):
            data = gzip.compress(data)
        rows.append((path, None, len(data), data))
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


@pytest.fixture
def files(spark):
    return listing(
        spark,
        [
            ("/t/d07_text_meta_2014_01_01.txt", [line(1), line(2, lat="", lon="")]),
            ("/t/d07_text_meta_2014_02_01.txt.gz", [line(1, lanes=3), line(2, lon="-118.3")]),
            ("/t/d07_text_meta_2014_03_01.txt", [line(1, typ="XX"), line(3)]),
            ("/t/d07_text_meta_2014_04_01.txt", [line(2, name="Elm St"), line(3)]),
        ],
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_equals_full_and_rerun_changes_nothing(spark, files, tmp_path):
    full = store.load_snapshots(spark, files, str(tmp_path / "full"), reparse=True)
    inc_root = str(tmp_path / "inc")
    ordered = files.orderBy("path").collect()
    first = spark.createDataFrame(ordered[2:], files.schema)
    second = spark.createDataFrame(ordered[:2], files.schema)
    store.load_snapshots(spark, first, inc_root)
    store.load_snapshots(spark, second, inc_root)
    result = store.load_snapshots(spark, files, inc_root)
    assert _rows(result.stations) == _rows(full.stations)
    again = store.load_snapshots(spark, files, inc_root)
    assert again.files_read == 1  # only the file with a rejected row, which stays unprocessed
    assert _rows(again.stations) == _rows(full.stations)
    ledger = {r["filename"]: r for r in again.ledger.collect()}
    assert ledger["d07_text_meta_2014_03_01.txt"]["processed"] is False
    assert ledger["d07_text_meta_2014_03_01.txt"]["error"] == "line 2: unknown_type"
    assert all(r["processed"] for name, r in ledger.items() if name != "d07_text_meta_2014_03_01.txt")


def test_rerun_without_pending_files_reads_nothing(spark, tmp_path):
    files = listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [line(1)])])
    root = str(tmp_path / "clean")
    first = store.load_snapshots(spark, files, root)
    again = store.load_snapshots(spark, files, root)
    assert (first.files_read, again.files_read, again.generation) == (1, 0, first.generation)


def test_unprocessed_files_are_retried_without_doubling(spark, files, tmp_path):
    root = str(tmp_path / "s")
    store.load_snapshots(spark, files, root)
    retry = store.load_snapshots(spark, files, root)
    assert retry.files_read == 1
    log = store.RegistryStore(spark, root).row_log()
    live = store._live_rows(log)
    assert live.groupBy("file_path", "line_no").count().where(F.col("count") > 1).count() == 0
    n_versions = {r["station_id"]: r["n_versions"] for r in retry.stations.collect()}
    assert n_versions == {1: 2, 2: 3, 3: 2}


def test_identical_bytes_under_a_later_date_add_nothing(spark, tmp_path):
    files = listing(
        spark,
        [("/t/d07_text_meta_2014_01_01.txt", [line(1)]), ("/t/d07_text_meta_2014_01_08.txt", [line(1)])],
    )
    out = store.load_snapshots(spark, files, str(tmp_path / "c"), reparse=True)
    assert [(r["n_versions"], str(r["last_version"])) for r in out.stations.collect()] == [(1, "2014-01-01")]
    digests = snapshots.file_digests(files).collect()
    assert {r["copies"] for r in digests} == {2}


def test_late_copy_of_a_file_with_rejected_rows_adds_nothing(spark, tmp_path):
    lines, root = [line(1), line(2, typ="XX")], str(tmp_path / "s")
    store.load_snapshots(spark, listing(spark, [("/t/d07_text_meta_2014_01_01.txt", lines)]), root)
    store.load_snapshots(spark, listing(spark, [("/t/d07_text_meta_2014_01_08.txt", lines)]), root)
    versions = store.RegistryStore(spark, root).table("station_versions")
    assert [str(r["version"]) for r in versions.collect()] == ["2014-01-01"]


def test_rerun_keeps_one_quarantined_row(spark, tmp_path):
    files, root = listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [line(1), line(2, typ="XX")])]), str(tmp_path / "s")
    for _ in range(2):
        store.load_snapshots(spark, files, root)
    assert store.RegistryStore(spark, root).quarantine().count() == 1


def test_views_read_a_published_registry_as_they_read_raw_files(spark, files, tmp_path):
    raw, published = tmp_path / "raw", tmp_path / "published"
    files.write.parquet(str(raw / "snapshot_files.parquet"))
    store.load_snapshots(spark, files, str(published / "registry"))  # this folder holds no raw files
    queries = ["current_stations", "latest_stations", "active_stations", "retired_stations", "station_type", "carry_coordinates"]
    for query in queries:
        want, got = [getattr(catalog, query)(spark, str(folder)) for folder in (raw, published)]
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), query
    assert catalog.current_stations(spark, str(published)).count() > 0


def test_ledger_and_quarantine_queries_return_what_a_load_writes(spark, files, tmp_path):
    files.write.parquet(str(tmp_path / "snapshot_files.parquet"))
    spark.createDataFrame([], store.LEDGER_SCHEMA).write.parquet(str(tmp_path / "ledger.parquet"))
    rejected = catalog.quarantined_rows(spark, str(tmp_path)).collect()
    assert [(r["station_id"], str(r["version"]), r["reasons"]) for r in rejected] == [(1, "2014-03-01", ["unknown_type"])]
    ledger = catalog.ingest_ledger(spark, str(tmp_path)).collect()
    assert {str(r["version"]): r["processed"] for r in ledger} == {
        "2014-01-01": True, "2014-02-01": True, "2014-03-01": False, "2014-04-01": True,
    }
    files.limit(0).write.parquet(str(tmp_path / "none" / "snapshot_files.parquet"))
    assert catalog.quarantined_rows(spark, str(tmp_path / "none")).count() == 0


def test_rows_before_a_reparse_stay_out(spark, tmp_path):
    a, b, c = [(f"/t/d07_text_meta_2014_0{m}_01.txt", [line(1, lanes=m)]) for m in (1, 2, 3)]
    root = str(tmp_path / "s")
    store.load_snapshots(spark, listing(spark, [a, b]), root)
    store.load_snapshots(spark, listing(spark, [a]), root, reparse=True)
    store.load_snapshots(spark, listing(spark, [c]), root)
    assert store.RegistryStore(spark, root).table("station_versions").count() == 2


def test_garbled_rows_do_not_stop_a_load(spark, tmp_path):
    long_postmile = line(1).replace("\t1.5\t", "\t12345678901234567890\t")
    files = listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [long_postmile, line(5 * 10**18), line(3) + "\r\r", line(4)])])
    result = store.load_snapshots(spark, files, str(tmp_path / "s"))
    assert {r["station_id"] for r in result.stations.collect()} == {3, 4, 5 * 10**18}
    stored = store.RegistryStore(spark, str(tmp_path / "s"))
    assert {r["station_id"]: r["reasons"] for r in stored.quarantine().collect()} == {1: ["cal_pm_too_long"]}
    assert stored.points().select("gid").distinct().count() == 6


def test_a_load_that_dies_shows_nowhere(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "registry")
    first = listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [line(1)])])
    both = first.unionByName(listing(spark, [("/t/d07_text_meta_2014_02_01.txt", [line(1, lat="35.5"), line(2), line(9, typ="XX")])]))
    store.load_snapshots(spark, first, root)
    with monkeypatch.context() as m:
        m.setattr(store.RegistryStore, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load_snapshots(spark, both, root)
    queries = ["carry_coordinates", "station_versions", "freeway_dimension", "current_stations"]
    seen = {q: getattr(catalog, q)(spark, str(tmp_path)).collect() for q in queries}
    assert [(r["station_id"], float(r["latitude"])) for r in seen["carry_coordinates"]] == [(1, 34.1)]
    assert all(len(rows) == 1 for rows in seen.values())
    assert store.RegistryStore(spark, root).quarantine().count() == 0
    assert store.load_snapshots(spark, both, root).stations.count() == 2


def test_a_rerun_that_finds_the_same_rows_publishes_nothing(spark, files, tmp_path):
    root = str(tmp_path / "s")
    first = store.load_snapshots(spark, files, root)
    again = store.load_snapshots(spark, files, root)
    assert (again.files_read, again.generation) == (1, first.generation)
    assert store.RegistryStore(spark, root).next_generation() == first.generation + 1


def test_a_load_rewrites_only_the_parts_of_its_stations(spark, tmp_path):
    root = str(tmp_path / "s")
    many = [line(i) for i in range(1, 60)]
    store.load_snapshots(spark, listing(spark, [("/t/d07_text_meta_2014_01_01.txt", many)]), root)
    result = store.load_snapshots(spark, listing(spark, [("/t/d07_text_meta_2014_02_01.txt", [line(7, lanes=5)])]), root)
    written = {p.name for p in (tmp_path / "s" / "tables" / "stations" / f"gen={result.generation}").iterdir() if p.is_dir()}
    assert len(written) == 1
    assert {r["station_id"]: r["n_versions"] for r in result.stations.collect()} == {i: 1 + (i == 7) for i in range(1, 60)}


def test_a_load_folds_added_rows_without_rereading_the_log(spark, tmp_path):
    def dated(day, *lines, feed="t"):
        return f"/{feed}/d07_text_meta_2014_{day}.txt", list(lines)

    loads = [
        [dated(f"0{m}_01", line(1, lanes=m), line(2, lat=f"34.{m}", lon="")) for m in (3, 4, 5)] + [dated("06_01", line(2, lat="", lon="-118.6"))],
        [dated("04_15", line(1, lat="33.5", lanes=7), line(2, lat="", lon="-118.4", fwy="5"))],  # moves the row that locates station 2
        [dated("04_01", line(1, lanes=8, name="Elm St"), feed="a")],  # takes over a version that station 1 has
        [dated("07_01", line(1, lat="", name="Oak St"), line(3))],
    ]
    full, root = str(tmp_path / "full"), str(tmp_path / "s")
    store.load_snapshots(spark, listing(spark, sum(loads, [])), full)
    runs = [store.load_snapshots(spark, listing(spark, files), root).generation for files in loads]
    folded = [spark.read.parquet(f"{root}/refold/run={run}").count() for run in runs]
    assert folded == [7, 2, 5, 2]
    for name in store.table_schemas(spark):
        want, got = [store.RegistryStore(spark, folder).table(name) for folder in (full, root)]
        if name != "deciding_rows":  # these may hold more rows than needed
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_a_file_of_a_load_that_died_is_folded_later(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "s")
    a, b, c = [listing(spark, [(f"/t/d07_text_meta_2014_0{m}_01.txt", [line(m)])]) for m in (1, 2, 3)]
    store.load_snapshots(spark, a, root)
    with monkeypatch.context() as m:
        m.setattr(store.RegistryStore, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load_snapshots(spark, b, root)
    store.add_point_fixes(spark, root, spark.createDataFrame([(1, 33.0, None)], "station_id long, latitude double, longitude double"))
    store.load_snapshots(spark, c, root)
    assert {r["station_id"] for r in store.load_snapshots(spark, b, root).stations.collect()} == {1, 2, 3}


def positions(spark, root):
    found = store.RegistryStore(spark, root).points().where("srid = 4326").collect()
    return {r["station_id"]: (r["x"], r["y"]) for r in found}


def test_corrections_survive_later_loads_and_reparses(spark, tmp_path):
    root = str(tmp_path / "registry")
    first = listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [line(1), line(2), line(3, lat=""), line(4, lat="", lon="")])])
    later = listing(spark, [("/t/d07_text_meta_2014_02_01.txt", [line(1, lat="34.9"), line(5)])])
    store.load_snapshots(spark, first, root)
    schema = "station_id long, latitude double, longitude double"
    store.add_point_fixes(spark, root, spark.createDataFrame([(1, 33.0, None), (3, 32.0, None), (4, 1.0, None), (99, 1.0, 1.0)], schema))
    assert positions(spark, root) == {1: (-118.2, 33.0), 2: (-118.2, 34.1), 3: (-118.2, 32.0)}
    store.load_snapshots(spark, first.unionByName(later), root)
    kept = {1: (-118.2, 33.0), 2: (-118.2, 34.1), 3: (-118.2, 32.0), 5: (-118.2, 34.1)}
    assert positions(spark, root) == kept
    store.load_snapshots(spark, first.unionByName(later), root, reparse=True)
    assert positions(spark, root) == kept
    # A later correction adds to the earlier one of the other axis.
    store.add_point_fixes(spark, root, spark.createDataFrame([(1, None, -117.0)], schema))
    assert positions(spark, root)[1] == (-117.0, 33.0)
    assert {r["id"]: r["geom"] for r in catalog.latest_stations(spark, str(tmp_path)).collect()}[1] == "POINT(-117 33)"


def test_replaced_geometry_leaves_no_point_or_link(spark, tmp_path):
    root = str(tmp_path / "s")
    store.load_snapshots(spark, listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [line(1), line(2)])]), root)
    old = {r["station_id"]: r["gid"] for r in store.RegistryStore(spark, root).points().where("srid = 4269").collect()}
    for latitude in (30.0, 31.0):
        fix = spark.createDataFrame([(1, latitude, None)], "station_id long, latitude double, longitude double")
        store.add_point_fixes(spark, root, fix)
        tables = {name: store.RegistryStore(spark, root).published("geometry", name) for name in ("geometry_ids", "points", "point_links")}
        ids = [sorted(r["gid"] for r in t.collect()) for t in tables.values()]
        assert ids[0] == ids[1] == ids[2] and len(set(ids[0])) == 4
        assert old[1] not in ids[0] and old[2] in ids[0]
        old[1] = next(r["gid"] for r in tables["point_links"].collect() if r["station_id"] == 1 and r["srid"] == 4269)


def test_surveys_are_applied_or_kept_apart_with_their_outcome(spark, tmp_path):
    root = str(tmp_path / "s")
    store.load_snapshots(spark, listing(spark, [("/t/d07_text_meta_2014_01_01.txt", [line(i) for i in range(1, 9)])]), root)
    given = [  # made-up surveys
        (1, 4269, "POINT(-118.5 34.5)", "applied"),
        (2, 4326, "  point\t(  -118.25   +34. ) ", "applied"),
        (3, 3310, "POINT(1 2)", "bad_srid"),
        (4, None, "POINT(1 2)", "bad_srid"),
        (5, 4269, "POINT(34.5 -118.5)", "out_of_range"),
        (6, 3310, "POINT(-118.5,34.5)", "bad_text"),
        (7, 4269, None, "bad_text"),
        (8, 4269, "POINT(1e1 2)", "bad_text"),
        (99, 4269, "POINT(-118.5 34.5)", "unknown_station"),
    ]
    table = spark.createDataFrame([g[:3] for g in given], "station_id long, srid int, geom string")
    outcomes = {r["station_id"]: r["outcome"] for r in surveys.import_surveyed_points(spark, table, root).collect()}
    assert outcomes == {g[0]: g[3] for g in given}
    rejected = store.RegistryStore(spark, root).published("surveys", "rejected").collect()
    assert {r["station_id"]: r["outcome"] for r in rejected} == {i: o for i, o in outcomes.items() if o != "applied"}
    files = listing(spark, [("/t/d07_text_meta_2014_02_01.txt", [line(1), line(3)])])
    store.load_snapshots(spark, files, root)
    found = positions(spark, root)
    assert found[1] == (-118.5, 34.5) and found[2] == (-118.25, 34.0) and found[3] == (-118.2, 34.1)


def test_saved_views_follow_finished_loads_only(spark, files, data_root, tmp_path, monkeypatch):
    root = str(tmp_path / "registry")
    tables = [read_table(spark, str(data_root / "sf0.001"), name) for name in ("flat_stations", "has_data", "daily_counts")]
    few = files.where("path < '/t/d07_text_meta_2014_02'")
    store.load_snapshots(spark, few, root)
    before = sorted(map(str, published_views.refresh_published_views(spark, root, *tables).collect()))
    with monkeypatch.context() as m:
        m.setattr(store.RegistryStore, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load_snapshots(spark, files, root)
    assert sorted(map(str, published_views.refresh_published_views(spark, root, *tables).collect())) == before
    store.load_snapshots(spark, files, root)
    told = {r["view_name"]: (r["n_rows"], r["n_stations"]) for r in published_views.refresh_published_views(spark, root, *tables).collect()}
    assert told["latest_stations"] == (3, 3) and told["distinct_facilities"] == (1, None) and told["station_geoview"] == (0, 0)
    saved = store.RegistryStore(spark, root).published("views", "current_stations")
    assert _rows(saved.select("id", "lanes", "geom")) == _rows(catalog.current_stations(spark, str(tmp_path)).select("id", "lanes", "geom"))


def test_refreshing_the_flat_table_again_changes_nothing(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    reg, flat = RegistryFrames.from_tables(spark, folder), read_table(spark, folder, "flat_stations")
    first = published_views.refresh_flat_stations(spark, reg, flat, str(tmp_path))
    again = published_views.refresh_flat_stations(spark, reg, first, str(tmp_path))
    assert {r["change"] for r in again.select("change").distinct().collect()} <= {"unchanged", "unknown"}
    assert sorted(map(str, again.drop("change").collect())) == sorted(map(str, first.drop("change").collect()))
