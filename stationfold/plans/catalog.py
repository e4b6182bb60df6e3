"""Every query of the library as a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``snapshot_files``,
``readings``, ``monitor_readings``, ``hourly``, ``daily_counts``, ``has_data``,
``flat_stations``, ``corrections``, ``ledger`` and ``station_types``. Queries on
the registry first write the rule-checked snapshot rows to the checkpoint folder;
the rest runs when the caller acts on the returned DataFrame. If the folder holds
a registry store named ``registry``, they read its published tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.operators import congestion, detectors, geometry, imputation, lane_counts, quality, registry, rows, temporal, traffic, views
from stationfold.plans import exports, migrations, published_views, store
from stationfold.plans.registry import RegistryFrames
from stationfold.session import materialize, with_row_numbers, work_dir
from stationfold.sources import ledger, snapshots
from stationfold.sources.tables import read_table


def _reg(spark: SparkSession, tables_dir: str) -> RegistryFrames:
    return RegistryFrames.from_tables(spark, tables_dir)


# ---- files and rows ------------------------------------------------------------------------------------------


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the loader would pick up under its default name pattern, with the date of each name."""
    return snapshots.discover_files(read_table(spark, tables_dir, "snapshot_files"))


def file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's MD5 digest, the first path sharing it and the number of byte-identical copies."""
    return snapshots.file_digests(read_table(spark, tables_dir, "snapshot_files"))


def snapshot_file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date of each matched file from its name and from its full path, and whether it is accepted."""
    return snapshots.snapshot_file_dates(read_table(spark, tables_dir, "snapshot_files"))


def scan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every dated snapshot file with version, path and line number."""
    return _reg(spark, tables_dir).scanned


def normalized_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned rows with a usable id, projected to station attributes."""
    return _reg(spark, tables_dir).normalized


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows that cannot be stored, with every reason, as a load of all files quarantines them.

    The load leaves the files of these rows unprocessed in its ledger.
    """
    root = work_dir(spark, "registry-store")
    store.load_snapshots(spark, read_table(spark, tables_dir, "snapshot_files"), root, reparse=True)
    quarantine = store.RegistryStore(spark, root).quarantine()
    expected = _reg(spark, tables_dir).normalized.transform(rows.quarantined_rows)
    return expected.limit(0) if quarantine is None else quarantine.select(*expected.columns)


# ---- the fold ------------------------------------------------------------------------------------------------


def reparse_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole registry from every snapshot file, ignoring the ledger.

    Publishes one new generation in a fresh store under the session's checkpoint
    folder and rewrites the ledger for every file read; returns its stations.
    """
    files = read_table(spark, tables_dir, "snapshot_files")
    result = store.load_snapshots(spark, files, work_dir(spark, "registry-store"), reparse=True)
    return result.stations


def ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest ledger that a load of the pending files writes after it has published the registry."""
    files, old = read_table(spark, tables_dir, "snapshot_files"), read_table(spark, tables_dir, "ledger")
    return store.load_snapshots(spark, files, work_dir(spark, "registry-store"), ledger=old).ledger


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a load must still read according to the ledger."""
    return ledger.pending_files(_reg(spark, tables_dir).candidates, read_table(spark, tables_dir, "ledger"))


def new_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations the next incremental load registers for the first time."""
    reg = _reg(spark, tables_dir)
    return ledger.new_stations(reg.candidates, read_table(spark, tables_dir, "ledger"), reg.accepted)


def latest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and postmiles of each station as its last accepted row states them."""
    return registry.latest_attributes(_reg(spark, tables_dir).accepted)


def carry_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known latitude and longitude per station, each axis on its own."""
    return _reg(spark, tables_dir).carried


def station_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes and segment length per station and snapshot date."""
    return _reg(spark, tables_dir).versions


def station_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first district each station was seen in."""
    return _reg(spark, tables_dir).districts


def station_freeway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freeway and direction of each station's first accepted row."""
    return _reg(spark, tables_dir).freeways


def station_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current type code of each station with its description."""
    return _reg(spark, tables_dir).types


def freeway_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every freeway number seen in accepted rows."""
    return registry.freeway_dimension(_reg(spark, tables_dir).accepted)


def station_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored type table completed with the codes it lacks."""
    return registry.station_type_codes(spark, read_table(spark, tables_dir, "station_types"))


def district_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations seen in more than one district, with the district they are kept under."""
    return registry.district_moves(_reg(spark, tables_dir).accepted)


def registry_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2014-06-30") -> DataFrame:
    """The registry as it stood on a past date."""
    return registry.registry_as_of(_reg(spark, tables_dir).accepted, as_of)


# ---- geometry ------------------------------------------------------------------------------------------------


def station_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both points of every located station."""
    return _reg(spark, tables_dir).points


def corrected_station_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station points after the hand-made coordinate corrections, which become stored inputs of a registry."""
    root = work_dir(spark, "registry-store")
    store.load_snapshots(spark, read_table(spark, tables_dir, "snapshot_files"), root, reparse=True)
    store.add_point_fixes(spark, root, read_table(spark, tables_dir, "corrections"))
    points = store.RegistryStore(spark, root).points()
    return points.select(*geometry.POINT_COLUMNS, geometry.is_corrected(F.col("gid")).alias("corrected"))


def frozen_geometry_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose latest coordinates moved away from their frozen point."""
    reg = _reg(spark, tables_dir)
    return geometry.frozen_geometry_drift(reg.points, reg.carried)


# ---- time ----------------------------------------------------------------------------------------------------


def district_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot date per district."""
    return _reg(spark, tables_dir).latest


def district_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot dates per district with the next date."""
    return _reg(spark, tables_dir).calendar


def station_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of each station with its configuration at both ends."""
    return _reg(spark, tables_dir).lifespans


def retirement_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retirement date of each retired station."""
    return _reg(spark, tables_dir).retirements


def station_version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every station version."""
    return temporal.station_version_intervals(_reg(spark, tables_dir).versions)


def lane_configuration_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose lanes or length changed from the previous version."""
    return temporal.lane_configuration_changes(_reg(spark, tables_dir).versions)


def version_at(spark: SparkSession, tables_dir: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """Configuration in force for each station at a given moment."""
    return temporal.version_at(_reg(spark, tables_dir).versions, as_of)


def district_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations present, first seen and last seen per district and snapshot date."""
    reg = _reg(spark, tables_dir)
    return temporal.district_station_counts(reg.calendar, reg.versions, reg.lifespans, reg.districts, reg.latest)


# ---- views ---------------------------------------------------------------------------------------------------


def current_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located stations present in their district's newest snapshot."""
    reg = _reg(spark, tables_dir)
    return views.current_stations(reg.stations, reg.versions, reg.wgs84, reg.latest)


def current_stations_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stations with ``version_ts`` and no numeric postmile."""
    return views.current_stations_ts(current_stations(spark, tables_dir))


def current_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stations with a key rising in the direction of travel."""
    return views.current_ordered(current_stations(spark, tables_dir))


def distinct_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freeway and direction pairs with a current station."""
    return views.distinct_facilities(current_stations(spark, tables_dir))


def latest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located station at its own last version."""
    reg = _reg(spark, tables_dir)
    return views.latest_stations(reg.stations, reg.versions, reg.wgs84)


def active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations seen in their district's newest snapshot, located or not."""
    reg = _reg(spark, tables_dir)
    return views.active_stations(reg.stations, reg.lifespans, reg.wgs84, reg.latest)


def retired_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that left service, with the date they left."""
    reg = _reg(spark, tables_dir)
    return views.retired_stations(reg.stations, reg.lifespans, reg.wgs84, reg.retirements)


def station_geoview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat station table with each station's registry point."""
    return views.station_geoview(read_table(spark, tables_dir, "flat_stations"), _reg(spark, tables_dir).wgs84)


def station_geoview_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat geoview with registry freeway, type and district."""
    reg = _reg(spark, tables_dir)
    geo = views.station_geoview(read_table(spark, tables_dir, "flat_stations"), reg.wgs84)
    return views.station_geoview_full(geo, reg.freeways, reg.types, reg.districts)


def stations_with_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located, linked stations listed as having five-minute data."""
    return views.stations_with_data(station_geoview_full(spark, tables_dir), read_table(spark, tables_dir, "has_data"))


def corridor_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next current mainline station downstream of each one."""
    return views.corridor_neighbors(current_ordered(spark, tables_dir))


# ---- detector facts ------------------------------------------------------------------------------------------


def yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck and vehicle count sums per station and calendar year."""
    return traffic.yearly_counts(read_table(spark, tables_dir, "daily_counts"))


def average_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual average daily traffic per station, balanced over months and weekdays."""
    return traffic.average_daily_traffic(read_table(spark, tables_dir, "daily_counts"))


def annual_mainline_vmt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly truck and vehicle miles per located mainline station."""
    reg = _reg(spark, tables_dir)
    return traffic.annual_mainline_vmt(
        traffic.yearly_counts(read_table(spark, tables_dir, "daily_counts")),
        read_table(spark, tables_dir, "flat_stations"),
        reg.wgs84,
        reg.freeways,
        reg.districts,
        reg.types,
    )


def vmt_by_facility_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mainline miles per facility."""
    return traffic.vmt_by_facility_year(annual_mainline_vmt(spark, tables_dir))


def vmt_by_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mainline miles per district with the truck share."""
    return traffic.vmt_by_district_year(annual_mainline_vmt(spark, tables_dir))


def top_stations_by_vmt(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top mainline stations by vehicle miles per district and year."""
    return traffic.top_stations_by_vmt(annual_mainline_vmt(spark, tables_dir), k)


def yearly_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly volume, mean occupancy and mean speed per station from hourly data."""
    return traffic.yearly_station_summary(read_table(spark, tables_dir, "hourly"))


def readings_asof_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the station version in force at its time."""
    return traffic.readings_asof_version(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).versions)


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with lane totals and its lane configuration."""
    return traffic.enriched_readings(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).versions)


def daily_observed_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, volume and mean observed lane share per station and day."""
    return traffic.daily_observed_fraction(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).versions)


def over_reporting_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reporting more lanes than configured."""
    return traffic.over_reporting_lanes(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).versions)


def readings_unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that send readings but are not in the registry."""
    return traffic.readings_unknown_stations(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).stations)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once."""
    return traffic.duplicate_readings(read_table(spark, tables_dir, "readings"))


def daily_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vehicle counts against summed five-minute volumes."""
    return traffic.daily_count_reconciliation(read_table(spark, tables_dir, "daily_counts"), read_table(spark, tables_dir, "readings"))


def lane_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes of monitored stations whose lane counts diverge strongly."""
    return traffic.lane_imbalance(read_table(spark, tables_dir, "monitor_readings"))


def hourly_station_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume per station from five-minute readings."""
    return traffic.hourly_station_volume(read_table(spark, tables_dir, "readings"))


def facility_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume per freeway facility."""
    return traffic.facility_hourly_volume(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).freeways)


def approx_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 85th percentile speed per facility and hour of day."""
    return traffic.approx_speed_percentiles(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).freeways)


def approx_reporting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of stations reporting per district and day."""
    return traffic.approx_reporting_stations(read_table(spark, tables_dir, "readings"), _reg(spark, tables_dir).districts)


# ---- congestion ----------------------------------------------------------------------------------------------


def station_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical speed per station, weekday and hour, with the slowdown against free flow."""
    return congestion.station_speed_profile(spark, read_table(spark, tables_dir, "monitor_readings"))


def corridor_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workday speeds along each freeway by hour, and where slow traffic turns fast downstream."""
    return congestion.corridor_bottlenecks(spark, read_table(spark, tables_dir, "monitor_readings"), current_ordered(spark, tables_dir))


def monthly_facility_delay(spark: SparkSession, tables_dir: str, free_speed: float = 60.0) -> DataFrame:
    """Vehicle miles, vehicle hours and hours lost to slow traffic per facility and month."""
    reg = _reg(spark, tables_dir)
    return congestion.monthly_facility_delay(read_table(spark, tables_dir, "readings"), reg.versions, reg.freeways, reg.types, free_speed)


def traffic_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where traffic jams began, how far they spread and when they cleared."""
    return congestion.traffic_jams(spark, read_table(spark, tables_dir, "monitor_readings"), current_ordered(spark, tables_dir))


def stuck_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a lane's detector kept reporting the same count."""
    return detectors.stuck_loops(read_table(spark, tables_dir, "monitor_readings"))


def fill_lane_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lane count with an estimate, which fills missing counts so that volumes are complete."""
    return lane_counts.fill_lane_counts(spark, read_table(spark, tables_dir, "monitor_readings"))


def station_year_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written to one file per station and calendar year, in a fresh store; lists what each file holds."""
    return exports.write_station_years(spark, read_table(spark, tables_dir, "readings"), work_dir(spark, "station-years"))


# ---- data quality --------------------------------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in tables whose key must be unique."""
    reg = _reg(spark, tables_dir)

    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return quality.check_unique_keys(
        {
            "snapshot_files": (t("snapshot_files"), ["path"]),
            "flat_stations": (t("flat_stations"), ["station_id"]),
            "corrections": (t("corrections"), ["station_id"]),
            "ledger": (t("ledger"), ["digest"]),
            "station_types": (t("station_types"), ["id"]),
            "has_data": (t("has_data"), ["station_id"]),
            "station_versions": (reg.versions, ["station_id", "version"]),
            "station_points": (reg.points, ["station_id", "srid"]),
            "station_points.gid": (reg.points, ["gid"]),
        }
    )


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids in detector and side tables that have no registry station."""
    children = {
        name: read_table(spark, tables_dir, name)
        for name in ["readings", "hourly", "daily_counts", "has_data", "flat_stations", "corrections"]
    }
    return quality.check_foreign_keys(children, _reg(spark, tables_dir).stations)


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required values and over-long text in the registry and the flat table."""
    reg = _reg(spark, tables_dir)
    return quality.check_required_fields(reg.stations, reg.versions, read_table(spark, tables_dir, "flat_stations"))


def check_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points that are not valid two-dimensional points in their reference system."""
    reg = _reg(spark, tables_dir)
    fixes = with_row_numbers(spark, read_table(spark, tables_dir, "corrections"), "entry", 1)
    positions = geometry.fixed_positions(fixes, reg.carried)
    return quality.check_geometry(geometry.linked_points(geometry.corrected_geometry(reg.points, positions)))


def delete_with_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete retired stations and stations unknown to the registry, with their geometry and detector facts.

    Retired stations still have history and a freeway, so their deletion is
    reported as blocked; ids known only to the fact tables are removed from every
    fact table. All tables left are published together in a fresh folder under the
    session's checkpoint folder; the report is returned.
    """
    reg = _reg(spark, tables_dir)
    facts = {name: read_table(spark, tables_dir, name) for name in ["readings", "hourly", "daily_counts", "has_data"]}
    unknown = traffic.readings_unknown_stations(facts["readings"], reg.stations).select("station_id")
    doomed = materialize(spark, reg.retirements.select("station_id").unionByName(unknown).distinct(), "doomed-stations")
    links = {"history": reg.versions, "freeway": reg.freeways}
    report, kept = quality.delete_with_dependents(spark, doomed, links, reg.points, facts)
    store.RegistryStore(spark, work_dir(spark, "after-delete")).publish_tables("tables", kept)
    return report


# ---- table sets ----------------------------------------------------------------------------------------------


def write_normalised_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the registry as the twelve normalised tables of older stores; returns their row counts."""
    reg = _reg(spark, tables_dir)
    tables = migrations.normalised_tables(
        reg.stations,
        reg.versions,
        reg.districts,
        reg.freeways,
        reg.types,
        registry.freeway_dimension(reg.accepted),
        registry.station_type_codes(spark, read_table(spark, tables_dir, "station_types")),
        reg.points,
    )
    return migrations.write_tables(spark, tables, work_dir(spark, "normalised-registry"))


def widen_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite every table carrying a station key with 64-bit keys; returns the migrated columns."""
    names = ["flat_stations", "has_data", "daily_counts", "hourly", "readings", "corrections"]
    sources = {name: f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names}
    return migrations.widen_station_ids(spark, sources, work_dir(spark, "widened"))


def refresh_flat_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat station table brought up to date from the registry, with what changed."""
    flat = read_table(spark, tables_dir, "flat_stations")
    return published_views.refresh_flat_stations(spark, _reg(spark, tables_dir), flat, work_dir(spark, "flat-stations"))


def colocated_station_groups(spark: SparkSession, tables_dir: str, radius_m: float = 30.0) -> DataFrame:
    """Stations stacked within a small radius of one another, grouped transitively."""
    return geometry.colocated_station_groups(spark, _reg(spark, tables_dir).points, radius_m)


def truck_count_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily count with an estimate of its trucks, which fills missing truck counts."""
    counts = read_table(spark, tables_dir, "daily_counts")
    return imputation.estimate_truck_counts(spark, counts, _reg(spark, tables_dir).districts)
