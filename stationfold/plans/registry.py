"""The registry as derived frames over a folder of stored tables.

:class:`RegistryFrames` reads the snapshot file listing once and exposes every
stage of the fold as a lazily built DataFrame, so each query composes only
what it needs and Catalyst sees one plan from the file scan to the result.
:class:`PublishedRegistry` offers the same frames from the tables that a registry
store has published.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationfold.operators import geometry, registry, rows, temporal
from stationfold.plans.store import RegistryStore
from stationfold.session import folder_exists, materialize
from stationfold.sources import snapshots
from stationfold.sources.tables import read_table


class RegistryFrames:
    """Lazily derived registry frames from a binary snapshot listing."""

    def __init__(self, spark: SparkSession, files: DataFrame, materialize: bool = True):
        self.spark = spark
        self.files = files
        self.materialize = materialize

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "RegistryFrames":
        """The published registry in ``tables_dir/registry`` if there is one, else the fold of ``snapshot_files``."""
        root = f"{tables_dir.rstrip('/')}/registry"
        if folder_exists(spark, root) and "registry" in RegistryStore(spark, root).generations():
            return PublishedRegistry(spark, root, tables_dir)
        return cls(spark, read_table(spark, tables_dir, "snapshot_files"))

    @cached_property
    def candidates(self) -> DataFrame:
        return snapshots.snapshot_candidates(self.files)

    @cached_property
    def scanned(self) -> DataFrame:
        return snapshots.scan_snapshots(self.candidates)

    @cached_property
    def normalized(self) -> DataFrame:
        return rows.normalize_rows(self.scanned)

    @cached_property
    def flagged(self) -> DataFrame:
        """Normalised rows with their rejection reasons, written once per query.

        Every registry frame derives from these rows; writing them to the shared
        checkpoint folder scans the files once and cuts lineage.
        """
        flagged = rows.with_reasons(self.normalized)
        return materialize(self.spark, flagged, "flagged-rows") if self.materialize else flagged

    @cached_property
    def accepted(self) -> DataFrame:
        return rows.accepted_of(self.flagged)

    @cached_property
    def quarantined(self) -> DataFrame:
        return rows.quarantined_of(self.flagged)

    @cached_property
    def stations(self) -> DataFrame:
        return registry.fold_stations(self.accepted).select(*registry.REGISTRY_COLUMNS)

    @cached_property
    def versions(self) -> DataFrame:
        return registry.station_versions(self.accepted)

    @cached_property
    def districts(self) -> DataFrame:
        return registry.station_district(self.accepted)

    @cached_property
    def freeways(self) -> DataFrame:
        return registry.station_freeway(self.accepted)

    @cached_property
    def types(self) -> DataFrame:
        return registry.station_type(self.accepted, registry.station_type_table(self.spark))

    @cached_property
    def carried(self) -> DataFrame:
        return registry.carry_coordinates(self.accepted)

    @cached_property
    def points(self) -> DataFrame:
        return geometry.station_points(self.accepted)

    @cached_property
    def wgs84(self) -> DataFrame:
        return geometry.wgs84_points(self.points)

    @cached_property
    def latest(self) -> DataFrame:
        return temporal.district_latest_version(self.versions, self.districts)

    @cached_property
    def calendar(self) -> DataFrame:
        return temporal.district_calendar(self.versions, self.districts)

    @cached_property
    def lifespans(self) -> DataFrame:
        return temporal.station_lifespans(self.versions, self.districts)

    @cached_property
    def retirements(self) -> DataFrame:
        return temporal.retirement_dates(self.lifespans, self.latest, self.calendar)


class PublishedRegistry(RegistryFrames):
    """Registry frames over a store's newest generation.

    Raw snapshot files are read only by queries about the files themselves.
    """

    def __init__(self, spark: SparkSession, root: str, tables_dir: str | None = None):
        self.spark = spark
        # All frames read the same runs, whatever is published meanwhile.
        self.store = RegistryStore(spark, root, RegistryStore(spark, root).generations())
        self.tables_dir = tables_dir
        self.materialize = True

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "snapshot_files")

    @cached_property
    def accepted(self) -> DataFrame:
        return self.store.accepted_rows()

    @cached_property
    def stations(self) -> DataFrame:
        return self.store.table("stations")

    @cached_property
    def versions(self) -> DataFrame:
        return self.store.table("station_versions")

    @cached_property
    def districts(self) -> DataFrame:
        return self.store.table("station_districts")

    @cached_property
    def freeways(self) -> DataFrame:
        return self.store.table("station_freeways")

    @cached_property
    def types(self) -> DataFrame:
        return self.store.table("station_types")

    @cached_property
    def points(self) -> DataFrame:
        return self.store.points()
