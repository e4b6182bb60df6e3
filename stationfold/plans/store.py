"""The registry store: an append-only row log folded into published generations.

Layout under ``root``::

    pending/run=N/               the files run N reads, with digest, version and content
    flagged/run=N/               every normalised row read by run N with its rejection reasons
    quarantine/run=N/            rejected rows of run N with their reasons
    row_log/run=N/part=P/        accepted snapshot rows of run N, with the file digest
    refold/run=N/                the rows that run N folded into the tables
    deciding/run=N/              the deciding rows of the stations that run N touched
    tables/<table>/gen=N/part=P/ registry tables: the parts that run N rewrote
    point_fixes/run=N/           corrected and surveyed positions, in the order they were given
    geometry/<table>/gen=N/      points with all fixes applied
    ledger/gen=N/                the ingest ledger after run N
    <kind>/<table>/gen=N/        other table sets that are published together, such as saved views
    catalog/                     one row per published run and kind: (generation, kind)

Log and tables are split by a hash of the station id. A run folds the rows it added into
the stations it touched and rewrites only their parts; all other parts stay in the
generation that wrote them. The catalog names the newest run of each part.

The table ``deciding_rows`` keeps the few rows of each station that its attributes rest
on, so added rows are folded with these and not with all logged ones. Stations are
refolded from the log only if logged rows were replaced, or if a version they had gets
further rows.

A run never rewrites a folder that readers may be reading. It writes new folders and
then appends its rows to the catalog in one file (the publish step), so all that it
publishes appears at once. Readers look at nothing above the newest published run, so
a run that dies midway shows nowhere, and its files stay unprocessed in the ledger.

Corrected and surveyed positions are stored inputs like the snapshot rows: every load
and every full reparse applies them again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stationfold.operators import geometry, registry, rows
from stationfold.session import materialize, with_row_numbers
from stationfold.sources import ledger as ledger_ops
from stationfold.sources import snapshots

PARTS = 16

# File content that one task parses.
SCAN_BYTES = 4 << 20

CATALOG_SCHEMA = "generation int, kind string"

EARLIER_SCHEMA = "station_id bigint, n_versions bigint"

LEDGER_SCHEMA = "digest string, filename string, version date, lines bigint, processed boolean, error string"


@dataclass
class LoadResult:
    generation: int
    files_read: int
    stations: DataFrame
    ledger: DataFrame


class RegistryStore:
    """Reads and publishes generations of the registry under one root folder.

    With ``pinned`` (the newest run of each kind) the store reads as it stood, or
    will stand, with just those runs published.
    """

    def __init__(self, spark: SparkSession, root: str, pinned: dict[str, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pinned = pinned

    def _read(self, path: str, schema: StructType | str | None = None) -> DataFrame | None:
        try:
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)
        except AnalysisException:
            return None

    def ensure(self) -> None:
        """Create the (empty) catalog of a new store, so readers never meet a missing folder."""
        self.spark.createDataFrame([], CATALOG_SCHEMA).write.mode("append").parquet(f"{self.root}/catalog")

    def generations(self) -> dict[str, int]:
        """The newest published run of each kind. There are few kinds, and one for each part."""
        if self.pinned is not None:
            return self.pinned
        catalog = self._read(f"{self.root}/catalog", CATALOG_SCHEMA)
        newest = [] if catalog is None else catalog.groupBy("kind").agg(F.max("generation").alias("n")).collect()
        return {r["kind"]: r["n"] for r in newest}

    def latest_generation(self, kind: str) -> int | None:
        return self.generations().get(kind)

    def next_generation(self) -> int:
        return max(self.generations().values(), default=0) + 1

    def publish(self, generation: int, *kinds: str) -> None:
        marker = self.spark.createDataFrame([(generation, kind) for kind in kinds], CATALOG_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")

    def table(self, name: str) -> DataFrame | None:
        """A registry table as published last: each part from the run that wrote it last."""
        generations = self.generations()
        if "registry" not in generations:
            return None
        schema = table_schemas(self.spark)[name]
        if name == "freeways":
            return self.spark.read.schema(schema).parquet(f"{self.root}/tables/{name}/gen={generations['registry']}")
        newest = F.create_map(*[F.lit(n) for p in range(PARTS) for n in (p, generations.get(f"part-{p}", 0))])
        found = self.spark.read.schema(_with(schema, "gen", "part")).parquet(f"{self.root}/tables/{name}")
        return found.where(F.element_at(newest, F.col("part")) == F.col("gen")).drop("gen", "part")

    def publish_tables(self, kind: str, tables: dict[str, DataFrame]) -> None:
        """Write a set of tables and publish them together; readers see the set before or the set after."""
        generation = self.next_generation()
        write_all({f"{self.root}/{kind}/{name}/gen={generation}": df for name, df in tables.items()})
        self.publish(generation, kind)

    def published(self, kind: str, name: str) -> DataFrame | None:
        """One table of the set of this kind that was published last."""
        generation = self.latest_generation(kind)
        return None if generation is None else self._read(f"{self.root}/{kind}/{name}/gen={generation}")

    def ledger(self) -> DataFrame | None:
        gen = self.latest_generation("ledger")
        return None if gen is None else self._read(f"{self.root}/ledger/gen={gen}")

    def row_log(self) -> DataFrame | None:
        """Accepted rows of the published runs since the last full reparse."""
        generations = self.generations()
        log = self._read(f"{self.root}/row_log", f"{rows.NORMALIZED_SCHEMA}, digest string, run int, part int")
        if log is None:
            return None
        first, last = generations.get("reparse", 0), generations.get("registry", 0)
        loads = self._read(f"{self.root}/catalog", CATALOG_SCHEMA).where((F.col("kind") == "registry") & F.col("generation").between(first, last))
        return log.where(F.col("run").isin(last, *[r["generation"] for r in loads.collect()]))

    def accepted_rows(self) -> DataFrame:
        """The accepted rows that the registry is folded from."""
        return _live_rows(self.row_log()).select(*rows.NORMALIZED_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """Rejected rows of each file's latest run, so a file that is read again never counts twice."""
        rejected, read = self._read(f"{self.root}/quarantine"), self._read(f"{self.root}/pending")
        if rejected is None or read is None:
            return rejected
        read = read.where(F.col("run") <= (self.latest_generation("registry") or 0))
        latest = read.groupBy(F.col("path").alias("file_path")).agg(F.max("run").alias("run"))
        return rejected.join(latest, ["file_path", "run"], "left_semi")

    def point_fixes(self) -> DataFrame | None:
        """All stored positions that correct the snapshots: entry, station_id, latitude, longitude."""
        last = self.latest_generation("point_fixes")
        return None if last is None else self.spark.read.parquet(f"{self.root}/point_fixes").where(F.col("run") <= last).drop("run")

    def points(self) -> DataFrame | None:
        """Both points of every located station, moved where the store holds fixes."""
        frozen, links = self.table("station_points"), self.published("geometry", "point_links")
        if links is None:
            return frozen
        tables = {name: self.published("geometry", name) for name in geometry.GEOMETRY_TABLES}
        located = frozen.select("station_id", "srid", "located_on")
        return geometry.linked_points(tables).join(located, ["station_id", "srid"], "left")


def write_all(tables: dict[str, DataFrame]) -> None:
    """Write each table to its folder. They are independent jobs; submitted together, they overlap."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(item[0]), tables.items()))


def _with(schema: StructType, *numbers: str) -> StructType:
    return StructType([*schema.fields, *[StructField(name, IntegerType()) for name in numbers]])


def part_of(station_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(station_id), F.lit(PARTS)).cast("int")


def _by_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", part_of("station_id")).repartition("part")


def _live_rows(log: DataFrame) -> DataFrame:
    """Logged rows of each digest's latest run only, so a retried file never counts twice."""
    latest = log.groupBy("digest").agg(F.max("run").alias("run"))
    return log.join(latest, ["digest", "run"], "left_semi")


def fold_tables(spark: SparkSession, folded: DataFrame, deciding: DataFrame, earlier: DataFrame) -> dict[str, DataFrame]:
    """All registry tables of the stations in ``deciding``, their deciding rows.

    ``folded`` holds their rows with new versions, and ``earlier`` the number of
    versions (station_id, n_versions) that they had without these.
    """
    found = folded.groupBy("station_id").agg(F.count_distinct("version").alias("n_versions"))
    n_versions = found.unionByName(earlier).groupBy("station_id").agg(F.sum("n_versions").alias("n_versions"))
    return {
        "deciding_rows": deciding,
        "stations": registry.fold_stations(deciding).drop("n_versions").join(n_versions, "station_id").select(*registry.REGISTRY_COLUMNS),
        "station_versions": registry.station_versions(folded),
        "station_points": geometry.station_points(deciding),
        "station_districts": registry.station_district(deciding),
        "station_freeways": registry.station_freeway(deciding),
        "station_types": registry.station_type(deciding, registry.station_type_table(spark)),
        "freeways": registry.freeway_dimension(folded),
    }


@lru_cache(maxsize=1)
def table_schemas(spark: SparkSession) -> dict[str, StructType]:
    none = spark.createDataFrame([], rows.NORMALIZED_SCHEMA)
    return {name: df.schema for name, df in fold_tables(spark, none, none, spark.createDataFrame([], EARLIER_SCHEMA)).items()}


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, repeats included, by their number and the sum of their hashes."""

    def told(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first())

    return told(a) == told(b)


def _told_by_file(logged: DataFrame) -> DataFrame:
    """The number of rows of each file and the sum of their hashes, which tell whether two runs read the same."""
    hashes = F.sum(F.xxhash64(*rows.NORMALIZED_COLUMNS).cast("decimal(38,0)"))
    return logged.groupBy("digest", "file_path").agg(F.count(F.lit(1)).alias("n_rows"), hashes.alias("hashes"))


def _touched_stations(added: DataFrame, replaced: DataFrame, versions: DataFrame) -> DataFrame:
    """Stations that a run changes, their part, and whether they must be refolded from the log (``redo``)."""
    dated = added.select("station_id", "version").distinct()
    again = dated.join(versions, ["station_id", "version"], "left_semi").unionByName(replaced.select("station_id", "version"))
    changes = dated.withColumn("redo", F.lit(False)).unionByName(again.withColumn("redo", F.lit(True)))
    return changes.groupBy("station_id").agg(F.max("redo").alias("redo")).withColumn("part", part_of("station_id"))


def load_snapshots(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    ledger: DataFrame | None = None,
    reparse: bool = False,
) -> LoadResult:
    """Fold pending snapshot files into the registry under ``root`` and publish a new generation.

    ``files`` is a binary file listing (see :func:`snapshots.read_snapshot_tree`).
    ``ledger`` is the ingest ledger to start from; by default the store's own.
    Files the ledger marks processed are skipped (all are read with ``reparse``),
    unfinished ones are retried, rejected rows are quarantined and leave their
    file unprocessed. A run that reads nothing, or nothing but the rows it had
    read before, publishes nothing.
    """
    store = RegistryStore(spark, root)
    store.ensure()
    generations = store.generations()
    before = RegistryStore(spark, root, generations)
    first = "registry" not in generations
    stored_ledger = before.ledger()
    old_ledger = ledger if ledger is not None else (stored_ledger or spark.createDataFrame([], LEDGER_SCHEMA))
    candidates = snapshots.snapshot_candidates(files)
    pending = ledger_ops.pending_files(candidates, old_ledger, reparse).select("path")
    log = None if first or reparse else before.row_log()
    if log is not None:
        # A copy of an already loaded file that sorts first by path takes over its
        # content, as it would have in a load of all files at once.
        loaded = log.groupBy("digest").agg(F.min("file_path").alias("loaded_path"))
        # A copy that sorts later adds nothing, even if the loaded file has rejected rows.
        copies = candidates.join(loaded, "digest")
        takeover = copies.where(F.col("path") < F.col("loaded_path")).select("path")
        later = copies.where(F.col("path") > F.col("loaded_path")).select("path")
        pending = pending.unionByName(takeover).distinct().join(later, "path", "left_anti")
    run = before.next_generation()
    # The files this run reads, with their digests, written once and reused by every step.
    todo_path = f"{store.root}/pending/run={run}"
    candidates.join(pending, "path", "left_semi").write.mode("overwrite").parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    n_files, n_bytes = todo.agg(F.count(F.lit(1)), F.sum("length")).first()
    if n_files == 0:
        return LoadResult(generations.get("registry", 0), 0, before.table("stations"), old_ledger)

    # Files are dealt out by their size, since parsing takes far longer than reading.
    scanned = snapshots.scan_snapshots(todo.repartition((n_bytes or 0) // SCAN_BYTES + 1, "path"))
    flagged_path = f"{store.root}/flagged/run={run}"
    rows.with_reasons(rows.normalize_rows(scanned)).write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    digests = materialize(spark, todo.select(F.col("path").alias("file_path"), "digest"), "file-digests")
    accepted = rows.accepted_of(flagged).join(digests, "file_path").select(*rows.NORMALIZED_COLUMNS, "digest")
    log_path, quarantine_path = f"{store.root}/row_log/run={run}", f"{store.root}/quarantine/run={run}"
    _by_part(accepted).write.partitionBy("part").mode("overwrite").parquet(log_path)
    rows.quarantined_of(flagged).write.mode("overwrite").parquet(quarantine_path)
    outcomes = ledger_ops.file_outcomes(todo, scanned, spark.read.parquet(quarantine_path))
    ledger_path = f"{store.root}/ledger/gen={run}"
    ledger_ops.updated_ledger(old_ledger, outcomes).write.mode("overwrite").parquet(ledger_path)
    new = spark.read.schema(_with(accepted.schema, "part")).parquet(log_path)

    kinds = ["registry", "deciding_rows", *(["reparse"] if reparse else [])]
    after = RegistryStore(spark, root, generations | dict.fromkeys(kinds, run))
    # Stores of earlier releases have no deciding rows yet; they are folded whole once.
    whole = log is None or "deciding_rows" not in generations
    if log is not None:
        known = _live_rows(log.join(digests.select("digest"), "digest", "left_semi"))
        same = _told_by_file(known).join(_told_by_file(new), ["digest", "file_path", "n_rows", "hashes"], "left_semi")
        same = materialize(spark, same.select("digest"), "unchanged-files")
        added, replaced = [df.join(same, "digest", "left_anti") for df in (new, known)]
        touched = materialize(spark, _touched_stations(added, replaced, before.table("station_versions")), "touched-stations")
        redone = {r["part"]: r["redo"] for r in touched.groupBy("part").agg(F.max("redo").alias("redo")).collect()}
        if not redone and stored_ledger is not None and _same_rows(stored_ledger, spark.read.parquet(ledger_path)):
            return LoadResult(generations["registry"], n_files, before.table("stations"), stored_ledger)
    if whole:
        parts = list(range(PARTS))
        folded = new if log is None else _live_rows(after.row_log())
    else:
        parts, redo = sorted(redone), touched.where("redo")
        folded = added.join(redo, "station_id", "left_anti").select(*rows.NORMALIZED_COLUMNS)
        if any(redone.values()):
            logged = _live_rows(after.row_log()).where(F.col("part").isin(*[p for p in parts if redone[p]]))
            folded = folded.unionByName(logged.join(redo, "station_id", "left_semi").select(*rows.NORMALIZED_COLUMNS))
    kinds += [f"part-{p}" for p in parts]
    after.pinned |= dict.fromkeys(kinds, run)
    refold_path, deciding_path = f"{store.root}/refold/run={run}", f"{store.root}/deciding/run={run}"
    folded.select(*rows.NORMALIZED_COLUMNS).write.mode("overwrite").parquet(refold_path)
    folded = deciding = spark.read.parquet(refold_path)
    earlier = spark.createDataFrame([], EARLIER_SCHEMA)
    if not whole:
        kept = touched.where("not redo")
        deciding = deciding.unionByName(before.table("deciding_rows").join(kept, "station_id", "left_semi"))
        earlier = before.table("stations").join(kept, "station_id", "left_semi").select("station_id", "n_versions")
    registry.deciding_rows(deciding).write.mode("overwrite").parquet(deciding_path)
    fresh = fold_tables(spark, folded, spark.read.parquet(deciding_path), earlier)

    def write_table(name: str) -> None:
        df, path = fresh[name], f"{store.root}/tables/{name}/gen={run}"
        if name == "freeways":
            # Freeways belong to no station; the few there are get written whole.
            (df if whole else before.table(name).unionByName(df).distinct()).write.mode("overwrite").parquet(path)
            return
        if not whole:
            # Stations of the same parts that this run did not touch are carried over, and versions of all that it only added to.
            same_parts = before.table(name).where(part_of("station_id").isin(*parts))
            df = same_parts.join(redo if name == "station_versions" else touched, "station_id", "left_anti").unionByName(df)
        _by_part(df).write.partitionBy("part").mode("overwrite").parquet(path)

    # The tables of one generation are independent jobs; submitting them together
    # lets the scheduler overlap them. Publishing waits for all of them.
    with ThreadPoolExecutor(max_workers=len(fresh)) as pool:
        list(pool.map(write_table, fresh))
    if "point_fixes" in generations:
        _write_geometry(after, run)
        kinds.append("geometry")
    store.publish(run, *kinds, "ledger")
    return LoadResult(run, n_files, store.table("stations"), store.ledger())


def _write_geometry(store: RegistryStore, run: int) -> None:
    """Apply all stored fixes to the points that snapshots give, for run ``run`` to publish."""
    positions = materialize(store.spark, geometry.fixed_positions(store.point_fixes(), store.table("stations")), "fixed-positions")
    tables = geometry.corrected_geometry(store.table("station_points"), positions)
    write_all({f"{store.root}/geometry/{name}/gen={run}": df for name, df in tables.items()})


def add_point_fixes(spark: SparkSession, root: str, fixes: DataFrame) -> None:
    """Store positions that correct the snapshots and move the stations' points to them.

    ``fixes`` has station_id, latitude and longitude; a NULL axis leaves that axis
    as it is. They are numbered as further entries after all stored ones, and later
    entries win. The fixes and the new points are published together.
    """
    store = RegistryStore(spark, root)
    generations = store.generations()
    run = store.next_generation()
    stored = store.point_fixes()
    last = 0 if stored is None else stored.agg(F.max("entry")).first()[0] or 0
    given = fixes.select("station_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    with_row_numbers(spark, given, "entry", last + 1).write.mode("overwrite").parquet(f"{store.root}/point_fixes/run={run}")
    _write_geometry(RegistryStore(spark, root, generations | {"point_fixes": run}), run)
    store.publish(run, "point_fixes", "geometry")
