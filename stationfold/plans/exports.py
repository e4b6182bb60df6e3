"""Readings handed out as files: one for each station and calendar year, in order of time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.functions.lanes import COUNT_COLUMNS, total_volume
from stationfold.plans.store import RegistryStore
from stationfold.session import local_path, materialize

HELD_SCHEMA = "station_id bigint, obs_year int, n_readings bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, volume bigint"

# Rows that a task gathers before it adds them to the file it is writing.
ROW_GROUP = 1 << 17


def write_station_years(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Write ``readings`` to one file per station and year in the store under ``root``; returns what each file holds.

    The files keep all columns. They replace those of an earlier run for readers of
    the store (table ``readings`` of ``station_years``), once all are written. A task
    writes its files one after another from sorted rows, so it holds none in memory.

    In local and mounted folders, Spark's own writer starts a process for each file and
    folder it makes, to set permissions. There the tasks write the files with Arrow.
    """
    store = RegistryStore(spark, root)
    generation = store.next_generation()
    path = f"{store.root}/station_years/readings/gen={generation}"
    folder = local_path(spark, path)
    placed = readings.withColumn("in_station", F.col("station_id")).withColumn("in_year", F.year("ts"))
    ordered = placed.repartition("in_station", "in_year").sortWithinPartitions("in_station", "in_year", "ts")
    if folder:
        held = materialize(spark, ordered.mapInArrow(_file_writer(folder), HELD_SCHEMA), "station-years")
    else:
        ordered.write.partitionBy("in_station", "in_year").option("maxRecordsPerFile", 0).parquet(path)
        held = _held(spark.read.schema(readings.schema).parquet(path))
    store.publish(generation, "station_years")
    return held


def _held(written: DataFrame) -> DataFrame:
    """What each of the files that ``written`` reads holds."""
    return written.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("station_id").alias("station_id"),
        F.year(F.min("ts")).alias("obs_year"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(total_volume()).alias("volume"),
    ).drop("file")


def _file_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: write its sorted rows to files under ``folder``, read each file back and tell what it holds.

    A file gets its name once it is whole. A task that runs again replaces its files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        import pyarrow.parquet as pq

        def finish() -> pa.RecordBatch:
            add()
            writer.close()
            os.replace(unfinished, f"{os.path.dirname(unfinished)}/readings.parquet")
            return _file_holds(f"{os.path.dirname(unfinished)}/readings.parquet", key[1])

        def add() -> None:
            if gathered:
                writer.write_table(pa.Table.from_batches(gathered), ROW_GROUP)
                gathered.clear()

        key, gathered, writer, unfinished = None, [], None, ""
        for batch in batches:
            rows = batch.drop_columns(["in_station", "in_year"])
            for start, stop, found in _stretches(batch):
                if found != key:
                    if writer:
                        yield finish()
                    key = found
                    station, year = ("__HIVE_DEFAULT_PARTITION__" if k is None else k for k in key)
                    os.makedirs(f"{folder}/in_station={station}/in_year={year}", exist_ok=True)
                    unfinished = f"{folder}/in_station={station}/in_year={year}/_{uuid.uuid4().hex}"
                    writer = pq.ParquetWriter(unfinished, rows.schema, compression="snappy")
                gathered.append(rows.slice(start, stop - start))
                if sum(map(len, gathered)) >= ROW_GROUP:
                    add()
        if writer:
            yield finish()

    return write


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple]]:
    """First row, end and (station, year) of each stretch of rows that go into one file."""
    import numpy as np

    changes = np.zeros(max(len(batch) - 1, 0), bool)
    for column in (batch["in_station"], batch["in_year"]):
        for values in (column.fill_null(0), column.is_null()):
            values = values.to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
    starts = [0, *(np.flatnonzero(changes) + 1).tolist()] if len(batch) else []
    for start, stop in zip(starts, [*starts[1:], len(batch)], strict=False):
        yield start, stop, (batch["in_station"][start].as_py(), batch["in_year"][start].as_py())


def _file_holds(path: str, year: int | None) -> pa.RecordBatch:
    """One row on the file at ``path``, from reading it a row group at a time."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    n, volume, first, last, station = 0, 0, None, None, None
    with pq.ParquetFile(path) as file:
        for group in range(file.num_row_groups):
            rows = file.read_row_group(group, columns=["station_id", "ts", *COUNT_COLUMNS], use_threads=False)
            times = pc.min_max(rows["ts"]).as_py()
            first = min((t for t in (first, times["min"]) if t is not None), default=None)
            last = max((t for t in (last, times["max"]) if t is not None), default=None)
            station, n = rows["station_id"][0].as_py(), n + len(rows)
            volume += sum(pc.sum(rows[c]).as_py() or 0 for c in COUNT_COLUMNS)
    types = [pa.int64(), pa.int32(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"), pa.int64()]
    names = ["station_id", "obs_year", "n_readings", "first_ts", "last_ts", "volume"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([station, year, n, first, last, volume], types, strict=True)], names)
