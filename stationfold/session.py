"""Session helpers: a tuned local session and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders written by materialize() in this process, by the id of the table that reads them.
_WRITTEN: dict[int, tuple[weakref.ref, str]] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stationfold") -> SparkSession:
    """Session with adaptive execution on; used by tests and the command line."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for a local session that has none.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    A cluster session without one is refused: executors do not share the driver's
    temporary folder, so written rows would be lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stationfold-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for one run of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as Python's own file functions take it, if it is in a local or mounted folder."""
    fs, hadoop_path = _file_system(spark, path)
    return hadoop_path.toUri().getPath() if fs.getScheme() == "file" else None


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the shared checkpoint folder and read it back.

    Used where many branches of one plan derive from the same expensive input:
    the input is computed once, lineage is cut, and a lost executor only costs a
    re-read of the written files. The folder is removed when the session's
    process ends, or earlier with :func:`discard`.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    fs, hadoop_path = _file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[id(table)] = (weakref.ref(table, lambda _, key=id(table): _WRITTEN.pop(key, None)), path)
    return table


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Remove the files of a table that :func:`materialize` returned and no later step reads."""
    _, path = _WRITTEN.pop(id(table))
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to a number of tasks that grows with its rows.

    Grouping by these and further keys then takes place within the tasks, so none
    gathers the groups of a whole input split before it sends them on. Up to 200
    tasks, Spark also sends rows without holding them in memory to sort them.
    """
    rows = df.count()
    return df.repartition(max(min(rows // 50_000 + 1, 200), rows // 2_000_000), *keys)


def with_row_numbers(spark: SparkSession, df: DataFrame, name: str, first: int = 0) -> DataFrame:
    """``df`` plus a column of successive numbers from ``first``, without sorting or gathering its rows.

    Tasks number their own rows; only the number of rows of each task is then summed.
    """
    own = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = materialize(spark, df.select("*", F.spark_partition_id().alias("_task"), own.alias("_row")), "numbered-rows")
    offsets, total = [F.lit(-1), F.lit(0)], first
    for task, rows in sorted(dealt.groupBy("_task").count().collect()):
        offsets += [F.lit(task), F.lit(total)]
        total += rows
    number = F.element_at(F.create_map(*offsets), F.col("_task")) + F.col("_row")
    return dealt.select(*df.columns, number.cast("bigint").alias(name))
