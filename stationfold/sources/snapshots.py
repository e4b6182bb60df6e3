"""Snapshot files: discovery, dating, digests and the scan into typed rows.

The input is a binary file listing, one row per file with ``path``,
``modification_time``, ``length`` and ``content`` (the raw bytes), which is the
shape ``spark.read.format("binaryFile")`` returns for a directory tree
(:func:`read_snapshot_tree`). Each snapshot holds one district's station list on
one date; the date is only in the file name. Content is tab-delimited UTF-8 text
with one header line and 18 fields bound by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from stationfold.functions.text import SNAPSHOT_NAME_PATTERN, date_from_name, file_basename
from stationfold.sources import inflate

cloudpickle.register_pickle_by_value(inflate)

# The 18 snapshot fields in file order, with the Spark type each is read as.
SNAPSHOT_FIELDS = [
    ("station_id", "bigint"),
    ("fwy", "int"),
    ("dir", "string"),
    ("district", "int"),
    ("county", "int"),
    ("city", "int"),
    ("state_pm", "string"),
    ("abs_pm", "double"),
    ("latitude", "decimal(12,8)"),
    ("longitude", "decimal(12,8)"),
    ("length", "decimal(12,6)"),
    ("type", "string"),
    ("lanes", "int"),
    ("name", "string"),
    ("user_id_1", "string"),
    ("user_id_2", "string"),
    ("user_id_3", "string"),
    ("user_id_4", "string"),
]

SCAN_COLUMNS = ["file_path", "line_no", "version"] + [name for name, _ in SNAPSHOT_FIELDS]


def read_snapshot_tree(spark: SparkSession, root: str) -> DataFrame:
    """Binary listing of every file under ``root``, recursively."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modification_time", "length", "content")
    )


def discover_files(files: DataFrame, pattern: str = SNAPSHOT_NAME_PATTERN) -> DataFrame:
    """Files whose full path contains a match of ``pattern`` (unanchored, case-sensitive).

    ``matched_date`` is the first ``YYYY_MM_DD`` of the base name when it is a valid
    date. Nothing is deduplicated.
    """
    return files.where(F.col("path").rlike(pattern)).select(
        "path", date_from_name(file_basename(F.col("path"))).alias("matched_date")
    )


def snapshot_file_dates(files: DataFrame, pattern: str = SNAPSHOT_NAME_PATTERN) -> DataFrame:
    """Date each matched file from its base name, and from its full path as older loaders did."""
    path = F.col("path")
    basename = file_basename(path)
    version = date_from_name(basename)
    return files.where(path.rlike(pattern)).select(
        "path",
        basename.alias("basename"),
        version.alias("version"),
        date_from_name(path).alias("path_version"),
        version.isNotNull().alias("accepted"),
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add ``digest``, the lower-case hex MD5 of the content exactly as stored."""
    return files.withColumn("digest", F.md5(F.col("content")))


def file_digests(files: DataFrame) -> DataFrame:
    """Every file with its digest, the smallest path sharing it and the number of copies."""
    digested = with_digest(files).select("path", "digest")
    copies = digested.groupBy("digest").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
    return digested.join(copies, "digest").select("path", "digest", "first_path", "copies")


def snapshot_candidates(files: DataFrame, pattern: str = SNAPSHOT_NAME_PATTERN) -> DataFrame:
    """Matched files with a valid date in the base name, one per distinct content.

    Among byte-identical files only the smallest path (byte order) is kept, so a
    copy under another date adds nothing. Adds ``digest`` and ``version``.
    """
    path = F.col("path")
    dated = with_digest(files.where(path.rlike(pattern))).withColumn(
        "version", date_from_name(file_basename(path))
    ).where(F.col("version").isNotNull())
    first = dated.groupBy("digest").agg(F.min("path").alias("path"))
    return dated.join(first, ["digest", "path"], "left_semi")


_gunzip = pandas_udf(inflate.gunzip_where_gz, BinaryType())


def decoded_text(path: Column, content: Column) -> Column:
    """File content as text, gunzipped when the path ends in ``.gz``."""
    return _gunzip(path, content).cast("string")


def _field(fields: Column, index: int, spark_type: str) -> Column:
    raw = F.nullif(F.get(fields, index), F.lit(""))
    return raw if spark_type == "string" else raw.try_cast(spark_type)


def scan_snapshots(candidates: DataFrame) -> DataFrame:
    """Typed rows of snapshot files: one per non-empty data line.

    Text is split at LF with one trailing CR dropped; line 1 (the header) and empty
    lines are skipped. ``line_no`` is 1-based with the header as 1. Fields bind by
    position: missing ones are NULL, extra ones ignored, empty ones NULL. Text
    fields are kept exactly; numeric fields that do not parse are NULL.
    """
    # Only gzipped files pass through the Python helper; plain files stay in the JVM.
    path = F.col("path")
    plain = candidates.where(~path.endswith(".gz")).select("path", "version", F.col("content").cast("string").alias("text"))
    packed = candidates.where(path.endswith(".gz")).select("path", "version", decoded_text(path, F.col("content")).alias("text"))
    lines = plain.unionByName(packed).select(
        F.col("path").alias("file_path"),
        "version",
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "raw_line"),
    )
    lines = lines.select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "version",
        F.regexp_replace("raw_line", r"\r\z", "").alias("line"),
    ).where((F.col("line_no") > 1) & (F.col("line") != ""))
    # Exploding a single array keeps the split apart, so it runs once a line and not once a field.
    lines = lines.select("file_path", "line_no", "version", F.explode(F.array(F.split(F.col("line"), "\t", -1))).alias("fields"))
    return lines.select(
        "file_path",
        "line_no",
        "version",
        *[_field(F.col("fields"), i, t).alias(name) for i, (name, t) in enumerate(SNAPSHOT_FIELDS)],
    )
