"""Table-set jobs: the normalised twelve-table layout of older stores, and widening station keys.

Both write complete table sets into a target folder and return a small summary
read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StructField, StructType

from stationfold.functions.geo import SRID_NAD83, SRID_WGS84


def normalised_tables(
    stations: DataFrame,
    versions: DataFrame,
    districts: DataFrame,
    freeways: DataFrame,
    types: DataFrame,
    freeway_dim: DataFrame,
    type_codes: DataFrame,
    points: DataFrame,
) -> dict[str, DataFrame]:
    """The registry projected to the normalised layout: entity, history, 1:1 links, dimensions and points."""
    def pts(srid: int) -> DataFrame:
        return points.where(F.col("srid") == srid)

    return {
        "stations": stations.select(
            F.col("station_id").alias("id"), "name", "cal_pm", "abs_pm", "latitude", "longitude"
        ),
        "station_versions": versions.select(F.col("station_id").alias("id"), "lanes", "segment_length", "version"),
        "station_districts": districts.select(F.col("station_id").alias("vds_id"), F.col("district").alias("district_id")),
        "station_freeways": freeways.select(F.col("station_id").alias("vds_id"), "freeway_id", "freeway_dir"),
        "station_types": types.select(F.col("station_id").alias("vds_id"), F.col("vdstype").alias("type_id")),
        "freeways": freeway_dim.select(F.col("freeway_id").alias("id"), "name"),
        "type_codes": type_codes.select("id", "description"),
        "geometry_ids": points.select("gid"),
        "points_4269": pts(SRID_NAD83).select("gid", F.col("wkt").alias("geom")),
        "points_4326": pts(SRID_WGS84).select("gid", F.col("wkt").alias("geom")),
        "station_points_4269": pts(SRID_NAD83).select("gid", F.col("station_id").alias("vds_id")),
        "station_points_4326": pts(SRID_WGS84).select("gid", F.col("station_id").alias("vds_id")),
    }


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table under ``root`` and return (table_name, n_rows, path) read back from the files."""
    root = root.rstrip("/")
    summaries = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(path).alias("path")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), summaries)


_NARROW_INTS = (IntegerType, ShortType)


def widened_schema(schema: StructType, key_columns: tuple[str, ...]) -> StructType:
    """``schema`` with every narrow integer key column widened to 64 bits."""
    return StructType(
        [
            StructField(f.name, LongType(), f.nullable)
            if f.name in key_columns and isinstance(f.dataType, _NARROW_INTS)
            else f
            for f in schema.fields
        ]
    )


def _has_narrow_keys(spark: SparkSession, path: str, key_columns: tuple[str, ...]) -> bool:
    """Whether any file of a table has a key column below 64 bits."""
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError:  # files differ in the width of a column
        return True
    return schema != widened_schema(schema, key_columns)


def widen_station_ids(
    spark: SparkSession,
    sources: dict[str, str],
    target_root: str,
    key_columns: tuple[str, ...] = ("station_id", "vds_id", "id"),
) -> DataFrame:
    """Rewrite each source table that has narrower station keys with 64-bit ones under ``target_root``.

    Such a table is read with an explicit schema whose key columns are 64-bit, so
    files that mix both widths read in one pass. Tables with 64-bit keys stay where
    they are. Returns one row per table and key column with its types before and
    after, the row count, and where the table is now.
    """
    rows = []
    for name, path in sources.items():
        found = spark.read.parquet(path)
        now = path
        if _has_narrow_keys(spark, path, key_columns):
            now = f"{target_root.rstrip('/')}/{name}"
            spark.read.schema(widened_schema(found.schema, key_columns)).parquet(path).write.parquet(now)
        table = spark.read.parquet(now)
        for field in found.schema.fields:
            if field.name in key_columns:
                rows.append(
                    table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                        F.lit(name).alias("table_name"),
                        F.lit(field.name).alias("column_name"),
                        F.lit(field.dataType.simpleString()).alias("old_type"),
                        F.lit(table.schema[field.name].dataType.simpleString()).alias("new_type"),
                        "n_rows",
                        F.lit(now).alias("path"),
                    )
                )
    return reduce(lambda a, b: a.unionByName(b), rows)
