"""Data-quality jobs: the integrity rules a database would enforce, as violation reports.

Parquet enforces no keys, so each rule is a job that returns the rows breaking
it; clean data yields none. Every check is an aggregate or an anti-join keyed by
the rule's own key, so it partitions like the data it checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.functions.geo import SRID_NAD83, SRID_WGS84, point_wkt
from stationfold.functions.text import key_text
from stationfold.operators.cascade import delete_cascade
from stationfold.operators.geometry import GEOMETRY_LINKS, geometry_tables
from stationfold.operators.rows import CAL_PM_MAX, DIR_MAX, NAME_MAX, TYPE_MAX
from stationfold.session import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(table_name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Key values of ``df`` occurring more than once, as (table_name, key_value, copies)."""
    return (
        df.groupBy(key_text(*[F.col(k) for k in key]).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "copies")
    )


def check_unique_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Duplicate key values across several tables, each given as ``name: (frame, key columns)``."""
    return _union([duplicate_keys(name, df, key) for name, (df, key) in tables.items()])


def orphan_ids(table_name: str, child: DataFrame, parents: DataFrame) -> DataFrame:
    """Station ids of ``child`` without a parent station, with their row counts.

    The child is counted per id first, so the anti-join sees one row per id.
    """
    counted = child.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(parents.select("station_id"), "station_id", "left_anti").select(
        F.lit(table_name).alias("table_name"), "station_id", "n_rows"
    )


def check_foreign_keys(children: dict[str, DataFrame], parents: DataFrame) -> DataFrame:
    """Orphaned station ids across several child tables."""
    return _union([orphan_ids(name, df, parents) for name, df in children.items()])


def _violations(table_name: str, df: DataFrame, rules: list[tuple[str, str, object]], version: str | None) -> DataFrame:
    """One row per (row, column, rule) broken, for rules given as (column, rule, predicate)."""
    checks = F.array(
        *[
            F.when(pred, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, pred in rules
        ]
    )
    ver = F.col(version) if version else F.lit(None).cast("date")
    return (
        df.select("station_id", ver.alias("version"), F.explode(F.array_compact(checks)).alias("v"))
        .select(F.lit(table_name).alias("table_name"), "station_id", "version", "v.column_name", "v.rule")
    )


def _too_long(col: str, limit: int) -> tuple[str, str, object]:
    return (col, "too_long", F.char_length(col) > limit)


def _not_null(col: str) -> tuple[str, str, object]:
    return (col, "not_null", F.col(col).isNull())


def check_required_fields(stations: DataFrame, versions: DataFrame, flat: DataFrame) -> DataFrame:
    """Missing required values and text over its stored length, in stations, versions and the flat table."""
    station_rules = [_not_null(c) for c in ["name", "cal_pm", "abs_pm", "district", "freeway_id", "vdstype"]] + [
        _too_long("name", NAME_MAX),
        _too_long("cal_pm", CAL_PM_MAX),
        _too_long("freeway_dir", DIR_MAX),
        _too_long("vdstype", TYPE_MAX),
    ]
    flat_rules = [
        _too_long("name", NAME_MAX),
        _too_long("cal_pm", CAL_PM_MAX),
        _too_long("freeway_dir", DIR_MAX),
    ]
    return _union(
        [
            _violations("stations", stations, station_rules, None),
            _violations("station_versions", versions, [_not_null("lanes")], "version"),
            _violations("flat_stations", flat, flat_rules, None),
        ]
    )


def check_geometry(points: DataFrame) -> DataFrame:
    """Points that are not two-dimensional points in their table's reference system."""
    x, y = F.col("x"), F.col("y")
    finite = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) != float("inf")) & (F.abs(y) != float("inf"))
    copies = points.groupBy("station_id", "srid").agg(F.count(F.lit(1)).alias("_copies"))
    checked = points.join(copies, ["station_id", "srid"])
    rules = [
        ("bad_srid", ~F.col("srid").isin(SRID_NAD83, SRID_WGS84) | F.col("srid").isNull()),
        ("not_2d", ~finite),
        ("out_of_range", finite & ((F.abs(x) > 180) | (F.abs(y) > 90))),
        ("wkt_mismatch", ~F.col("wkt").eqNullSafe(point_wkt(x, y))),
        ("duplicate_point", F.col("_copies") > 1),
    ]
    flags = F.array_compact(F.array(*[F.when(pred, F.lit(code)) for code, pred in rules]))
    return checked.select("station_id", "srid", F.explode(flags).alias("violation")).distinct()


def delete_with_dependents(
    spark: SparkSession,
    doomed: DataFrame,
    registry_links: dict[str, DataFrame],
    points: DataFrame,
    facts: dict[str, DataFrame],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete stations with their geometry and detector facts, unless registry links block it.

    ``doomed`` lists the station ids to delete. A station that any of
    ``registry_links`` (history or freeway) refers to is blocked and kept whole,
    its point links included, which are then named as well. Every other station
    goes with its geometry ids, the points and links of these, and its rows in each
    fact table. Returns a report, one row per requested id with ``blocked_by`` and
    the number of rows removed from each table, and all tables that are left.
    """
    ids = doomed.select("station_id").distinct()

    def referring(links: dict[str, DataFrame]) -> DataFrame:
        return _union(
            [df.select("station_id").distinct().join(ids, "station_id", "left_semi").withColumn("blocker", F.lit(name)) for name, df in links.items()]
        )

    blocking = referring(registry_links)
    linked = referring({"point": points}).join(blocking.select("station_id").distinct(), "station_id", "left_semi")
    blocked = blocking.unionByName(linked).groupBy("station_id").agg(F.array_sort(F.collect_set("blocker")).alias("blocked_by"))
    named = ids.join(blocked, "station_id", "left").select("station_id", F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"))
    report = materialize(spark, named, "deletions")
    deletable = report.where(F.size("blocked_by") == 0).select("station_id")
    tables = geometry_tables(points) | facts
    geometry = delete_cascade(tables, GEOMETRY_LINKS, "geometry_ids", "gid", points.join(deletable, "station_id", "left_semi"))
    kept = {name: d.kept for name, d in geometry.items()} | {name: df.join(deletable, "station_id", "left_anti") for name, df in facts.items()}
    removed_from = facts | {"points": points}
    counts = _union(
        [
            df.join(deletable, "station_id", "left_semi").groupBy("station_id").agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(name))
            for name, df in removed_from.items()
        ]
    )
    removed = counts.groupBy("station_id").pivot("source", list(removed_from)).agg(F.first("n"))
    return report.join(removed, "station_id", "left").select(
        "station_id",
        "blocked_by",
        (F.size("blocked_by") == 0).alias("deleted"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(f"{name}_removed") for name in removed_from],
    ), kept
