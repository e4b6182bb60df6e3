"""Importing station positions that were surveyed on site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.functions.geo import SRID_NAD83, SRID_WGS84, parsed_point
from stationfold.plans.store import RegistryStore, add_point_fixes
from stationfold.session import materialize


def survey_outcomes(surveys: DataFrame, stations: DataFrame) -> DataFrame:
    """``surveys`` (station_id, srid, geom) plus x, y and what becomes of each: applied, or why it is unusable."""
    known = stations.select("station_id", F.lit(True).alias("known"))
    read = surveys.select("station_id", "srid", "geom", parsed_point(F.col("geom")).alias("point")).join(known, "station_id", "left")
    x, y = F.col("point.x"), F.col("point.y")
    outcome = (
        F.when(F.col("point").isNull(), "bad_text")
        .when(F.col("srid").isNull() | ~F.col("srid").isin(SRID_NAD83, SRID_WGS84), "bad_srid")
        .when(~x.between(-180, 180) | ~y.between(-90, 90), "out_of_range")
        .when(F.col("known").isNull(), "unknown_station")
        .otherwise("applied")
    )
    return read.select("station_id", "srid", "geom", x.alias("x"), y.alias("y"), outcome.alias("outcome"))


def import_surveyed_points(spark: SparkSession, surveys: DataFrame, root: str) -> DataFrame:
    """Move the points of stations in the store under ``root`` to their surveyed positions; returns all outcomes.

    Usable surveys become stored inputs of the store, so later loads and reparses
    keep them. The others are published as the table ``rejected`` of ``surveys``.
    """
    store = RegistryStore(spark, root)
    outcomes = materialize(spark, survey_outcomes(surveys, store.table("stations")), "survey-outcomes")
    store.publish_tables("surveys", {"rejected": outcomes.where("outcome != 'applied'")})
    applied = outcomes.where("outcome = 'applied'")
    add_point_fixes(spark, root, applied.select("station_id", F.col("y").alias("latitude"), F.col("x").alias("longitude")))
    return outcomes
