"""The older flat station table, brought up to date from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that the registry may know better, with their types.
REFRESHED = {
    "name": "string", "freeway_dir": "string", "lanes": "int", "length": "decimal(12,6)", "cal_pm": "string", "abs_pm": "double",
    "latitude": "decimal(12,8)", "longitude": "decimal(12,8)",
}


def refreshed_flat_stations(flat: DataFrame, stations: DataFrame, versions: DataFrame) -> DataFrame:
    """The flat table with the registry's values, and what changed: added, updated, unchanged or unknown to the registry.

    Lanes and length are those of a station's last version. Where the registry has
    no value the flat table's stays. Running it on its own result changes nothing.
    """
    last = versions.groupBy("station_id").agg(F.max_by(F.struct("lanes", F.col("segment_length").alias("length")), "version").alias("v"))
    known = stations.join(last.select("station_id", "v.*"), "station_id").select(
        "station_id", F.struct(*REFRESHED).alias("new"), F.col("last_version")
    )
    held = flat.select("station_id", F.struct(*REFRESHED, "last_modified").alias("old"))
    both = known.join(held, "station_id", "full")
    values = {c: F.coalesce(F.col(f"new.{c}"), F.col(f"old.{c}")).cast(kind) for c, kind in REFRESHED.items()}
    same = F.lit(True)
    for column, value in values.items():
        same &= value.eqNullSafe(F.col(f"old.{column}"))
    change = F.when(F.col("new").isNull(), "unknown").when(F.col("old").isNull(), "added").when(same, "unchanged").otherwise("updated")
    modified = F.when(change.isin("added", "updated"), F.col("last_version")).otherwise(F.col("old.last_modified"))
    return both.select("station_id", *[v.alias(c) for c, v in values.items()], modified.alias("last_modified"), change.alias("change"))
