"""Table sets: wider station keys, and the registry as normalised tables."""

from pyspark.sql import functions as F

from stationfold.plans import catalog, migrations


def test_only_tables_with_narrow_keys_are_rewritten(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("narrow", "mixed", "wide")}
    rows = spark.range(1, 4).select(F.col("id").alias("station_id"), F.lit(1).alias("lanes"))
    narrow = rows.withColumn("station_id", F.col("station_id").cast("int"))
    narrow.write.parquet(paths["narrow"])
    narrow.write.parquet(paths["mixed"])
    rows.withColumn("station_id", F.col("station_id") + (1 << 40)).write.mode("append").parquet(paths["mixed"])
    rows.write.parquet(paths["wide"])
    told = {r["table_name"]: r for r in migrations.widen_station_ids(spark, paths, str(tmp_path / "new")).collect()}
    assert {name: (r["new_type"], r["n_rows"]) for name, r in told.items()} == {"narrow": ("bigint", 3), "mixed": ("bigint", 6), "wide": ("bigint", 3)}
    assert told["wide"]["path"] == paths["wide"] and told["narrow"]["old_type"] == "int"
    ids = sorted(r["station_id"] for r in spark.read.parquet(told["mixed"]["path"]).collect())
    assert ids == [1, 2, 3, *[(1 << 40) + i for i in (1, 2, 3)]]


def test_normalised_tables_hold_the_registry(spark, data_root):
    folder = str(data_root / "sf0.001")
    told = {r["table_name"]: r for r in catalog.write_normalised_registry(spark, folder).collect()}
    tables = {name: spark.read.parquet(r["path"]) for name, r in told.items()}
    assert len(tables) == 12 and all(t.count() == told[name]["n_rows"] for name, t in tables.items())
    joined = (
        tables["stations"].join(tables["station_points_4326"].withColumnRenamed("vds_id", "id"), "id")
        .join(tables["points_4326"], "gid").join(tables["geometry_ids"], "gid")
        .join(tables["station_districts"].withColumnRenamed("vds_id", "id"), "id")
        .join(tables["station_versions"].groupBy("id").agg(F.max("version").alias("version")), "id")
    )
    columns = ["id", "name", "cal_pm", "abs_pm", "geom", "version"]
    latest = catalog.latest_stations(spark, folder).select(*columns, F.col("district").alias("district_id"))
    assert sorted(map(str, joined.select(*columns, "district_id").collect())) == sorted(map(str, latest.collect()))
