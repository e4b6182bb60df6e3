"""The corpus pipeline: from raw documents to shuffled shards for training.

Stages run in order, each on the documents that the one before kept. Every stage
takes (spark, docs, tables_dir) and returns a DataFrame; its result is written as
Parquet and read again, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationfold.llm import decontamination, language, mixing, near_duplicates, sharding
from stationfold.session import materialize
from stationfold.sources.tables import read_table

SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without readable text in a known language; labels of the documents themselves teach the model."""
    return language.in_known_language(docs, language.train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the stored benchmark."""
    return decontamination.without_leaks(spark, docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights, in reading order."""
    return mixing.mixed_documents(spark, docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into shards of equal row counts, shuffled but still in reading order as a whole."""
    return sharding.assign_shards_in_order(spark, docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
