"""The corpus operators applied to whole stored tables: each function takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secrets,
    sharding,
    token_shards,
    url_filter,
    whitening,
)
from stationfold.session import work_dir
from stationfold.sources.tables import read_table

SHARDS = 8
# Verdict, and the domain and path it holds for.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _written(spans: Column, kind) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document training reads, and when, under the source weights 5, 2 and 1."""
    mixed = mixing.mix_sources(spark, read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "moments")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by its text; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in each document; the digest covers what formats find."""
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    found = personal_data.find_personal_data(spark, read_table(spark, tables_dir, "documents"))
    counts = [_count_of("formats", i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    spans = F.sort_array(F.concat("formats", "discovered"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written(F.col("formats"), lambda s: F.get(names, s["kind"])), 256).alias("base_sha256"),
        _written(spans, lambda s: F.get(names, s["kind"])).alias("spans"),
    )


def _count_of(spans: str, kind: int | str) -> Column:
    return F.size(F.filter(F.col(f"{spans}.kind"), lambda k: k == kind)).cast("long")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by url rules or by its host's place in the link graph."""
    return url_filter.judge_pages(spark, read_table(spark, tables_dir, "pages"), URL_RULES)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, SHARDS, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, also with other numbers and names, and the items they hold."""
    return decontamination.find_leaks(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in each document; the digest covers assignments, access keys and hex keys."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    common = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*common))
    return found.select(
        "doc_id",
        *[_count_of("secrets", k).alias(f"n_{k}") for k in common],
        F.sha2(_written(base, lambda s: s["kind"]), 256).alias("base_sha256"),
        _written(F.col("secrets"), lambda s: s["kind"]).alias("spans"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether they are usual for its language and source."""
    return quality.judge_quality(spark, read_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents each document belongs to, and the one that stays."""
    return near_duplicates.near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from compressed token shards.

    ``tokenizer`` is a tokenizer file; by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = work_dir(spark, "token-shards")
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_shards.write_token_shards(read_table(spark, tables_dir, "documents"), path, file)
    stored = token_shards.read_token_documents(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of each embedding, rounded to 64ths first so that all sums are exact."""
    entry = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = read_table(spark, tables_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    found = whitening.whiten(spark, vectors.select("vec_id", entry.alias("vector")), most_components=32)
    return found.select(
        "vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error"
    )
