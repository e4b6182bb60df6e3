"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.75; groups are closed over links. Steps:

1. One pass over the texts gives each document a digest of its words, its number
   of shingles, a MinHash signature and the keys of the signature's bands.
   Documents with the same words form a class, and only its smallest id goes on.
2. Documents that share a band key are candidates. Each is paired with the
   smallest id under the key, never with all others.
3. Signatures of a pair are compared batch by batch. The pair is dropped as soon
   as the posterior chance of reaching the similarity falls below ``MISS``.
4. Shingle sets of the surviving pairs decide exactly.
5. Groups found so far collapse. Where a key still holds several groups, another
   document of the key meets those of other groups, and so on while groups merge.
   At the end, the documents outside a key's largest group are compared in blocks
   with all under the key, so a link between any two of them is found as well. The
   blocks also hold shingle sets (samples of very large ones), so that many similar
   documents just below the similarity leave no pairs behind.

With 32 bands of 5 values, a pair at exactly 0.75 shares no band with a chance of
0.0002, at 0.8 with one in 300,000.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.llm.shingles import mixed, normalized, shingle_hashes
from stationfold.operators.components import connected_components
from stationfold.session import discard, materialize

SIMILARITY = 0.75
BANDS, PER_BAND = 32, 5
BATCH = 32
MISS = 1e-5
# New centres are drawn while at least this share of their pairs are links.
MERGING_SHARE = 0.01
# Documents per block when those still apart are compared with all under their key.
BLOCK = 256
# Larger shingle sets are halved, by their hashes, until they hold about this many at most for a comparison in blocks.
SAMPLE = 1024
# Ids up to this many (about 50 MB as a hash table) are sent to every task to pick their texts.
MOST_SENT_IDS = 1_000_000

_HASHES = BANDS * PER_BAND
# Largest hash in a sample of each level.
_LIMITS = np.array([(1 << (64 - level)) - 1 for level in range(40)], np.uint64)
_KEYS = mixed(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64))
_XOR, _TIMES = _KEYS[:_HASHES], _KEYS[_HASHES:] | np.uint64(1)
_BAND_TIMES = mixed(np.arange(1001, 1001 + PER_BAND, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[i : i + 2048, None] ^ _XOR) * _TIMES).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ."""
    mixed_bands = mixed(mixed(least).reshape(BANDS, PER_BAND) * _BAND_TIMES).sum(axis=1, dtype=np.uint64)
    return mixed(mixed_bands + np.arange(BANDS, dtype=np.uint64))


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = normalized(text)
            if not words:
                rows.append((0, None, None, None))
                continue
            shingles = shingle_hashes(words)
            least = signature(shingles)
            rows.append(
                (
                    len(shingles),
                    hashlib.blake2b(words, digest_size=16).digest(),
                    mixed(least).astype(np.uint16).tobytes(),
                    band_keys(least).view(np.int64),
                )
            )
        out = pd.DataFrame(rows, columns=["n_shingles", "same", "signature", "bands"])
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_hashes(normalized(text)).view(np.int64) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})


def sampling_level(n_shingles: int) -> int:
    """How often a set of this size is halved for its sample; 0 for a whole set."""
    return max(0, math.ceil(math.log2(max(1, n_shingles) / SAMPLE)))


def sample(shingles: np.ndarray) -> np.ndarray:
    """The sorted shingles whose hashes lie below the limit of the set's level."""
    return shingles[: np.searchsorted(shingles, _LIMITS[sampling_level(len(shingles))], side="right")]


def _samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [sample(shingle_hashes(normalized(text))).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "sample": sets})


@lru_cache(maxsize=None)
def fewest_common(union: int) -> int:
    """The fewest common values at which two samples with this many values together can come from similar enough sets.

    The posterior bound of :func:`fewest_matches`, with ``union`` draws.
    """
    n, total, m = union + 1, 0.0, -1
    while total < MISS:
        m += 1
        choices = math.lgamma(n + 1) - math.lgamma(m + 1) - math.lgamma(n - m + 1)
        total += math.exp(choices + m * math.log(SIMILARITY) + (n - m) * math.log(1 - SIMILARITY))
    return m


def fewest_matches(similarity: float = SIMILARITY, miss: float = MISS) -> list[int]:
    """For each batch end n, the fewest equal values at which a pair stays in.

    Under a uniform prior, the chance that the similarity is at least s after m
    of n equal values is the chance of at most m successes in n + 1 trials of s.
    """
    least = []
    for n in range(BATCH, _HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def promising(left: bytes, right: bytes, least: list[int]) -> bool:
    """Whether a pair of signatures survives every batch."""
    a, b = np.frombuffer(left, np.uint16), np.frombuffer(right, np.uint16)
    equal = 0
    for i, needed in enumerate(least):
        equal += int((a[i * BATCH : (i + 1) * BATCH] == b[i * BATCH : (i + 1) * BATCH]).sum())
        if equal < needed:
            return False
    return True


def _of(table: DataFrame, column: str, value: str) -> DataFrame:
    return table.select(F.col("doc_id").alias(column), F.col(value).alias(f"{value}_{column}"))


def _surviving(signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures survive every batch."""
    least = fewest_matches()

    @F.pandas_udf("boolean")
    def survives(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([promising(x, y, least) for x, y in zip(left, right, strict=True)], dtype=bool)

    compared = pairs.join(_of(signatures, "b", "signature"), "b").join(_of(signatures, "a", "signature"), "a")
    return compared.where(survives("signature_a", "signature_b")).select("a", "b")


def surviving_in_blocks(left: list[bytes], right: list[bytes], least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs between two lists of signatures that survive every batch."""
    a, b = [np.frombuffer(b"".join(x), np.uint16).reshape(len(x), _HASHES) for x in (left, right)]
    i, j = np.indices((len(a), len(b))).reshape(2, -1)
    equal = np.zeros(len(i), np.int64)
    for n, needed in enumerate(least):
        some = slice(n * BATCH, (n + 1) * BATCH)
        equal += (a[i, some] == b[j, some]).sum(axis=1)
        stay = equal >= needed
        i, j, equal = i[stay], j[stay], equal[stay]
    return i, j


def common_values(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each array of ``left`` shares with each of ``right``; values of one array are distinct."""
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(v) for v in x])) for x in (left, right)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), width):
        columns = shared[start : start + width]
        held = []
        for (values, owners), side in zip(sides, (left, right), strict=True):
            at = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
            found = columns[at] == values
            matrix = np.zeros((len(side), len(columns)), np.float32)
            matrix[owners[found], at[found]] = 1
            held.append(matrix)
        common += held[0] @ held[1].T
    return common.astype(np.int64)


def similar_samples(left: list[dict], right: list[dict], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs (left[i], right[j]) may reach the similarity by their samples; whole sets decide exactly."""
    samples = [[np.frombuffer(x["sample"], np.uint64) for x in side] for side in (left, right)]
    levels = [np.array([sampling_level(x["n_shingles"]) for x in side]) for side in (left, right)]
    # Samples of different levels are compared below the lower limit.
    level = np.maximum(levels[0][i], levels[1][j])
    within = [np.array([np.searchsorted(v, _LIMITS, side="right") for v in side]) for side in samples]
    common = common_values(*samples)[i, j]
    union = within[0][i, level] + within[1][j, level] - common
    exact = 100 * common >= round(100 * SIMILARITY) * union
    return np.where(level == 0, exact, common >= np.array([fewest_common(int(n)) for n in union], np.int64))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id in the written table ``ids``."""
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids, "doc_id", "left_semi")


def _links(spark: SparkSession, docs: DataFrame, survivors: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity, as (src, dst); ``survivors`` holds each pair once.

    Nothing groups the rows after these joins, so Spark may split the many pairs of one document over tasks.
    """
    survivors = materialize(spark, survivors, "survivors")
    ids = materialize(spark, survivors.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "survivor-ids")
    sets = materialize(spark, _texts_of(docs, ids).mapInPandas(_shingle_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    both = survivors.join(_of(sets, "b", "shingles"), "b").join(_of(sets, "a", "shingles"), "a")
    common = both.select(
        "a",
        "b",
        F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long").alias("common"),
        (F.size("shingles_a") + F.size("shingles_b")).cast("long").alias("total"),
    )
    reached = 100 * F.col("common") >= round(100 * SIMILARITY) * (F.col("total") - F.col("common"))
    links = materialize(spark, common.where(reached).select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")
    discard(spark, sets)
    return links


def _open_keys(spark: SparkSession, shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of band keys that still hold several groups: key, doc_id, centre, label, and whether outside the key's largest group."""
    known = labels.select(F.col("vertex").alias("doc_id"), "label")
    grouped = shared.join(known, "doc_id", "left").select("key", "doc_id", "centre", F.coalesce("label", "doc_id").alias("label"))
    sizes = grouped.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("key").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("rows")
    )
    split = largest.where("groups > 1").select("key", "largest", "rows")
    open_rows = grouped.join(split, "key").withColumn("outside", F.col("label") != F.col("largest")).drop("largest")
    return materialize(spark, open_rows, "open-keys")


def _pairs_with_new_centres(open_rows: DataFrame, turn: int) -> DataFrame:
    """One pseudo-random document of each key, another one in each turn, with the key's documents of other groups."""
    drawn = F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("draw"), F.col("doc_id").alias("id"), F.col("label").alias("of"))
    centres = open_rows.groupBy("key").agg(F.min(drawn).alias("c")).select("key", "c.id", "c.of")
    return _ordered(open_rows.join(centres, "key").where("label != of"))


def _surviving_left(spark: SparkSession, docs: DataFrame, open_rows: DataFrame, signatures: DataFrame) -> DataFrame:
    """Surviving pairs (a, b) under a key that are in different groups, each with one end outside the key's largest group.

    The documents outside are compared with all of the key in blocks, first by signature, then by
    shingles, so only pairs that are linked, or can't be told from linked ones, become rows.
    """
    least = fewest_matches()
    ids = materialize(spark, open_rows.select("doc_id").distinct(), "open-ids")
    samples = materialize(spark, _texts_of(docs, ids).mapInPandas(_samples, "doc_id long, sample binary"), "samples")
    signed = open_rows.join(signatures.join(samples, "doc_id"), "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("rows") / BLOCK)))

    def blocks(rows: DataFrame, side: str) -> DataFrame:
        lists = [F.sort_array(F.collect_list(F.struct("doc_id", "label", "n_shingles", "signature", "sample"))).alias(side)]
        return rows.groupBy("key", "block").agg(*lists).drop("block")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for outside, whole in zip(batch["outside"], batch["whole"], strict=True):
                i, j = surviving_in_blocks([x["signature"] for x in outside], [x["signature"] for x in whole], least)
                labels = [np.array([x["label"] for x in side]) for side in (outside, whole)]
                apart = labels[0][i] != labels[1][j]
                i, j = i[apart], j[apart]
                if len(i):
                    similar = similar_samples(outside, whole, i, j)
                    i, j = i[similar], j[similar]
                ids = [sorted((outside[x]["doc_id"], whole[y]["doc_id"])) for x, y in zip(i, j, strict=True)]
                yield pd.DataFrame(ids, columns=["a", "b"], dtype="int64")

    pairs = blocks(signed.where("outside"), "outside").join(blocks(signed, "whole"), "key")
    return pairs.mapInPandas(compare, "a long, b long").distinct()


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "doc_id").alias("a"), F.greatest("id", "doc_id").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id in the document's group, ``kept`` marks
    that document. NULL and blank texts have no shingles and are linked with
    nothing. Rows without an id are kept and have no group. Rows that repeat an
    id are each judged by their own text. Other columns of ``docs`` are ignored.
    An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    profiles = materialize(
        spark,
        docs.mapInPandas(_profiles, "doc_id long, n_shingles long, same binary, signature binary, bands array<long>"),
        "profiles",
    )
    copies = profiles.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n"))
    copies = materialize(spark, copies.where("n > 1").select("same", "first"), "copies")
    members = profiles.join(copies, "same", "left").select("doc_id", "n_shingles", "signature", "bands", F.coalesce("first", "doc_id").alias("first"))
    is_first = F.col("doc_id") == F.col("first")
    members = materialize(
        spark, members.withColumns({c: F.when(is_first, F.col(c)) for c in ("signature", "bands")}), "members"
    )
    discard(spark, profiles)

    keyed = members.where("bands is not null").select("doc_id", F.explode("bands").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("last > centre")
    centres = materialize(spark, centres.select("key", "centre"), "band-centres")
    shared = materialize(spark, keyed.join(centres, "key"), "shared-bands")
    signatures = members.where("signature is not null").select("doc_id", "n_shingles", "signature")
    near = shared.where("doc_id > centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _links(spark, docs, _surviving(signatures, near))
    labels = materialize(spark, connected_components(spark, links), "groups")
    turn, merging = 0, True
    while not (open_rows := _open_keys(spark, shared, labels)).isEmpty():
        if merging:
            pairs = materialize(spark, _pairs_with_new_centres(open_rows, turn), "further-pairs")
            more = _links(spark, docs, _surviving(signatures, pairs))
            last, merging = False, more.count() >= MERGING_SHARE * pairs.count()
        else:
            more, last = _links(spark, docs, _surviving_left(spark, docs, open_rows, signatures)), True
        if not more.isEmpty():
            # Groups stand for their links: each document with its group's smallest id.
            joined = labels.select(F.col("vertex").alias("src"), F.col("label").alias("dst")).unionByName(more)
            labels = materialize(spark, connected_components(spark, joined), "groups")
        if last:
            break
        turn += 1
    found = members.select("doc_id", "n_shingles", "first").join(labels.select(F.col("vertex").alias("first"), "label"), "first", "left")
    component = F.coalesce("label", "first")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the document with the smallest id of each group stays.

    All columns stay as they are. Of rows that repeat a removed id all go.
    """
    removed = materialize(spark, near_duplicates(spark, docs).where("not kept").select("doc_id").distinct(), "removed-ids")
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
