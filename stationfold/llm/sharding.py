"""Reproducible shuffling and sharding by a permutation of row numbers.

Rows get global numbers that depend on their content alone. A Feistel network
with cycle walking permutes the numbers, and the permuted number gives the shard
and the slot in it, so any row's place can be computed without sorting the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationfold.llm.text import bucket_count, numbered, with_place

ROUNDS = 6
# Walks longer than this do not occur: tables of up to 4096 rows leave the
# domain at most 63 times, and for larger ones each step leaves it with a
# probability under 1/64.
LONGEST_WALK = 64


def permuted(number: Column, rows: int, seed: int | Column) -> Column:
    """``number`` (0 to ``rows`` - 1) under a permutation of that range chosen by ``seed``.

    The number is split over two mixed radices a * b, just above ``rows``.
    Rounds add a keyed hash of one half to the other; results outside the range
    are permuted again until they fall inside.
    """
    a = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    b = max(1, -(-rows // a))

    def keyed(half: Column, i: Column, radix: int) -> Column:
        return F.pmod(F.xxhash64(half, i, F.lit(seed)), F.lit(radix))

    def one_round(halves: Column, i: Column) -> Column:
        left, right = halves["left"], halves["right"]
        new_left = F.when(i % 2 == 0, F.pmod(left + keyed(right, i, a), F.lit(a))).otherwise(left)
        new_right = F.when(i % 2 == 1, F.pmod(right + keyed(left, i, b), F.lit(b))).otherwise(right)
        return F.struct(new_left.alias("left"), new_right.alias("right"))

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / b).cast("long").alias("left"), F.pmod(x, F.lit(b)).cast("long").alias("right"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round, lambda h: h["left"] * b + h["right"])

    walk = F.sequence(F.lit(1), F.lit(LONGEST_WALK))
    found = F.aggregate(walk, once(number), lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(found < rows, found).otherwise(F.raise_error(F.lit("permutation walk did not end")))


def assign_shards(rows: DataFrame, shards: int, order: list[str], seed: int = 29) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard).

    Shard row counts differ by one at most. ``order`` names the columns that
    identify a row; rows equal in all of them may swap places. Columns of
    ``rows`` named ``shard`` or ``slot`` are replaced. NULLs are ordinary values.
    """
    total = rows.count()
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*kept).alias("row"), *[F.col(c).alias(f"key_{i}") for i, c in enumerate(order)])
    placed = numbered(packed, [], [f"key_{i}" for i in range(len(order))], bucket_count(F.lit(total)), seed)
    place = placed.select("row", permuted(F.col("row_number"), total, seed).alias("place"))
    return place.select("row.*", F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))


def assign_shards_in_order(spark: SparkSession, rows: DataFrame, shards: int, windows: int = 64, seed: int = 29) -> DataFrame:
    """Like :func:`assign_shards`, but slots follow the order in which ``rows`` are stored.

    The table is cut into ``windows`` successive parts, and rows are shuffled only
    within each of these. So all shards, read side by side from their first slot,
    go through the table from start to end. Row numbers come from the number of
    rows in each file, without sorting.
    """
    kept = [F.col(f"row.{c}").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    placed = with_place(spark, rows)
    files = placed.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per file.
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    total = placed.count()
    size = max(1, -(-total // windows))
    last = max(total - 1, 0) // size
    number = F.col("before") + F.col("index")
    cut = placed.join(files, "file").select(F.struct(*kept).alias("row"), F.floor(number / size).alias("window"), (number % size).alias("at"))
    key = F.col("window") + seed
    moved = F.when(F.col("window") < last, permuted(F.col("at"), size, key)).otherwise(permuted(F.col("at"), total - last * size, key))
    place = cut.select("row", (F.col("window") * size + moved).alias("place"))
    return place.select("row.*", F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))
