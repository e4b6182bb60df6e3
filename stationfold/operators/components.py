"""Connected components of a graph given as an edge DataFrame.

Alternating star contraction: a large-star step links every larger neighbour of
a vertex to the smallest vertex around it, a small-star step does the same for
its smaller neighbours. The edge set shrinks to one star per component, centred
on the component's smallest id, in a number of rounds that grows with the
logarithm of the longest chain. The loop ends when a round changes nothing, so
there is no limit on chain length. Each round's edges are written to the shared
checkpoint folder, so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import discard, materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """(u, m): the smallest of each vertex and its neighbours.

    The key passes through an expression so that the join on it shuffles both
    sides itself; only then can adaptive execution split a hub's partition.
    """
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").bitwiseXOR(F.lit(0)).alias("u"), F.least("u", "m").alias("m")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.where("v > u").join(_smallest(both), "u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = edges.join(_smallest(edges), "u")
    pair = F.explode(
        F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        )
    ).alias("e")
    return linked.select(pair).select("e.u", "e.v").where("u > v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(vertex, label) for every vertex of ``edges`` (columns ``src``, ``dst``); label is the component's smallest id.

    Edge ends are 64-bit ids and never NULL. Repeated edges, edges of a vertex to
    itself and either direction are allowed; no edges give no rows.
    """
    given = materialize(
        spark, edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(), "component-edges"
    )
    stars, seen = given.where("u > v"), None
    previous = None
    while (now := _fingerprint(stars)) != seen:
        seen = now
        stars = materialize(spark, _small_star(_large_star(stars)), "component-stars")
        if previous is not None:
            discard(spark, previous)
        previous = stars
    alone = given.where("u = v").select(F.col("u").alias("vertex"), F.col("v").alias("label"))
    centres = stars.select(F.col("v").alias("vertex"), F.col("v").alias("label"))
    members = stars.select(F.col("u").alias("vertex"), F.col("v").alias("label"))
    return members.unionByName(centres).unionByName(alone).groupBy("vertex").agg(F.min("label").alias("label"))
