"""Word and row helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationfold.session import materialize

# A word is a maximal run of characters other than ASCII whitespace.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; NULL and blank text have none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+", "")
    return F.filter(F.split(trimmed, SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long, 0 for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    blank_ends = (F.element_at(parts, 1) == "").cast("int") + ((F.element_at(parts, -1) == "") & (F.size(parts) > 1)).cast("int")
    return (F.size(parts) - blank_ends).cast("long")


def bucket_count(rows: Column) -> Column:
    """Into how many buckets :func:`numbered` deals a group of ``rows`` rows: about as many as each bucket has rows."""
    return F.greatest(F.lit(1), F.ceil(F.sqrt(rows))).cast("long")


def with_place(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` packed as ``row``, with ``file`` and ``index``, which tell where each is stored and in which order.

    Anything but a table as it is stored gets written first.
    """
    stored = rows if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation" else materialize(spark, rows, "placed-rows")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")]
    return stored.select(F.struct(*rows.columns).alias("row"), *place)


def numbered(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    buckets: Column,
    seed: int,
    size: Column | None = None,
    ties: tuple[str, ...] = (),
) -> DataFrame:
    """``rows`` plus ``row_number`` (from 0) and ``size_before``, the sum of ``size`` over earlier rows.

    Rows are numbered within ``group`` (never NULL; the whole table if empty) in
    a pseudo-random order that depends on ``order`` and ``seed`` alone, not on
    how the table is stored; ``ties`` only order rows that are equal otherwise.
    Each group is dealt by hash into ``buckets``, see :func:`bucket_count`, and
    only the bucket totals are then summed in order, so a task handles about the
    square root of a group at a time.
    """
    rank = F.xxhash64(*order, F.lit(seed))
    dealt = rows.select("*", rank.alias("_rank"), (F.lit(0).cast("long") if size is None else size).alias("_size")).withColumn(
        "_bucket", F.pmod(F.xxhash64("_rank"), buckets)
    )
    totals = dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_size").alias("_sizes"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_sizes_before"),
    )
    within = Window.partitionBy(*group, "_bucket").orderBy("_rank", *order, *ties)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.select(
        "*", (F.row_number().over(within) - 1).alias("_row"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")
    )
    return placed.join(totals, [*group, "_bucket"]).select(
        *rows.columns,
        (F.col("_rows_before") + F.col("_row")).alias("row_number"),
        (F.col("_sizes_before") + F.col("_before")).alias("size_before"),
    )
