"""Mixing sources to target weights over a time-varying curriculum.

Each source has a weight schedule: weights at evenly spaced moments of training,
linear in between. The integral of the schedule is the source's share of all
words. The schedule's cumulative demand says how many of a source's words must
have been read by each moment; inverting it gives each document the moment at
which its first word is due, and sorting by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationfold.llm.text import bucket_count, numbered, with_place, word_count
from stationfold.session import materialize

# Schedules dealt to the sources in turn: the first fades out, the others fade in.
# Their integrals are the weights 5, 2 and 1.
SCHEDULES = ((7.5, 5.0, 2.5), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
MOST_PASSES = 3
# Columns that tell rows apart which share an id or have none.
PLACE = ("_file", "_index")


def _areas(schedule: Column, knots: int) -> Column:
    """Integral of the schedule from the start to each of its knots."""
    steps = [(schedule[i] + schedule[i + 1]) / (2.0 * (knots - 1)) for i in range(knots - 1)]
    return F.array(F.lit(0.0), *[sum(steps[1 : i + 1], steps[0]) for i in range(knots - 1)])


def due_moment(schedule: Column, areas: Column, share: Column, knots: int) -> Column:
    """The moment from 0 to 1 at which ``share`` (0 to 1) of the schedule's integral is reached."""
    reached = share * areas[knots - 1]
    moment = F.lit(1.0)
    for i in reversed(range(knots - 1)):
        # Within a segment the reached area is w0*t + slope*t*t/2, solved for t.
        w0, slope = schedule[i], (schedule[i + 1] - schedule[i]) * (knots - 1)
        rest = F.greatest(reached - areas[i], F.lit(0.0))
        root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * rest, F.lit(0.0)))
        t = F.when(w0 + root > 0, 2 * rest / (w0 + root)).otherwise(F.lit(0.0))
        moment = F.when(reached <= areas[i + 1], F.lit(i / (knots - 1)) + F.least(t, F.lit(1 / (knots - 1)))).otherwise(moment)
    return moment


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its number, row count, size, schedule, areas and target.

    Sources by code point, NULL last, take the schedules in turn. Targets share
    the size of the whole table by the schedules' integrals. None exceeds
    ``most_passes`` times its source's size; what that frees goes to the others
    by weight. Filling sources in the order of their limit per weight finds the
    common level in one pass. The table has one short row per source.
    """
    knots = len(schedules[0])
    turn = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    sources = sources.withColumn("schedule", F.get(turn, F.col("source_no") % len(schedules)))
    sources = sources.withColumn("areas", _areas(F.col("schedule"), knots)).withColumn("weight", F.col("areas")[knots - 1])
    sources = sources.withColumn("most", F.col("source_size") * float(most_passes))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    # The first source whose limit lies above its level sets the level of all from there on.
    common = F.min(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "source_no", "level")))
    levels = levels.withColumn("common", common.over(everything)["level"])
    target = F.least(F.col("most"), F.coalesce(F.col("common"), F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_no", "documents", "source_size", "schedule", "areas", target.alias("target"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    most_passes: int = MOST_PASSES,
    seed: int = 17,
) -> DataFrame:
    """How often and when training reads each document of ``docs`` (doc_id, text, source), in reading order.

    A source is read in a fixed pseudo-random order, again from the start after
    each pass, until its target is met to the nearest document. ``moments`` has
    the moment (0 to 1) of each reading; documents not read have none and come
    last. ``taken`` is the words read. Documents without words count once as
    long as their source is not past its target. Rows that repeat an id are read
    as separate documents. An empty table gives no rows.
    """
    knots = len(schedules[0])
    # Where rows have a place, it goes with them; texts stand in for missing ids.
    place = [c for c in PLACE if c in docs.columns]
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("key")
    sizes = materialize(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key, *place), "mix-sizes")
    targets = materialize(spark, source_targets(sizes, schedules, most_passes), "mix-targets")
    plan = targets.withColumn("buckets", bucket_count(F.col("documents"))).withColumnRenamed("source", "of_source")
    # One short row per source, so the side to send to every task stays small.
    known = sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source", "documents")
    placed = numbered(known, ["source_no"], ["key", "size"], F.col("buckets"), seed, F.col("size"), tuple(place))
    target = F.col("target")

    def reading(n: int) -> Column:
        start = F.lit(n) * F.col("source_size") + F.col("size_before")
        if n == 0:
            within = start + F.col("size") / 2 <= target
        else:
            within = (F.col("size") > 0) & (start + F.col("size") / 2 <= target)
        share = F.when(target > 0, F.least(start / target, F.lit(1.0))).otherwise(F.lit(0.0))
        return F.when(within, due_moment(F.col("schedule"), F.col("areas"), share, knots))

    moments = F.array_compact(F.array(*[reading(n) for n in range(most_passes)]))
    timed = placed.select("doc_id", "source", "size", "source_size", "target", moments.alias("moments"), *place)
    timed = timed.withColumn("taken", F.col("size") * F.size("moments"))
    return timed.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id", "size")


def mixed_documents(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` in reading order, each as often as :func:`mix_sources` reads it.

    Columns are those of ``docs``. Every row is read on its own account, also
    where ids repeat or are missing.
    """
    placed = with_place(spark, docs)
    readings = mix_sources(spark, placed.select("row.doc_id", "row.text", "row.source", F.col("file").alias(PLACE[0]), F.col("index").alias(PLACE[1])), **settings)
    moments = readings.where(F.size("moments") > 0).select(F.col(PLACE[0]).alias("file"), F.col(PLACE[1]).alias("index"), "moments")
    due = placed.join(moments, ["file", "index"]).select("row", F.explode("moments").alias("moment"))
    return due.orderBy("moment", "row.doc_id").select("row.*")
