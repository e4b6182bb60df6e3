"""Benchmark decontamination that also catches questions with changed numbers and names.

A passage is 13 words in a row, or a shorter benchmark item in full. Passages are
joined by hash in two forms: their plain lower-case words, which finds copies
whatever their case, punctuation and line breaks, and a template with typed
placeholders for numbers, names and units. Where only the templates agree, the
values behind the placeholders must map one to one; then the text is the
benchmark's with other parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import materialize

# Words in a row that make a leak. Shorter items must match in full.
PASSAGE = 13
# Leaks are measured in windows of this many words.
WINDOW = 8
# Items with fewer words say too little to call a document that holds them a leak.
SHORTEST_ITEM = 3
# Words other than numbers and names that a template needs, unless they are half of it. Any list of names has fewer.
FEWEST_TEMPLATE_WORDS = 4
# Benchmark passages with up to this many characters and rows are sent to every task.
MOST_SENT_CHARS, MOST_SENT_PASSAGES = 100_000_000, 1_000_000

NUMBER, NAME, UNIT = "‹num›", "‹name›", "‹unit›"
# What separates words: white space and punctuation, one by one, which Java matches faster than ranges. The only range
# has typographic dashes, quotes and dots.
SEPARATORS = r"[ \t\n\r\x0B\f.,;:!?\"'()\[\]{}|*_`/\-\xA0\xA1\xAB\xBB\xBF\u2010-\u2027]+"
# Units of measure and money, in full and abbreviated.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes lb lbs pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years kmh mph dollar dollars euro euros cent cents usd eur percent degrees watts volts"
).split()


def _tokens(text: Column) -> Column:
    """Lower-case words; the first and the last may be empty."""
    return F.split(F.lower(text), SEPARATORS)


def plain_words(text: Column) -> Column:
    """Lower-case words in the positions of :func:`template_words`."""
    return _tokens(F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", ""))


def template_words(text: Column) -> Column:
    """Words with placeholders for names (capitalised within a sentence), numbers and the units after them."""
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N}],? .)\p{L}*+", NAME)
    numbered = F.regexp_replace(named, r"[0-9]+(?:[.,][0-9]+)*+", NUMBER)
    measured = F.regexp_replace(numbered, rf"{NUMBER}( ?)(?i:{'|'.join(UNITS)})(?!\p{{L}})", f"{NUMBER}$1{UNIT}")
    return _tokens(F.when(text.rlike("[0-9]"), measured).otherwise(named))


def _passage(words: str, at: Column, length: Column | int) -> Column:
    return F.slice(words, at + 1, length)


def benchmark_passages(items: DataFrame) -> DataFrame:
    """Passages of ``items`` (item_id, words, plain) by ``hash``, with the places of their placeholders in ``slots``.

    Passages with the same plain words are one row, owned by the smallest item id.
    Every passage is listed by its plain words. It is also listed by its template,
    unless nearly all of that is numbers and names, which any list of them would
    match. The first word of an item may follow another sentence part
    in a document, where its capital makes it a name, so that template is listed
    both ways.
    """
    length = F.least(F.size("words"), F.lit(PASSAGE))
    at = F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("item_at")
    placed = items.select("item_id", "words", "plain", length.alias("length"), at)
    passages = placed.select(
        "item_id", "item_at", "length",
        _passage("words", F.col("item_at"), F.col("length")).alias("form"),
        _passage("plain", F.col("item_at"), F.col("length")).alias("item_words"),
    )
    as_name = F.concat(F.array(F.lit(NAME)), F.slice("form", 2, PASSAGE))
    templates = passages.unionByName(passages.where("item_at = 0").withColumn("form", as_name))
    slots = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.get("form", i).contains("‹"))
    telling = F.size(F.filter("form", lambda w: ~w.contains(NUMBER) & ~w.contains(NAME))) >= FEWEST_TEMPLATE_WORDS
    templates = templates.withColumn("slots", slots).where((F.size("slots") > 0) & (telling | (2 * F.size("slots") <= F.col("length"))))
    plain = passages.withColumn("form", F.col("item_words")).withColumn("slots", F.array().cast("array<int>"))
    listed = plain.unionByName(templates).withColumn("hash", F.xxhash64("form"))
    owner = F.min(F.struct("item_id", "item_at")).alias("owner")
    return listed.groupBy("hash", "length", "slots", "item_words").agg(owner).select("hash", "length", "slots", "item_words", "owner.*")


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold passages of ``benchmark`` (item_id, text).

    One row per contaminated document: ``doc_id``, ``item_ids`` (ascending) and
    ``n_windows``, the number of 8-word windows within its leaked passages. A
    document counts when it holds 13 words in a row of an item, or a shorter item
    of at least three words in full: word for word, or with other values that map one
    to one wherever the document follows that item. NULL and empty texts match nothing; rows that
    repeat an id are judged together; rows without an id give at most one row. Of
    benchmark items that share a passage the smallest id is named.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(
        "item_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("plain")
    )
    # Without the empty words at both ends, an item also matches inside a text.
    first = F.when(F.get("words", F.lit(0)) == "", F.lit(2)).otherwise(F.lit(1))
    inner = F.size("words") - first + 1 - (F.element_at("words", -1) == "").cast("int")
    items = items.where(F.array_join("words", "") != "").select(
        "item_id", F.slice("words", first, inner).alias("words"), F.slice("plain", first, inner).alias("plain")
    ).where(F.size("words") >= SHORTEST_ITEM)
    passages = materialize(spark, benchmark_passages(materialize(spark, items, "benchmark-items")), "benchmark-passages")
    lengths = sorted(r[0] for r in passages.select("length").distinct().collect())
    chars = F.sum(F.length(F.array_join("item_words", " "))).alias("chars")
    sent = passages.agg(F.count(F.lit(1)).alias("rows"), chars).first()
    if sent["rows"] <= MOST_SENT_PASSAGES and (sent["chars"] or 0) <= MOST_SENT_CHARS:
        passages = F.broadcast(passages)
    texts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("plain")
    )
    placed = texts.select("doc_id", "words", "plain", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    # At the end of a text, longer passages are cut to what is left, which is a passage there as well.
    hashes = [F.xxhash64(_passage(form, F.col("at"), n)) for n in lengths or [PASSAGE] for form in ("plain", "words")]
    hashed = placed.select("doc_id", "at", _passage("plain", F.col("at"), PASSAGE).alias("doc_words"), F.explode(F.array(*hashes)).alias("hash"))
    values = F.transform("slots", lambda i: F.struct(F.get("item_words", i).alias("item"), F.get("doc_words", i).alias("doc")))
    matches = hashed.join(passages, "hash").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), values.alias("pairs"),
        F.sequence("at", F.col("at") + F.greatest(F.col("length") - WINDOW, F.lit(0))).alias("windows"),
    )
    # What is copied word for word counts whatever the values elsewhere are.
    changed = F.exists("pairs", lambda p: p["item"] != p["doc"])
    runs = matches.groupBy("doc_id", "item_id", "shift", changed.alias("changed")).agg(
        F.array_distinct(F.flatten(F.collect_set("windows"))).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    one_to_one = ~F.col("changed")
    both_ways = [F.size(F.array_distinct(f"pairs.{side}")) == F.size("pairs") for side in ("item", "doc")]
    return runs.where(one_to_one | (both_ways[0] & both_ways[1])).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).cast("long").alias("n_windows"),
    )


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``. Rows without an id always stay."""
    leaks = materialize(spark, find_leaks(spark, docs, benchmark).select("doc_id"), "leaking-ids")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
