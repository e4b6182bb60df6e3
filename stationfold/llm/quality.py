"""Quality rules whose limits adapt to each language and source.

Every text is measured once. Mergeable quantile sketches per language and source
describe how each measure is spread there, and limits lie well outside the usual
range. Documents are then joined with their group's limits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import materialize

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Measure, its formula, and the smallest spread that counts as a difference.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.4),
    "symbol_share": ("n_symbols / word_chars", 0.02),
    "repeat_share": ("n_repeat_words / n_words", 0.15),
    "dup_lines": ("100 * n_dup_lines / n_words", 1.0),
}
# A value further than this many interquartile ranges from the quartiles is out.
REACH = 3.0


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for one whole text; 0 for NULL.

    Words are runs of characters other than ASCII whitespace. Repeated words are
    those in 3-word windows that occur twice or more, first occurrences included.
    Repeated lines hold a word and equal an earlier line.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    chars = len(text or "") - sum(data.count(s) for s in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = Counter(line for line in data.split(b"\n") if line.strip(SPACES))
    repeated_lines = sum(lines.values()) - len(lines)
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    covered, until = 0, 0
    if len(found) < len(windows):
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered += i + 3 - max(i, until)
                until = i + 3
    return len(words), chars, symbols, repeated_lines, covered


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS)
        out[["doc_id", "lang", "source"]] = batch[["doc_id", "lang", "source"]].to_numpy()
        yield out


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def group_limits(measured: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest value of each measure that documents may have.

    Sketches merge without sorting or moving rows. They cover all documents that pass the base rules.
    """
    sketches = [F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]
    groups = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(*sketches)
    limits = []
    for name, (_, spread) in MEASURES.items():
        low, high = [F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75)]
        reach = REACH * F.greatest(high - low, F.lit(spread))
        limits += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept`` for every row of ``docs`` (doc_id, text, lang, source).

    A document is kept if it passes the base rules and all its measures lie
    within the limits of its language and source. A NULL language or source is a
    group like any other. NULL and blank texts fail. Repeated rows count each time.
    """
    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, doc_id long, lang string, source string"
    counted = docs.select("doc_id", "text", "lang", "source").mapInPandas(_count, columns)
    ratios = {name: F.try_divide(F.expr(f"double({f.partition(' / ')[0]})"), F.col(f.rpartition(" / ")[2])) for name, (f, _) in MEASURES.items()}
    measured = materialize(spark, counted.withColumns(ratios).withColumn("base_failed", base_failed()), "text-measures")
    limits = materialize(spark, group_limits(measured), "quality-limits")
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return measured.join(limits, same_group, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept")
    )
