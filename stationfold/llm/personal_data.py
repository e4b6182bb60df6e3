"""Personal data by patterns, and by the contexts that known identifiers share.

Formats find e-mail addresses, IP addresses, card and phone numbers. Their
surroundings then serve as seeds: word contexts that mostly hold identifiers of
one kind are trusted, other tokens in trusted contexts are taken for identifiers
of that kind, and these in turn support further contexts. Scores of contexts and
tokens are computed from each other on a graph of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import discard, materialize

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the checks of what comes before keep each search linear
# in the length of a text. \G is where the previous match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Other tokens that may identify somebody: words with a digit or an @, without punctuation at the end.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[^\s.,;:!?)\"'])?"
# Digits that a token needs to be taken for a kind.
FEWEST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 6}
# Distinct identifiers that a trusted context must have, and their share of all tokens there.
FEWEST_SUPPORT, LEAST_CONFIDENCE = 3, 0.7
# Characters before a token in which its context is looked for. They are the same for all tokens, known or not.
REACH = 200
# The word after a token, as a group behind its pattern that takes no text away from the next match.
FOLLOWING = r"(?=[\s.,;:!?)\"']*+(\S*+))"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


_SPAN = "struct<start: int, end: int, value: string, before: string, following: string>"
_BLOCK = 256


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: start and end (in characters), value, the text before and the word after. NULL if none.

    One fold over matches and gaps keeps the position and the last characters. It fills blocks of spans,
    so that appending stays cheap in texts with very many matches, and refers to
    nothing but its own state, as anything else would be worked out again for
    each match.
    """
    gaps = F.split(text, pattern)
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        gaps.alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern + FOLLOWING), F.lit(1)).alias("following"),
    )
    start = F.struct(
        F.lit(0).alias("at"),
        F.lit("").alias("tail"),
        F.array().cast(f"array<{_SPAN}>").alias("block"),
        F.array().cast(f"array<array<{_SPAN}>>").alias("full"),
    )

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        before = F.right(F.concat(state["tail"], pair["gap"]), F.lit(REACH))
        span = F.array(
            F.struct(
                begin.alias("start"),
                end.alias("end"),
                pair["value"].alias("value"),
                before.alias("before"),
                pair["following"].alias("following"),
            )
        )
        is_full = F.size(state["block"]) >= _BLOCK
        following = F.struct(
            end.alias("at"),
            F.right(F.concat(before, pair["value"]), F.lit(REACH)).alias("tail"),
            F.when(is_full, span).otherwise(F.concat(state["block"], span)).alias("block"),
            F.when(is_full, F.concat(state["full"], F.array(state["block"]))).otherwise(state["full"]).alias("full"),
        )
        # The text after the last match comes without a value.
        return F.when(pair["value"].isNull(), state).otherwise(following)

    spans = F.aggregate(pairs, start, step, lambda s: F.flatten(F.concat(s["full"], F.array(s["block"]))))
    return F.when(text.rlike(pattern), spans)


def _contexts(span: Column) -> Column:
    """The two words before a token, and the word on either side of it."""
    before, following = F.lower(span["before"]), F.lower(span["following"])
    last = F.regexp_extract(before, r"(\S+)\s*$", 1)
    last_two = F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1)
    both = F.when((last != "") & (following != ""), F.concat(last, F.lit(" … "), following))
    return F.array_compact(F.array(F.when(last_two != "", F.concat(last_two, F.lit(" …"))), both))


def find_formats(docs: DataFrame) -> DataFrame:
    """Identifiers by format and all other candidate tokens of ``docs`` (doc_id, text).

    Columns: doc_id, text_key, ``found`` (kind as its place in ``KINDS``, -1 for
    a mere candidate, start, end, value, contexts).
    """
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    staged = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    staged = staged.select("*", *[located(F.col("text"), PATTERNS[k]).alias(k) for k in KINDS], located(F.col("text"), TOKEN).alias("token"))

    def described(spans: Column, kind: int) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                F.lower(s["value"]).alias("value"), _contexts(s).alias("contexts"),
            ),
        )

    nothing = F.array().cast("array<struct<kind: int, start: int, end: int, value: string, contexts: array<string>>>")
    known = [F.coalesce(described(F.filter(kind, _validity(kind)), i), nothing) for i, kind in enumerate(KINDS)]
    staged = staged.select("doc_id", "text_key", F.concat(*known).alias("known"), "token")
    free = F.filter("token", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return staged.select("doc_id", "text_key", F.concat("known", F.coalesce(described(free, -1), nothing)).alias("found"))


def _validity(kind: str):
    return lambda span: _valid(kind, span["value"])


def trusted_contexts(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Contexts that mostly hold identifiers of one kind: context, kind, confidence.

    Each round scores contexts by the share of their distinct tokens that are
    identifiers, then tokens by their best context of each kind. Known identifiers
    always count 1. Scores only grow, and rounds go on until they grow no more (by
    a thousandth). All steps are joins and sums that combine before rows move.
    """
    spans = found.select(F.explode("found").alias("s")).select("s.kind", "s.value", F.explode("s.contexts").alias("context"))
    graph = materialize(spark, spans.distinct(), "context-graph")
    totals = graph.groupBy("context").agg(F.count_distinct("value").alias("tokens")).where(F.col("tokens") >= FEWEST_SUPPORT)
    totals = materialize(spark, totals, "context-totals")
    seeds = graph.where("kind >= 0").select("context", "kind", F.lit(1.0).alias("score"))
    others = graph.where("kind < 0").select("context", "value")
    fewest = F.element_at(F.array(*[F.lit(FEWEST_DIGITS[k]) for k in KINDS]), F.col("kind") + 1)
    support, trusted, reached = seeds, None, None
    while True:
        scored = support.groupBy("context", "kind").agg(F.sum("score").alias("support")).where(F.col("support") >= FEWEST_SUPPORT)
        confident = scored.join(totals, "context").select("context", "kind", (F.col("support") / F.col("tokens")).alias("confidence"))
        if trusted is not None:
            discard(spark, trusted)
        trusted = materialize(spark, confident.where(F.col("confidence") >= LEAST_CONFIDENCE), "trusted-contexts")
        now = trusted.agg(F.count(F.lit(1)), F.sum(F.floor(1000 * F.col("confidence")))).first()
        if now == reached or not now[0]:
            return trusted
        reached = now
        tokens = others.join(trusted, "context").where(F.length(_digits(F.col("value"))) >= fewest)
        best = materialize(spark, tokens.groupBy("value", "kind").agg(F.max("confidence").alias("score")), "scored-tokens")
        support = seeds.unionByName(others.join(best, "value").select("context", "kind", "score"))


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``formats`` and ``discovered`` for every row of ``docs`` (doc_id, text).

    Both are arrays of kind (its place in ``KINDS``), start and end (in
    characters, end exclusive), sorted. Formats of one kind never overlap;
    discovered spans overlap none of them. NULL and empty texts have neither.
    Repeated rows are reported each time. Other columns are ignored.
    """
    found = materialize(spark, find_formats(docs), "found-formats")
    trusted = trusted_contexts(spark, found)
    tokens = found.select("doc_id", "text_key", F.explode(F.filter("found", lambda s: s["kind"] < 0)).alias("s"))
    tokens = tokens.select("doc_id", "text_key", "s.start", "s.end", "s.value", F.explode("s.contexts").alias("context"))
    fewest = F.element_at(F.array(*[F.lit(FEWEST_DIGITS[k]) for k in KINDS]), F.col("kind") + 1)
    hits = tokens.join(trusted, "context").where(F.length(_digits(F.col("value"))) >= fewest)
    hits = hits.groupBy("doc_id", "text_key", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    hits = hits.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("discovered")
    )
    plain = F.transform(F.filter("found", lambda s: s["kind"] >= 0), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    spans = "array<struct<kind: int, start: int, end: int>>"
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return found.join(hits, same, "left").select(
        "doc_id",
        F.sort_array(plain.cast(spans)).alias("formats"),
        F.coalesce(F.col("discovered").cast(spans), F.array().cast(spans)).alias("discovered"),
    )
