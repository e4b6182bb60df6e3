"""Language identification in two steps: language family first, then the language within it.

Texts are described by how often they use each hashed run of one to three bytes.
A linear support vector machine per family separates it from the others; within a
family, there is one machine for each pair of languages, and the machines vote.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationfold.session import materialize

FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
# Most texts per language that training reads, the first by a hash of their id.
TEXTS_PER_LANGUAGE = 400
# Languages whose texts a family's machine sees in full on either side; of more, it sees a share.
MOST_TAUGHT = 8
UNKNOWN = "und"
# Texts below are unreadable or in an unknown language: random characters and foreign sentences mostly score 0.05 to 0.3,
# texts in one known language more.
LEAST_FAMILIARITY = 0.3
# Languages named here share a family; any other language is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "be": "slavic", "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}


def features(text: str) -> np.ndarray:
    """Relative frequencies of the hashed runs of 1, 2 and 3 lower-case bytes, square-rooted to unit length."""
    chars = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8).astype(np.uint32)
    spread, shift = np.uint32(2654435761), np.uint32(32 - FEATURE_BITS)
    runs = chars
    counts = np.bincount((runs * spread) >> shift, minlength=FEATURES)
    for n in (1, 2):
        runs = runs[:-1] * np.uint32(257) + chars[n:] + np.uint32(n)
        counts += np.bincount((runs * spread) >> shift, minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_margins(x: np.ndarray, positive: np.ndarray, passes: int = 40, penalty: float = 1e-4, seed: int = 5) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine, by averaged stochastic subgradient steps.

    Both classes weigh the same, however many rows each has.
    """
    rng = np.random.default_rng(seed)
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w = np.zeros(x.shape[1], np.float32)
    average = np.zeros_like(w)
    steps = max(1, len(x) * passes // 32)
    for t in range(1, steps + 1):
        some = rng.choice(len(x), 32, p=share / share.sum())
        late = sign[some] * (x[some] @ w) < 1
        rate = 1.0 / (penalty * (t + 1000))
        w *= 1 - rate * penalty
        w += (rate / 32) * (sign[some] * late) @ x[some]
        if t > steps // 2:
            average += w
    return average / (steps - steps // 2)


@dataclass
class LanguageModel:
    """Families with one machine each, and the languages of each family with one machine for each pair."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, tuple[list[str], np.ndarray]]
    # The mean features of each language, at unit length.
    means: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        return self._decide(features(text))

    def familiarity(self, text: str) -> float:
        """From 0 to 1, how much the text is like one known language and not another.

        The confidence alone only compares known languages, of which one is the
        closest to any text; so it is multiplied by the likeness to their texts.
        """
        described = features(text)
        return self._decide(described)[1] * float((self.means @ described).max())

    def _decide(self, described: np.ndarray) -> tuple[str, float]:
        row = np.append(described, np.float32(1))
        family, sure = _best(self.families, self.family_weights, row)
        language, surer = _elected(*self.languages[family], row)
        return language, sure * surer


def _best(names: list[str], weights: np.ndarray, row: np.ndarray) -> tuple[str, float]:
    if len(names) == 1:
        return names[0], 1.0
    margins = weights @ row
    order = np.argsort(-margins, kind="stable")
    lead = float(margins[order[0]] - margins[order[1]])
    return names[order[0]], 1 / (1 + float(np.exp(-2 * min(lead, 50.0))))


def _elected(names: list[str], weights: np.ndarray, row: np.ndarray) -> tuple[str, float]:
    """The language that wins most pairs, on a tie by the sum of its margins; its closest pair gives the confidence."""
    if len(names) == 1:
        return names[0], 1.0
    margins = np.zeros((len(names), len(names)))
    for (a, b), margin in zip(combinations(range(len(names)), 2), weights @ row, strict=True):
        margins[a, b], margins[b, a] = margin, -margin
    first = max(range(len(names)), key=lambda i: ((margins[i] > 0).sum(), margins[i].sum()))
    lead = 2 * float(np.delete(margins[first], first).min())
    return names[first], 1 / (1 + float(np.exp(-2 * np.clip(lead, -50.0, 50.0))))


def _lessons(languages: list[str], families: Mapping[str, str]) -> list[tuple[str, str, str, int, float]]:
    """(kind, name, language, side, share): which languages each machine learns from, on which side, and what share of their texts.

    A family has a machine against the others, two related languages have one
    between them, and each language has a mean. However many languages there are,
    a family's machine sees about as many texts as ``MOST_TAUGHT`` languages have
    on either side.
    """
    rows = [("mean", lang, lang, 1, 1.0) for lang in languages]
    names = sorted({families.get(lang, lang) for lang in languages})
    for family in names if len(names) > 1 else ():
        members = [lang for lang in languages if families.get(lang, lang) == family]
        for lang in languages:
            own = lang in members
            beside = len(members) if own else len(languages) - len(members)
            rows.append(("family", family, lang, 1 if own else -1, min(1.0, MOST_TAUGHT / beside)))
    for a, b in combinations(languages, 2):
        if families.get(a, a) == families.get(b, b):
            rows += [("pair", f"{a} {b}", a, 1, 1.0), ("pair", f"{a} {b}", b, -1, 1.0)]
    return rows


def _taught(group: pd.DataFrame) -> pd.DataFrame:
    """The weights of one machine, or the mean features of one language, from the texts it learns from."""
    group = group.sort_values(["lang", "dealt", "doc_id"], kind="stable")
    x = np.stack([np.frombuffer(r, np.float32) for r in group["row"]])
    kind, name = group["kind"].iloc[0], group["name"].iloc[0]
    if kind == "mean":
        learnt = x.mean(axis=0)
        learnt /= np.linalg.norm(learnt)
    else:
        learnt = fit_margins(np.hstack([x, np.ones((len(x), 1), np.float32)]), group["side"].to_numpy() > 0)
    return pd.DataFrame({"kind": [kind], "name": [name], "learnt": [learnt.astype(np.float32).tobytes()]})


def train_language_model(
    labelled: DataFrame, families: Mapping[str, str] = FAMILIES, per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang), up to ``per_language`` texts of each language.

    Rows without a language or without a letter are ignored. Without any usable
    row there is no model. Each machine is trained in a task of its own; only its
    weights leave it.
    """
    spark = labelled.sparkSession
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", "doc_id")
    share = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    wanted = {r["lang"]: min(1.0, 1.3 * per_language / r["n"]) for r in share.collect()}
    if not wanted:
        return None
    # A hash threshold thins large languages before the exact cut of the remaining few.
    dealt = F.pmod(F.xxhash64("doc_id", "text", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    thresholds = F.create_map(*[F.lit(v) for pair in wanted.items() for v in pair])
    thinned = usable.withColumn("dealt", dealt).where(F.col("dealt") <= F.element_at(thresholds, F.col("lang")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("dealt", "doc_id"))
    chosen = thinned.withColumn("place", place).where(F.col("place") <= per_language).drop("place")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "dealt": batch["dealt"], "doc_id": batch["doc_id"], "row": rows})

    described = materialize(spark, chosen.mapInPandas(describe, "lang string, dealt double, doc_id long, row binary"), "language-samples")
    lessons = spark.createDataFrame(_lessons(sorted(wanted), families), "kind string, name string, lang string, side int, share double")
    taken = F.pmod(F.xxhash64("doc_id", "dealt", "name"), F.lit(1 << 30)) < F.col("share") * float(1 << 30)
    taught = described.join(lessons, "lang").where(taken).groupBy("kind", "name")
    learnt = taught.applyInPandas(_taught, "kind string, name string, learnt binary").collect()
    weights = {(r["kind"], r["name"]): np.frombuffer(r["learnt"], np.float32) for r in learnt}
    names = sorted({families.get(lang, lang) for lang in wanted})

    def paired(family: str) -> tuple[list[str], np.ndarray]:
        members = sorted(lang for lang in wanted if families.get(lang, lang) == family)
        return members, np.array([weights["pair", f"{a} {b}"] for a, b in combinations(members, 2)])

    apart = np.stack([weights["family", f] for f in names]) if len(names) > 1 else np.zeros((1, FEATURES + 1), np.float32)
    means = np.stack([weights["mean", lang] for lang in sorted(wanted)])
    return LanguageModel(names, apart, {f: paired(f) for f in names}, means)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs`` (doc_id, text).

    Only the text decides. A NULL text, a text without a letter, and every text
    if there is no model, get ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0) if t is None or model is None else model.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select("doc_id", predict(readable).alias("found")).select("doc_id", "found.lang_pred", "found.score")


def in_known_language(docs: DataFrame, model: LanguageModel | None, least_score: float = LEAST_FAMILIARITY) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model; the others are unreadable or too uncertain.

    Without a model nothing can be judged, and all rows stay.
    """
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([t is not None and model.familiarity(t) >= least_score for t in texts], dtype=bool)

    return docs.where(known(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))))
