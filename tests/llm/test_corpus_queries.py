"""The corpus queries and the pipeline as a whole against plain Python over small stored tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from stationfold.llm import mixing, queries
from stationfold.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def test_languages_of_held_out_documents(spark, folder, texts):
    langs = {r["doc_id"]: r["lang"] for r in read_table(spark, folder, "documents").collect()}
    found = queries.identify_languages(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in found)
    held = [r["lang_pred"] == langs[r["doc_id"]] for r in found if r["held_out"] and langs[r["doc_id"]]]
    assert sum(held) >= 0.95 * len(held)


def test_page_rules(spark, folder):
    urls = {r["page_id"]: r["url"] or "" for r in read_table(spark, folder, "pages").select("page_id", "url").collect()}
    for r in queries.judge_pages(spark, folder).collect():
        found = re.search("://([^/?#]*)([^?#]*)", urls[r["page_id"]])
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = []
        for verdict, rule in queries.URL_RULES:
            domain, _, start = rule.partition("/")
            if ("." + host).endswith("." + domain) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert not fits or r["verdict"] == max(fits)[2]


def test_pipeline_keeps_the_reading_order(spark, tmp_path):
    # Made-up documents in two languages; every source has its own schedule.
    import random

    rng = random.Random(2)
    words = {"en": "the of and to in is that it was for on are with as his they at be this from".split(), "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()}
    rows = []
    for i in range(1500):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang]) + rng.choice(["", "", "n", "s"]) for _ in range(60))
        rows.append((i if i % 5 else None, text, lang, "ab"[i % 3 == 0], len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, "Nothing of this question is in any document")], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    most = max(map(len, slots.values()))
    quarters = [Counter(r["source"] for r in placed if 4 * r["slot"] // most == q) for q in range(4)]
    shares = [q["a"] / q.total() for q in quarters]
    # The first source's weight falls from 7.5 to 2.5 while the second one's rises from 1 to 3.
    weights = [mixing.SCHEDULES[0], mixing.SCHEDULES[1]]
    at = [[w[0] + (w[2] - w[0]) * (q + 0.5) / 4 for w in weights] for q in range(4)]
    assert all(abs(share - a / (a + b)) < 0.06 for share, (a, b) in zip(shares, at, strict=True)), shares
