"""Operators over whole corpora against brute-force versions on small made-up tables."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from stationfold.llm import decontamination, mixing, near_duplicates, sharding, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if label[b] < label[a] and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=120)
        texts.append(" ".join(base))
        for _ in range(6):  # a chain: each copy changes a little more
            base = list(base)
            base[rng.randrange(120)] = "changed"
            texts.append("\n ".join(base).upper() if rng.random() < 0.3 else " ".join(base))
    rng.shuffle(texts)
    texts = dict(enumerate([*texts, "Two words", "two  words", "one", "", " \n", None, texts[0]]))
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in texts.items()], SCHEMA)
    rows = near_duplicates.near_duplicates(spark, docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert near_duplicates.near_duplicates(spark, docs.limit(0)).count() == 0


def test_many_documents_just_below_the_similarity_leave_no_pairs(spark, monkeypatch):
    """Copies of one text with other words in places: about 0.6 alike, but for one linked pair in each ten."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for n in range(60):
        words = list(base)
        for at in rng.sample(range(5, 145), 7):
            words[at] = f"x{n}"
        texts.append(" ".join(words))
        if n % 10 == 0:
            texts.append(" ".join([*words, "more"]))
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in texts.items()], SCHEMA)
    compared = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda s, d, pairs: compared.append(pairs.count()) or links(s, d, pairs))
    rows = near_duplicates.near_duplicates(spark, docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == groups(texts)
    assert max(compared) <= 2 * len(texts)


def test_samples_of_large_sets_rule_out_only_what_is_far_apart():
    rng = np.random.default_rng(3)

    def pair(n, similarity):
        values = rng.integers(0, 1 << 64, 2 * n, np.uint64)
        own = round(n * (1 - similarity) / (1 + similarity))
        return [np.sort(values[:n]), np.sort(values[own : n + own])]

    def similar(sets):
        a, b = [[{"n_shingles": len(s), "sample": near_duplicates.sample(s).tobytes()}] for s in sets]
        return bool(near_duplicates.similar_samples(a, b, np.array([0]), np.array([0]))[0])

    for n in (40, 1000, 1500, 40_000):
        assert all(similar(pair(n, 0.78)) for _ in range(20))
        assert not any(similar(pair(n, 0.55)) for _ in range(20))
    whole = pair(2100, 0.9)
    assert similar([whole[0], whole[1][:2000]])  # samples of different levels
    left, right = [[np.unique(rng.integers(0, 50, k).astype(np.uint64)) for k in (0, 1, 30, 80)] for _ in range(2)]
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in right] for a in left]
    assert near_duplicates.common_values(left, right, width=7).tolist() == want


def filled(sizes, weights):
    """Targets by resharing the excess until none is above its limit."""
    total, capped = sum(sizes), set()
    while True:
        free = total - sum(3 * sizes[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [3.0 * s if i in capped else free * w / open_weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, t in enumerate(targets) if i not in capped and t > 3 * sizes[i]}
        if not over:
            return targets
        capped |= over


def test_source_targets_and_mix(spark):
    lengths = {"a": [3] * 10, "b": [200] * 8, "c": [1, 0, 5], "d": [50] * 30, None: [40] * 5}
    rows = [(s, n) for s, sizes in lengths.items() for n in sizes]
    docs = spark.createDataFrame([(i, " w\n" * n if n else None, None, s, "x") for i, (s, n) in enumerate(rows)], SCHEMA)
    mixed = mixing.mix_sources(spark, docs).collect()
    want = dict(zip(lengths, filled([sum(x) for x in lengths.values()], [5, 2, 1, 5, 2]), strict=True))
    moments = [r["moments"][0] for r in mixed if r["moments"]]
    assert moments == sorted(moments) and len(mixed) == len(rows)
    for source, target in want.items():
        mine = [r for r in mixed if r["source"] == source]
        assert all(abs(r["target"] - target) < 1e-6 and r["taken"] <= 3 * r["size"] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target) <= max(lengths[source])
    read = mixing.mixed_documents(spark, docs)
    assert read.columns == docs.columns and read.count() == sum(len(r["moments"]) for r in mixed)
    assert mixing.mix_sources(spark, docs.limit(0)).count() == 0


def test_shards_are_even_and_reproducible(spark):
    for n in (0, 1, 2, 7, 500):
        docs = spark.range(n).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
        placed = [(r["doc_id"], r["shard"], r["slot"]) for r in sharding.assign_shards(docs, 3, ["doc_id"]).collect()]
        again = [(r["doc_id"], r["shard"], r["slot"]) for r in sharding.assign_shards(docs.repartition(5), 3, ["doc_id"]).collect()]
        assert sorted((s, k) for _, s, k in placed) == sorted((i % 3, i // 3) for i in range(n))
        assert set(placed) == set(again)


def test_benchmark_passages_with_other_values(spark):
    # Made-up questions.
    item = "A train leaves the station at 7 and travels 120 miles before it meets Anna at the old bridge near town"
    other = item.replace("7", "9").replace("120", "95.5").replace("Anna", "Bob")
    mixed_up = "At 7 sharp. " + item.replace("120", "7")  # two values of the item become one
    texts = ["Start here. " + item + " End.", "so " + other.upper().lower().replace("bob", "Bob"), mixed_up, "Nothing of the kind is in this text at all, not even close", "pi is three", "", None]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (2, "Pi is three"), (3, None), (4, ""), (5, item)], "item_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in decontamination.find_leaks(spark, docs, benchmark).collect()}
    assert got == {0: [1], 1: [1], 4: [2]}
    assert decontamination.without_leaks(spark, docs, benchmark).count() == 4
    assert decontamination.find_leaks(spark, docs, benchmark.limit(0)).count() == 0


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    return {r["doc_id"]: r["item_ids"] for r in decontamination.find_leaks(spark, docs, benchmark).collect()}


def test_scattered_benchmark_phrases_are_no_leak(spark):
    # Made-up texts.
    phrases = [" ".join(f"{c}{i}" for i in "qrstuvwx") for c in "abcdef"]
    items = [f"some words before {p} and some words after number {c}" for p, c in zip(phrases, "uvwxyz", strict=True)]
    repeated = " then came something else ".join([phrases[0]] * 8)
    assert leaks(spark, [repeated, " while nobody looked ".join(phrases), f"oh {items[3]} oh"], items) == {2: [4]}


def test_benchmark_items_that_share_a_template(spark):
    # Made-up questions.
    item = "On market day the farmer sold {} apples and {} pears to the old baker in town".format
    copies = ["Read this. " + item(5, 7), "Read this. " + item(8, 8), "Read this. " + item(3, 4)]
    assert set(leaks(spark, copies, [item(5, 5), item(5, 7)])) == {0, 1, 2}


def test_a_changed_value_does_not_hide_a_verbatim_passage(spark):
    # A made-up passage that names a year twice.
    item = " ".join(["in 2012 the", *[f"w{chr(97 + i)}" for i in range(20)], "since 2012 and 2012 was", *[f"v{chr(97 + i)}" for i in range(20)]])
    assert leaks(spark, ["so " + item.replace("and 2012", "and 2013")], [item]) == {0: [1]}


def test_copies_of_lists_and_titles(spark):
    # Made-up items that are mostly numbers and names.
    items = [
        "Continue the series 2 3 5 7 11 13 17 19 23 29 31 37 41",
        "We met Anna Bob Carl Dora Emil Fay Gus Hal Ida Jim Kim Lou Max",
        "WHICH OF THESE RIVERS IS THE LONGEST ONE",
        "Add 1 2 3 4 5 6 and double it",
    ]
    other = "Continue the series 1 4 9 16 25 36 49 64 81 100 121 144 169"
    assert leaks(spark, [*[f"see {i} here" for i in items], other], items) == {i: [i + 1] for i in range(4)}


def test_copies_with_other_case_punctuation_and_lines(spark):
    # A made-up passage.
    item = "The road to Paris was long. Then it rained, and old Anna didn't see Bob. They - both - slept in Rome until noon."
    copies = [item.lower(), item.upper(), item.replace(".", ""), item.replace(" ", "\n"), item.replace("'", "’").replace("-", "—")]
    assert leaks(spark, copies, [item]) == {i: [1] for i in range(5)}


def test_pages_by_rule_and_by_links(spark):
    # Made-up pages: "farm.org" links to a blocked host, "friend.org" is linked from a trusted one.
    link = '<a class="x" href="{}">y</a>'.format
    pages = [
        (1, "http://WWW.Good.com/a?b", link("//friend.org/x")), (2, "https://bad.org/x#y", None), (3, "http://farm.org/", link("http://bad.org/")),
        (4, "http://friend.org", link("/local")), (5, "http://good.com", ""), (6, None, None), (7, "no scheme", ""), (8, "x://sub.good.com/no/1", ""),
    ]
    rules = [("allow", "good.com/"), ("block", "good.com/no/"), ("block", "bad.org/")]
    got = url_filter.judge_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == {
        1: ("www.good.com", "/a", "good.com/", "allow"), 2: ("bad.org", "/x", "bad.org/", "block"), 3: ("farm.org", "/", None, "block"),
        4: ("friend.org", "", None, "allow"), 5: ("good.com", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("sub.good.com", "/no/1", "good.com/no/", "block"),
    }


def test_the_link_graph_is_walked_to_its_end(spark):
    # Made-up hosts: a ring of links carries distrust round again and again; the other hosts link at random.
    rng = random.Random(6)
    hosts = [f"h{i}.org" for i in range(14)]
    links = [(i, (i + 1) % 7) for i in range(7)] + [(0, 13)] + [(rng.randrange(7, 13), rng.randrange(7, 14)) for _ in range(30)]
    rules = [("block", "h13.org/"), ("allow", "h9.org/")]
    pages = [(a, f"http://{hosts[a]}/", "".join(f'<a href="http://{hosts[b]}/">y</a>' for x, b in links if x == a)) for a in range(14)]
    found = url_filter.judge_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    weights = np.zeros((14, 14))
    for a, b in links:
        weights[a, b] += a != b
    weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1)
    blocked, allowed = np.eye(14)[13], np.eye(14)[9]
    distrust = np.linalg.solve(np.eye(14) - 0.85 * weights, blocked)
    trust = np.linalg.solve(np.eye(14) - 0.85 * weights.T, allowed)
    want = {i: "block" if distrust[i] - trust[i] > 0.5 else "allow" for i in range(14)} | {13: "block", 9: "allow"}
    # Host 0 gets its verdict only after the third time round.
    assert {r["page_id"]: r["verdict"] for r in found} == want and want[0] == "block"


def test_templates_of_measures_and_very_short_items(spark):
    # Made-up questions.
    items = ["Add 12 km 300 m and 4 km", "Yes.", "So what"]
    texts = ["Please! Add 15 km 200 m and 9 km now", "Yes. So what is this", "Add 15 km 200 m and 200 km"]
    assert leaks(spark, texts, items) == {0: [1]}


def test_mixing_reads_rows_without_ids_like_others(spark):
    rows = [(None if i % 3 else 7, f"{i} " + "w " * 9, None, "ab"[i % 4 == 0], "x") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = {r["source"]: r["target"] for r in mixing.mix_sources(spark, docs).collect()}
    read = mixing.mixed_documents(spark, docs).groupBy("source").count().collect()
    assert {r["source"]: abs(10 * r["count"] - targets[r["source"]]) <= 10 for r in read} == {"a": True, "b": True}
