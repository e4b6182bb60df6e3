"""Periodic runs, token shards and whitening against brute-force versions on small made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationfold.llm import periodic_runs, token_shards, whitening


def runs_by_comparison(words, least=12):
    """Every stretch that equals itself one lag further on, at its smallest lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at - start >= lag and at + lag - start >= least:
                found.setdefault((start, at + lag), lag)
            at += 1
    return sorted((a, b, lag) for (a, b), lag in found.items())


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


@pytest.mark.parametrize("seed", range(8))
def test_all_periodic_runs_are_found(seed):
    rng = random.Random(seed)
    root = [rng.randrange(3) for _ in range(rng.randrange(2, 5))]
    texts = [
        [],
        [1],
        [0] * 50,
        fibonacci(300),
        [bin(i).count("1") % 2 for i in range(256)],
        [rng.randrange(2) for _ in range(300)],
        # Two stretches of the same short period out of step: runs of many periods cross where they meet.
        root * 40 + root[:1] + root * 40,
        ([0] * 45 + [1] + [0] * 60 + [1]) * 2 + [0] * 70,
        [rng.randrange(40) for _ in range(90)] * 3 + [0] + [rng.randrange(40) for _ in range(70)] * 2,
    ]
    for words in texts:
        found = periodic_runs.find_periodic_runs(np.array(words, np.int64))
        assert sorted(map(tuple, found.tolist())) == runs_by_comparison(words)


def test_periodic_runs_of_documents(spark):
    rows = [
        (1, "x " + "a b\tc\n" * 5 + "a y", "extra"),
        (1, "x " + "a b\tc\n" * 5 + "a y", "extra"),
        (2, None, None),
        (3, " \n ", None),
        (None, "no runs here", None),
        (4, "ä " * 12, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs.periodic_runs(docs).collect()), key=str)
    assert found == sorted(
        [
            (1, 18, [(1, 16, 3)], "x a b c y"),
            (1, 18, [(1, 16, 3)], "x a b c y"),
            (2, 0, [], ""),
            (3, 0, [], ""),
            (None, 3, [], "no runs here"),
            (4, 12, [(0, 12, 1)], "ä"),
        ],
        key=str,
    )
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_runs_do_not_join_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 25)
    docs = spark.createDataFrame([(i, "same words " * 3) for i in range(10)], "doc_id long, text string").coalesce(1)
    assert all(r["runs"] == [] for r in periodic_runs.periodic_runs(docs).collect())


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    whole, encoder, rng = Tokenizer.from_file(path), token_shards._Encoder(path), random.Random(4)
    pieces = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "'", "12", "é", "\xa0", " ", "中", "🙂", "\x1c", "<|endoftext|>", "-", "_", "́", "я", "²"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    for text, tokens in zip([*texts, ""], encoder.encode(pa.array([*texts, None])), strict=True):
        assert tokens.tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("size, most", [(0, 5), (1, 1), (511, 2), (512, 70000), (5000, 300), (4096, 1)])
def test_bit_planes_answer_like_a_plain_array(size, most):
    tokens = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
    planes = token_shards.WaveletMatrix.build(tokens)
    assert (planes.tokens() == tokens).all()
    if size:
        assert (planes.access(np.arange(size)) == tokens).all()
    for token in {*tokens[:5].tolist(), 0, most, 1 << 20}:
        assert planes.occurrences(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert planes.count(token, size // 2) == (tokens[: size // 2] == token).sum()


def test_parts_of_words_encoded_together_keep_their_own_tokens(tokenizer):
    whole, encoder = Tokenizer.from_file(tokenizer), token_shards._Encoder(tokenizer)
    parts = ["", " the", "", "ß", " größer", ".\n", "日本", "\x00", " the", ""]
    sizes, tokens = encoder._spell_parts(parts)
    assert [t.tolist() for t in np.split(tokens, np.cumsum(sizes))[:-1]] == [whole.encode(p, add_special_tokens=False).ids for p in parts]


def test_tasks_encode_without_threads_of_their_own(tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    token_shards._encoder.cache_clear()
    token_shards._encoder(tokenizer)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_token_shards_give_the_documents_back(spark, tokenizer, tmp_path):
    rng, whole = random.Random(1), Tokenizer.from_file(tokenizer)
    rows = [(i * 7 % 101, " ".join(rng.choices(["one", "two,", "three.\n", "ünd", "4"], k=rng.randrange(60)))) for i in range(101)]
    rows += [(500, None), (500, ""), (None, "lost"), (None, "found")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash")).repartition(5)
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, path, tokenizer, shard_tokens=100)
    stored = sorted(token_shards.read_token_documents(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in stored]
    assert ids == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows if i is not None}
    at = 0
    for r in stored:
        assert (r["start"], r["n_tokens"]) == (at, len(r["tokens"]) // 4)
        at += r["n_tokens"]
        if r["doc_id"] is not None:
            assert np.frombuffer(r["tokens"], "<u4").tolist() == want[r["doc_id"]]
    token = want[7][0]
    places = sorted((r["doc_id"], r["at"]) for r in token_shards.find_token(spark, path, token).where("doc_id is not null").collect())
    assert places == sorted((i, k) for i, ids in want.items() for k, t in enumerate(ids) if t == token)
    assert token_shards.count_token(spark, path, 2) == len(rows)


def test_token_shards_of_an_empty_table(spark, tokenizer, tmp_path):
    path = str(tmp_path / "none")
    token_shards.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer)
    assert token_shards.read_token_documents(spark, path).count() == 0
    assert token_shards.count_token(spark, path, 2) == 0


def test_characteristic_polynomial_and_roots(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (40, 9))
    x[:, 7] = x[:, 1] + x[:, 2]  # one direction without variance
    matrix = (x.T @ x).tolist()
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    # Exact check: the matrix satisfies its own characteristic equation.
    power, total = np.eye(9, dtype=int).astype(object), np.zeros((9, 9), object)
    for c in polynomial:
        total, power = total + c * power, power @ np.array(matrix, object)
    assert not total.any() and polynomial[-1] == 1 and polynomial[0] == 0
    roots = [root / 2**bits for root, bits, count in whitening.largest_roots(polynomial, 9) for _ in range(count)]
    assert np.allclose(roots, np.linalg.eigvalsh(np.array(matrix, float))[::-1][:8], rtol=1e-12)


def whitened(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("n", F.lit("clash"))
    return whitening.whiten(spark, table, **settings).toPandas()


def test_whitened_components_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(300, 6)) * [90, 50, 50, 20, 9, 3] + 1e6).astype(int)
    found = whitened(spark, [(i, v) for i, v in enumerate(x.tolist())], most_components=4)
    values = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(values.T, bias=True), np.eye(4), atol=1e-10)
    away = x - x.mean(axis=0)
    strength = np.linalg.eigvalsh(away.T @ away / 300)[::-1]
    assert np.allclose(found.groupby("component")["explained"].first(), (strength / strength.sum())[:4], rtol=1e-10)
    exact = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found.groupby("vec_id")["deviation"].first().astype(int).tolist() == exact.tolist()
    assert found["identity_error"].max() < 1e-10
