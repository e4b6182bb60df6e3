"""Token ids of a corpus in compressed shards that can be searched without unpacking them.

A shard holds the tokens of successive documents as a wavelet matrix: one plane of
bits per bit of a token id, each plane sorted by the bits above it, with counts of
the ones before each block. The planes give back any token, count how often a token
occurs before a place, and find its occurrences. Shards are rows of a Parquet table,
which Spark compresses and writes to any storage that the cluster shares; a reader
loads the planes of one shard, or only the documents' offsets.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A shard is closed once it has this many tokens; its last document stays whole.
SHARD_TOKENS = 1 << 20
END_TOKEN = 2
BLOCK = 512
# Distinct words that a task remembers, and characters that it encodes at a time.
KNOWN_WORDS = 1_000_000
BATCH_CHARS = 1 << 23

SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>, ones_before array<binary>"
)


class WaveletMatrix:
    """A sequence of token ids as bit planes with rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ones_before: list[bytes]):
        self.size, self.zeros, self.planes, self.ones_before = size, zeros, planes, ones_before

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        zeros, planes, before = [], [], []
        most = int(tokens.max(initial=0))
        tokens = tokens.astype(np.min_scalar_type(most))
        for bit in reversed(range(max(1, most.bit_length()))):
            ones = (tokens & tokens.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones)
            planes.append(plane.tobytes())
            in_bytes = np.append(np.bitwise_count(plane), np.zeros(-len(plane) % (BLOCK // 8), np.uint8))
            in_blocks = in_bytes.reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64)
            before.append((np.cumsum(in_blocks) - in_blocks).astype("<u4").tobytes())
            tokens = np.concatenate((np.compress(~ones, tokens), np.compress(ones, tokens)))
            zeros.append(len(ones) - int(in_blocks.sum()))
        return cls(len(tokens), zeros, planes, before)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        plane = np.frombuffer(self.planes[level], np.uint8)
        block = np.minimum(at, max(self.size - 1, 0)) // BLOCK
        counts = np.frombuffer(self.ones_before[level], "<u4")[block].astype(np.int64)
        # The bytes between the block's start and the place, the last one cut to the bits before it.
        first = block * (BLOCK // 8)
        spread = first[:, None] + np.arange(BLOCK // 8 + 1)
        left = at[:, None] - spread * 8
        bits = plane[np.minimum(spread, len(plane) - 1)] & (0xFF00 >> np.clip(left, 0, 8)).astype(np.uint8)
        return counts + np.bitwise_count(bits).sum(axis=1, dtype=np.int64)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        tokens = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size).astype(bool)
            above = np.empty_like(tokens)
            above[~ones] = tokens[: self.zeros[level]]
            above[ones] = tokens[self.zeros[level] :] | tokens.dtype.type(1 << (len(self.planes) - 1 - level))
            tokens = above
        return tokens.astype(np.uint32)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given places."""
        at, found = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level, zeros in enumerate(self.zeros):
            before = self._ones(level, at)
            one = self._ones(level, at + 1) > before
            at = np.where(one, zeros + before, at - before)
            found = found * np.uint32(2) + one
        return found

    def _narrowed(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie under the last plane."""
        if token < 0 or token >> len(self.planes) or not self.size:
            return 0, 0
        span = np.array([0, end], np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, span)
            span = zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before the place ``end``."""
        first, last = self._narrowed(token, self.size if end is None else end)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending: its rows under the last plane, followed back up."""
        at = np.arange(*self._narrowed(token, self.size), dtype=np.int64)
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - (self.zeros[level] if one else 0))
        return at

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The places of the given ones (or zeros) of a plane, counted from 0."""
        before = np.frombuffer(self.ones_before[level], "<u4").astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, nth, side="right") - 1
        blocks, own = np.unique(block, return_inverse=True)
        plane = np.frombuffer(self.planes[level], np.uint8)
        plane = np.append(plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8)).reshape(-1, BLOCK // 8)
        bits = np.unpackbits(plane[blocks], axis=1) == bit
        # Rows of equal bits first, in order, so the nth of a block is a lookup.
        ranked = np.argsort(~bits, axis=1, kind="stable")
        return block * BLOCK + ranked[own, nth - before[block]]


class _Spellings:
    """Pieces of text and their tokens, which lie in one array."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.first, self.size, self.tokens = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def add(self, pieces: list[str], sizes: np.ndarray, tokens: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.first = np.concatenate((self.first, len(self.tokens) + np.cumsum(sizes) - sizes))
        self.size = np.concatenate((self.size, sizes))
        self.tokens = np.concatenate((self.tokens, tokens))

    def places(self, pieces: list[str], spell: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The places of ``pieces`` among the known ones; ``spell`` gives the sizes and tokens of new ones."""
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = [pieces[i] for i in unknown.tolist()]
            distinct = list(dict.fromkeys(new))
            self.add(distinct, *spell(distinct))
            places[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return places

    def spelled(self, places: np.ndarray) -> np.ndarray:
        """The tokens of known pieces in a row."""
        sizes = self.size[places]
        ends = np.cumsum(sizes)
        return self.tokens[np.arange(sizes.sum()) + np.repeat(self.first[places] - (ends - sizes), sizes)]


class _Encoder:
    """Token ids of texts. Words come again and again, so each distinct word is encoded once.

    A byte-level tokenizer never joins a word with the space after it, nor letters with what follows them. So its text
    can be cut before any space that a visible character follows, and after the letters that a word begins with. With
    any other kind, whole texts are encoded.
    """

    # Latin letters up to an ASCII character that is no letter.
    LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ž]++(?![^\x00-@\[-`{-\x7f])")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = file.read()
        self.tokenizer = Tokenizer.from_str(settings)
        parts = json.loads(settings)
        splitter, model, vocabulary = parts.get("pre_tokenizer") or {}, parts["model"], self.tokenizer.get_vocab()
        plain = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and not parts.get("normalizer")
        # Every byte of a text is then in one token, and stands there as one character.
        plain &= model.get("type") == "BPE" and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
        plain &= vocabulary.keys() >= set(ByteLevel.alphabet())
        # Added tokens are found in the text as it is, so a cut must not go through one.
        self.cuts = plain and all(re.fullmatch(r"[!-@\[-`{-~][!-~]*", t["content"]) for t in parts.get("added_tokens", []))
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.words, self.parts = _Spellings(), _Spellings()

    def _places(self, words: list[str]) -> np.ndarray:
        return self.words.places(words, self._spell_words)

    def _spell_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word, and the tokens. Words are encoded in two parts."""
        parts = []
        for word in words:
            letters = self.LETTERS.match(word)
            end = letters.end() if letters else len(word)
            parts += word[:end], word[end:]
        places = self.parts.places(parts, self._spell_parts)
        return self.parts.size[places].reshape(-1, 2).sum(axis=1), self.parts.spelled(places)

    def _spell_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts, encoded together. Their lengths in bytes tell whose the tokens are."""
        encoded = self.tokenizer.encode_batch_fast([parts], is_pretokenized=True, add_special_tokens=False)[0]
        tokens = np.array(encoded.ids, np.uint32)
        ends = np.cumsum(pc.binary_length(pa.array(parts, pa.large_string())).to_numpy())
        return np.diff(np.searchsorted(np.cumsum(self.token_bytes[tokens]), ends, side="right"), prepend=0), tokens

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; NULL counts as an empty text."""
        texts = texts.fill_null("")
        if not self.cuts:
            encoded = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return [np.array(e.ids, np.uint32) for e in encoded]
        if len(self.words.known) > KNOWN_WORDS:
            self.words = _Spellings()
        if len(self.parts.known) > KNOWN_WORDS:
            self.parts = _Spellings()
        # Texts with other white space after a space need a look at each cut.
        spaced = pc.match_substring_regex(texts, r" ([^!-~\pL\pN_]|$)")
        odd = iter([self.words.spelled(self._places(re.split(r"(?= [!-~\w])", t))) for t in texts.filter(spaced).to_pylist()])
        words = pc.split_pattern(texts.filter(pc.invert(spaced)), " ")
        starts = words.offsets.to_numpy()
        flat = words.flatten()
        coded = flat.dictionary_encode()
        places = self._places([" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)])[coded.indices.to_numpy()]
        # The first word of a text has no space before it.
        places[starts[:-1]] = self._places(flat.take(pa.array(starts[:-1])).to_pylist())
        ends = np.concatenate(([0], np.cumsum(self.words.size[places])))[starts[1:]]
        plain = iter(np.split(self.words.spelled(places), ends[:-1]))
        return [next(odd if s else plain) for s in spaced.to_pylist()]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder for all tasks of a worker process, which share its words."""
    # Spark already runs a task on each core. Threads of the tokenizer would each keep memory besides.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(path)


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, end_token: int = END_TOKEN, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file ``tokenizer`` and write shards to the new folder ``path``.

    Documents are in ascending order of doc_id (NULL first), repeated ids in an
    order that their texts decide. Each ends with ``end_token``; a NULL text has no other
    token. A task holds the tokens of one shard at a time.
    """

    end = np.array([end_token], np.uint32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        size = shard = 0

        def packed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(tokens))
            row = [part, shard, matrix.size, ids, [len(t) for t in tokens], matrix.zeros, matrix.planes, matrix.ones_before]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, layout.types, strict=True)], schema=layout)

        for batch in batches:
            texts = batch.column("text")
            for some in _slices(pc.utf8_length(texts).fill_null(0).to_pylist(), BATCH_CHARS):
                encoded = _encoder(tokenizer).encode(texts[some])
                for doc_id, text in zip(batch.column("doc_id")[some].to_pylist(), encoded, strict=True):
                    ids.append(doc_id)
                    tokens.append(np.concatenate((text, end)))
                    size += len(text) + 1
                    if size >= shard_tokens:
                        yield packed()
                        ids, tokens, size, shard = [], [], 0, shard + 1
        if tokens:
            yield packed()

    layout = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
    # Range bounds are sampled, so the key has no texts; a hash also splits rows that share an id.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    ordered = keyed.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Slices of successive items with a total size of about ``most``."""
    first = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(sizes):
        yield slice(first, len(sizes))


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``shard`` and ``first``, the number of tokens in all shards before.

    Few rows per part are summed first, so no task meets more than the parts or one part's shards.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("part", "shard", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.join(parts, "part").select("part", "shard", (F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("first"))


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``tokens`` of every stored document.

    ``tokens`` holds the ids as unsigned 32-bit little-endian integers.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                matrix = WaveletMatrix(row.n_tokens, list(row.zeros), list(row.planes), list(row.ones_before))
                data, ends = matrix.tokens().astype("<u4").tobytes(), np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                ids = pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], dtype="Int64")
                for some in _slices(row.doc_tokens.tolist(), BATCH_CHARS):
                    tokens = [data[4 * a : 4 * b] for a, b in zip(starts[some], ends[some], strict=True)]
                    yield pd.DataFrame(
                        {"doc_id": ids[some], "start": row.first + starts[some], "n_tokens": row.doc_tokens[some], "tokens": tokens}
                    )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).join(shard_starts(spark, path), ["part", "shard"])
    return shards.mapInPandas(unpack, "doc_id long, start long, n_tokens long, tokens binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``doc_id`` and ``at`` (place in the document) of every occurrence of ``token``, looked up in the planes."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                at = WaveletMatrix(row.n_tokens, list(row.zeros), list(row.planes), list(row.ones_before)).occurrences(token)
                ends = np.cumsum(row.doc_tokens)
                owner = np.searchsorted(ends, at, side="right")
                ids = pd.array([None if pd.isna(row.doc_ids[i]) else int(row.doc_ids[i]) for i in owner], dtype="Int64")
                yield pd.DataFrame({"doc_id": ids, "at": at - (ends - row.doc_tokens)[owner]})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.mapInPandas(look_up, "doc_id long, at long")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often ``token`` occurs in all shards, counted in the planes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                WaveletMatrix(r.n_tokens, list(r.zeros), list(r.planes), list(r.ones_before)).count(token)
                for r in batch.itertuples(index=False)
            ]
            yield pd.DataFrame({"n": found})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "zeros", "planes", "ones_before")
    return shards.mapInPandas(count, "n long").agg(F.sum("n")).first()[0] or 0
