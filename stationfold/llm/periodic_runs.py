"""Periodic runs in text: stretches of words that repeat with a fixed period.

Periods are searched by scale. For periods from 2**s on, the text is covered by
windows that a run of such a period must hold twice, one period apart. Both
windows have the same smallest word group (their minimizer), so pairs of equal
minimizers at a distance of that scale are the seeds; each is extended as far as
the period holds. Periods too short for windows are scanned directly, by comparing
the text with itself at each lag.

Groups inside a run of much shorter period would repeat too often. They are left
out as minimizers; what only they could reveal are runs that start within one run
of short period and end within the next, whose periods follow from those two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_LENGTH = 12
# Periods below are found by direct scans.
FIRST_SCALE = 4
# Words that are searched together; a longer text is searched on its own.
BATCH_WORDS = 1 << 18

_FAR = np.iinfo(np.uint64).max


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key a number that only equal keys share; 0 if no other key is equal."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    alone = new & np.append(new[1:], True)
    names = np.cumsum(new)
    names[alone] = 0
    out = np.empty(len(keys), np.int64)
    out[order] = names
    return out


class _Text:
    """Word sequences with names for their groups of 1, 2, 4, ... words; equal groups have equal names.

    A name is 0 where a group occurs once, so groups that repeat nowhere cost nothing further.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.names = [_repeated(words)]
        while True:
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            if 2 * half > self.size:
                break
            at = np.flatnonzero(last[:-half])
            at = at[last[at + half] != 0]
            if not len(at):
                break
            named = np.zeros(self.size, np.int64)
            named[at] = _repeated(last[at] * (self.size + 1) + last[at + half])
            if not named.any():
                break
            self.names.append(named)

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For positions a < b: how many words from a on equal those from b on."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 1 << level
            inside = b < self.size
            same = np.zeros(len(a), bool)
            same[inside] = (names[a[inside]] == names[b[inside]]) & (names[a[inside]] != 0)
            a += same * step
            b += same * step
        return a - start

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For positions a < b: how many words before a equal those before b."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 1 << level
            inside = a >= step
            same = np.zeros(len(a), bool)
            same[inside] = (names[a[inside] - step] == names[b[inside] - step]) & (names[a[inside] - step] != 0)
            a -= same * step
            b -= same * step
        return start - a


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on, for all full windows."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _minimizers(order: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the least of some window of ``width`` positions; the largest value never counts."""
    if len(order) < width:
        return np.empty(0, np.int64)
    least = _window_least(order, width)
    padding = np.zeros(width - 1, order.dtype)
    # A position is chosen if the greatest of the least values of its windows is its own.
    reached = ~_window_least(~np.concatenate((padding, least, padding)), width)
    return np.flatnonzero((reached == order) & (order != _FAR))


def _mixed(names: np.ndarray) -> np.ndarray:
    x = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _lag_runs(names: np.ndarray, lag: int) -> np.ndarray:
    """(start, end, lag) of the stretches of period ``lag`` that hold it twice or more."""
    same = np.zeros(len(names) - lag + 2, bool)
    same[1:-1] = (names[lag:] == names[:-lag]) & (names[lag:] != 0)
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= lag
    starts, ends = starts[long_enough], ends[long_enough]
    return np.column_stack((starts, ends + lag, np.full(len(starts), lag)))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch: a stretch also found at multiples of its period keeps the smallest."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _across_seeds(text: _Text, short: np.ndarray, low: int, high: int) -> np.ndarray:
    """(position, period) for periods in [low, high) of runs that go from one run of short period into the next.

    ``short`` has runs of short periods. Where two of the same period meet, all
    distances that bring the words of one onto those of the other are periods of
    such runs.
    """
    short = short[np.lexsort((short[:, 0], short[:, 2]))]
    first, second = short[:-1], short[1:]
    meet = (first[:, 2] == second[:, 2]) & (second[:, 0] <= first[:, 1])
    seeds = []
    for (b, y, p), (b1, y1, _) in zip(first[meet].tolist(), second[meet].tolist(), strict=True):
        if min(y - b, y1 - b1) < low:
            continue
        offsets = np.arange(b1, b1 + p)
        fits = np.flatnonzero(text.equal_after(np.full(p, y - p), offsets) >= p) if y - p < b1 else np.empty(0, np.int64)
        if not len(fits):
            continue
        shift = int(offsets[fits[0]]) - (y - p)
        periods = np.arange(low + (shift - low) % p, min(high, y - b + 1, y1 - b1 + 1), p)
        at = np.maximum(b, b1 - periods)
        held = at < np.minimum(y, y1 - periods)
        seeds.append(np.column_stack((at, periods))[held])
    return np.concatenate(seeds) if seeds else np.empty((0, 2), np.int64)


def find_periodic_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All (start, end, period) of ``words`` (integers), by start and then period.

    A run is a stretch with this smallest period, at least ``min_length`` words
    and two periods long, that no neighbouring word extends. The result is exact.
    """
    text = _Text(words)
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, min(1 << FIRST_SCALE, text.size // 2 + 1)):
        found.append(_lag_runs(text.names[0], lag))
    runs = _smallest_periods(np.concatenate(found))
    for scale in range(FIRST_SCALE, len(text.names) + 1):
        low, high, group = 1 << scale, 2 << scale, 1 << (scale - 1)
        names = text.names[scale - 1]
        # Groups within a run of at most half their length as a period.
        short = runs[(2 * runs[:, 2] <= group) & (runs[:, 1] - runs[:, 0] >= group)]
        inside = np.zeros(text.size + 1, np.int64)
        np.add.at(inside, short[:, 0], 1)
        np.add.at(inside, short[:, 1] - group + 1, -1)
        usable = (names != 0) & (np.cumsum(inside[:-1]) == 0)
        at = _minimizers(np.where(usable, _mixed(names), _FAR), group + 1)
        at = at[np.argsort(names[at], kind="stable")]
        seeds = [_across_seeds(text, short, low, high)]
        # Usable groups that are equal lie more than half their length apart, so few partners are within reach.
        for step in range(1, 9):
            near, far = at[:-step], at[step:]
            paired = (names[near] == names[far]) & (far - near >= low) & (far - near < high)
            seeds.append(np.column_stack((near, far - near))[paired])
        position, period = np.concatenate(seeds).T
        if len(position):
            starts = position - text.equal_before(position, position + period)
            ends = position + period + text.equal_after(position, position + period)
            extended = np.column_stack((starts, ends, period))[ends - starts >= 2 * period]
            runs = _smallest_periods(np.concatenate((runs, extended)))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(texts: list[list[bytes]], min_length: int) -> Iterator[tuple[list[dict], str, int]]:
    """Runs, collapsed text and number of words of each text, searched together."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    flat = np.empty(starts[-1], object)
    flat[:] = [word for text in texts for word in text]
    codes, distinct = pd.factorize(flat)
    # Words of different texts never count as equal.
    words = codes + np.repeat(np.arange(len(texts)), sizes) * np.int64(len(distinct) + 1)
    runs = find_periodic_runs(words, min_length) if len(words) else np.empty((0, 3), np.int64)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        own = runs[bounds[i] : bounds[i + 1]] - [starts[i], starts[i], 0]
        if len(own):
            dropped = np.zeros(len(text) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 1], -1)
            text = [text[j] for j in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        listed = [{"start": a, "length": b - a, "period": p} for a, b, p in own.tolist()]
        yield listed, b" ".join(text).decode("utf-8", "surrogatepass"), int(sizes[i])


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period of every periodic run of the whole
    text, in words from 0, by start and then period. ``collapsed`` is the text
    with each run cut to its first period, its words joined by one space. Words
    are separated by ASCII white space. A NULL or blank text has no runs and
    collapses to an empty text. Repeated rows are reported each time; other
    columns are ignored; an empty table gives no rows.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                if texts and size + len(words) > BATCH_WORDS:
                    yield table(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
            if texts:
                yield table(ids, texts)

    def table(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        runs, collapsed, n_words = zip(*_described(texts, min_length), strict=True)
        ids = pd.array([None if pd.isna(i) else int(i) for i in ids], dtype="Int64")
        return pd.DataFrame({"doc_id": ids, "n_words": n_words, "runs": runs, "collapsed": collapsed})

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInPandas(search, schema)
