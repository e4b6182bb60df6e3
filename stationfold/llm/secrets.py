"""Secrets in text: all rules are compiled into one automaton and found in one pass over the bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from stationfold.llm.automaton import compile_patterns


class Rule(NamedTuple):
    """A kind of secret: its pattern, and what a match must also satisfy in full (if anything).

    Minimum lengths are cheaper in the second: the automaton needs a state for each step of a count.
    """

    kind: str
    pattern: str
    valid: str | None = None


_VALUE = "[A-Za-z0-9+/_.=-]"
_KEYWORD = "([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
_ASSIGNS = f"{_KEYWORD}[\"']? *[:=] *[\"']?"

RULES = (
    Rule("assign", f"{_ASSIGNS}{_VALUE}+", f"{_ASSIGNS}{_VALUE}{{6,}}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", "eyJ[^.]{8,}[.]eyJ[^.]{8,}[.][^.]{8,}"),
)


class Scanner:
    """Finds the leftmost longest matches of every rule; matches of one rule do not overlap."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.backward = compile_patterns([r.pattern for r in rules], backwards=True)
        self.forward = [compile_patterns([r.pattern]) for r in rules]
        self.valid = [re.compile(r.valid) if r.valid else None for r in rules]
        self._rows: list[list] | None = None

    def _linked(self) -> list[list]:
        """The transition arrays as lists that hold the next state's list, followed by the rules that begin there."""
        if self._rows is None:
            table, begins = self.backward
            rows: list[list] = [[] for _ in table]
            for row, targets, rules in zip(rows, table.tolist(), begins.tolist(), strict=True):
                row.extend(rows[t] for t in targets)
                row.append(rules)
            self._rows = rows
        return self._rows

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """(offset, rules as bits) wherever a match begins, last first: one pass over the bytes."""
        state, at, found = self._linked()[0], len(data), []
        for byte in reversed(data):
            at -= 1
            state = state[byte]
            if state[256]:
                found.append((at, state[256]))
        return found

    def _end(self, rule: int, data: bytes, start: int) -> int:
        table, ends = self.forward[rule]
        state, end = 0, start
        for at in range(start, len(data)):
            following = int(table[state, data[at]])
            if following == state and not ends[state] and (table[state] == state).all():
                break
            state = following
            if ends[state]:
                end = at + 1
        return end

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(rule, start, end) in characters, by start and then rule. A match that is not valid is dropped, not retried."""
        data = (text or "").encode("utf-8", "surrogatepass")
        after, found = [0] * len(self.rules), []
        for start, rules in reversed(self.starts(data)):
            for rule in range(len(self.rules)):
                if rules >> rule & 1 and start >= after[rule]:
                    after[rule] = end = self._end(rule, data, start)
                    valid = self.valid[rule]
                    if valid is None or valid.fullmatch(data[start:end].decode()):
                        found.append((start, rule, end))
        if not found or len(data) == len(text):
            return [(rule, start, end) for start, rule, end in sorted(found)]
        out, at, chars = [], 0, 0
        for start, rule, end in sorted(found):
            chars += len(data[at:start].decode("utf-8", "surrogatepass"))
            at = start
            out.append((rule, chars, chars + end - start))
        return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` for every row of ``docs`` (doc_id, text).

    ``secrets`` lists kind, start and end (in characters, end exclusive) by start
    and then by the order of the rules. It is empty for a NULL or empty text.
    Repeated rows are scanned each time. Other columns are ignored.
    """
    scanner = Scanner(rules)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                [{"kind": rules[rule].kind, "start": start, "end": end} for rule, start, end in scanner.spans(text)]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": found})

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)
