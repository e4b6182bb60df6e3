"""One deterministic automaton for many patterns, as arrays of transitions over bytes.

Patterns are read backwards. Scanning a text from its end with the automaton of
"anything, then a reversed pattern" is in a final state exactly where a match of
the pattern begins, so one pass over the bytes finds the starts for all patterns.
Each pattern's own forward automaton then gives the longest match from a start.
"""

from __future__ import annotations

import re._constants as ops
from re import _parser as parser

import numpy as np


class _States:
    """A nondeterministic automaton: byte moves, free moves, and the patterns' final states."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.final: dict[int, int] = {}

    def new(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, node, start: int, backwards: bool) -> int:
        """Add a parsed pattern from state ``start``; the state after it."""
        if isinstance(node, parser.SubPattern):
            for part in reversed(node.data) if backwards else node.data:
                start = self.add(part, start, backwards)
            return start
        kind, value = node
        if kind in (ops.LITERAL, ops.IN):
            end = self.new()
            self.moves[start].append((_bytes_of(kind, value), end))
            return end
        if kind is ops.SUBPATTERN:
            return self.add(value[-1], start, backwards)
        if kind is ops.BRANCH:
            end = self.new()
            for option in value[1]:
                self.free[self.add(option, start, backwards)].append(end)
            return end
        if kind is ops.MAX_REPEAT:
            least, most, part = value
            for _ in range(least):
                start = self.add(part, start, backwards)
            if most is ops.MAXREPEAT:
                loop = self.new()
                self.free[start].append(loop)
                self.free[self.add(part, loop, backwards)].append(loop)
                return loop
            end = self.new()
            self.free[start].append(end)
            for _ in range(most - least):
                start = self.add(part, start, backwards)
                self.free[start].append(end)
            return end
        raise ValueError(f"patterns have no {kind}")

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _bytes_of(kind, value) -> frozenset[int]:
    if kind is ops.LITERAL:
        found = {value}
    else:
        found = set()
        for k, v in value:
            found |= {v} if k is ops.LITERAL else set(range(v[0], v[1] + 1))
    if max(found) > 127:
        raise ValueError("patterns are over ASCII characters")
    return frozenset(found)


def compile_patterns(patterns: list[str], backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Transitions (state, byte) and, per state, a bit for each pattern that ends there. State 0 starts.

    Subset construction over all patterns together, then minimisation. With
    ``backwards`` patterns are reversed and may begin anywhere; without, they
    begin at the first byte, and the last state is the dead end. Patterns may use ASCII
    characters, classes, groups, ``|`` and greedy repeats.
    """
    nfa = _States()
    origin = nfa.new()
    for i, pattern in enumerate(patterns):
        begin = nfa.new()
        nfa.free[origin].append(begin)
        nfa.final[nfa.add(parser.parse(pattern), begin, backwards)] = 1 << i
    first = nfa.closure({origin})
    numbers, todo, table, ends = {first: 0}, [first], [], []
    for states in todo:
        row, targets = np.zeros(256, np.int32), [set() for _ in range(256)]
        for s in states:
            for chars, target in nfa.moves[s]:
                for c in chars:
                    targets[c].add(target)
        for c, reached in enumerate(targets):
            following = nfa.closure(reached | ({origin} if backwards else set()))
            if following not in numbers:
                numbers[following] = len(todo)
                todo.append(following)
            row[c] = numbers[following]
        table.append(row)
        ends.append(sum({nfa.final.get(s, 0) for s in states}))
    return _minimised(np.stack(table), np.array(ends, np.int64))


def _minimised(table: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart: split classes by their transitions until stable."""
    group = np.unique(ends, return_inverse=True)[1].reshape(-1)
    while True:
        seen = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if seen.max() == group.max():
            break
        group = seen
    # Number the classes by their first state, so that state 0 stays the start.
    firsts = np.unique(group, return_index=True)[1]
    order = np.argsort(firsts)
    rename = np.empty_like(order)
    rename[order] = np.arange(len(order))
    keep = firsts[order]
    return rename[group[table[keep]]].astype(np.int32), ends[keep]
