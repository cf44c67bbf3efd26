"""Several regular expressions as one minimal deterministic automaton over bytes.

The automaton answers, in one pass over the bytes, in which lines any of the
expressions occurs. Stretches of text are scanned side by side: one array step
moves every stretch of a batch on by one byte.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from re import _parser as pattern_parser

import numpy as np

_NEWLINE = 0x0A
#: Bytes that one lane of a scan takes, up to the next place where a text can be cut.
_STRETCH = 512


@dataclass
class _Nfa:
    """moves[i]: (set of bytes, target); empty[i]: targets reached without a byte."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    empty: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def closure(self, states) -> frozenset[int]:
        seen = set(states)
        todo = list(seen)
        while todo:
            for t in self.empty[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(seen)


def _bytes_of(op: str, arg) -> frozenset[int]:
    if op == "LITERAL":
        return frozenset([arg])
    if op == "RANGE":
        return frozenset(range(arg[0], arg[1] + 1))
    if op == "IN":
        found = frozenset().union(*(_bytes_of(str(o), a) for o, a in arg if str(o) != "NEGATE"))
        return frozenset(range(256)) - found if str(arg[0][0]) == "NEGATE" else found
    raise ValueError(f"not supported in a scanned rule: {op}")


def _append(nfa: _Nfa, items, at: int, any_case: bool) -> int:
    """Add what items match after state at; returns the state behind it."""
    for op, arg in items:
        op = str(op)
        if op == "SUBPATTERN":
            at = _append(nfa, arg[3], at, any_case)
        elif op == "BRANCH":
            end = nfa.state()
            for option in arg[1]:
                nfa.empty[_append(nfa, option, at, any_case)].append(end)
            at = end
        elif op == "MAX_REPEAT":
            least, most, body = arg
            for _ in range(least):
                at = _append(nfa, body, at, any_case)
            if most == pattern_parser.MAXREPEAT:
                loop = nfa.state()
                nfa.empty[at].append(loop)
                nfa.empty[_append(nfa, body, loop, any_case)].append(loop)
                at = loop
            else:
                end = nfa.state()
                nfa.empty[at].append(end)
                for _ in range(most - least):
                    at = _append(nfa, body, at, any_case)
                    nfa.empty[at].append(end)
                at = end
        else:
            accepted = _bytes_of(op, arg)
            if any_case:
                accepted |= {ord(chr(b).swapcase()) for b in accepted if b < 128 and chr(b).isalpha()}
            target = nfa.state()
            nfa.moves[at].append((accepted, target))
            at = target
    return at


def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart, splitting blocks until they are stable. State 0 stays first."""
    block, blocks = accepts.astype(np.int32), 0
    while True:
        names: dict[bytes, int] = {}
        rows = np.column_stack([block, block[table]])
        block = np.array([names.setdefault(row.tobytes(), len(names)) for row in rows], dtype=np.int32)
        if len(names) == blocks:
            first = np.unique(block, return_index=True)[1]
            return block[table[first]], accepts[first]
        blocks = len(names)


class LineScanner:
    """Finds the lines in which at least one rule matches.

    rules: (pattern, flags); flags may hold re.IGNORECASE, for ASCII letters.
    Patterns may use literals, classes, groups, alternatives and greedy
    repetition, and may not match a line break.
    """

    def __init__(self, rules: Sequence[tuple[str, int]]):
        nfa = _Nfa()
        start = nfa.state()
        ends = []
        for pattern, flags in rules:
            begin = nfa.state()
            nfa.empty[start].append(begin)
            ends.append(_append(nfa, pattern_parser.parse(pattern), begin, bool(flags & re.IGNORECASE)))
        self._class, samples = _byte_classes({accepted for moves in nfa.moves for accepted, _ in moves})
        root = nfa.closure([start])
        known, rows, accepts, todo = {root: 0}, [], [], [root]
        for states in todo:
            accepts.append(not states.isdisjoint(ends))
            moves = [move for s in states for move in nfa.moves[s]]
            row = []
            for b in samples:
                after = nfa.closure(t for accepted, t in moves if b in accepted) | root  # a match may begin anywhere
                if after not in known:
                    known[after] = len(known)
                    todo.append(after)
                row.append(known[after])
            rows.append(row)
        table, accepts = _minimal(np.array(rows), np.array(accepts))
        # Accepting states come last, so that the highest state a stretch has seen tells whether it matched.
        order = np.argsort(accepts, kind="stable")
        place = np.argsort(order)
        table, start_state = place[table[order]], place[0]
        self._next = (table * table.shape[1]).astype(np.int32).reshape(-1)
        self._start = np.int32(start_state * table.shape[1])
        self._accepting = int((~accepts).sum()) * table.shape[1]
        self.states = len(accepts)
        # No match goes over a byte that leads every state back to the start: texts can be cut there.
        forgets = (table == start_state).all(axis=0)
        self._forgets = bytes(bool(forgets[c]) for c in self._class)
        if not self._forgets[_NEWLINE]:
            raise ValueError("a rule may not match a line break")

    def matching_lines(self, raw: bytes) -> list[tuple[int, int]]:
        """Starts and ends, in raw, of the lines that hold a match; in order."""
        cuts = np.flatnonzero(np.frombuffer(raw.translate(self._forgets), dtype=bool))
        near = np.searchsorted(cuts, np.arange(0, len(raw), _STRETCH))
        edges = np.unique(np.concatenate([[0], cuts[near[near < len(cuts)]], [len(raw)]]))
        lengths = np.diff(edges)
        order = np.argsort(-lengths, kind="stable")
        at, lengths = edges[:-1][order], lengths[order]
        kind = np.frombuffer(raw.translate(self._class), dtype=np.uint8)
        state = np.full(len(order), self._start, dtype=np.int32)
        highest = state.copy()
        longest = int(lengths[0]) if len(lengths) else 0
        live = np.searchsorted(-lengths, -np.arange(longest), side="left")  # stretches longer than each offset
        for step, n in enumerate(live.tolist()):
            state = self._next[state[:n] + kind[at[:n] + step]]
            np.maximum(highest[:n], state, out=highest[:n])
        lines = []
        for i in np.sort(order[highest >= self._accepting]).tolist():
            for hit in _lines_of(raw, int(edges[i]), int(edges[i + 1])):
                if not lines or hit[0] > lines[-1][0]:
                    lines.append(hit)
        return lines


def _byte_classes(sets: set[frozenset[int]]) -> tuple[bytes, list[int]]:
    """Number the bytes so that those in the same sets share a number; one byte of each class."""
    names: dict[tuple[bool, ...], int] = {}
    kinds = [names.setdefault(tuple(b in s for s in sets), len(names)) for b in range(256)]
    return bytes(kinds), [kinds.index(k) for k in range(len(names))]


def _lines_of(raw: bytes, start: int, end: int) -> list[tuple[int, int]]:
    """The lines that raw[start:end] touches."""
    found, at = [], raw.rfind(b"\n", 0, start) + 1
    while at <= end:
        stop = raw.find(b"\n", at)
        stop = len(raw) if stop < 0 else stop
        found.append((at, stop))
        at = stop + 1
    return found
