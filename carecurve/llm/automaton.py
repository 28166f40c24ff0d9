"""Deterministic automata for sets of byte patterns.

A pattern is a regular expression over ASCII: literals, ``\\`` escapes,
``[...]`` sets with ranges, groups, ``|`` and the repeats ``* + ? {n} {n,}``.
Patterns are compiled by subset construction; equivalent states are then merged
and bytes that no pattern tells apart share a column of the transition array.
"""

from __future__ import annotations

import re
from itertools import count

import numpy as np

#: How many bytes each stretch of a text has that is read side by side with others.
STRETCH = 256

_REPEAT = re.compile(r"[*+?]|\{(\d+)(,?)\}")
_TIMES = {"*": (0, None), "+": (1, None), "?": (0, 1)}


class _Reader:
    """Reads a pattern into nested tuples: set, sequence, choice and repeat."""

    def __init__(self, pattern: str, any_case: bool):
        self.pattern, self.at, self.any_case = pattern, 0, any_case

    def ahead(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def characters(self, *pairs: tuple[str, str]) -> tuple:
        chosen = {chr(c) for low, high in pairs for c in range(ord(low), ord(high) + 1)}
        if self.any_case:
            chosen |= {c.lower() for c in chosen} | {c.upper() for c in chosen}
        return "set", frozenset(map(ord, chosen))

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.ahead() == "|":
            self.take()
            options.append(self.sequence())
        return "choice", options

    def sequence(self) -> tuple:
        parts = []
        while self.ahead() not in ("", "|", ")"):
            part = self.single()
            repeat = _REPEAT.match(self.pattern, self.at)
            if repeat:
                self.at = repeat.end()
                least, open_end = repeat.groups()
                times = _TIMES.get(repeat[0]) or (int(least), None if open_end else int(least))
                part = "repeat", part, *times
            parts.append(part)
        return "sequence", parts

    def single(self) -> tuple:
        c = self.take()
        if c == "(":
            inside = self.choice()
            self.take()
            return inside
        if c == "[":
            pairs = []
            while self.ahead() != "]":
                low = high = self.literal()
                if self.ahead() == "-" and self.pattern[self.at + 1] != "]":
                    self.take()
                    high = self.literal()
                pairs.append((low, high))
            self.take()
            return self.characters(*pairs)
        self.at -= 1
        c = self.literal()
        return self.characters((c, c))

    def literal(self) -> str:
        c = self.take()
        return self.take() if c == "\\" else c


class _Network:
    """States with moves on sets of bytes, and free moves."""

    def __init__(self, backwards: bool):
        self.backwards, self.fresh = backwards, count()
        self.moves: dict[int, list[tuple[frozenset, int]]] = {}
        self.free: dict[int, list[int]] = {}

    def add(self, part: tuple, begin: int) -> int:
        """Add ``part`` behind state ``begin`` and return the state it ends in."""
        kind, inside = part[:2]
        if kind == "sequence":
            for piece in reversed(inside) if self.backwards else inside:
                begin = self.add(piece, begin)
            return begin
        end = next(self.fresh)
        if kind == "set":
            self.moves.setdefault(begin, []).append((inside, end))
        elif kind == "choice":
            for option in inside:
                self.free.setdefault(self.add(option, begin), []).append(end)
        else:
            least, most = part[2:]
            for _ in range(least):
                begin = self.add(inside, begin)
            # A loop gets a state of its own, so that it can't be entered from what stands before.
            loop = next(self.fresh)
            self.free.setdefault(begin, []).append(loop)
            self.free.setdefault(loop, []).append(end)
            if most is None:
                self.free.setdefault(self.add(inside, loop), []).append(loop)
            elif most > least:
                self.free.setdefault(self.add(inside, loop), []).append(end)
        return end

    def reached(self, states: set[int]) -> frozenset[int]:
        """``states`` and all that free moves lead to."""
        found, left = set(states), list(states)
        while left:
            for state in self.free.get(left.pop(), ()):
                if state not in found:
                    found.add(state)
                    left.append(state)
        return frozenset(found)


def _merged(table: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Number states so that two get the same number if no input tells them apart."""
    groups = labels
    while True:
        _, finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == groups.max():
            return groups
        groups = finer


class Automaton:
    """All ``patterns`` as one transition array.

    ``found[state]`` is the tuple of patterns that a match ends in. With
    ``anywhere`` a match may begin at every byte, else only at the first.
    ``backwards`` automata read bytes from the last to the first, so that
    matches end where they begin in the text.
    """

    def __init__(self, patterns: list[str], any_case: list[bool], backwards: bool = False, anywhere: bool = False):
        self.backwards = backwards
        network = _Network(backwards)
        start = next(network.fresh)
        ends = {}
        for number, (pattern, both) in enumerate(zip(patterns, any_case)):
            begin = next(network.fresh)
            network.free.setdefault(start, []).append(begin)
            ends[network.add(_Reader(pattern, both).choice(), begin)] = number
        sets = sorted({chosen for moves in network.moves.values() for chosen, _ in moves}, key=sorted)
        signatures = [tuple(b in chosen for chosen in sets) for b in range(256)]
        columns = {signature: i for i, signature in enumerate(dict.fromkeys(signatures))}
        #: The column of every byte, for ``bytes.translate``.
        self.columns = bytes(columns[s] for s in signatures)
        sample = [signatures.index(s) for s in columns]

        first = network.reached({start})
        numbers, rows, todo = {first: 0}, [], [first]
        for states in todo:
            moves = [move for state in states for move in network.moves.get(state, ())]
            row = []
            for byte in sample:
                after = network.reached({to for chosen, to in moves if byte in chosen})
                after = after | first if anywhere else after
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            rows.append(row)
        table = np.array(rows)
        matched = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]
        kinds = {m: i for i, m in enumerate(sorted(set(matched)))}
        groups = _merged(table, np.array([kinds[m] for m in matched]))

        # States where something matches come last, so that one comparison finds them.
        _, members = np.unique(groups, return_index=True)
        members = sorted(members.tolist(), key=lambda state: bool(matched[state]))
        place = np.empty(len(members), int)
        place[groups[members]] = np.arange(len(members))
        self.width = len(sample)
        self.start = int(place[groups[0]]) * self.width
        self.transitions = (place[groups[table[members]]] * self.width).ravel().astype(np.int32)
        self.table = self.transitions.tolist()
        self.found = [matched[state] for state in members]
        self.matching = sum(not found for found in self.found) * self.width
        #: The state that nothing leads out of, or -1.
        self.dead = next((state for state in range(0, self.matching, self.width)
                          if set(self.table[state:state + self.width]) == {state}), -1)

    def longest(self, data: bytes, at: int) -> int:
        """Where the longest match from ``at`` ends, or -1; ``data`` holds column numbers."""
        table, matching, dead, state = self.table, self.matching, self.dead, self.start
        end = at if state >= matching else -1
        for place in range(at, len(data)):
            state = table[state + data[place]]
            if state >= matching:
                end = place + 1
            elif state == dead:
                break
        return end

    def states(self, data: bytes) -> np.ndarray:
        """The state after each byte of ``data``, in the order of reading.

        Stretches of the data are read side by side, each at first as if
        nothing came before it. Where the stretch before ended in another
        state, reading is repeated until both ways meet, so the states are
        those of reading everything in one go.
        """
        columns = np.frombuffer(data.translate(self.columns), np.uint8)
        if self.backwards:
            columns = columns[::-1]
        lanes = -(-len(columns) // STRETCH)
        steps = np.zeros((lanes, STRETCH), np.uint8)
        steps.ravel()[:len(columns)] = columns
        steps = np.ascontiguousarray(steps.T)
        states = np.empty((STRETCH, lanes), np.int32)
        begun = np.full(lanes, self.start, np.int32)
        current = begun
        for step in range(STRETCH):
            current = states[step] = self.transitions[current + steps[step]]
        while True:
            before = np.concatenate([[self.start], states[-1, :-1]]).astype(np.int32)
            open_lanes = np.flatnonzero(before != begun)
            if not len(open_lanes):
                return states.T.ravel()[:len(columns)]
            begun, current = before, before[open_lanes]
            for step in range(STRETCH):
                current = self.transitions[current + steps[step, open_lanes]]
                differs = current != states[step, open_lanes]
                open_lanes, current = open_lanes[differs], current[differs]
                if not len(open_lanes):
                    break
                states[step, open_lanes] = current
