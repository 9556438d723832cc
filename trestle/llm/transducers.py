"""Weighted acyclic automata that count sequences of labels.

A ``CountTransducer`` maps sequences of labels (here: the words of a phrase) to
counts. Equal endings with equal counts are stored once. What is below a state
adds up to the count of everything that starts with the labels on the way to it,
so one automaton of long phrases also counts all their beginnings.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

Labels = tuple[bytes, ...]
#: Weight of the sequence that ends here, and the arcs: labels with the states they lead to.
State = tuple[int, tuple[tuple[bytes, int], ...]]


class CountTransducer:
    def __init__(self, states: list[State]):
        """``states`` holds each state after those that its arcs lead to; the last is the first to enter."""
        self.states = states
        self.totals: list[int] = []
        for weight, arcs in states:
            self.totals.append(weight + sum(self.totals[state] for _, state in arcs))

    @classmethod
    def build(cls, entries: Iterable[tuple[Labels, int]]) -> CountTransducer:
        """From sequences in ascending order, each with its count; equal ones add up.

        Only the states of the latest sequence are open. Once the next one takes
        another way, they are closed and shared with an equal state if there is one.
        """
        known: dict[State, int] = {}
        open_states: list[list] = [[0, []]]
        last: list[bytes] = []

        def close(depth: int) -> None:
            while len(last) > depth:
                weight, arcs = open_states.pop()
                state = known.setdefault((weight, tuple(arcs)), len(known))
                open_states[-1][1].append((last.pop(), state))

        for labels, weight in entries:
            depth = 0
            for mine, other in zip(labels, last):
                if mine != other:
                    break
                depth += 1
            close(depth)
            for label in labels[depth:]:
                last.append(label)
                open_states.append([0, []])
            open_states[-1][0] += weight
        close(0)
        weight, arcs = open_states[0]
        return cls([*known, (weight, tuple(arcs))])

    @classmethod
    def union(cls, parts: Iterable[CountTransducer]) -> CountTransducer:
        """All sequences of ``parts``, their counts added."""
        return cls.build(heapq.merge(*[part.entries() for part in parts]))

    def entries(self) -> Iterator[tuple[Labels, int]]:
        """All sequences in ascending order with their own counts."""
        return ((labels, self.states[state][0]) for labels, state in self._walk(0) if self.states[state][0])

    def beginnings(self, least: int) -> Iterator[tuple[Labels, int]]:
        """Every beginning of a sequence that at least ``least`` sequences share, with their number."""
        return ((labels, self.totals[state]) for labels, state in self._walk(least))

    def _walk(self, least: int) -> Iterator[tuple[Labels, int]]:
        ways: list[tuple[Labels, int]] = [((), len(self.states) - 1)]
        while ways:
            labels, state = ways.pop()
            if self.totals[state] >= least:
                yield labels, state
                ways.extend(((*labels, label), after) for label, after in reversed(self.states[state][1]))

    def compose(self, asked: CountTransducer) -> Iterator[tuple[Labels, int]]:
        """For each sequence of ``asked``: how many of these sequences begin with it, 0 included.

        Both automata are walked together, so common beginnings are looked up once.
        """
        ways: list[tuple[Labels, int, int | None]] = [((), len(asked.states) - 1, len(self.states) - 1)]
        while ways:
            labels, one, own = ways.pop()
            if asked.states[one][0]:
                yield labels, 0 if own is None else self.totals[own]
            arcs = {} if own is None else dict(self.states[own][1])
            ways.extend(((*labels, label), after, arcs.get(label)) for label, after in asked.states[one][1])
