"""Probabilistic automata inferred from examples by merging states of their
prefix tree that continue alike."""

from __future__ import annotations

import math
from collections.abc import Iterable

_UNSEEN = math.log(1e-4)


class FormatAutomaton:
    """States of a prefix tree over ``words``, merged where their continuations
    do not differ by more than chance (a Hoeffding bound at ``alpha``)."""

    def __init__(self, words: Iterable[str], alpha: float = 0.05):
        self._next: list[dict[str, int]] = [{}]
        self._taken: list[dict[str, int]] = [{}]
        self._ends = [0]
        self._visits = [0]
        for word in words:
            self._add(word)
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        self._logs = [self._log_shares(s) for s in range(len(self._next))]

    def _add(self, word: str) -> None:
        state = 0
        for symbol in word:
            self._visits[state] += 1
            self._taken[state][symbol] = self._taken[state].get(symbol, 0) + 1
            if symbol not in self._next[state]:
                self._next[state][symbol] = len(self._next)
                self._next.append({})
                self._taken.append({})
                self._ends.append(0)
                self._visits.append(0)
            state = self._next[state][symbol]
        self._visits[state] += 1
        self._ends[state] += 1

    def _differ(self, hits_a: int, a: int, hits_b: int, b: int) -> bool:
        n, m = self._visits[a], self._visits[b]
        return abs(hits_a / n - hits_b / m) > self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _alike(self, a: int, b: int) -> bool:
        pairs, seen = [(a, b)], set()
        while pairs:
            a, b = pair = pairs.pop()
            if a == b or pair in seen:
                continue
            seen.add(pair)
            if self._differ(self._ends[a], a, self._ends[b], b):
                return False
            for symbol in self._taken[a].keys() | self._taken[b].keys():
                if self._differ(self._taken[a].get(symbol, 0), a, self._taken[b].get(symbol, 0), b):
                    return False
                if symbol in self._next[a] and symbol in self._next[b]:
                    pairs.append((self._next[a][symbol], self._next[b][symbol]))
        return True

    def _fold(self, kept: int, merged: int) -> None:
        """Add the tree below ``merged`` to the automaton from ``kept`` on."""
        pairs = [(kept, merged)]
        while pairs:
            a, b = pairs.pop()
            self._visits[a] += self._visits[b]
            self._ends[a] += self._ends[b]
            for symbol, n in self._taken[b].items():
                self._taken[a][symbol] = self._taken[a].get(symbol, 0) + n
                if symbol in self._next[a]:
                    pairs.append((self._next[a][symbol], self._next[b][symbol]))
                else:
                    self._next[a][symbol] = self._next[b][symbol]

    def _merge_states(self) -> None:
        final = [0]
        settled = {0}
        while True:
            fringe = [(self._visits[t], -t, s, symbol) for s in final for symbol, t in self._next[s].items() if t not in settled]
            if not fringe:
                return
            _, t, s, symbol = max(fringe)
            for candidate in final:
                if self._alike(candidate, -t):
                    self._next[s][symbol] = candidate
                    self._fold(candidate, -t)
                    break
            else:
                final.append(-t)
                settled.add(-t)

    def _log_shares(self, state: int) -> tuple[dict[str, float], float]:
        n = self._visits[state] + 1
        return {c: math.log(k / n) for c, k in self._taken[state].items()}, math.log((self._ends[state] + 0.01) / n)

    def log_likelihood(self, word: str) -> float:
        state, total = 0, 0.0
        for i, symbol in enumerate(word):
            shares, _ = self._logs[state]
            if symbol not in shares:
                return total + _UNSEEN * (len(word) - i)
            total += shares[symbol]
            state = self._next[state][symbol]
        return total + self._logs[state][1]
