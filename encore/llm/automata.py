"""Learns the format of strings as a probabilistic automaton.

The examples form a prefix tree with counts.  States whose futures do not
differ by more than chance (a Hoeffding bound on the share of each next symbol
and of ending there) are merged, from the root outwards, until every pair of
states left is told apart by the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import log, sqrt


class Automaton:
    """State 0 is the start; ``steps[state]`` maps a symbol to (next state, count), ``ends`` counts strings that end."""

    def __init__(self, examples: Iterable[str], doubt: float = 0.05):
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.ends = [0]
        self.seen = [0]
        for text in examples:
            self._add(text)
        self._bound = sqrt(0.5 * log(2 / doubt))
        self._merge_states()

    @classmethod
    def of_contexts(cls, counts: Iterable[tuple[str, str, int]], length: int) -> Automaton:
        """The automaton whose states are the last ``length`` symbols.

        ``counts`` says how often each symbol follows a context; an empty symbol is the end.
        """
        self = cls(())
        states = {"": 0}

        def state(context: str) -> int:
            if context not in states:
                states[context] = len(self.steps)
                self.steps.append({})
                self.ends.append(0)
                self.seen.append(0)
            return states[context]

        for context, symbol, n in counts:
            own = state(context)
            self.seen[own] += n
            if symbol:
                self.steps[own][symbol] = state((context + symbol)[-length:]), n
            else:
                self.ends[own] += n
        return self

    def _add(self, text: str) -> None:
        state = 0
        self.seen[0] += 1
        for symbol in text:
            to, count = self.steps[state].get(symbol, (len(self.steps), 0))
            if not count:
                self.steps.append({})
                self.ends.append(0)
                self.seen.append(0)
            self.steps[state][symbol] = (to, count + 1)
            self.seen[to] += 1
            state = to
        self.ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether the futures of two states differ by chance only."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.seen[a], self.seen[b]
            if not n or not m:
                continue
            most = self._bound * (1 / sqrt(n) + 1 / sqrt(m))
            if most >= 1:
                continue  # too few examples to tell them apart, here or further on
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                x, y = self.steps[a].get(symbol, (-1, 0)), self.steps[b].get(symbol, (-1, 0))
                if abs(x[1] / n - y[1] / m) > most:
                    return False
                if x[1] and y[1]:
                    waiting.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a subtree to a state and what follows it."""
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            self.seen[into] += self.seen[tree]
            self.ends[into] += self.ends[tree]
            for symbol, (child, count) in self.steps[tree].items():
                to, own = self.steps[into].get(symbol, (child, 0))
                self.steps[into][symbol] = (to, own + count)
                if own:
                    waiting.append((to, child))

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            # The most visited state that follows a settled one, still the root of a tree.
            known = set(settled)
            border = {(self.seen[to], -to): (state, symbol, to) for state in settled
                      for symbol, (to, _) in self.steps[state].items() if to not in known}
            if not border:
                return
            state, symbol, to = border[max(border)]
            same = next((s for s in settled if self._alike(s, to)), None)
            if same is None:
                settled.append(to)
            else:
                self.steps[state][symbol] = (same, self.steps[state][symbol][1])
                self._fold(same, to)

    def score(self, text: str, symbols: int) -> float:
        """Log-likelihood of ``text``; ``symbols`` is the size of the alphabet, for what no example shows."""
        state, total = 0, 0.0
        for i, symbol in enumerate(text):
            n = self.seen[state] + 0.1 * (symbols + 1)
            to, count = self.steps[state].get(symbol, (-1, 0))
            total += log((count + 0.1) / n)
            if to < 0:  # off the automaton: any symbol as likely as any other
                return total - (len(text) - i) * log(symbols + 1)
            state = to
        return total + log((self.ends[state] + 0.1) / (self.seen[state] + 0.1 * (symbols + 1)))
