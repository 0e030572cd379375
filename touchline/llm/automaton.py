"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Sequence
from functools import reduce

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over multiple token sequences.

    `moves[state]` holds the transitions from token to next state. `ends[state]` lists occurrences
    of the state's substrings as (sequence index, exclusive end position). `whole[state]` lists the
    complete sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        state = ROOT
        for seq_id, tokens in enumerate(sequences):
            # End each sequence with a unique sentinel so that matches cannot span sequences.
            for token in (*tokens, -1 - seq_id):
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for seq_id, tokens in enumerate(sequences):
            prefix = ROOT
            for end, token in enumerate(tokens, 1):
                prefix = state = self.moves[prefix][token]
                while state != ROOT:
                    self.ends[state].append((seq_id, end))
                    state = self._links[state]
        self.whole: list[list[int]] = [[] for _ in self.moves]
        for seq_id, tokens in enumerate(sequences):
            state = reduce(
                lambda current, token: self.moves[current][token], tokens, ROOT
            )
            if state != ROOT:
                self.whole[state].append(seq_id)
        for state in sorted(range(1, len(self.moves)), key=self._longest.__getitem__):
            self.whole[state] += self.whole[self._links[state]]

    def step(self, state: int, length: int, token: int) -> tuple[int, int]:
        """Consume one token and return the state and length of the longest match."""
        while token not in self.moves[state]:
            if state == ROOT:
                return ROOT, 0
            state = self._links[state]
            length = self._longest[state]
        return self.moves[state][token], length + 1

    def _extend(self, last: int, token: int) -> int:
        new_state = self._add(self._longest[last] + 1, ROOT, {})
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self._links[state]
        if state < 0:
            return new_state
        target = self.moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            self._links[new_state] = target
            return new_state
        clone = self._add(
            self._longest[state] + 1, self._links[target], dict(self.moves[target])
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self._links[state]
        self._links[target] = self._links[new_state] = clone
        return new_state

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1
