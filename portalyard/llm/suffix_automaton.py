"""A generalised suffix automaton that indexes every substring of multiple token sequences in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton whose states represent substrings with the same end positions (Blumer et al., 1985).

    ``longest[state]`` is the length of the state's longest substring. ``link[state]`` is its suffix link: the state of
    the longest suffix with more end positions. ``moves[state]`` holds its transitions, from token to next state.
    """

    def __init__(self) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, tokens: Iterable[Hashable]) -> None:
        """Add a sequence to the index. Matches never cross sequence boundaries."""
        transitions, link = self.moves, self.link
        last = ROOT
        for token in tokens:
            if token in transitions[last]:
                last = self._exact_successor(last, token)
                continue
            suffix = last
            last = self._new_state({}, ROOT, self.longest[last] + 1)
            while suffix >= ROOT and token not in transitions[suffix]:
                transitions[suffix][token] = last
                suffix = link[suffix]
            if suffix >= ROOT:
                link[last] = self._exact_successor(suffix, token)

    def _new_state(
        self, transitions: dict[Hashable, int], link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        transitions, link = self.moves, self.link
        target = transitions[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        link[target] = clone = self._new_state(
            transitions[target].copy(), link[target], length
        )
        while state >= ROOT and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = link[state]
        return clone

    def longest_prefix(self, tokens: Sequence[Hashable], start: int) -> tuple[int, int]:
        """Return the state and end index of the longest indexed substring starting at ``tokens[start]``."""
        transitions, state = self.moves, ROOT
        for end in range(start, len(tokens)):
            next_state = transitions[state].get(tokens[end])
            if next_state is None:
                return state, end
            state = next_state
        return state, len(tokens)

    def follow(
        self, tokens: Iterable[Hashable], state: int = ROOT, length: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        link = self.link
        max_lengths = self.longest
        for token in tokens:
            next_state = transitions[state].get(token)
            while next_state is None and state != ROOT:
                state = link[state]
                length = max_lengths[state]
                next_state = transitions[state].get(token)
            if next_state is not None:
                state, length = next_state, length + 1
            yield state, length
