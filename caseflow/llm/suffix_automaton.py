"""A generalised suffix automaton over words (Blumer et al., 1987).

The automaton accepts every word n-gram of every item, using at most two states per word. Scanning a text takes linear
time and finds, at each position, the longest n-gram that ends there and occurs in any item.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """An index of ``(name, words, width)`` items, whose windows are their n-grams of ``width`` words."""

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[Hashable], int]]):
        self._moves: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._windows: dict[int, dict[int, set]] = {}
        for item in items:
            self._mark_windows(*item)
        # Output links: map each state to the nearest state on its suffix link path with a window. The root has none.
        self._marked = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def occurrences(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        """Yield ``(end, (state, width))`` for every window match, where ``end`` is its exclusive end word offset."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        output_links = self._marked
        state = match_length = _ROOT
        for end, word in enumerate(words, 1):
            if word not in transitions[_ROOT]:
                state = match_length = _ROOT
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length += 1
            output_state = output_links[state]
            while output_state:
                for width in self._windows[output_state]:
                    if width <= match_length:
                        yield end, (output_state, width)
                output_state = output_links[suffix_links[output_state]]

    def owners(self, window: tuple[int, int]) -> set:
        """Return the names of the items that contain this window."""
        state, width = window
        return self._windows[state][width]

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: Hashable) -> int:
        """Extend the item prefix ending at ``state`` by one word and return the resulting state."""
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the successor whose maximum length is one more than this state's, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, name: Hashable, words: Sequence[Hashable], width: int
    ) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                self._windows.setdefault(state, {}).setdefault(width, set()).add(name)
