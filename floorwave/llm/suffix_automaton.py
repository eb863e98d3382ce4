"""A generalised suffix automaton that matches the word n-grams (windows) of a set of items against a word stream.

Each state represents the word sequences that share the same end positions in the items. These are suffixes
of one another, and the state's suffix link points to the state of the next shorter suffix. The number of
states and transitions is linear in the total item length, and a stream is scanned in linear time.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

Word = Hashable
Item = tuple[str | None, Sequence[Word]]


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton whose root, state 0, represents the empty sequence.

    ``windows[state]`` lists the (length, item ID) of each window that the state represents. ``marked[state]``
    is the nearest state with windows on the suffix-link path, including the state itself, or 0 if there is none.
    """

    moves: list[dict[Word, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, list[tuple[int, str | None]]] = field(default_factory=dict)
    marked: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, items: Sequence[Item], window_length: Callable[[int], int]) -> Self:
        """Build the automaton, using windows of ``window_length(n)`` words for an item of ``n`` words."""
        automaton = cls()
        for _, words in items:
            state = 0
            for word in words:
                state = automaton._extend(state, word)
        for item_id, words in items:
            automaton._mark(words, (window_length(len(words)), item_id))
        automaton.marked.extend([0] * len(automaton.links))
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            has_windows = state in automaton.windows
            automaton.marked[state] = (
                state if has_windows else automaton.marked[automaton.links[state]]
            )
        return automaton

    def scan(
        self, words: Sequence[Word]
    ) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Return the length of the longest match with any item, the matched window spans, and their item IDs."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        marked = self.marked
        state = match_length = longest_match = 0
        spans, item_ids, max_width_cache = [], set(), {}
        for end, word in enumerate(words, 1):
            while (target := transitions[state].get(word)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if target is None:
                continue
            state = target
            match_length += 1
            if match_length > longest_match:
                longest_match = match_length
            if marked[state]:
                if (state, match_length) not in max_width_cache:
                    matches = list(self._windows_ending(state, match_length))
                    max_width_cache[state, match_length] = max(
                        (length for length, _ in matches), default=0
                    )
                    item_ids.update(item_id for _, item_id in matches)
                if width := max_width_cache[state, match_length]:
                    spans.append((end - width, end))
        return longest_match, spans, item_ids

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, str | None]]:
        state = self.marked[state]
        while state:
            yield from (
                window for window in self.windows[state] if window[0] <= match_length
            )
            state = self.marked[self.links[state]]

    def _mark(self, words: Sequence[Word], window: tuple[int, str | None]) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= window[0]:
                state = self.links[state]
            if (
                end >= window[0]
                and window not in self.windows.setdefault(state, [])[-1:]
            ):
                self.windows[state].append(window)

    def _extend(self, last: int, word: Word) -> int:
        if word in self.moves[last]:
            return self._solid_target(last, word)
        new_state = self._add_state({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, state: int, word: Word) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict[Word, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
