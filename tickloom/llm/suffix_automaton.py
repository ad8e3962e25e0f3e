"""A generalised suffix automaton (Blumer et al., 1985) over the words of multiple benchmark items."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the input sequences, using at most two states per input symbol.

    A state represents the substrings that share the same end positions. ``longest[state]`` is the length of its
    longest substring, and ``link[state]`` is its suffix link.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1


class WindowMatcher:
    """Matches item substrings of at least ``window`` symbols. Shorter items must match in full."""

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._automaton = automaton = SuffixAutomaton(items)
        self._window = window
        suffix_links = automaton.link
        max_lengths = automaton.longest
        short_item_states = {
            list(automaton.walk(item))[-1][0]
            for item in items
            if 0 < len(item) < window
        }

        # Map each state to the nearest accepting state on its suffix link path, including itself.
        # A state is accepting if it represents a full window or an entire short item.
        self._nearest = [ROOT] * len(suffix_links)
        for state in sorted(range(1, len(suffix_links)), key=max_lengths.__getitem__):
            is_accepting = (
                max_lengths[suffix_links[state]] < window <= max_lengths[state]
                or state in short_item_states
            )
            self._nearest[state] = (
                state if is_accepting else self._nearest[suffix_links[state]]
            )

        self._items_of: dict[int, list[int]] = {}
        for item_index, item in enumerate(items):
            min_length = min(window, len(item))
            for match_state in {
                self._nearest[state]
                for state, length in automaton.walk(item)
                if length >= min_length
            }:
                self._items_of.setdefault(match_state, []).append(item_index)

    def match(self, symbols: Iterable[int]) -> tuple[list[list[int]], set[int], int]:
        """Return the disjoint [start, end) match spans, the matched item indices and the longest match length."""
        suffix_links = self._automaton.link
        max_lengths = self._automaton.longest
        nearest = self._nearest
        window = self._window
        spans = []
        matched_states = set()
        longest_match = 0
        for end, (state, length) in enumerate(self._automaton.walk(symbols), 1):
            match_state = nearest[state]
            if match_state and length < min(window, max_lengths[match_state]):
                match_state = nearest[suffix_links[match_state]]
            if not match_state:
                continue
            match_length = length if length >= window else max_lengths[match_state]
            longest_match = max(longest_match, match_length)
            start = end - match_length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append([start, end])
            while match_state and match_state not in matched_states:
                matched_states.add(match_state)
                match_state = nearest[suffix_links[match_state]]
        return (
            spans,
            {
                item
                for match_state in matched_states
                for item in self._items_of[match_state]
            },
            longest_match,
        )
