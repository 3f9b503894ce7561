"""A generalised suffix automaton over word ids (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the input sequences, using fewer than two states per input word.

    Each state represents the substrings with the same set of end positions. ``lengths`` holds the
    length of each state's longest substring, and ``links`` holds its suffix link.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._direct_successor(state, word)
        new_state = self._add_state({}, ROOT, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._direct_successor(state, word)
        return new_state

    def _direct_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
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

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
