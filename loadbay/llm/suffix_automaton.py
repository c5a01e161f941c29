"""Word-level suffix automaton (Blumer et al., 1985) that tracks each match's first occurrence."""

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import repeat

_BREAK, _UNSEEN = 0, 1


class SuffixAutomaton:
    """Index of all contiguous word sequences in a set of passages, each with a corpus position.

    A state represents the sequences that share the same end positions. It stores the `length` of
    the longest one, a suffix `link` to the state of the next shorter suffix, and the earliest end
    position (`first_end`).
    """

    def __init__(self, passages: Iterable[tuple[tuple, list[bytes]]] = ()):
        """Index (position, words) pairs, which must be sorted by position."""
        self.symbols: dict[bytes, int] = {}
        self.places = []
        self.offsets = [0]
        symbol_ids = []
        for position, words in passages:
            symbol_ids += [
                self.symbols.setdefault(word, len(self.symbols) + 2) for word in words
            ]
            symbol_ids.append(_BREAK)
            self.places.append(position)
            self.offsets.append(len(symbol_ids))
        self.moves, self.length, self.link, self.first_end = _build_automaton_tables(
            symbol_ids
        )

    def to_bytes(self) -> bytes:
        """Serialize the automaton for broadcasting."""
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of `to_bytes`."""
        automaton = cls()
        vars(automaton).update(pickle.loads(serialized))
        return automaton

    def matching_statistics(self, position: tuple, words: list[bytes]) -> Iterator[int]:
        """Yield, per word, the length of the longest sequence ending there that occurs earlier.

        An earlier occurrence starts in a passage with a lower position or, if this passage is
        indexed, earlier in the same passage.
        """
        transitions = self.moves
        length = self.length
        link = self.link
        first_end = self.first_end
        index = bisect_left(self.places, position)
        end_limit = self.offsets[index]
        is_indexed = self.places[index : index + 1] == [position]
        state = match_length = 0
        for symbol in map(self.symbols.get, words, repeat(_UNSEEN)):
            while True:
                target = transitions[state].get(symbol)
                if target and first_end[target] < end_limit:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length
            end_limit += is_indexed


def _build_automaton_tables(
    symbol_ids: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    transitions = [{}]
    length = [0]
    link = [-1]
    first_end = [-1]
    last = 0
    for position, symbol in enumerate(symbol_ids):
        state, last = last, len(transitions)
        transitions.append({})
        length.append(position + 1)
        link.append(0)
        first_end.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        length.append(length[state] + 1)
        link.append(link[target])
        first_end.append(first_end[target])
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, length, link, first_end
