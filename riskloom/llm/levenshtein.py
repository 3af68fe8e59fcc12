"""Fuzzy-match words against a lexicon by edit distance, in time that depends only on word length.

The terms are stored in a trie, and a Levenshtein automaton runs over all of them at once: a state is
the set of trie nodes reachable from the input prefix, each with its minimum edit count. States and
transitions are computed lazily and cached, so nearly every character costs one table lookup.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.buffers import Ragged, lengths_to_offsets

MAX_EDITS = 2

_DEAD, _START, _UNKNOWN = 0, 1, -1
# The cache is reset once its states and transitions exceed this many entries.
_MAX_ENTRIES = 4_000_000
_WORDS_AT_ONCE = 16_384


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 0 for up to three characters, 1 for up to seven, else 2."""
    return min(len(term) // 4, MAX_EDITS)


class LexiconAutomaton:
    def __init__(self, terms: Sequence[str]):
        alphabet = {
            char: symbol for symbol, char in enumerate(sorted(set("".join(terms))), 1)
        }
        # Symbol 0 represents any character outside the lexicon's alphabet.
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._symbols[list(map(ord, alphabet))] = list(alphabet.values())
        self._width = len(alphabet) + 1
        self._children: list[dict[int, int]] = [{}]
        # Per node: the maximum edit distance allowed by any term in its subtree.
        self._budgets = [max(map(allowed_edits, terms), default=0)]
        self._endings: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            node = 0
            for char in term:
                node = self._children[node].setdefault(
                    alphabet[char], len(self._children)
                )
                if node == len(self._children):
                    self._children.append({})
                    self._budgets.append(0)
                self._budgets[node] = max(self._budgets[node], allowed_edits(term))
            self._endings[node] = term_index, allowed_edits(term)
        self._forget()

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a ``(word_index, term_index, edits)`` row for each match within the term's edit limit."""
        results = []
        for start in range(0, len(words), _WORDS_AT_ONCE):
            if self._entries > _MAX_ENTRIES:
                self._forget()
            states = self._run(words[start : start + _WORDS_AT_ONCE])
            for i in np.flatnonzero(np.isin(states, list(self._accepted))):
                results += [
                    (start + i, term_index, edits)
                    for term_index, edits in self._accepted[states[i]]
                ]
        return np.array(results, np.int64).reshape(-1, 3)

    def _run(self, words: pa.Array) -> np.ndarray:
        utf32_bytes = (
            Ragged.of_bytes(words).values.tobytes().decode().encode("utf-32-le")
        )
        symbols = self._symbols.take(np.frombuffer(utf32_bytes, np.uint32), mode="clip")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START, np.int64)
        active = np.flatnonzero(np.diff(offsets))
        positions = offsets[active]
        while len(active):
            transitions = states[active] * self._width + symbols[positions]
            for transition in np.unique(
                transitions[self._moves[transitions] == _UNKNOWN]
            ).tolist():
                next_state = self._follow(*divmod(transition, self._width))
                self._moves[transition] = next_state
            states[active] = self._moves[transitions]
            still_active = (states[active] != _DEAD) & (
                positions + 1 < offsets[active + 1]
            )
            active = active[still_active]
            positions = positions[still_active] + 1
        return states

    def _forget(self) -> None:
        self._states: list[tuple[int, ...]] = []
        self._numbers: dict[tuple[int, ...], int] = {}
        self._accepted: dict[int, list[tuple[int, int]]] = {}
        self._moves = np.full(self._width, _UNKNOWN, np.int32)
        self._entries = 0
        self._state_of([])
        self._state_of([(0, 0)])

    def _follow(self, state_id: int, symbol: int) -> int:
        """Return the next state id after consuming ``symbol`` as an insertion, match or substitution."""
        frontier = []
        for entry in self._states[state_id]:
            node, edits = divmod(entry, MAX_EDITS + 1)
            children = self._children[node]
            if edits < self._budgets[node]:
                frontier += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
            if symbol in children:
                frontier.append((children[symbol], edits))
        return self._state_of(frontier)

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for ``frontier`` and all nodes reachable by deletions (epsilon closure)."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(
            sorted(node * (MAX_EDITS + 1) + edits for node, edits in min_edits.items())
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._entries += len(state) + self._width
            if len(self._states) * self._width > len(self._moves):
                self._moves = np.append(
                    self._moves, np.full_like(self._moves, _UNKNOWN)
                )
            for node in min_edits.keys() & self._endings.keys():
                term_index, max_edits = self._endings[node]
                if min_edits[node] <= max_edits:
                    self._accepted.setdefault(state_id, []).append(
                        (term_index, min_edits[node])
                    )
        return state_id
