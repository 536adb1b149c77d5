"""Fuzzy matching of words against a lexicon.

Each word is represented as a Levenshtein automaton with one bit mask per edit count (Wu and Manber,
1992). A batch of automata traverses the lexicon's trie together, and a branch is pruned as soon as
its automaton has no active state. One half of a term contains at most half of the edits, so the
search runs once forwards and once backwards, with half the edit budget up to the midpoint (Mihov
and Schulz, 2004). Traversal starts at the word's own first letter. If both ends of a word are
misspelled, its interior must match exactly, so traversal also starts at the first letter of terms
whose next letters match the word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tapehouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

MAX_TERM_LENGTH = 60
_MAX_EDITS = 2
_MAX_SUFFIX_LETTERS = 3
NO_TERM = -1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for up to three letters, 1 for up to eight, else 2."""
    return (len(term) > 3) + (len(term) > 8)


class TermMatcher:
    """Finds the closest term to each word by edit distance, breaking ties by term order."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        self._size = max(len(terms), 1)
        self._forwards = _Trie(terms)
        self._backwards = _Trie([term[::-1] for term in terms])

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index (or ``NO_TERM``) and edit distance per word in ``code_points``."""
        best = np.full(len(starts), (_MAX_EDITS + 1) * self._size)
        candidates = np.flatnonzero(ends - starts <= MAX_TERM_LENGTH + _MAX_EDITS)
        for offset in range(0, len(candidates), 2048):
            batch = candidates[offset : offset + 2048]
            lengths = ends[batch] - starts[batch]
            chars = code_points[concat_ranges(starts[batch], lengths)]
            for trie, step in ((self._forwards, 1), (self._backwards, -1)):
                for words, terms, edits in trie.intersect(
                    chars[::step], lengths[::step], step > 0
                ):
                    np.minimum.at(
                        best, batch[::step][words], edits * self._size + terms
                    )
        edits, terms = np.divmod(best, self._size)
        return np.where(edits <= _MAX_EDITS, terms, NO_TERM), edits


class _Trie:
    """An array-backed trie, numbered breadth-first so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        edit_budgets = {"": 0}
        for term in terms:
            for size in range(1, len(term) + 1):
                edits = allowed_edits(term) // (2 if 2 * size <= len(term) else 1)
                edit_budgets[term[:size]] = max(edit_budgets.get(term[:size], 0), edits)
        prefixes = sorted(edit_budgets, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        alphabet = sorted({ord(prefix[-1]) for prefix in prefixes[1:]})

        # Letter id 0 is reserved for characters that do not occur in any term.
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._letters[alphabet] = 1 + np.arange(len(alphabet))
        self._entered_by = np.append(
            0, self._letters[[ord(prefix[-1]) for prefix in prefixes[1:]]]
        )
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._fanout = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._fanout) + 1
        self._below_root = np.zeros(len(alphabet) + 1, np.int64)
        root_children = 1 + np.arange(self._fanout[0])
        self._below_root[self._entered_by[root_children]] = root_children
        self._slack = np.array([edit_budgets[prefix] for prefix in prefixes])
        self._term, self._allowed = np.full((2, len(prefixes)), NO_TERM)
        for index, term in reversed(list(enumerate(terms))):
            self._term[node_ids[term]], self._allowed[node_ids[term]] = (
                index,
                allowed_edits(term),
            )

        long_terms = [term for term in terms if allowed_edits(term) == _MAX_EDITS]
        long_term_prefixes = sorted(
            {term[: 1 + _MAX_SUFFIX_LETTERS] for term in long_terms}
        )
        letters = self._letters[[ord(letter) for letter in "".join(long_term_prefixes)]]
        starts = np.arange(len(long_term_prefixes)) * (1 + _MAX_SUFFIX_LETTERS)
        ngram_keys = self._sequels_at(letters, starts + 1)
        self._sequels = np.sort(ngram_keys)
        self._before_sequel = self._below_root[letters[starts[np.argsort(ngram_keys)]]]

    def intersect(
        self, code_points: np.ndarray, lengths: np.ndarray, any_start: bool
    ) -> Iterator[tuple]:
        """Yield parallel arrays of word indices, matching term indices and edit distances.

        Bit ``i`` of ``states[e]`` is set if the current trie path is within ``e`` edits of the
        word's first ``i`` letters. With ``any_start``, words misspelled at both ends also match.
        """
        letters = self._letters.take(code_points, mode="clip")
        alphabet_size = len(self._below_root)
        letter_masks = np.zeros(len(lengths) * alphabet_size, np.int64)
        np.add.at(
            letter_masks,
            parent_indices(lengths) * alphabet_size + letters,
            2 << concat_ranges(0, lengths),
        )
        length_masks = (2 << lengths) - 1

        nodes = self._below_root[letters[lengths_to_offsets(lengths)[:-1]]]
        words = np.flatnonzero(nodes)
        nodes = nodes[words]
        if any_start:
            words, nodes = np.hstack(
                [(words, nodes), self._other_starts(letters, lengths)]
            )
        states = [
            np.full(len(words), (2 << edits) - 1) for edits in range(_MAX_EDITS + 1)
        ]
        while len(words):
            match_masks = letter_masks[words * alphabet_size + self._entered_by[nodes]]
            next_states = [states[0] << 1 & match_masks]
            for fewer_edits, same_edits in zip(states, states[1:]):
                next_states.append(
                    same_edits << 1 & match_masks
                    | fewer_edits
                    | (fewer_edits | next_states[-1]) << 1
                )
            active = np.flatnonzero(
                self._slack[nodes].choose(next_states) & length_masks[words]
            )
            words, nodes, states = (
                words[active],
                nodes[active],
                [state[active] for state in next_states],
            )

            edits = len(states) - sum(state >> lengths[words] & 1 for state in states)
            accepted = edits <= self._allowed[nodes]
            yield words[accepted], self._term[nodes[accepted]], edits[accepted]

            fanout = self._fanout[nodes]
            nodes = concat_ranges(self._first_child[nodes], fanout)
            words, *states = (np.repeat(column, fanout) for column in (words, *states))

    def _other_starts(self, letters: np.ndarray, lengths: np.ndarray) -> tuple:
        """Return word indices and alternative start nodes, allowing for a wrong first letter.

        A long term qualifies if the n-gram after its first letter occurs near the word's start.
        """
        long_words = np.flatnonzero(lengths >= 2 + _MAX_SUFFIX_LETTERS)
        starts = lengths_to_offsets(lengths)[long_words]
        # The three offsets cover a deletion, substitution or insertion at the start of the term.
        ngram_keys = self._sequels_at(letters, (starts + np.arange(3)[:, None]).ravel())
        lows, highs = (
            np.searchsorted(self._sequels, ngram_keys, side)
            for side in ("left", "right")
        )
        words, starts = (
            np.repeat(np.tile(column, 3), highs - lows)
            for column in (long_words, starts)
        )
        nodes = self._before_sequel[concat_ranges(lows, highs - lows)]
        is_alternative = nodes != self._below_root[letters[starts]]
        return words[is_alternative], nodes[is_alternative]

    def _sequels_at(self, letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Encode the ``_MAX_SUFFIX_LETTERS`` letters starting at each position as an integer key."""
        alphabet_size = len(self._below_root)
        return sum(
            letters[positions + i] * alphabet_size**i
            for i in range(_MAX_SUFFIX_LETTERS)
        )
