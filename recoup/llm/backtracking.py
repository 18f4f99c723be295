"""Exact linear-time byte-pair encoding (BPE) of words, using longest matches and backtracking.

A token sequence is the BPE encoding of its text if and only if the same holds for each adjacent
pair (Berglund and van der Merwe, 2023). The encoder therefore takes the longest token matched by an
Aho-Corasick automaton, tries shorter ones while the pair is incompatible, and backtracks if none
remain. Each text has exactly one such sequence, so a dead-end position is never retried.

The search is vectorized across the words in a batch. The last few unfinished words, which are the
long ones, are completed one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, islice
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa

_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int64).max

# Terminates each word in a batch. It is not in any alphabet, so no token starts at it or spans it.
_WORD_SEPARATOR = "\uffff"

# With fewer unfinished words than this, the overhead of vectorization outweighs the benefit.
_SMALL_BATCH_WORDS = 64
_MATCH_BATCH_SIZE = 1 << 18


class Merges:
    """A BPE vocabulary defined by its merge rules, with tokens represented by their ids.

    ``alphabet`` maps each base token to its one-character symbol, and ``merges`` lists (left,
    right, merged) in priority order. Unreachable tokens, which no text encodes to, are omitted.
    """

    def __init__(
        self, alphabet: Mapping[int, str], merges: Iterable[tuple[int, int, int]]
    ) -> None:
        self.spelling = dict(alphabet)
        self.made = dict.fromkeys(alphabet, (_NO_TOKEN, _NO_TOKEN, _NO_TOKEN))
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in self.made
                and right in self.made
                and self.compatible((left, right))
            ):
                self.spelling[merged] = self.spelling[left] + self.spelling[right]
                self.made[merged] = (rank, left, right)
                self.rank[left, right] = rank

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Check whether the concatenated text of two tokens encodes to exactly that pair.

        Undoes their merges, latest first, and looks for a merge across the token boundary that
        would have been applied before the one just undone. Ties go to the leftmost merge.
        """
        (left, right), rank_limit = pair, inf
        while self.rank.get((left, right), inf) >= rank_limit:
            left_merge = self.made[left]
            right_merge = self.made[right]
            if left_merge[0] > right_merge[0]:
                rank_limit, left = left_merge[0], left_merge[2]
            elif right_merge[0] != _NO_TOKEN:
                rank_limit = right_merge[0] + 1
                right = right_merge[1]
            else:
                return True
        return False


class PairTable:
    """Vectorized ``Merges.compatible`` for arrays of token pairs."""

    def __init__(self, merges: Merges) -> None:
        merge_table = np.full((3, max(merges.made) + 1), _NO_TOKEN)
        merge_table[:, list(merges.made)] = np.array(list(merges.made.values())).T
        self._made_at, self._left_part, self._right_part = merge_table
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges.rank], dtype="int64"
        )
        self._ranks = np.array([*merges.rank.values(), _NO_MERGE_RANK])

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            no_earlier_merge = (
                self._ranks[self._pairs.get_indexer(left << 32 | right)] >= rank_limit
            )
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            split_left = left_rank > right_rank
            is_base_pair = ~split_left & (right_rank == _NO_TOKEN)
            is_compatible[pair_idx[no_earlier_merge & is_base_pair]] = True
            active = np.flatnonzero(no_earlier_merge & ~is_base_pair)
            pair_idx = pair_idx[active]
            rank_limit = np.where(split_left, left_rank, right_rank + 1)[active]
            left = np.where(split_left, self._right_part[left], left)[active]
            right = np.where(split_left, right, self._left_part[right])[active]
        return is_compatible


class WordEncoder:
    """Encodes non-empty words as token ids.

    The search tracks three values per position in the concatenated words: the ``longest`` token
    starting there, the ``chosen`` token ending there, and whether the position is a ``dead_end``.
    """

    def __init__(self, merges: Merges) -> None:
        self._merges = merges
        self._table = PairTable(merges)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._length, self._shorter = np.full((2, max(merges.spelling) + 1), _NO_TOKEN)
        vocab = {symbols: token for token, symbols in merges.spelling.items()}
        self._basic = np.full(ord(_WORD_SEPARATOR) + 1, _NO_TOKEN)
        for symbols, token in vocab.items():
            if len(symbols) == 1:
                self._basic[ord(symbols)] = token
            else:
                self._automaton.add_word(symbols, token)
            prefix = symbols[:-1]
            while prefix and prefix not in vocab:
                prefix = prefix[:-1]
            self._length[token], self._shorter[token] = len(symbols), vocab.get(
                prefix, _NO_TOKEN
            )
        self._automaton.make_automaton()

    def __call__(self, words: Sequence[str]) -> pa.ListArray:
        longest = self._longest_matches(_WORD_SEPARATOR.join([*words, ""]))
        chosen = np.full(len(longest), _NO_TOKEN)
        dead_end = np.zeros(len(longest), bool)
        starts = np.append(0, np.flatnonzero(longest == _NO_TOKEN) + 1)
        state = (longest, chosen, dead_end)
        positions = starts[:-1]
        tokens = longest[starts[:-1]]
        while len(positions) >= _SMALL_BATCH_WORDS:
            positions, tokens = self._step_together(positions, tokens, *state)
        for pos, token in zip(positions.tolist(), tokens.tolist()):
            self._finish_alone(pos, token, *map(memoryview, state))
        ends = np.flatnonzero(chosen != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            ends.searchsorted(starts), chosen[ends].astype(np.int32)
        )

    def _longest_matches(self, symbols: str) -> np.ndarray:
        """Return the longest token starting at each position.

        Matches are ordered by end position, so the last match for a given start is the longest.
        """
        longest = self._basic[np.frombuffer(symbols.encode("utf-16-le"), np.uint16)]
        matches = chain.from_iterable(
            self._automaton.iter(symbols) if self._automaton else ()
        )
        while len(
            batch := np.fromiter(islice(matches, 2 * _MATCH_BATCH_SIZE), np.int64)
        ):
            last_pos, token = batch[0::2], batch[1::2]
            longest[last_pos + 1 - self._length[token]] = token
        return longest

    def _step_together(
        self, pos: np.ndarray, token: np.ndarray, *state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Try each ``token`` at its ``pos``; return unfinished words' next positions and tokens."""
        longest, chosen, dead_end = state
        end = pos + self._length[token]
        prev_token = chosen[pos]
        shorter = self._shorter[token]
        accepted = ~dead_end[end]
        pair_idx = np.flatnonzero(accepted & (prev_token != _NO_TOKEN))
        accepted[pair_idx] = self._table.compatible(
            prev_token[pair_idx], token[pair_idx]
        )
        backtrack = ~accepted & (shorter == _NO_TOKEN)
        chosen[end[accepted]] = token[accepted]
        chosen[pos[backtrack]], dead_end[pos[backtrack]] = _NO_TOKEN, True
        token = np.select([accepted, backtrack], [longest[end], prev_token], shorter)
        pos = np.select(
            [accepted, backtrack], [end, pos - self._length[prev_token]], pos
        )
        return pos[token != _NO_TOKEN], token[token != _NO_TOKEN]

    def _finish_alone(self, pos: int, token: int, *state: memoryview) -> None:
        longest, chosen, dead_end = state
        length = memoryview(self._length)
        shorter = memoryview(self._shorter)
        while token != _NO_TOKEN:
            end, prev_token = pos + length[token], chosen[pos]
            if not dead_end[end] and (
                prev_token == _NO_TOKEN or self._merges.compatible((prev_token, token))
            ):
                chosen[end] = token
                pos, token = end, longest[end]
            elif shorter[token] != _NO_TOKEN:
                token = shorter[token]
            else:
                chosen[pos], dead_end[pos] = _NO_TOKEN, True
                pos, token = pos - length[prev_token], prev_token
