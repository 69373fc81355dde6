"""Vectorized byte-pair encoding (BPE) merges over a batch of words stored in one flat array."""

from __future__ import annotations

import numpy as np

from streamgauge.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_start_mask,
)

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, merged = rules.reshape(-1, 3).T
        keys = _pair_keys(left, right)
        ranks = np.arange(len(merged), dtype=np.int32)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))
        self._merged = merged.astype(np.int32)

        # Merging all occurrences of a word's lowest-ranked pair in one pass is only safe if no
        # merge can create a pair with an even lower rank.
        creation_rank = np.full(rules.max(initial=0) + 1, -1)
        creation_rank[merged] = ranks
        self._all_at_once = bool(
            (np.maximum(creation_rank[left], creation_rank[right]) < ranks).all()
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to non-empty words and return the resulting symbols and word lengths.

        Each pass merges the lowest-ranked pair in every word and recomputes ranks only for pairs
        adjacent to a merge. Words with no mergeable pair are removed from the working array.
        """
        result = symbols.astype(np.int32)
        result_lengths = lengths.copy()
        result_starts = lengths_to_offsets(lengths)[:-1]
        symbols = result.copy()
        active_words = np.arange(len(lengths))
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[result_starts + lengths - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_idx = np.arange(len(symbols))

        while len(active_words):
            stale_idx = stale_idx[~is_word_end[stale_idx]]
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            word_idx = sequence_indices(lengths)
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            done = min_ranks == _NO_MERGE
            drop_mask = done[word_idx]
            result[concat_ranges(result_starts[active_words[done]], lengths[done])] = (
                symbols[drop_mask]
            )
            result_lengths[active_words[done]] = lengths[done]

            merge_idx = self._disjoint(
                np.flatnonzero((ranks == min_ranks[word_idx]) & ~drop_mask), word_idx
            )
            symbols[merge_idx + 1] = self._merged[ranks[merge_idx]]
            drop_mask[merge_idx] = True
            keep_idx = np.flatnonzero(~drop_mask)
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx + 1] = True
            new_idx = np.flatnonzero(is_new[keep_idx])
            stale_idx = np.concatenate([new_idx - 1, new_idx])
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_word_end = is_word_end[keep_idx]
            lengths = (
                lengths - np.bincount(word_idx[merge_idx], minlength=len(active_words))
            )[~done]
            active_words = active_words[~done]
        return result[concat_ranges(result_starts, result_lengths)], result_lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank by binary search over the sorted pair keys."""
        keys = _pair_keys(left, right)
        idx = np.searchsorted(self._keys, keys)
        return np.where(self._keys[idx] == keys, self._ranks[idx], _NO_MERGE)

    def _disjoint(self, positions: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Select this pass's merge positions, preferring the leftmost on overlap (e.g. ``aaaa``)."""
        if not self._all_at_once:
            return positions[run_start_mask(word_idx[positions])]
        idx = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(run_start_mask(positions - idx), idx, 0)
        )
        return positions[(idx - run_start) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
