"""A word-level suffix array over one shard of documents, with vectorized binary search for query suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ratemill.llm.kernels.blocks import (
    TokenizedTexts,
    is_run_start,
    offsets_to_segment_ids,
)

# Both this value and its successor sort before every symbol in a shard.
UNKNOWN_WORD = -2


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` words match, each with its suffix array row range ``[low, high)``."""

    length: int
    suffix: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array in which each text ends with a unique sentinel, so matches never cross text boundaries."""

    def __init__(self, words: TokenizedTexts):
        self._vocabulary = words.vocabulary
        self._texts = len(words.offsets) - 1
        self._symbols = np.insert(
            words.ids + self._texts, words.offsets[1:], np.arange(self._texts)
        )
        self.offsets = words.offsets + np.arange(self._texts + 1)
        self.positions = _sort_suffixes(self._symbols)

    def search(self, queries: TokenizedTexts) -> Iterator[SuffixMatches]:
        """Narrow each query suffix's row range word by word, until the suffix ends or the range is empty."""
        vocab_symbols = pc.add(
            pc.index_in(queries.vocabulary, self._vocabulary), self._texts
        )
        query_symbols = vocab_symbols.fill_null(UNKNOWN_WORD).to_numpy()[queries.ids]
        stop = queries.offsets[1:][offsets_to_segment_ids(queries.offsets)]
        suffix = np.flatnonzero(query_symbols != UNKNOWN_WORD)
        low = np.zeros_like(suffix)
        high = np.full_like(suffix, len(self.positions))
        length = 0
        while len(suffix):
            symbol = query_symbols[suffix + length]
            low = self._first_row(low, high, length, symbol)
            high = self._first_row(low, high, length, symbol + 1)
            length += 1
            has_match = low < high
            yield SuffixMatches(
                length, suffix[has_match], low[has_match], high[has_match]
            )
            active = has_match & (suffix + length < stop[suffix])
            suffix = suffix[active]
            low = low[active]
            high = high[active]

    def _first_row(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first row whose symbol at ``depth`` is at least ``symbol``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_before = self._symbols[self.positions[middle] + depth] < symbol[active]
            low[active] = np.where(is_before, middle + 1, low[active])
            high[active] = np.where(is_before, high[active], middle)
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the rows still tied (Larsson and Sadakane 2007)."""
    size = len(symbols)
    rank = symbols.copy()
    positions = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = positions[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + prefix_len, size - 1)]
        order = np.argsort(keys)
        positions[tied] = suffixes = suffixes[order]
        is_group_start = is_run_start(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_len = 2 * prefix_len
    return positions
