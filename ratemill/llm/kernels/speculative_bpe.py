"""Speculative byte-pair encoding: predict a word's tokens and verify them, instead of merging step by step.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe 2023). So words are tokenized by greedy longest match, all adjacent pairs are validated in
one batch, and only the words with an invalid pair fall back to standard BPE merging.
"""

from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ratemill.llm.kernels.blocks import (
    TextArray,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    expand_ranges,
)
from ratemill.llm.kernels.pre_tokens import find_pre_token_boundaries

# Longer words are split into chunks for speculation. Pairs across chunk boundaries are validated like any other pair.
CHUNK_BYTES = 64
# Vectorized merging takes one pass per merge of the longest word, so longer words are merged individually.
MAX_VECTORIZED_BYTES = 128
NONE = -1


class BytePairCodec:
    """A BPE encoder and decoder.

    ``tokens`` holds the bytes of each id, ``merges`` holds the left, right and merged ids in rank order, and
    ``added_tokens`` maps whole words to ids.
    """

    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, added_tokens: dict[bytes, int]
    ):
        self._tokens = pa.array(tokens, pa.large_binary())
        self._merges = merges
        self._added = added_tokens
        byte_to_id = {
            token: token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        self._rank = np.full(len(tokens), NONE)
        self._rank[merges[:, 2]] = ranks = np.arange(len(merges))
        is_in_order = (self._rank[merges[:, :2]] < ranks[:, None]).all() and (
            self._rank[merges[:, 2]] == ranks
        ).all()
        if len(byte_to_id) < 256 or not is_in_order:
            raise ValueError(
                "Every byte needs a token, and every other token one merge of earlier tokens"
            )
        self._byte_ids = [byte_to_id[bytes([byte])] for byte in range(256)]

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Each distinct word is encoded once."""
        boundaries = find_pre_token_boundaries(texts, self._added)
        words = TextArray(texts.data, boundaries).to_arrow().dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        encoded = to_list_array(ids.astype(np.int32), offsets).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        is_known = (ids >= 0) & (ids < len(self._tokens))
        token_bytes = TextArray.of(self._tokens.take(ids[is_known]))
        texts = TextArray(
            token_bytes.data, token_bytes.offsets[lengths_to_offsets(is_known)[offsets]]
        )
        return [
            content.decode(errors="replace") for content in texts.to_arrow().to_pylist()
        ]

    def speculate(self, words: TextArray) -> np.ndarray:
        """Predict the token that starts at each byte, or ``NONE``, by greedy longest match."""
        chunk_counts = -(-np.diff(words.offsets) // CHUNK_BYTES)
        start = np.repeat(
            words.offsets[:-1], chunk_counts
        ) + CHUNK_BYTES * expand_ranges(0, chunk_counts)
        stop = np.append(start, len(words.data))[1:]
        token_at = np.full(len(words.data), NONE)
        while len(start):
            token_at[start], match_end = self._longest_tokens(words.data, start, stop)
            start = match_end[match_end < stop]
            stop = stop[match_end < stop]
        return token_at

    def are_compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that encoding each pair's bytes, using ranks below ``rank_limit``, never merges across its boundary.

        The merges of both tokens are undone in reverse rank order. At no point may the tokens at the boundary have a
        merge that precedes the one just undone. When ranks tie, the leftmost merge comes first.
        """
        no_merge_rank = len(self._merges)
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = (
            np.full(len(left), no_merge_rank) if rank_limit is None else rank_limit
        )
        while len(pair_idx):
            crosses_boundary = self._merge_ranks(left, right) < rank_limit
            compatible[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._rank[left], self._rank[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank != NONE))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            undo_right = self._rank[right] == last_rank
            left = np.where(undo_right, left, self._merges[last_rank, 1])
            right = np.where(undo_right, self._merges[last_rank, 0], right)
            rank_limit = last_rank + undo_right
        return compatible

    def merge_side_by_side(self, words: TextArray) -> np.ndarray:
        """Run exact, vectorized BPE and return the token that starts at each byte, or ``NONE``.

        Each pass applies the lowest-ranked merge of every word.
        """
        no_merge_rank = len(self._merges)
        token_at = np.array(self._byte_ids)[words.data]
        pos = np.arange(len(token_at))
        counts = np.diff(words.offsets)
        ranks = self._merge_ranks(token_at, np.roll(token_at, -1))
        ranks[words.offsets[1:] - 1] = no_merge_rank
        while len(counts):
            offsets = lengths_to_offsets(counts)
            rank, left = np.divmod(
                np.minimum.reduceat(
                    ranks * len(pos) + np.arange(len(pos)), offsets[:-1]
                ),
                len(pos),
            )
            active = rank < no_merge_rank
            left = left[active]
            start = offsets[:-1][active]
            stop = offsets[1:][active]
            token_at[pos[left]], token_at[pos[left + 1]], ranks[left] = (
                self._merges[rank[active], 2],
                NONE,
                no_merge_rank,
            )
            for pair_idx, gap in (
                (left[left > start] - 1, 1),
                (left[left + 2 < stop], 2),
            ):
                ranks[pair_idx] = self._merge_ranks(
                    token_at[pos[pair_idx]], token_at[pos[pair_idx + gap]]
                )
            keep_mask = np.repeat(active, counts)
            keep_mask[left + 1] = False
            pos = pos[keep_mask]
            ranks = ranks[keep_mask]
            counts = counts[active] - 1
        return token_at

    def merge_alone(self, word: bytes) -> list[int]:
        """Run exact BPE on one word and return the token that starts at each byte, or ``NONE``.

        A heap avoids quadratic time on long words.
        """
        merges, size = self._merge_table, len(word)
        tokens = [*map(self._byte_ids.__getitem__, word), NONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(merges.get, pairwise(tokens)))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            if merges.get((tokens[pos], tokens[next_pos[pos]])) is not merge:
                continue
            tokens[pos], tokens[next_pos[pos]] = merge[1], NONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            if merge := merges.get((tokens[prev_pos[pos]], tokens[pos])):
                heappush(heap, (merge, prev_pos[pos]))
            if merge := merges.get((tokens[pos], tokens[next_pos[pos]])):
                heappush(heap, (merge, pos))
        return tokens[:-1]

    def _encode_words(self, word_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word offsets."""
        words = TextArray.of(word_array)
        token_at = self.speculate(words)
        lengths = np.diff(words.offsets)
        invalid = self._failing_words(*_compact_tokens(token_at, words.offsets))
        short = invalid[lengths[invalid] <= MAX_VECTORIZED_BYTES]
        token_at[expand_ranges(words.offsets[short], lengths[short])] = (
            self.merge_side_by_side(TextArray.of(word_array.take(short)))
        )
        for i in invalid[lengths[invalid] > MAX_VECTORIZED_BYTES]:
            token_at[words.offsets[i] : words.offsets[i + 1]] = self.merge_alone(
                word_array[i].as_py()
            )
        for i in np.flatnonzero(
            pc.is_in(word_array, pa.array(list(self._added), word_array.type))
        ):
            token_at[words.offsets[i] : words.offsets[i + 1]] = NONE
            token_at[words.offsets[i]] = self._added[word_array[i].as_py()]
        return _compact_tokens(token_at, words.offsets)

    def _failing_words(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words with incompatible adjacent tokens. Each distinct pair is checked once."""
        word_idx = offsets_to_segment_ids(offsets)
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        codes, unique_pairs = pd.factorize(
            ids[pair_starts] * len(self._tokens) + ids[pair_starts + 1]
        )
        invalid = word_idx[
            pair_starts[
                ~self.are_compatible(*np.divmod(unique_pairs, len(self._tokens)))[codes]
            ]
        ]
        return invalid[is_run_start(invalid)]

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if it has no merge."""
        ranks = self._merge_index.get_indexer(left * len(self._tokens) + right)
        return np.where(ranks == NONE, len(self._merges), ranks)

    def _longest_tokens(
        self, data: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all starts at once, returning each longest matching token and its end offset."""
        transitions, node_tokens = self._trie
        token = np.empty_like(start)
        match_end = np.empty_like(start)
        query_idx = np.arange(len(start))
        node = np.full(len(start), NONE)
        pos = start
        while len(query_idx):
            node = transitions.get_indexer(node * 256 + data[pos])
            pos = pos + 1
            matched = np.flatnonzero((node != NONE) & (node_tokens[node] != NONE))
            token[query_idx[matched]], match_end[query_idx[matched]] = (
                node_tokens[node[matched]],
                pos[matched],
            )
            active = np.flatnonzero((node != NONE) & (pos < stop[query_idx]))
            query_idx = query_idx[active]
            node = node[active]
            pos = pos[active]
        return token, match_end

    @cached_property
    def _merge_index(self) -> pd.Index:
        return pd.Index(self._merges[:, 0] * len(self._tokens) + self._merges[:, 1])

    @cached_property
    def _merge_table(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self._merges.tolist())
        }

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build the trie as an index of nodes keyed by parent and byte, plus each node's token id.

        A token is included only if its bytes encode back to that token.
        """
        left, right, _ = self._merges.T
        reachable = set(self._byte_ids)
        for *parts, merged in self._merges[
            self.are_compatible(left, right, np.arange(len(left)))
        ].tolist():
            if reachable.issuperset(parts):
                reachable.add(merged)

        token_bytes = self._tokens.to_pylist()
        nodes = {}
        terminals = {}
        for token in reachable:
            node = NONE
            for byte in token_bytes[token]:
                node = nodes.setdefault(node * 256 + byte, len(nodes))
            terminals[node] = token
        return pd.Index(list(nodes)), np.array(
            [terminals.get(node, NONE) for node in range(len(nodes))]
        )


def _compact_tokens(
    token_at: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(token_at != NONE)
    return token_at[starts], np.searchsorted(starts, offsets)
