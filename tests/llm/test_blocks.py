"""Tests for splitting Arrow batches into text blocks, words and minimizer pieces."""

from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ratemill.llm.kernels.blocks import (
    BLOCK_BYTES,
    TextArray,
    TokenizedTexts,
    iter_text_blocks,
    rebatch_by_key,
)
from ratemill.llm.kernels.minimizers import byte_symbols, find_pieces


@given(st.lists(st.text("aé \t\n\x1c", max_size=8), max_size=8), st.integers(0, 3))
def test_tokenization_respects_text_boundaries(texts, slice_offset):
    tokenized = TokenizedTexts.of(
        TextArray.of(pa.array(texts, pa.string())[slice_offset:])
    )
    actual = [
        tokenized.vocabulary.take(tokenized.ids[start:stop]).to_pylist()
        for start, stop in pairwise(tokenized.offsets)
    ]
    assert actual == [text.encode().split() for text in texts[slice_offset:]]


def test_blocks_are_bounded_without_splitting_texts():
    texts = [
        b"x" * size
        for size in (BLOCK_BYTES // 2, BLOCK_BYTES // 2, 0, 3 * BLOCK_BYTES, 1)
    ]
    assert [
        len(block) for block in iter_text_blocks(pa.record_batch({"text": texts}))
    ] == [2, 2, 1]


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_rows)
    ]
    assert [key for batch in key_batches for key in batch] == sorted(keys)
    assert all(batch[-1] < next_batch[0] for batch, next_batch in pairwise(key_batches))
    assert all(batch.index(batch[-1]) < target_rows for batch in key_batches)


@given(
    st.lists(st.text("ab", max_size=40), max_size=6),
    st.integers(1, 12),
    st.integers(0, 6),
)
def test_pieces_cover_each_window_once_with_consistent_anchors(
    texts, anchor_size, max_anchor_offset
):
    window_size = anchor_size + max_anchor_offset
    block = TextArray.of(pa.array([*texts, "ab" * 10, "", "a"]))
    content = block.data.tobytes()
    anchor_offsets_by_window = defaultdict(set)
    starts = []
    for _, start, stop, anchor_start in zip(
        *find_pieces(byte_symbols(block, anchor_size), window_size, anchor_size),
        strict=True
    ):
        for pos in range(start, stop - window_size + 1):
            starts.append(pos)
            anchor_offsets_by_window[content[pos : pos + window_size]].add(
                anchor_start - pos
            )
    assert starts == [
        pos
        for start, stop in pairwise(block.offsets)
        for pos in range(start, stop - window_size + 1)
    ]
    assert all(
        len(offsets) == 1 and 0 <= min(offsets) <= max_anchor_offset
        for offsets in anchor_offsets_by_window.values()
    )
