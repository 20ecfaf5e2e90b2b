"""Flat array representations of text blocks, for vectorized processing of thousands of documents at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TextArray:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return type(self)(self.translate(bytes(range(256)).lower()), self.offsets)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words encoded as indices into ``vocabulary``: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: TextArray, separators: bytes = WHITE_SPACE) -> Self:
        in_word = texts.translate(
            bytes(byte not in separators for byte in range(256))
        ).view(bool)
        is_boundary = np.append(is_run_start(in_word), True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(in_word[boundaries[:-1]])
        encoded = (
            TextArray(texts.data, boundaries)
            .to_arrow()
            .take(word_runs)
            .dictionary_encode()
        )
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            ids,
            np.searchsorted(boundaries[word_runs], texts.offsets),
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word. Unlike ids, hashes are stable across blocks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]


def iter_text_blocks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about ``BLOCK_BYTES`` bytes or tokens of ``text``, never splitting a text."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(rows["text"].type)
        else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(rows["text"]).to_numpy())[:-1]
    split_points = np.flatnonzero(is_run_start(starts // BLOCK_BYTES))
    return (rows[start:stop] for start, stop in pairwise([*split_points, len(rows)]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``rows`` rows, never splitting a key group."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        if len(batch):
            group_starts = np.flatnonzero(is_run_start(batch[key].to_numpy()))
            split_points = group_starts[is_run_start(group_starts // rows)]
            yield from (batch[start:stop] for start, stop in pairwise(split_points))
            remainder = batch[split_points[-1] :]
    if remainder is not None:
        yield remainder


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_segment(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_coverage_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of positions covered by any span, given the length of the span starting at each position."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
