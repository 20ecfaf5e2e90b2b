"""Split texts into overlapping, content-defined pieces so that identical windows get the same key.

Each window selects its substring with the lowest hash as its anchor (minimizers; Schleimer et al. 2003, Roberts
et al. 2004). Identical windows select identical anchors regardless of position. Adjacent windows usually select the
same anchor occurrence, and are merged into one piece.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ratemill.llm.kernels.blocks import (
    TextArray,
    TokenizedTexts,
    is_run_start,
    iter_text_blocks,
)

# Fibonacci hashing: an odd multiplier, 2^64 / golden ratio, that mixes any input change into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Symbols:
    """Texts as bytes or word hashes, with a rank per position that depends only on the anchor starting there."""

    values: np.ndarray
    ranks: np.ndarray
    offsets: np.ndarray

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        content = self.values.tobytes()
        width = self.values.itemsize
        bounds = zip((starts * width).tolist(), (stops * width).tolist(), strict=True)
        return np.array(
            [xxh3_64_intdigest(content[start:stop]) for start, stop in bounds],
            np.uint64,
        ).view(np.int64)


def byte_symbols(texts: TextArray, anchor: int) -> Symbols:
    padded = np.append(texts.data, np.zeros(8, np.uint8))
    anchor_prefixes = np.ndarray(
        len(texts.data), "<u8", padded, strides=(1,)
    ) << np.uint64(8 * max(0, 8 - anchor))
    return Symbols(texts.data, anchor_prefixes * HASH_MULTIPLIER, texts.offsets)


def word_symbols(texts: TextArray, _anchor: int) -> Symbols:
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    return Symbols(hashes, hashes, words.offsets)


def cut_batches(
    read: Callable[[TextArray, int], Symbols],
    window: int,
    anchor: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split excerpts into pieces, collapsing consecutive duplicates (``na na na``) into one row with ``copies``."""
    for block in (block for batch in batches for block in iter_text_blocks(batch)):
        symbols = read(TextArray.of(block["text"]), anchor)
        if np.diff(symbols.offsets).max() < window:
            continue
        text_idx, starts, stops, anchor_starts = find_pieces(symbols, window, anchor)
        digests = symbols.hashes(starts, stops)
        first = np.flatnonzero(is_run_start(digests) | is_run_start(text_idx))
        last = np.append(first[1:], len(starts)) - 1
        source_rows = block.select(["doc_id", "checksum", "offset"]).take(
            text_idx[first]
        )
        shift = source_rows["offset"].to_numpy() - symbols.offsets[text_idx[first]]
        yield pa.record_batch(
            dict(zip(source_rows.schema.names, source_rows.columns, strict=True))
            | {
                "start": pa.array(starts[first] + shift, pa.int32()),
                "length": pa.array(stops[first] - starts[first], pa.int32()),
                "stop": pa.array(stops[last] + shift, pa.int32()),
                "copies": pa.array(last - first + 1, pa.int32()),
                "anchor": symbols.hashes(
                    anchor_starts[first], anchor_starts[first] + anchor
                ),
                "digest": digests[first],
            }
        )


def find_pieces(symbols: Symbols, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start, stop and anchor start of each piece."""
    packed_ranks = (symbols.ranks & ~POSITION_MASK) | np.arange(
        len(symbols.ranks), dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed_ranks, window - anchor + 1)[
        : len(packed_ranks) - window + 1
    ]

    has_window = np.diff(symbols.offsets) >= window
    window_stops = symbols.offsets[1:] - window + 1
    is_boundary = np.append(is_run_start(minimizers), True)
    is_boundary[symbols.offsets[:-1][has_window]] = is_boundary[
        window_stops[has_window]
    ] = True
    bounds = np.flatnonzero(is_boundary)

    text_idx = np.searchsorted(symbols.offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < window_stops[text_idx]
    starts = bounds[:-1][is_valid]
    return (
        text_idx[is_valid],
        starts,
        bounds[1:][is_valid] + window - 1,
        (minimizers[starts] & POSITION_MASK).astype(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
