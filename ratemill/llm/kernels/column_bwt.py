"""Sort the suffixes of many short strings column by column (Bauer, Cox and Rosone 2013; Cox et al. 2016).

Each pass reads the next symbol of every string, right to left, and inserts the resulting suffix into the collection's
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Between passes both arrays are spilled to a
file, which is only read and written sequentially.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from ratemill.llm.kernels.blocks import TextArray, lengths_to_offsets, rebatch_by_key
from ratemill.llm.kernels.minimizers import byte_symbols, find_pieces
from ratemill.sources.files import task_store

# Sized so that a pass over one collection fits in the CPU cache. Collections share a file to reduce file opens.
STRINGS_PER_COLLECTION = 512
COLLECTIONS_PER_FILE = 32
# Two bytes that never occur in UTF-8: the start-of-string sentinel and the anchor label prefix.
NO_SYMBOL, LABEL_MARK = 0xFF, 0xFE
LABEL_BYTES = 3


class SuffixCollection:
    """A collection of strings whose suffixes are sorted together. LCP values are capped at ``max_lcp``.

    Strings must be sorted by descending length. Each is added, as an empty suffix, in the pass for its last column.
    """

    def __init__(self, strings: TextArray, max_lcp: int):
        self._data = strings.data
        self._starts = strings.offsets[:-1]
        self._lengths = np.diff(strings.offsets)
        self._enough = max_lcp
        self._newest_rows = np.empty(0, np.int64)
        self.prefix_type = np.min_scalar_type(max_lcp)
        self.longest = int(self._lengths[0])
        self.rows = 0

    def insert_column(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT and LCP arrays with the suffixes starting at ``column``, given those for all later columns."""
        n_previous = len(self._newest_rows)
        n_active = np.count_nonzero(self._lengths >= column)

        # Prepending the same symbol preserves the relative order of suffixes, so a counting sort ranks them.
        symbol_order = np.argsort(bwt, kind="stable")
        is_last_inserted = np.zeros(len(bwt), bool)
        is_last_inserted[self._newest_rows] = True
        ranks = np.flatnonzero(is_last_inserted[symbol_order])
        insert_rows = np.arange(n_active)
        insert_rows[np.argsort(self._newest_rows)] = (
            n_active + ranks[np.argsort(symbol_order[ranks])]
        )

        is_existing = np.ones(len(bwt) + n_active, bool)
        is_existing[insert_rows] = False
        new_bwt = np.empty(len(is_existing), np.uint8)
        new_lcp = np.zeros(len(is_existing), self.prefix_type)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[insert_rows] = (
            self._data[self._starts[:n_active] + column - 1] if column else NO_SYMBOL
        )
        if n_previous:
            changed_ranks = np.concatenate([ranks, ranks[ranks + 1 < len(bwt)] + 1])
            new_lcp[n_active + changed_ranks] = self._common_prefixes(
                changed_ranks, symbol_order, bwt, lcp
            )

        self._newest_rows, self.rows = insert_rows, len(is_existing)
        return new_bwt, new_lcp

    def repeated_starts(self, bwt: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Invert the BWT to find positions whose suffix shares ``max_lcp`` symbols with a neighbour in sort order."""
        is_repeated = lcp == self._enough
        is_repeated[:-1] |= is_repeated[1:].copy()
        lf_mapping = np.empty(len(bwt), np.int64)
        lf_mapping[np.argsort(bwt, kind="stable")] = len(self._lengths) + np.arange(
            len(bwt)
        )

        is_repeat_start = np.zeros(len(self._data), bool)
        rows = np.arange(len(self._lengths))
        stops = self._starts + self._lengths
        for length in range(1, self.longest + 1):
            rows = lf_mapping[rows[: np.count_nonzero(self._lengths >= length)]]
            is_repeat_start[stops[: len(rows)] - length] = is_repeated[rows]
        return np.flatnonzero(is_repeat_start)

    def _common_prefixes(
        self,
        ranks: np.ndarray,
        symbol_order: np.ndarray,
        bwt: np.ndarray,
        lcp: np.ndarray,
    ) -> np.ndarray:
        """Compute LCPs of adjacent suffixes: 1 plus the range minimum between their tails if first symbols match."""
        prev_rows = symbol_order[ranks - 1]
        current_rows = symbol_order[ranks]
        match_idx = np.flatnonzero((ranks > 0) & (bwt[prev_rows] == bwt[current_rows]))
        # Sort descending so that reduceat does no work on the gaps between ranges.
        match_idx = match_idx[np.argsort(-prev_rows[match_idx])]
        bounds = (
            np.column_stack([prev_rows[match_idx], current_rows[match_idx]]).ravel() + 1
        )
        min_lcp = np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds)[::2]
        new_lcp = np.zeros(len(ranks), self.prefix_type)
        new_lcp[match_idx] = np.minimum(min_lcp, self._enough - 1) + 1
        return new_lcp


def repeated_spans(
    folder_uri: str, window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows. Pieces must be sorted by anchor; ``anchor`` is its length."""
    fs, folder = task_store(folder_uri)
    for groups in batched(
        rebatch_by_key(batches, "anchor", STRINGS_PER_COLLECTION), COLLECTIONS_PER_FILE
    ):
        groups = [group.sort_by([("length", "descending")]) for group in groups]
        strings = [
            _replace_anchors_with_labels(TextArray.of(group["text"]), window, anchor)
            for group in groups
        ]
        collections = [
            SuffixCollection(texts, window - anchor + LABEL_BYTES) for texts in strings
        ]
        repeat_starts = external_suffix_sort(collections, fs, f"{folder}/{uuid4().hex}")
        for group, texts, starts in zip(groups, strings, repeat_starts, strict=True):
            if len(starts):
                yield _windows_to_spans(group, texts, starts, window)


def external_suffix_sort(
    collections: Sequence[SuffixCollection], fs: FileSystem, prefix: str
) -> list[np.ndarray]:
    """Run all passes, streaming from one spill file to the next, and return each collection's repeat positions."""
    max_length = max(collection.longest for collection in collections)
    fs.open_output_stream(f"{prefix}-{max_length + 1}").close()
    for column in range(max_length, -1, -1):
        input_path = f"{prefix}-{column + 1}"
        with fs.open_input_stream(input_path) as source, fs.open_output_stream(
            f"{prefix}-{column}"
        ) as target:
            for collection in collections:
                if column <= collection.longest:
                    target.writelines(
                        collection.insert_column(
                            column, *_read_arrays(source, collection)
                        )
                    )
        fs.delete_file(input_path)
    with fs.open_input_stream(f"{prefix}-0") as source:
        repeat_starts = [
            collection.repeated_starts(*_read_arrays(source, collection))
            for collection in collections
        ]
    fs.delete_file(f"{prefix}-0")
    return repeat_starts


def _replace_anchors_with_labels(
    pieces: TextArray, window: int, anchor: int
) -> TextArray:
    """Replace each piece's anchor with a short label, using the same label for identical anchors.

    Every window of a piece contains the whole anchor, so window equality is unchanged. Sorting is quadratic in string
    length, so shortening the strings greatly reduces its cost.
    """
    *_, starts = find_pieces(byte_symbols(pieces, anchor), window, anchor)
    anchor_positions = starts[:, None] + np.arange(anchor)
    _, anchor_ids = np.unique(
        pieces.data[anchor_positions].view(f"V{anchor}").ravel(), return_inverse=True
    )
    labels = np.column_stack(
        [np.full_like(anchor_ids, LABEL_MARK), *np.divmod(anchor_ids, 0x80)]
    )
    insert_positions = np.repeat(starts - anchor * np.arange(len(starts)), LABEL_BYTES)
    data = np.insert(
        np.delete(pieces.data, anchor_positions.ravel()),
        insert_positions,
        labels.ravel(),
    )
    return TextArray(
        data, lengths_to_offsets(np.diff(pieces.offsets) - anchor + LABEL_BYTES)
    )


def _read_arrays(
    source: pa.NativeFile, collection: SuffixCollection
) -> list[np.ndarray]:
    dtypes = np.dtype(np.uint8), collection.prefix_type
    return [
        np.frombuffer(
            source.read(collection.rows * dtype.itemsize), dtype, collection.rows
        )
        for dtype in dtypes
    ]


def _windows_to_spans(
    excerpts: pa.RecordBatch, texts: TextArray, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge each run of windows with consecutive start positions into one span."""
    excerpt_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    first = np.flatnonzero(
        (np.diff(starts, prepend=-2) > 1) | (np.diff(excerpt_idx, prepend=-1) > 0)
    )
    last = np.append(first[1:], len(starts)) - 1
    shift = (excerpts["offset"].to_numpy() - texts.offsets[:-1])[excerpt_idx[first]]
    return (
        excerpts.select(["doc_id", "checksum"])
        .take(excerpt_idx[first])
        .append_column("start", pa.array(starts[first] + shift, pa.int32()))
        .append_column("stop", pa.array(starts[last] + shift + window, pa.int32()))
    )
