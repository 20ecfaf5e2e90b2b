"""Detect and remove documents that overlap a benchmark, to keep test data out of the training set.

Each task builds a suffix array per shard of documents and searches it for every suffix of every benchmark item.
A document belongs to exactly one shard, so flagging it requires no shuffle. Items are written to shared storage and
read in bounded blocks, so the benchmark is never collected or broadcast, whatever its size. Workers cache small
benchmarks in tokenized form, since millions of shards would otherwise all open the same few files.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, zeroifnull

from ratemill.llm.corpus import (
    BlockColumns,
    filter_documents,
    require_positive,
    text_bytes,
    with_computed_columns,
)
from ratemill.llm.kernels.blocks import (
    ASCII_NON_ALPHANUMERICS,
    TextArray,
    TokenizedTexts,
    span_coverage_mask,
    offsets_to_segment_ids,
    expand_ranges,
    sum_by_segment,
)
from ratemill.llm.kernels.suffix_search import SuffixMatches, SuffixArray
from ratemill.sources.files import task_store
from ratemill.sources.workspace import ScratchFolder

CONTAMINATION_COLUMNS = "n_words bigint, n_hit bigint, item_ids array<string>, matches array<struct<start: int, length: int>>"
ITEMS_PER_BLOCK = 2_048
# Largest benchmark a worker caches across shards. The tokenized form uses a few times as much memory.
MAX_CACHED_BYTES = 16 << 20

ItemBlock = tuple[TokenizedTexts, np.ndarray]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each document with its exact word matches against ``benchmark`` (columns ``item_id`` and ``text``).

    A match is ``window`` or more consecutive words of an item, or an entire item if it is shorter. Words are runs of
    ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. The added columns are ``n_words``; ``matches``,
    the start word index and length of each match not contained in another; ``longest_match``; ``n_hit``, the number
    of words covered by matches; ``item_ids``, as sorted strings; and ``contaminated``.

    A null document or item text has no words and matches nothing. Item ids are deduplicated, and items with a null id
    can match but are not listed. Documents are evaluated independently, so null ids and duplicate rows need no
    special handling. Input columns are preserved unless an output column has the same name.
    """
    require_positive(window=window)
    items_folder = ScratchFolder(documents.sparkSession, "benchmark")
    items_folder.fill(
        benchmark.select(
            col("item_id").cast("string"), text_bytes().alias("text")
        ).hint("rebalance")
    )
    annotated_df = with_computed_columns(
        documents,
        CONTAMINATION_COLUMNS,
        partial(_search_shard, items_folder.uri, window),
    )
    longest_match = zeroifnull(array_max("matches.length"))
    return annotated_df.withColumns(
        {"longest_match": longest_match, "contaminated": col("n_hit") > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    annotate = partial(find_contamination, benchmark=benchmark, window=window)
    return filter_documents(documents, annotate, ~col("contaminated"))


class _ShardMatches:
    """Accumulates the longest match starting at each word of a shard, and the item ids matched by each document."""

    def __init__(self, shard: SuffixArray):
        self._shard = shard
        self._document = offsets_to_segment_ids(shard.offsets)
        self._longest = np.zeros(len(shard.positions), np.int64)
        self._items: list[set[str | None]] = [set() for _ in shard.offsets[1:]]

    def add_lengths(self, matches: SuffixMatches, mask: np.ndarray) -> None:
        low, first_idx = np.unique(matches.low[mask], return_index=True)
        starts = self._shard.positions[
            expand_ranges(low, matches.high[mask][first_idx] - low)
        ]
        self._longest[starts] = np.maximum(self._longest[starts], matches.length)

    def add_items(
        self, matches: SuffixMatches, mask: np.ndarray, item_ids: np.ndarray
    ) -> None:
        item_ids_by_range = defaultdict(set)
        for low, high, item_id in zip(
            matches.low[mask], matches.high[mask], item_ids, strict=True
        ):
            item_ids_by_range[low, high].add(item_id)
        for (low, high), matched_ids in item_ids_by_range.items():
            for doc_idx in set(
                self._document[self._shard.positions[low:high]].tolist()
            ):
                self._items[doc_idx] |= matched_ids

    def columns(self) -> BlockColumns:
        offsets = self._shard.offsets
        max_stops = np.maximum.accumulate(
            np.where(self._longest, np.arange(len(self._longest)) + self._longest, 0)
        )
        matches = [[] for _ in self._items]
        for start in np.flatnonzero(np.diff(max_stops, prepend=0)):
            doc_idx = self._document[start]
            matches[doc_idx].append((start - offsets[doc_idx], self._longest[start]))
        return {
            "n_words": np.diff(offsets) - 1,
            "n_hit": sum_by_segment(span_coverage_mask(self._longest), offsets),
            "item_ids": [sorted(matched_ids - {None}) for matched_ids in self._items],
            "matches": matches,
        }


def _search_shard(items_uri: str, window: int, block: pa.RecordBatch) -> BlockColumns:
    shard = SuffixArray(_tokenize_words(block))
    shard_matches = _ShardMatches(shard)
    for item_tokens, item_ids in load_item_blocks(items_uri):
        item_idx = offsets_to_segment_ids(item_tokens.offsets)
        min_lengths = np.minimum(np.diff(item_tokens.offsets), window)[item_idx]
        for matches in shard.search(item_tokens):
            shard_matches.add_lengths(
                matches, min_lengths[matches.suffix] <= matches.length
            )
            is_min_length = min_lengths[matches.suffix] == matches.length
            shard_matches.add_items(
                matches,
                is_min_length,
                item_ids[item_idx[matches.suffix[is_min_length]]],
            )
    return shard_matches.columns()


def _tokenize_words(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(
        TextArray.of(batch["text"]).lower(), ASCII_NON_ALPHANUMERICS
    )


def load_item_blocks(
    folder_uri: str, max_kept_bytes: int = MAX_CACHED_BYTES
) -> Iterable[ItemBlock]:
    """Load tokenized items and their ids from an immutable folder: cached if they fit, otherwise streamed."""
    cached_blocks = _load_cached_blocks(folder_uri, max_kept_bytes)
    return (
        map(_build_item_block, _read_item_batches(folder_uri))
        if cached_blocks is None
        else cached_blocks
    )


@lru_cache(maxsize=1)
def _load_cached_blocks(folder_uri: str, room: int) -> list[ItemBlock] | None:
    blocks = []
    for items in _read_item_batches(folder_uri):
        room -= items.nbytes
        if room < 0:
            return None
        blocks.append(_build_item_block(items))
    return blocks


def _build_item_block(items: pa.RecordBatch) -> ItemBlock:
    return _tokenize_words(items), items["item_id"].to_numpy(zero_copy_only=False)


def _read_item_batches(folder_uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, folder = task_store(folder_uri)
    for file_info in filesystem.get_file_info(FileSelector(folder)):
        if file_info.extension == "parquet":
            with ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                yield from parquet_file.iter_batches(ITEMS_PER_BLOCK, use_threads=False)
