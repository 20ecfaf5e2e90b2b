"""Filter out short, repetitive and non-prose documents using word counts and compression ratios.

Prose compresses to a narrow band of ratios. Text below the band is repetitive, and text above it is noise, such as
encoded attachments. Longer inputs compress better, so the band shifts down with length. Fixed-size chunks are checked
as well as the full text, because a document that is half filler and half noise has a normal ratio overall.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, percentile, when
from zstandard import ZstdCompressor

from ratemill.llm.corpus import (
    BlockColumns,
    filter_documents,
    require_positive,
    with_computed_columns,
)
from ratemill.llm.kernels import text_counts
from ratemill.llm.kernels.blocks import TextArray, TokenizedTexts, sum_by_segment

METRIC_COLUMNS = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    compression_ratio double, lowest_ratio double, highest_ratio double,
    n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint"""


class CompressionBand(NamedTuple):
    """Accepted range of compressed size / original size, for lengths from ``from_bytes`` up to the next band."""

    from_bytes: int
    lowest: float
    highest: float


# Zstandard level 3 ratios for prose, with a wide margin. Below 256 bytes the frame header dominates.
PROSE_BANDS = (
    CompressionBand(0, 0.35, float("inf")),
    CompressionBand(256, 0.35, 0.98),
    CompressionBand(512, 0.32, 0.88),
    CompressionBand(1_024, 0.28, 0.80),
    CompressionBand(2_048, 0.24, 0.74),
    CompressionBand(8_192, 0.20, 0.70),
    CompressionBand(65_536, 0.16, 0.66),
)
# Bands are fitted to a histogram with this many bins per unit of compression ratio.
RATIO_BINS = 1_000
# IQR multipliers for Tukey's fences. Names and numbers give clean prose a long upper tail.
LOWER_FENCE, UPPER_FENCE = 1.5, 3.0
# Approximate drop in the compression ratio of long prose each time its length doubles.
RATIO_DROP_PER_DOUBLING = 0.02
# Shingle size in words. Texts with the same MinHash are treated as duplicates.
SKETCH_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Up to ``max_odd_chunk_percent`` of its chunks may fall outside their band."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 40

    def __post_init__(self) -> None:
        require_positive(chunk_bytes=self.chunk_bytes)
        starts = [band.from_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)):
            raise ValueError("Bands must start at 0 bytes and ascend")

    def band(self, length: int) -> CompressionBand:
        return self.bands[
            bisect_right(self.bands, length, key=lambda band: band.from_bytes) - 1
        ]


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, the first matching ``reject_reason`` and a ``kept`` flag to each document.

    ``base_failed`` marks documents with too few words, or too many words in repeated trigrams. The rest are checked
    against the compression bands, whose bounds are inclusive. The last chunk is aligned to the end of the text and may
    overlap the previous one, so all chunks have the same length. Text shorter than one chunk skips the chunk check.

    Null or empty text gets zero counts and a null ratio, and is rejected as too short. Rows are evaluated independently
    without a shuffle, so null ids and duplicate rows need no special handling. Input columns are preserved unless an
    output column has the same name.
    """
    ratio, (too_short, repeats_words) = col("compression_ratio"), _word_rule_failures(
        rules
    )
    n_outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(repeats_words, "repeated_words")
        .when(ratio < col("lowest_ratio"), "repetitive")
        .when(ratio > col("highest_ratio"), "incompressible")
        .when(
            100 * n_outlier_chunks > rules.max_odd_chunk_percent * col("n_chunks"),
            "odd_chunks",
        )
    )
    with_metrics = with_computed_columns(
        documents, METRIC_COLUMNS, partial(_compute_block_metrics, rules)
    )
    status_columns = {
        "base_failed": too_short | repeats_words,
        "reject_reason": reason,
        "kept": reason.isNull(),
    }
    return with_metrics.withColumns(status_columns)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, unchanged."""
    return filter_documents(documents, partial(judge_quality, rules=rules), col("kept"))


def fit_bands(
    trusted: DataFrame,
    rules: QualityRules = QualityRules(),
    tail: float = 0.005,
    margin: float = 0.02,
    min_documents: int = 50,
) -> QualityRules:
    """Return ``rules`` with bands fitted to the ``trusted`` documents, such as code or text in another script.

    Each power-of-two length range is split into four buckets. A bucket's band spans the ``tail`` to ``1 - tail``
    quantiles of its ratios, widened by ``margin``. A bucket with fewer than ``min_documents`` falls back to its
    power-of-two range, and then to the existing bands, so empty input changes nothing. Null and empty texts are
    ignored; duplicates are counted. Only ``text`` is read, and one row per band is collected to the driver.
    """
    if not 0 <= tail < 0.5 or margin < 0:
        raise ValueError(
            f"tail must lie from 0 to below 0.5 and margin must not be negative, not {tail} and {margin}"
        )
    binned = with_computed_columns(
        trusted.select("text"),
        "bits int, quarter int, bin int",
        partial(_bin_ratios, rules),
    )
    histogram = binned.filter(col("bits") > 0).groupBy("bits", "quarter", "bin").count()
    bounds = percentile("bin", [float(tail), 1.0 - tail], col("count"))
    fitted = {
        (bits, quarter): (low / RATIO_BINS - margin, (high + 1) / RATIO_BINS + margin)
        for bits, quarter, count, (low, high) in histogram.rollup("bits", "quarter")
        .agg(F.sum("count"), bounds)
        .collect()
        if bits and count >= min_documents
    }

    def build_band(start: int) -> CompressionBand:
        bits, quarter = _length_class(start)
        return CompressionBand(
            start,
            *(
                fitted.get((bits, quarter))
                or fitted.get((bits, None))
                or rules.band(start)[1:]
            ),
        )

    starts = {(eighths << bits) // 8 for bits, _ in fitted for eighths in range(4, 9)}
    return replace(
        rules,
        bands=tuple(
            map(build_band, sorted(starts | {band.from_bytes for band in rules.bands}))
        ),
    )


def fit_bands_to_corpus(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    margin: float = 0.015,
    min_documents: int = 50,
) -> QualityRules:
    """Return ``rules`` with bands fitted to unlabelled ``documents``, assuming less than 25% are low quality.

    Each power-of-two length range is split into four buckets. A bucket's band is set by Tukey's fences on its ratios,
    widened by ``margin``. Sparse buckets are merged with their neighbours until they hold ``min_documents``, and their
    bands widen with distance from the group's median length. If the entire corpus has fewer documents than that, the
    existing bands are kept.

    All texts that pass the word rules are used, after removing exact and most near duplicates so that no single page
    can skew a band. Only ``text`` is read. One small row per document is shuffled, and one row per length bucket and
    ratio bin is collected to the driver.
    """
    require_positive(margin=margin, min_documents=min_documents)
    schema = (
        "n_words bigint, n_repeat_words bigint, length_step int, sketch bigint, bin int"
    )
    too_short, repeats_words = _word_rule_failures(rules)
    profiled = with_computed_columns(
        documents.select("text"), schema, partial(_profile_block, rules)
    )
    valid = profiled.filter(~too_short & ~repeats_words & (col("n_words") > 0))
    deduplicated = valid.groupBy("length_step", "sketch").agg(
        floor(avg("bin")).alias("bin")
    )
    histogram = deduplicated.groupBy("length_step", "bin").count().toArrow()
    buckets, bins, counts = (column.to_numpy() for column in histogram.columns)

    fitted = {}
    for bucket_range in _merge_length_buckets(
        np.bincount(buckets, counts), min_documents
    ):
        in_range = (buckets >= bucket_range.start) & (buckets < bucket_range.stop)
        q1, _, q3 = _quartiles(bins[in_range], counts[in_range])
        _, median_bucket, _ = _quartiles(buckets[in_range], counts[in_range])
        q1, q3 = q1 / RATIO_BINS, (q3 + 1) / RATIO_BINS
        lower_bound = q1 - LOWER_FENCE * (q3 - q1) - margin
        upper_bound = q3 + UPPER_FENCE * (q3 - q1) + margin
        for bucket in bucket_range:
            ratio_drop = RATIO_DROP_PER_DOUBLING * (bucket - median_bucket) / 4
            fitted[bucket] = lower_bound - max(ratio_drop, 0), upper_bound - min(
                ratio_drop, 0
            )

    def build_band(start: int) -> CompressionBand:
        return CompressionBand(
            start, *(fitted.get(_length_bucket(start)) or rules.band(start)[1:])
        )

    starts = {
        ((4 + edge % 4) << edge // 4) // 8
        for bucket in fitted
        for edge in (bucket, bucket + 1)
    }
    return replace(
        rules,
        bands=tuple(
            map(build_band, sorted(starts | {band.from_bytes for band in rules.bands}))
        ),
    )


def _word_rule_failures(rules: QualityRules) -> tuple[Column, Column]:
    """Return the predicates for too few words and too many repeated words."""
    n_words = col("n_words")
    return (
        n_words < rules.min_words,
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
    )


def _merge_length_buckets(counts: np.ndarray, min_count: int) -> Iterator[range]:
    """Yield bucket ranges with at least ``min_count`` documents, longest texts first. The last includes the remainder."""
    stop = len(counts)
    for start in np.flatnonzero(counts)[::-1].tolist():
        if (
            counts[start:stop].sum() >= min_count
            and not 0 < counts[:start].sum() < min_count
        ):
            yield range(start, stop)
            stop = start


def _quartiles(values: np.ndarray, counts: np.ndarray) -> list[int]:
    order = np.argsort(values)
    return values[order][
        np.searchsorted(
            counts[order].cumsum(), counts.sum() * np.array([0.25, 0.5, 0.75])
        )
    ].tolist()


def _length_bucket(length: int) -> int:
    """Encode the length class as a single bucket index that increases with length."""
    bits, quarter = _length_class(length)
    return 4 * bits + quarter


def _length_class(length: int) -> tuple[int, int]:
    """Return the bit length of ``length`` and which quarter of that power-of-two range it falls in."""
    bits = length.bit_length()
    return bits, (8 * length >> bits) % 4


def _make_compression_ratio_fn(rules: QualityRules) -> Callable[[bytes], float | None]:
    compressor = ZstdCompressor(level=rules.level, write_content_size=False)
    return lambda content: (
        len(compressor.compress(content)) / len(content) if content else None
    )


def _bin_ratios(rules: QualityRules, block: pa.RecordBatch) -> BlockColumns:
    contents = block["text"].to_pylist()
    ratio_fn = _make_compression_ratio_fn(rules)
    bits, quarters = zip(
        *(_length_class(len(content)) for content in contents), strict=True
    )
    return {
        "bits": bits,
        "quarter": quarters,
        "bin": [int(RATIO_BINS * (ratio_fn(content) or 0)) for content in contents],
    }


def _profile_block(rules: QualityRules, block: pa.RecordBatch) -> BlockColumns:
    contents = block["text"].to_pylist()
    words = TokenizedTexts.of(TextArray.of(block["text"]))
    ratio_fn = _make_compression_ratio_fn(rules)
    word_hashes = words.hashes().view(np.int64)
    shingles = sum(
        np.roll(word_hashes, -offset) * (2 * offset + 1)
        for offset in range(SKETCH_WORDS)
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": text_counts.count_repeat_words(words),
        "length_step": [_length_bucket(len(content)) for content in contents],
        "sketch": [
            shingles[start:stop][: 1 - SKETCH_WORDS].min(initial=0)
            for start, stop in pairwise(words.offsets)
        ],
        "bin": [int(RATIO_BINS * (ratio_fn(content) or 0)) for content in contents],
    }


def _compute_block_metrics(rules: QualityRules, block: pa.RecordBatch) -> BlockColumns:
    texts = TextArray.of(block["text"])
    contents = block["text"].to_pylist()
    words = TokenizedTexts.of(texts)
    ratio_fn = _make_compression_ratio_fn(rules)
    bands = [rules.band(len(content)) for content in contents]
    chunk_band = rules.band(rules.chunk_bytes)
    chunk_ratios = [
        [ratio_fn(chunk) for chunk in _split_chunks(content, rules.chunk_bytes)]
        for content in contents
    ]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_by_segment(text_counts.word_lengths(words), words.offsets),
        "n_symbols": text_counts.count_bytes(texts, text_counts.SYMBOLS),
        "n_dup_lines": [
            text_counts.count_duplicate_lines(content) for content in contents
        ],
        "n_repeat_words": text_counts.count_repeat_words(words),
        "compression_ratio": [ratio_fn(content) for content in contents],
        "lowest_ratio": [band.lowest for band in bands],
        "highest_ratio": [band.highest for band in bands],
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_repetitive_chunks": [
            sum(ratio < chunk_band.lowest for ratio in ratios)
            for ratios in chunk_ratios
        ],
        "n_incompressible_chunks": [
            sum(ratio > chunk_band.highest for ratio in ratios)
            for ratios in chunk_ratios
        ],
    }


def _split_chunks(content: bytes, size: int) -> list[bytes]:
    if len(content) < size:
        return []
    return [
        *(
            content[start : start + size]
            for start in range(0, len(content) - size, size)
        ),
        content[-size:],
    ]
