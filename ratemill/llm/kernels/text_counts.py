"""Per-text word, symbol and repetition counts, shared by rules and classifiers."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ratemill.llm.kernels.blocks import (
    TextArray,
    TokenizedTexts,
    span_coverage_mask,
    offsets_to_segment_ids,
    sum_by_segment,
)

# Characters that are common in markup, menus and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def count_bytes(texts: TextArray, byte_class: bytes) -> np.ndarray:
    """Count the bytes of each text that belong to ``byte_class``."""
    positions = np.flatnonzero(
        texts.translate(bytes(byte in byte_class for byte in range(256))).view(bool)
    )
    return np.diff(np.searchsorted(positions, texts.offsets))


def word_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return each word's length in code points."""
    return pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.ids
    ]


def count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words of each text covered by an n-gram that occurs at least twice in that text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WINDOW <= words.offsets[1:][text_ids]
    )
    ngram_keys = text_ids[starts]
    for i in range(REPEAT_WINDOW):
        if (int(ngram_keys.max(initial=0)) + 1) * len(words.vocabulary) >= 1 << 63:
            ngram_keys = pd.factorize(ngram_keys)[0]
        ngram_keys = ngram_keys * len(words.vocabulary) + words.ids[starts + i]
    ngram_keys = pd.factorize(ngram_keys)[0]
    span_lengths = np.zeros(len(text_ids), np.int64)
    span_lengths[starts[np.bincount(ngram_keys)[ngram_keys] > 1]] = REPEAT_WINDOW
    return sum_by_segment(span_coverage_mask(span_lengths), words.offsets)


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
