"""Language-agnostic text features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from ratemill.llm.kernels import text_counts
from ratemill.llm.kernels.blocks import (
    TextArray,
    TokenizedTexts,
    is_run_start,
    offsets_to_segment_ids,
    sum_by_segment,
)

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": text_counts.SYMBOLS,
    "exclamations": b"!?",
    "other_marks": b"\"'()+-/:;=@[\\]^_`{}~",
}
COUNT_METRICS = (
    *BYTE_CLASSES,
    "repeat_words",
    "stuttered_words",
    "duplicate_lines",
    "long_words",
)

LONG_WORD_LENGTH = 20
# Added to the word count in the denominator, so that one unusual word does not make a very short text an outlier.
SMOOTHING_WORDS = 10
# A feature is near 0 well below its per-word rate and saturates at 1 above it, so all noise signals share one scale.
RATES = {"some": 0.1, "many": 0.5}
FEATURES = tuple(f"{level}_{metric}" for level in RATES for metric in COUNT_METRICS)


def extract_text_features(contents: pa.Array) -> np.ndarray:
    """Return per-word rates scaled to [0, 1], with one row per text and one column per name in ``FEATURES``."""
    texts = TextArray.of(contents)
    words = TokenizedTexts.of(texts)
    repeats_previous_word = ~is_run_start(words.ids) & ~is_run_start(
        offsets_to_segment_ids(words.offsets)
    )
    counts = [
        *(
            text_counts.count_bytes(texts, byte_class)
            for byte_class in BYTE_CLASSES.values()
        ),
        text_counts.count_repeat_words(words),
        sum_by_segment(repeats_previous_word, words.offsets),
        [
            text_counts.count_duplicate_lines(content)
            for content in contents.to_pylist()
        ],
        sum_by_segment(
            text_counts.word_lengths(words) > LONG_WORD_LENGTH, words.offsets
        ),
    ]
    rates = (
        np.column_stack(counts) / (np.diff(words.offsets) + SMOOTHING_WORDS)[:, None]
    )
    return np.hstack([np.tanh((rates / scale) ** 2) for scale in RATES.values()])
