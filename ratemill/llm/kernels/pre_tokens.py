"""Vectorized byte-level BPE pre-tokenization for a block of texts."""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from ratemill.llm.kernels.blocks import TextArray, is_run_start

# The standard byte-level BPE pre-tokenization regex, and the contraction suffixes it splits off.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Equivalent regex for backtracking engines, which would otherwise overflow the stack on a million consecutive spaces.
BOUNDED_PATTERN = PRE_TOKEN_PATTERN.replace(r"\s+(?!\S)", r"(?>\s{1,1000}(?!\S))+")

UNSEEN, LETTER, NUMBER, OTHER, SPACE = range(5)
_char_class_cache = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)


def find_pre_token_boundaries(
    texts: TextArray, added_tokens: Collection[bytes] = ()
) -> np.ndarray:
    """Return each pre-token's starting byte offset, plus the final end offset. Each added token is one pre-token."""
    added_spans = _find_token_spans(texts, added_tokens)
    char_offsets = np.append(
        np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data)
    )
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_hard_boundary = np.zeros(len(char_offsets), bool)
    is_hard_boundary[
        np.searchsorted(char_offsets, np.append(texts.offsets, added_spans))
    ] = True

    is_boundary = _find_char_class_boundaries(code_points, is_hard_boundary)
    _split_contractions(code_points, is_hard_boundary, is_boundary)
    for start, stop in np.searchsorted(char_offsets, added_spans):
        is_boundary[start + 1 : stop] = False
    return char_offsets[np.flatnonzero(is_boundary)]


def _find_token_spans(texts: TextArray, tokens: Collection[bytes]) -> np.ndarray:
    content = texts.data.tobytes()
    present_tokens = sorted(
        (token for token in tokens if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    bounds = pairwise(texts.offsets.tolist()) if present_tokens else ()
    spans = [
        match.span()
        for start, stop in bounds
        for match in pattern.finditer(content, start, stop)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_char_class_boundaries(
    code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Mark character class changes. The last whitespace before a pre-token is split off, or joins it if a space."""
    char_classes = _classify_characters(code_points)
    is_boundary = np.append(is_run_start(char_classes), True)
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    return is_boundary | is_hard_boundary


def _split_contractions(
    code_points: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            match_starts = match_starts[~is_hard_boundary[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_boundary[match_starts + 1] = False
        is_boundary[match_starts + 1 + len(suffix)] = True


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    char_classes = _char_class_cache.take(code_points)
    cache_misses = np.unique(code_points[char_classes == UNSEEN])
    _char_class_cache[cache_misses] = [
        _classify_character(chr(code_point)) for code_point in cache_misses
    ]
    return _char_class_cache.take(code_points) if len(cache_misses) else char_classes


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "0"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE
