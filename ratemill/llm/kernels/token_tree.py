"""A segment tree that updates a text's token count incrementally, without re-encoding the whole text on each edit."""

import re
from collections.abc import Callable
from itertools import pairwise, zip_longest
from typing import Self

# Target leaf size in characters. A leaf holds whole pre-tokens and is split when edits make it too long.
LEAF_CHARS = 192
MAX_LEAF_GROWTH = 4

# Character pairs that form a pre-token boundary in any context: non-whitespace before whitespace, and a letter or
# digit before sentence punctuation. The text on either side can therefore be encoded independently.
SEGMENT_BOUNDARY = re.compile(r"\S[ \t\r\n]|[^\W_][,.;:!?、。，]")


class TokenTree:
    """Character and token sums in heap layout: node 1 is the root, and the second half holds the leaves."""

    def __init__(
        self,
        text: str,
        chars: list[int],
        tokens: list[int],
        count_tokens: Callable[[str], int],
    ):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self._count = count_tokens
        self.reencoded_chars = 0

    @classmethod
    def build(cls, text: str, count_tokens: Callable[[str], int]) -> Self:
        segments = _split_segments(text)
        return cls(
            text,
            _build_sum_tree(list(map(len, segments))),
            _build_sum_tree(list(map(count_tokens, segments))),
            count_tokens,
        )

    @property
    def total(self) -> int:
        return self.tokens[1]

    def replace(self, position: int, deleted: int, inserted: str) -> None:
        """Replace ``deleted`` characters at ``position`` with ``inserted``. The range is clamped to the text."""
        start = min(max(position, 0), len(self.text))
        stop = min(start + max(deleted, 0), len(self.text))
        # Include one extra character on each side so the segment boundaries around these leaves remain valid.
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(stop)
        region_stop = last_start + self.chars[last] + len(inserted) - (stop - start)

        self.text = self.text[:start] + inserted + self.text[stop:]
        self.reencoded_chars += region_stop - region_start
        self._fill(first, last, _split_segments(self.text[region_start:region_stop]))

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. The end of the text maps to the last leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _fill(self, first: int, last: int, segments: list[str]) -> None:
        """Store segments in the leaves from ``first`` to ``last``, or rebuild the tree if they need more leaves."""
        capacity = last - first + 1
        if len(segments) - capacity >= MAX_LEAF_GROWTH:
            leaf_offset = len(self.chars) // 2
            sizes = [
                *self.chars[leaf_offset:first],
                *map(len, segments),
                *self.chars[last + 1 :],
            ]
            counts = [
                *self.tokens[leaf_offset:first],
                *map(self._count, segments),
                *self.tokens[last + 1 :],
            ]
            self.chars = _build_sum_tree([size for size in sizes if size])
            self.tokens = _build_sum_tree(
                [count for count, size in zip(counts, sizes, strict=True) if size]
            )
            return
        leaf_segments = [*segments[: capacity - 1], "".join(segments[capacity - 1 :])]
        for node, segment in zip_longest(
            range(first, last + 1), leaf_segments, fillvalue=""
        ):
            char_delta = len(segment) - self.chars[node]
            token_delta = self._count(segment) - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _split_segments(text: str) -> list[str]:
    offsets = [0]
    while boundary := SEGMENT_BOUNDARY.search(text, offsets[-1] + LEAF_CHARS - 1):
        offsets.append(boundary.start() + 1)
    return [text[start:stop] for start, stop in pairwise([*offsets, len(text)])]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree
