"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Document


def sliding_windows(items: Sequence, window_size: int) -> list[Sequence]:
    return [
        items[start : start + window_size]
        for start in range(len(items) - window_size + 1)
    ]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0][1], "stop": run[-1][1] + 1} for run in runs]


def drop_positions(items: Sequence, positions: set[int]) -> list:
    return [item for position, item in enumerate(items) if position not in positions]


def deduplicate_bytes(documents: list[Document], window_size: int) -> dict[int, tuple]:
    """Return the removed spans and remaining bytes for each document."""
    contents = {doc_id: (text or "").encode() for doc_id, text in documents}
    counts = Counter(
        window
        for content in contents.values()
        for window in sliding_windows(content, window_size)
    )
    result = {}
    for doc_id, content in contents.items():
        starts = (
            start
            for start, window in enumerate(sliding_windows(content, window_size))
            if counts[window] > 1
        )
        removed = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        result[doc_id] = positions_to_spans(removed), bytes(
            drop_positions(content, removed)
        )
    return result


def deduplicate_phrases(
    documents: list[Document], window_size: int
) -> dict[int, tuple]:
    """Return the removed spans and remaining words for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents):
        removed = set()
        for start, window in enumerate(sliding_windows(split_words(text), window_size)):
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        result[doc_id] = positions_to_spans(removed), tuple(
            drop_positions(split_words(text), removed)
        )
    return result


def deduplicate_lines(documents: list[Document], window_size: int) -> dict[int, tuple]:
    """Return the removed spans and remaining text for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents):
        lines, removed = (text or "").split("\n"), set()
        for line_indices in sliding_windows(
            [i for i, line in enumerate(lines) if split_words(line)], window_size
        ):
            window = tuple(lines[i].strip(" \t\v\f\r") for i in line_indices)
            removed.update(
                range(line_indices[0], line_indices[-1] + 1) if window in seen else ()
            )
            seen.add(window)
        result[doc_id] = positions_to_spans(removed), text and "\n".join(
            drop_positions(lines, removed)
        )
    return result


def find_near_duplicates(
    documents: list[Document], shingle_size: int = 5, threshold_pct: int = 75
) -> dict[int, tuple]:
    """Return each document's shingle count and connected component ID, using all-pairs Jaccard similarity."""
    words_by_doc = {
        doc_id: split_words(lower_ascii(text)) for doc_id, text in documents
    }
    shingles = {
        doc_id: set(sliding_windows(words, shingle_size) or [words]) - {()}
        for doc_id, words in words_by_doc.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def measure_contamination(
    documents: list[Document], benchmark: list[Document], window_size: int
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched benchmark item IDs and longest match length."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    phrases_by_first_word = {}
    for item_id, text in benchmark:
        words = tuple(tokenize(text))
        for length in range(max(1, min(window_size, len(words))), len(words) + 1):
            for phrase in sliding_windows(words, length):
                phrases_by_first_word.setdefault(phrase[0], []).append(
                    (list(phrase), item_id)
                )
    result = {}
    for doc_id, text in documents:
        words = tokenize(text)
        matches = [
            (range(start, start + len(phrase)), item_id)
            for start, word in enumerate(words)
            for phrase, item_id in phrases_by_first_word.get(word, ())
            if words[start : start + len(phrase)] == phrase
        ]
        matched_positions = {position for span, _ in matches for position in span}
        item_ids = sorted(
            {str(item_id) for _, item_id in matches if item_id is not None}
        )
        result[doc_id] = (
            len(words),
            len(matched_positions),
            item_ids,
            max((len(span) for span, _ in matches), default=0),
        )
    return result
