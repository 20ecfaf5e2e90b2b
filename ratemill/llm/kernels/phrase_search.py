"""Search a block of documents for its assigned phrases using an Aho-Corasick automaton."""

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton

from ratemill.llm.kernels.blocks import WHITE_SPACE, span_coverage_mask

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))


def search_block(block: pa.RecordBatch) -> dict[str, list]:
    """Remove matches of the block's ``phrases`` from each ``text`` if they follow the phrase's original occurrence."""
    automaton = _build_automaton(block["phrases"].flatten())
    columns = {"n_words": [], "removed_spans": [], "kept_text": []}
    for doc_id, text in zip(
        block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True
    ):
        words = text.split()
        spans = (
            _find_duplicate_spans(automaton, doc_id, words)
            if len(automaton) and doc_id is not None
            else []
        )
        columns["n_words"].append(len(words))
        columns["removed_spans"].append(spans)
        columns["kept_text"].append(_remove_spans(text, spans) if spans else text)
    return columns


def _build_automaton(phrases: pa.StructArray) -> Automaton:
    """Build an automaton mapping each phrase to the document id, start and length of its earliest known occurrence."""
    automaton = Automaton()
    fields = (
        phrases.field(name).to_pylist()
        for name in ("text", "origin", "start", "length")
    )
    for text, *occurrence in zip(*fields, strict=True):
        pattern = _pad_with_spaces(text).decode("latin-1")
        automaton.add_word(pattern, min(occurrence, automaton.get(pattern, occurrence)))
    automaton.make_automaton()
    return automaton


def _pad_with_spaces(text: bytes) -> bytes:
    """Add a space on both sides so that phrases match only at word boundaries."""
    return b" " + text + b" "


def _find_duplicate_spans(
    automaton: Automaton, doc_id: int, words: list[bytes]
) -> list[tuple[int, int]]:
    text = _pad_with_spaces(b" ".join(words))
    lengths = words_before = None
    for match_end, (origin_doc_id, origin_start, length) in automaton.iter(
        text.decode("latin-1")
    ):
        if lengths is None:
            lengths = np.zeros(len(words), int)
            words_before = np.cumsum(np.frombuffer(text, np.uint8) == ord(" ")) - 1
        start = words_before.item(match_end) - length
        if (doc_id, start) > (origin_doc_id, origin_start):
            lengths[start] = length
    return (
        []
        if lengths is None
        else list(map(tuple, _find_true_runs(span_coverage_mask(lengths)).tolist()))
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    word_starts = _find_true_runs(np.frombuffer(text.translate(_IS_WORD_BYTE), bool))[
        :, 0
    ]
    bounds = [
        0,
        *np.append(word_starts, len(text))[np.ravel(spans)].tolist(),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
