"""Deduplicate long phrases with exact Aho-Corasick matching, keeping the first occurrence of each.

1. Use hashes to find repeated passages, their first occurrences and the candidate documents that may contain them.
2. Extract each passage's text from its first occurrence and send it to the tasks that process those documents.
3. In each task, build one automaton per block of documents and scan every document in the block with it.

The number of passages grows with the corpus, so they do not fit in one automaton, and scanning the whole corpus once
per shard would take quadratic time. Partitioning them by candidate document allows a single pass. Text is removed only
on an exact match, never on a hash match alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from ratemill.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    require_positive,
    temp_column_name,
    with_computed_columns,
    with_annotation,
)
from ratemill.llm.kernels.phrase_search import search_block
from ratemill.llm.pieces import (
    PIECE_KEY,
    WORD_UNIT,
    deduplicate_pieces,
    find_candidate_pieces,
    documents_to_excerpts,
    with_text,
)
from ratemill.llm.spans import SPANS, merge_spans, total_length
from ratemill.llm.steps import CheckpointManager
from ratemill.operators.skew import skew_join

# Longer passages are split into overlapping phrases to bound the automaton's per-character cost on periodic text.
WINDOWS_PER_PHRASE = 128
PHRASE_KEY = ("origin", "start", "length")


def remove_repeated_phrases(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller id, or earlier under the same id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (merged ranges of word indices) and ``kept_text``. Each word is
    removed together with its trailing whitespace. Words are split on ASCII whitespace and compared without
    normalization. Windows overlap and are matched against the original input.

    Null text is treated as empty, and text shorter than one window is unchanged. Duplicate rows tie, so neither counts
    as the earlier occurrence. Rows with a null id are neither searched nor modified. Other columns are preserved unless
    an output column has the same name.
    """
    require_positive(window=window)
    key_cols = (temp_column_name(), temp_column_name())
    annotation_col = temp_column_name()
    with CheckpointManager("phrases") as checkpoints:
        anchor_length = (window + 2) // 3
        pieces = find_candidate_pieces(
            checkpoints,
            documents_to_excerpts(documents),
            WORD_UNIT,
            window,
            anchor_length,
            without=["stop"],
        )
        # Three joins need the text. Persist it only now, after the full pieces table has been deleted from disk.
        bucketed_docs = checkpoints.bucketed_result(
            documents.withColumns(dict(zip(key_cols, document_key(), strict=True))),
            key_cols,
        )
        phrases = find_candidate_phrases(
            checkpoints, pieces, documents_to_excerpts(bucketed_docs, key_cols), window
        )

    phrase = struct(col("origin.doc_id").alias("origin"), "start", "length", "text")
    phrases_by_doc = phrases.groupBy(*DOCUMENT_KEY).agg(
        collect_list(phrase).alias("note")
    )
    deduplicated = with_computed_columns(
        with_annotation(bucketed_docs, phrases_by_doc, annotation_col, key_cols),
        f"n_words bigint, removed_spans {SPANS}, kept_text string",
        search_block,
        doc_id=col("doc_id").cast("bigint"),
        phrases=col(annotation_col),
    )
    return deduplicated.drop(*key_cols, annotation_col).withColumn(
        "n_removed", total_length(col("removed_spans"))
    )


def find_candidate_phrases(
    checkpoints: CheckpointManager, pieces: DataFrame, excerpts: DataFrame, window: int
) -> DataFrame:
    """Return each document's candidate phrases with their ``text``, ``origin``, ``start`` and ``length``."""
    distinct_pieces = checkpoints.store(deduplicate_pieces(pieces))

    # Distinct pieces with the same anchor may still share windows, so compare them window by window.
    shared_anchors = (
        distinct_pieces.groupBy("anchor")
        .count()
        .filter(col("count") > 1)
        .select("anchor")
    )
    locations = skew_join(distinct_pieces, shared_anchors, ["anchor"]).drop(
        *PIECE_KEY, "copies"
    )
    candidate_excerpts = with_text(locations, excerpts, WORD_UNIT)
    windows = find_candidate_pieces(
        checkpoints,
        candidate_excerpts,
        WORD_UNIT,
        window,
        anchor=window,
        without=["offset", "stop"],
    )

    matches = _with_origin(pieces, distinct_pieces).union(
        _with_origin(windows, checkpoints.store(deduplicate_pieces(windows)))
    )
    candidates = checkpoints.store(
        _split_into_phrases(_merge_into_passages(checkpoints.store(matches)), window)
    )
    origins = (
        candidates.select("origin.*", "start", "length")
        .distinct()
        .withColumn("offset", lit(0))
    )
    texts = with_text(origins, excerpts, WORD_UNIT).withColumn(
        "origin", struct(*DOCUMENT_KEY)
    )
    return checkpoints.result(
        candidates.join(
            checkpoints.store(texts.select(*PHRASE_KEY, "text")), list(PHRASE_KEY)
        )
    )


def _with_origin(pieces: DataFrame, distinct_pieces: DataFrame) -> DataFrame:
    """Return the duplicated pieces, each joined to the document and start position of its first occurrence."""
    origins = distinct_pieces.filter(col("copies") > 1).select(
        *PIECE_KEY,
        struct(*DOCUMENT_KEY).alias("origin"),
        col("start").alias("origin_start"),
    )
    return pieces.join(origins, list(PIECE_KEY)).select(
        *DOCUMENT_KEY,
        "origin",
        "copies",
        (col("start") - col("origin_start")).alias("shift"),
        col("origin_start").alias("start"),
        (col("origin_start") + col("length")).alias("stop"),
    )


def _merge_into_passages(matches: DataFrame) -> DataFrame:
    """Merge pieces into passages where they are contiguous in both the current document and the origin.

    A piece followed by copies of itself is also emitted as a separate passage, which matches each of those copies.
    """
    is_later = (col("doc_id") != col("origin.doc_id")) | (col("shift") != 0)
    merged = merge_spans(
        matches.filter(is_later), [*DOCUMENT_KEY, "origin", "shift"]
    ).drop("shift")
    return merged.union(matches.filter(col("copies") > 1).select(*merged.columns))


def _split_into_phrases(passages: DataFrame, window: int) -> DataFrame:
    starts = explode(sequence("start", col("stop") - window, lit(WINDOWS_PER_PHRASE)))
    length = least(col("stop") - col("start"), lit(WINDOWS_PER_PHRASE + window - 1))
    return (
        passages.withColumn("start", starts)
        .withColumn("length", length)
        .drop("stop")
        .distinct()
    )
