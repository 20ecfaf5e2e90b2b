"""Remove long byte strings that occur more than once in a corpus, using suffix sorting.

A global suffix sort would shuffle many times the size of the corpus. Identical windows share an anchor, so the corpus
is split into short pieces and the distinct pieces are partitioned by anchor. Each task sorts their suffixes column by
column (:mod:`ratemill.llm.kernels.column_bwt`); adjacent suffixes with a long common prefix are duplicates. Identical
pieces are sent once, with a count. Skewed anchors with too many distinct pieces, such as the end of a licence found in
a third of all documents, are split again with a longer anchor until every group is small.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, substring

from ratemill.functions.evaluation import bind_once
from ratemill.llm.corpus import DOCUMENT_KEY, require_positive, text_bytes
from ratemill.llm.kernels import column_bwt
from ratemill.llm.pieces import (
    BYTE_UNIT,
    PIECE_KEY,
    deduplicate_pieces,
    find_candidate_pieces,
    documents_to_excerpts,
    with_text,
)
from ratemill.llm.spans import merge_spans, map_span_gaps, total_length, with_spans
from ratemill.llm.steps import CheckpointManager
from ratemill.operators.skew import skew_join
from ratemill.settings import shuffle_partitions
from ratemill.sources.workspace import ScratchFolder

SPAN_COLUMNS = "doc_id bigint, checksum bigint, start int, stop int"


def remove_repeated_bytes(
    documents: DataFrame, window: int = 200, max_group: int = 128
) -> DataFrame:
    """Remove every sequence of ``window`` bytes that also occurs elsewhere in the corpus.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and ``kept_bytes``, which is binary because a span
    may end inside a character. All occurrences are removed, including the first. They may overlap or be in the same
    document, but never cross document boundaries. ``max_group`` limits how many pieces a task sorts per anchor and
    does not affect the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as repeats of
    each other. Rows with a null id are neither searched nor modified. Other columns are preserved unless an output
    column has the same name.
    """
    spans = col("removed_spans")

    def remove_spans(content: Column) -> Column:
        parts = map_span_gaps(
            spans,
            F.length(content),
            lambda start, length: substring(content, start, length).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return with_spans(
        documents,
        find_repeated_byte_spans(documents, window, max_group),
        "removed_spans",
    ).withColumns(
        {
            "n_bytes": F.length(text_bytes()).cast("bigint"),
            "n_removed": total_length(spans),
            "kept_bytes": bind_once(text_bytes(), remove_spans),
        }
    )


def find_repeated_byte_spans(
    documents: DataFrame, window: int = 200, max_group: int = 128
) -> DataFrame:
    """Return one row per maximal span covered by repeated windows, with its document key."""
    require_positive(window=window, max_group=max_group)
    excerpts = documents_to_excerpts(documents)
    span_dfs = []
    with CheckpointManager("suffix-arrays") as checkpoints:
        for anchor_length in _anchor_lengths(window):
            pieces = find_candidate_pieces(
                checkpoints, excerpts, BYTE_UNIT, window, anchor_length
            )
            distinct_pieces = checkpoints.store(deduplicate_pieces(pieces))
            duplicates = pieces.join(
                distinct_pieces.filter(col("copies") > 1), list(PIECE_KEY), "left_semi"
            )
            span_dfs.append(duplicates.select(*DOCUMENT_KEY, "start", "stop"))
            if anchor_length == window:
                break

            strings = checkpoints.store(
                with_text(_strings_to_sort(distinct_pieces), excerpts, BYTE_UNIT)
            )
            span_dfs.append(
                _sort_suffixes(
                    checkpoints,
                    strings.filter(col("group_size") <= max_group),
                    window,
                    anchor_length,
                )
            )
            excerpts = strings.filter(col("group_size") > max_group)
            if excerpts.isEmpty():
                break
        return checkpoints.result(
            merge_spans(reduce(DataFrame.unionByName, span_dfs), DOCUMENT_KEY)
        )


def _anchor_lengths(window: int) -> Iterator[int]:
    """Yield increasing anchor lengths, ending at ``window``, where each group has a single piece.

    Shorter anchors produce fewer pieces; longer anchors produce smaller groups.
    """
    slack = window // 2
    while slack:
        yield window - slack
        slack //= 12
    yield window


def _strings_to_sort(distinct_pieces: DataFrame) -> DataFrame:
    """Return pieces that share an anchor, skipping groups in which every piece is already a known duplicate."""
    groups = distinct_pieces.groupBy("anchor").agg(
        count("*").alias("group_size"), F.min("copies").alias("fewest")
    )
    unresolved_groups = groups.filter(
        (col("group_size") > 1) & (col("fewest") == 1)
    ).drop("fewest")
    return skew_join(
        distinct_pieces.drop("digest", "copies"), unresolved_groups, ["anchor"]
    )


def _sort_suffixes(
    checkpoints: CheckpointManager, strings: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    scratch_dir = ScratchFolder(strings.sparkSession, "transforms")
    scratch_dir.make_folder()
    # Sorting costs far more than reading, so set the partition count explicitly instead of basing it on input size.
    partitioned = strings.repartition(
        shuffle_partitions(strings.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    spans = checkpoints.store(
        partitioned.mapInArrow(
            partial(column_bwt.repeated_spans, scratch_dir.uri, window, anchor_length),
            SPAN_COLUMNS,
        )
    )
    scratch_dir.remove()
    return spans
