"""Deduplicate runs of lines across the corpus, such as menus, footers and copied paragraphs.

Single lines repeat by chance, so the unit is a window of consecutive lines. Only window hashes are compared. They are
pre-aggregated before the shuffle, so even a window found in a third of all documents costs one row per task.
Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    flatten,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ratemill.functions.evaluation import bind_once
from ratemill.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    pack_columns,
    utf8_text,
    require_positive,
    unpack_columns,
)
from ratemill.llm.spans import map_span_gaps, total_length, with_spans
from ratemill.llm.steps import CheckpointManager

INLINE_WHITE_SPACE = " \t\v\f\r"
WINDOW_KEY = ("hash_high", "hash_low")


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove the lines of each window that also occurs earlier, ordered by document id and then line number.

    Adds ``n_lines``, ``n_removed``, the merged ``removed_spans`` of line numbers and the ``kept_text``. Lines end at
    line feeds. A window is ``window`` consecutive non-blank lines, compared after trimming whitespace; blank lines
    inside a removed window are removed too. Windows overlap, and are evaluated against the original input.

    A null or empty text has no lines and is unchanged, like any text with fewer lines than a window. Duplicate rows
    tie, so neither counts as earlier. Rows with a null id are neither searched nor changed. Other columns are
    preserved unless an output column has the same name.
    """
    spans, text = col("removed_spans"), utf8_text()

    def join_kept_lines(lines: Column) -> Column:
        return array_join(
            flatten(
                map_span_gaps(spans, size(lines), lambda pos, n: F.slice(lines, pos, n))
            ),
            "\n",
        )

    return with_spans(
        documents, find_duplicate_line_windows(documents, window), "removed_spans"
    ).withColumns(
        {
            "n_lines": when(text == "", 0)
            .otherwise(size(_split_lines(text)))
            .cast("bigint"),
            "n_removed": total_length(spans),
            "kept_text": when(
                size(spans) > 0, bind_once(_split_lines(text), join_kept_lines)
            ).otherwise(col("text")),
        }
    )


def drop_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Replace ``text`` with the result of :func:`remove_repeated_lines`, returning only the input columns.

    An ``n_chars`` column is updated if the text changes. Documents reduced to only whitespace are dropped.
    """
    cleaned = remove_repeated_lines(pack_columns(documents), window)
    is_changed = col("n_removed") > 0
    kept_text = col("kept_text")
    updates = {
        "text": kept_text,
        "n_chars": when(is_changed, length(kept_text)).otherwise(col("others.n_chars")),
    }
    return unpack_columns(
        cleaned.filter(~is_changed | kept_text.rlike(r"\S")), documents, updates
    )


def find_duplicate_line_windows(documents: DataFrame, window: int = 3) -> DataFrame:
    """Return the document key and line span of every occurrence of a window after its first."""
    require_positive(window=window)
    location = struct("doc_id", "start")
    with CheckpointManager("line-windows") as checkpoints:
        windows = checkpoints.store(_hash_line_windows(documents, window))
        window_stats = windows.groupBy(*WINDOW_KEY).agg(
            count("*").alias("copies"), F.min(location).alias("first")
        )
        repeated_windows = checkpoints.store(
            window_stats.filter(col("copies") > 1).drop("copies")
        )
        duplicates = windows.join(repeated_windows, list(WINDOW_KEY)).filter(
            location > col("first")
        )
        return checkpoints.result(duplicates.select(*DOCUMENT_KEY, "start", "stop"))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_line_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return the line span and 128-bit hash of every window."""

    def index_and_trim(line: Column, index: Column) -> Column:
        return struct(
            index.alias("number"), btrim(line, lit(INLINE_WHITE_SPACE)).alias("content")
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            contents = [lines[start + i]["content"] for i in range(window)]
            return struct(
                lines[start]["number"].alias("start"),
                (lines[start + window - 1]["number"] + 1).alias("stop"),
                *(xxhash64(lit(name), *contents).alias(name) for name in WINDOW_KEY),
            )

        return when(
            size(lines) >= window,
            transform(sequence(lit(0), size(lines) - window), hash_window),
        )

    non_blank_lines = F.filter(
        transform(_split_lines(col("text").cast("string")), index_and_trim),
        lambda line: line["content"] != "",
    )
    return select_keyed_texts(documents).select(
        *DOCUMENT_KEY, inline(bind_once(non_blank_lines, build_windows))
    )
