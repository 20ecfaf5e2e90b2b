"""Find the parts of a corpus that may contain a duplicate window, without shuffling a row for every window.

An *excerpt* is a slice of a document: its key, its ``offset`` in the document and its ``text``. A *piece* holds
consecutive windows that share an anchor (see :mod:`ratemill.llm.kernels.minimizers`). Identical windows fall in pieces
with the same ``anchor``, and identical pieces also have the same ``digest``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    floor,
    inline,
    lit,
    row_number,
    struct,
    substring,
    transform,
)

from ratemill.functions.evaluation import bind_once
from ratemill.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from ratemill.llm.kernels.blocks import TextArray
from ratemill.llm.kernels.minimizers import (
    Symbols,
    byte_symbols,
    cut_batches,
    word_symbols,
)
from ratemill.llm.steps import CheckpointManager
from ratemill.sources.workspace import ship_package

EXCERPT_KEY = (*DOCUMENT_KEY, "offset")
PIECE_KEY = ("anchor", "digest")
PIECE_COLUMNS = """doc_id bigint, checksum bigint, offset int, start int, length int, stop int, copies int,
    anchor bigint, digest bigint"""
# Thousands of near duplicates can request many slices of one text. This caps the size of the row that collects them.
LOCATIONS_PER_ROW = 4_096


@dataclass(frozen=True)
class WindowUnit:
    """The unit of window length: how a task converts a text to symbols, and how Spark splits and slices it."""

    read: Callable[[TextArray, int], Symbols]
    split: Callable[[Column], Column]
    stretch: Callable[[Column, Column, Column], Column]


BYTE_UNIT = WindowUnit(byte_symbols, lambda text: text, substring)
WORD_UNIT = WindowUnit(
    word_symbols,
    lambda text: array_remove(F.split(text.cast("string"), r"[\x20\x09-\x0D]"), ""),
    lambda words, position, length: array_join(
        F.slice(words, position, length), " "
    ).cast("binary"),
)


def documents_to_excerpts(
    documents: DataFrame, stored_key: Sequence[str] = ()
) -> DataFrame:
    return select_keyed_texts(documents, stored_key).withColumn("offset", lit(0))


def find_candidate_pieces(
    checkpoints: CheckpointManager,
    excerpts: DataFrame,
    unit: WindowUnit,
    window: int,
    anchor: int,
    without: Sequence[str] = (),
) -> DataFrame:
    """Return the pieces whose anchor, of length ``anchor``, occurs more than once. No others have a duplicate window.

    Spark cannot prune columns across a checkpoint, so ``without`` lists the columns that the caller will not read.
    """
    ship_package(excerpts.sparkSession)
    split_into_pieces = partial(cut_batches, unit.read, window, anchor)
    with CheckpointManager("pieces") as temp_checkpoints:
        pieces = temp_checkpoints.store(
            excerpts.select(*EXCERPT_KEY, "text")
            .mapInArrow(split_into_pieces, PIECE_COLUMNS)
            .drop(*without)
        )
        anchor_counts = pieces.groupBy("anchor").agg(F.sum("copies").alias("copies"))
        repeated_anchors = temp_checkpoints.store(
            anchor_counts.filter(col("copies") > 1).select("anchor")
        )
        return checkpoints.store(pieces.join(repeated_anchors, "anchor", "left_semi"))


def deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return one row per distinct piece, with its total ``copies`` and the location of its first occurrence."""
    location_cols = [
        name
        for name in ("doc_id", "start", "checksum", "offset", "length")
        if name in pieces.columns
    ]
    first_location = F.min(struct(*location_cols))
    grouped = pieces.groupBy(*PIECE_KEY).agg(
        F.sum("copies").alias("copies"), first_location.alias("first")
    )
    return grouped.select(*PIECE_KEY, "copies", "first.*")


def with_text(locations: DataFrame, excerpts: DataFrame, unit: WindowUnit) -> DataFrame:
    """Add the ``text`` at each location, given by an excerpt key, a ``start`` and a ``length``.

    Locations are batched per excerpt, so an excerpt is rarely split twice. The output rows are themselves excerpts.
    """
    payload = struct(*(name for name in locations.columns if name not in EXCERPT_KEY))
    batch_id = floor(
        row_number().over(Window.partitionBy(*EXCERPT_KEY).orderBy("start"))
        / LOCATIONS_PER_ROW
    )
    batches = (
        locations.withColumn("lane", batch_id)
        .groupBy(*EXCERPT_KEY, "lane")
        .agg(collect_list(payload).alias("places"))
    )

    def extract_slices(content: Column) -> Column:
        def add_text(location: Column) -> Column:
            return location.withField(
                "text",
                unit.stretch(
                    content, location["start"] - col("offset") + 1, location["length"]
                ),
            )

        return transform("places", add_text)

    matched_excerpts = excerpts.select(*EXCERPT_KEY, "text").join(
        batches, list(EXCERPT_KEY)
    )
    slices = matched_excerpts.select(
        *DOCUMENT_KEY, inline(bind_once(unit.split(col("text")), extract_slices))
    )
    return slices.withColumn("offset", col("start"))
