"""Reconstruct conversation threads from email and forum messages, and strip their quoted text.

These archives rarely have reply metadata, but a reply quotes its parent. Quoted passages are hashed and joined to their
source message. Most replies quote an entire message and match on a single hash; only the rest fall back to
sentence-level matching. Quoted text is never shuffled. The parent links form one tree per thread. No step moves a whole
thread, or all mentions of a passage, into a single task, regardless of size.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from ratemill.llm.components import find_roots_and_depths
from ratemill.llm.corpus import BlockColumns, utf8_text, with_computed_columns
from ratemill.llm.steps import CheckpointManager
from ratemill.operators.skew import OrderedGroups, count_before, max_before

# ChatML template for one turn. The placeholders are the role and the text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
ATTRIBUTION_ENDINGS = ("wrote:", "writes:", "schrieb:", "a écrit :", "escribió:")
SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n\n")
WORD = re.compile(r"\w+")

PARSED_COLUMNS = """own_text string, quote_level int, own_digest bigint, quote_digest bigint,
    sentences array<struct<passage: bigint, level: int, weight: int>>"""


def link_quotations(messages: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Link messages into threads and return one row per message, with quoted text removed.

    ``messages`` has a ``conv_id``, the mailing list or topic within which quotes are matched; a ``turn``, a sort key
    such as a timestamp; a ``role`` and a ``text``. Lines that start with ``>`` are quoted, one level per marker.
    Matching ignores case, punctuation and line breaks. If the outermost quote matches the full unquoted text of an
    earlier message, the latest such message is the parent. Otherwise each quoted sentence is matched to the latest
    earlier message that contains it unquoted, and the parent is the source of the most text at the outermost level with
    a match. Ties go to the later message. A message without a parent starts a new thread.

    The result has ``conv_id``, ``turn`` and ``role``; ``message_id``, ``parent_id`` and ``root_id``, which identify
    messages within a ``conv_id``; ``parent_turn`` and ``root_turn``; the ``depth`` below the root; the ``position`` in
    the thread, ordered by depth and then turn; the maximum ``quote_level``; the ``text`` without quotes and their
    attribution lines; and ``chat_text``, that text formatted with ``template``.

    Duplicate rows are dropped. Null ``conv_id`` values form one group, null turns sort first, and equal turns are
    ordered by hash. Null text is treated as empty, and a null role is rendered as ``DEFAULT_ROLE`` in ``chat_text``.
    Other input columns are ignored.
    """
    normalized = messages.select(
        "conv_id", "turn", col("role").cast("string"), utf8_text().alias("text")
    )
    message_id = xxhash64(to_json(struct("turn", "role")), "text").alias("id")
    keyed = normalized.select(
        struct("conv_id", "turn", message_id).alias("node"), "role", "text"
    )
    with CheckpointManager("quotations") as checkpoints:
        parsed = checkpoints.result(
            with_computed_columns(keyed, PARSED_COLUMNS, _parse_block).drop("text")
        )
        nodes = checkpoints.store(
            parsed.select("node", "own_digest", "quote_digest").distinct()
        )
        parents = checkpoints.store(_find_parents(_full_passage_mentions(nodes)))
        unmatched = checkpoints.store(
            nodes.filter(col("quote_digest").isNotNull()).join(
                parents, "node", "left_anti"
            )
        )
        if not unmatched.isEmpty():
            parents = parents.union(
                checkpoints.store(
                    _find_parents(_sentence_mentions(checkpoints, parsed, unmatched))
                )
            )
        positions = checkpoints.result(
            _assign_thread_positions(checkpoints, nodes.select("node"), parents)
        )
    deduplicated = parsed.select(
        "node", "role", "quote_level", "own_text"
    ).dropDuplicates(["node"])
    return deduplicated.join(positions, "node").select(
        "node.conv_id",
        "node.turn",
        "role",
        col("node.id").alias("message_id"),
        *(
            col(f"{ancestor}.{field}").alias(f"{ancestor}_{field}")
            for field in ("id", "turn")
            for ancestor in ("parent", "root")
        ),
        "depth",
        "position",
        "quote_level",
        col("own_text").alias("text"),
        format_string(template, coalesce("role", lit(DEFAULT_ROLE)), "own_text").alias(
            "chat_text"
        ),
    )


def _full_passage_mentions(nodes: DataFrame) -> DataFrame:
    """Return one mention for each message's full unquoted text and one for its full outermost quote."""

    def build_mention(digest_column: str, level: int) -> Column:
        return struct(
            col(digest_column).alias("passage"),
            lit(level).alias("level"),
            lit(1).alias("weight"),
        )

    mentions = nodes.select(
        "node",
        inline(array(build_mention("own_digest", 0), build_mention("quote_digest", 1))),
    )
    return mentions.filter(col("passage").isNotNull())


def _sentence_mentions(
    checkpoints: CheckpointManager, parsed: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return the sentences quoted by ``unmatched`` messages, plus every unquoted occurrence of those sentences."""
    columns = "node", inline("sentences")
    quotes = checkpoints.store(
        parsed.join(unmatched, "node", "left_semi")
        .select(*columns)
        .filter("level > 0")
        .distinct()
    )
    unquoted = parsed.select(*columns).filter("level = 0")
    originals = unquoted.join(
        checkpoints.store(quotes.select("passage").distinct()), "passage", "left_semi"
    )
    return quotes.unionByName(checkpoints.store(originals).distinct())


def _find_parents(mentions: DataFrame) -> DataFrame:
    """Find parents with an as-of join of quotes to originals, using a running maximum per passage in turn order."""
    mentions = mentions.withColumns(
        {"conv_id": col("node.conv_id"), "innermost": -col("level")}
    )
    is_original = col("level") == 0
    passage_groups = OrderedGroups(
        mentions, ["conv_id", "passage"], ["node", "innermost"]
    )
    with_source = passage_groups.annotate(
        mentions, source=max_before(when(is_original, col("node")))
    )
    candidates = with_source.filter(~is_original & col("source").isNotNull()).groupBy(
        "node", "level", "source"
    )
    best_source = F.max(struct(-col("level"), "weight", "source"))["source"]
    return (
        candidates.agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(best_source.alias("parent"))
    )


def _assign_thread_positions(
    checkpoints: CheckpointManager, nodes: DataFrame, parents: DataFrame
) -> DataFrame:
    threads = nodes.join(parents, "node", "left").join(
        find_roots_and_depths(checkpoints, parents), "node", "left"
    )
    threads = checkpoints.store(
        threads.withColumns(
            {"root": coalesce("root", "node"), "depth": zeroifnull("depth")}
        )
    )
    ranked = OrderedGroups(threads, ["root"], ["depth", "node"]).annotate(
        threads, position=count_before(lit(True))
    )
    return ranked.select(*threads.columns, "position")


def _parse_block(block: pa.RecordBatch) -> BlockColumns:
    messages = [_parse_message(text.decode()) for text in block["text"].to_pylist()]
    return {name: [message[name] for message in messages] for name in messages[0]}


def _parse_message(text: str) -> dict:
    unquoted_segments = []
    sentences_by_level = defaultdict(list)
    for level, lines in groupby(_parse_quote_levels(text), itemgetter(0)):
        segment = "\n".join(line for _, line in lines).strip("\n")
        if level == 0 and segment:
            unquoted_segments.append(segment)
        for sentence in _normalize_sentences(segment):
            sentences_by_level[level].append(sentence)
    digests = {
        level: _digest(" ".join(group)) for level, group in sentences_by_level.items()
    }
    return {
        "own_text": "\n\n".join(unquoted_segments),
        "quote_level": max(digests, default=0),
        "own_digest": digests.get(0),
        "quote_digest": digests.get(min(digests.keys() - {0}, default=None)),
        "sentences": [
            (_digest(s), level, len(s))
            for level, group in sentences_by_level.items()
            for s in set(group)
        ],
    }


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, dropping attribution lines that introduce a deeper quote."""
    prefixed_lines = ((QUOTE_MARKS.match(line)[0], line) for line in text.split("\n"))
    lines = [
        (prefix.count(">"), line[len(prefix) :].rstrip())
        for prefix, line in prefixed_lines
    ]
    nonempty_indices = [index for index, (_, content) in enumerate(lines) if content]
    attribution_indices = {
        index
        for index, next_index in pairwise(nonempty_indices)
        if lines[next_index][0] > lines[index][0]
        and lines[index][1].endswith(ATTRIBUTION_ENDINGS)
    }
    return [
        line for index, line in enumerate(lines) if index not in attribution_indices
    ]


def _normalize_sentences(text: str) -> Iterator[str]:
    return filter(
        None,
        (
            " ".join(WORD.findall(sentence))
            for sentence in SENTENCE_END.split(text.casefold())
        ),
    )


def _digest(passage: str) -> int:
    return xxh3_64_intdigest(passage.encode()) >> 1
