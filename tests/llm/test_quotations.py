"""Test conversation thread reconstruction from quoted text. All messages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from ratemill.llm.quotations import link_quotations
from ratemill.settings import MIN_SLICE_ROWS
from tests.frames import collect_sorted_rows
from tests.llm.corpora import generate_text

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

MAILING_LIST = [
    "Which oven is best for bread? Mine burns the crust.",
    "Unrelated: the meeting has moved.",
    "On Monday, someone wrote:\n> which oven is\n> BEST for bread?\n\nA stone one.",
    "> Mine burns the crust.\nLower the rack.\n> Nobody said this.\nAnd add steam.",
    "Too dear for me.\n\n> someone wrote:\n> > Which oven is best for bread? Mine burns the crust.\n>\n> A stone one.",
    ">> Unrelated: the meeting has moved.\n> A reply that the archive lost.\nSee you there.",
    "> Words from elsewhere.\nA new thread, and 2 > 1.",
]


def test_replies_are_linked_ordered_and_cleaned(spark):
    rows = [(7, turn, "user", text) for turn, text in enumerate(MAILING_LIST)]
    linked_df = link_quotations(spark.createDataFrame(rows[::-1], MESSAGE_SCHEMA))
    assert collect_sorted_rows(
        linked_df,
        "root_turn",
        "position",
        "turn",
        "parent_turn",
        "depth",
        "quote_level",
        "text",
    ) == [
        (0, 0, 0, None, 0, 0, MAILING_LIST[0]),
        (0, 1, 2, 0, 1, 1, "A stone one."),
        (0, 2, 3, 0, 1, 1, "Lower the rack.\n\nAnd add steam."),
        (0, 3, 4, 2, 2, 2, "Too dear for me."),
        (1, 0, 1, None, 0, 0, MAILING_LIST[1]),
        (1, 1, 5, 1, 1, 2, "See you there."),
        (6, 0, 6, None, 0, 1, "A new thread, and 2 > 1."),
    ]
    assert collect_sorted_rows(linked_df.filter("turn = 2"), "chat_text") == [
        ("<|im_start|>user\nA stone one.<|im_end|>\n",)
    ]


def test_quote_links_to_latest_preceding_source_in_same_conversation(spark):
    rows = [
        (1, 1, "> Thanks.\nToo early."),
        (1, 2, "Thanks. That settles the whole matter."),
        (1, 3, "Thanks."),
        (2, 4, "Thanks."),
        (1, 5, "> Thanks.\nThanks."),
        (1, 6, "> Thanks. That settles the whole matter.\nGood."),
    ]
    linked_df = link_quotations(
        spark.createDataFrame(
            [(*key, "user", text) for *key, text in rows], MESSAGE_SCHEMA
        )
    )
    assert collect_sorted_rows(
        linked_df.filter("parent_id IS NOT NULL"), "turn", "parent_turn"
    ) == [(5, 3), (6, 2)]


def test_full_quote_links_to_source_despite_shared_footer(spark):
    footer = (
        "This message is confidential and meant only for those to whom it is addressed."
    )
    texts = [
        f"Lunch? {footer}",
        f"Coffee? {footer}",
        f"> Lunch?\n> {footer}\nYes.",
        f">> Coffee? {footer}\nNo.",
    ]
    linked_df = link_quotations(
        spark.createDataFrame(
            [(1, *row) for row in zip(range(4), "abab", texts)], MESSAGE_SCHEMA
        )
    )
    assert collect_sorted_rows(linked_df, "turn", "parent_turn") == [
        (0, None),
        (1, None),
        (2, 0),
        (3, 1),
    ]


def test_duplicate_rows_do_not_bias_partial_quote_matching(spark):
    short_message = (1, 1, "user", "Short one. And more.")
    long_message = (1, 2, "user", "A rather longer one. And so on.")
    reply = (1, 3, "user", "> Short one. A rather longer one.\nAgreed.")
    linked_df = link_quotations(
        spark.createDataFrame(
            [*[short_message] * 5, long_message, reply, reply], MESSAGE_SCHEMA
        )
    )
    assert collect_sorted_rows(linked_df, "turn", "parent_turn", "position") == [
        (1, None, 0),
        (2, None, 0),
        (3, 2, 1),
    ]


@pytest.mark.parametrize("slice_rows", [MIN_SLICE_ROWS.default, 8])
def test_links_deep_and_wide_threads(spark, set_conf, slice_rows):
    set_conf(MIN_SLICE_ROWS.key, slice_rows)
    chain_rows = [
        (1, turn, "user", f"> Hello. Now step {turn - 1}.\nHello. Now step {turn}.")
        for turn in range(100)
    ]
    star_rows = [
        (2, turn, "user", f"> Any ideas?\nIdea {turn}." if turn else "Any ideas?")
        for turn in range(100)
    ]
    linked_df = link_quotations(
        spark.createDataFrame(chain_rows + star_rows, MESSAGE_SCHEMA)
    )
    assert collect_sorted_rows(
        linked_df, "conv_id", "turn", "root_turn", "depth", "position"
    ) == [
        *((1, turn, 0, turn, turn) for turn in range(100)),
        *((2, turn, 0, min(turn, 1), turn) for turn in range(100)),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (None, None, None, "No topic."),
        (None, None, None, "No topic."),
        (None, 1, "user", "> No topic.\nStill found."),
        (1, 1, "user", None),
        (1, 1, "assistant", ""),
        (1, 2, "user", long_text),
        (1, 3, "user", "> " + long_text.replace("\n", "\n> ")),
        (1, 4, "user", ">" * 100_000),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "depth", "parent", "passages", "own_text"], lit("other")
    )
    linked_df = link_quotations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(conflicting_columns),
        template="%s: %.9s",
    )
    assert collect_sorted_rows(linked_df, "conv_id", "turn", "depth", "chat_text") == [
        (None, None, 0, "user: No topic."),
        (None, 1, 1, "user: Still fou"),
        (1, 1, 0, "assistant: "),
        (1, 1, 0, "user: "),
        (1, 2, 0, f"user: {long_text[:9]}"),
        (1, 3, 1, "user: "),
        (1, 4, 0, "user: "),
    ]


def test_handles_empty_input(spark):
    assert link_quotations(spark.createDataFrame([], MESSAGE_SCHEMA)).isEmpty()
