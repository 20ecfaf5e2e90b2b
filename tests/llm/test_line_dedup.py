"""Tests for line deduplication against a brute-force reference that tracks every window."""

import random
import re

import pytest

from ratemill.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.frames import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df


def test_keeps_only_first_occurrence_of_each_three_line_window(spark, corpus):
    result_df = remove_repeated_lines(make_documents_df(spark, corpus))
    assert collect_by_id(
        result_df, "removed_spans", "kept_text"
    ) == brute_force.deduplicate_lines(corpus, 3)


@pytest.mark.parametrize("window", [1, 3, 6])
def test_overlapping_windows_with_blank_and_padded_lines(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "ab", "", " \t", " a\r"]
    rows = list(
        enumerate("\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60))
    )
    result_df = remove_repeated_lines(make_documents_df(spark, rows), window)
    assert collect_by_id(
        result_df, "removed_spans", "kept_text"
    ) == brute_force.deduplicate_lines(rows, window)


def test_preserves_tied_duplicate_rows_and_rows_with_null_ids(spark, capsys):
    menu = "home\nnews\nshop"
    rows = [
        (1, menu),
        (1, menu),
        (2, f"top\n{menu}"),
        (2, "w\nx\ny\nz"),
        (None, menu),
        (3, None),
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_lines", "n_removed", "kept_text"
    ) == [
        (None, 3, 0, menu),
        (1, 3, 0, menu),
        (1, 3, 0, menu),
        (2, 4, 0, "w\nx\ny\nz"),
        (2, 4, 3, "top"),
        (3, 0, 0, None),
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_drops_emptied_documents_and_updates_char_counts(spark):
    rows = [
        (1, "a\nb\nc", None),
        (2, "a\nb\nc\n ", 7),
        (3, "a\nb\nc\nné", 8),
        (4, " ", 1),
        (5, None, None),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, n_chars bigint"
    )
    assert collect_sorted_rows(drop_repeated_lines(documents_df)) == [
        rows[0],
        (3, "né", 2),
        *rows[3:],
    ]
