"""Compare substring deduplication with a brute-force reference that tracks every window."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ratemill.llm.kernels.phrase_search import search_block
from ratemill.llm.steps import CheckpointManager
from ratemill.llm.substring_dedup import remove_repeated_phrases
from tests.frames import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df


def collect_spans_and_words(result_df):
    rows_by_id = collect_by_id(
        result_df, "removed_spans", "kept_text", "n_words", "n_removed"
    )
    assert all(
        len(brute_force.split_words(text)) == n_words - n_removed
        for _, text, n_words, n_removed in rows_by_id.values()
    )
    return {
        doc_id: (spans, brute_force.split_words(text))
        for doc_id, (spans, text, *_) in rows_by_id.items()
    }


def test_keeps_only_first_occurrence_of_phrase(spark, corpus):
    result_df = remove_repeated_phrases(make_documents_df(spark, corpus))
    assert collect_spans_and_words(result_df) == brute_force.deduplicate_phrases(
        corpus, 20
    )


@pytest.mark.parametrize("window", [1, 4, 11])
def test_custom_window_sizes_match_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    fragments = ["a", "aa", "a", "aa", "a " * 15, "a aa " * 9]
    rows = list(
        enumerate(
            " ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(40)
        )
    )
    result_df = remove_repeated_phrases(make_documents_df(spark, rows), window)
    assert collect_spans_and_words(result_df) == brute_force.deduplicate_phrases(
        rows, window
    )


def test_handles_whitespace_ties_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y z"),
        (2, " so\na\tb  c\nends "),
        (2, "A b c"),
        (None, "a b c"),
    ]
    assert collect_sorted_rows(
        remove_repeated_phrases(make_documents_df(spark, rows), window=3),
        "doc_id",
        "kept_text",
    ) == [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y z"),
        (2, " so\nends "),
        (2, "A b c"),
    ]


def test_shuffles_phrases_but_not_bucketed_documents(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    tables_before = spark.catalog.listTables()
    remove_repeated_phrases(
        make_documents_df(spark, [(1, "a b c"), (2, "x a b c")]), window=3
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Bucketed: true"), plan.count("Exchange ")) == (1, 1)
    assert spark.catalog.listTables() == tables_before


def test_prunes_unused_columns_before_checkpointing(spark, monkeypatch):
    original_store = CheckpointManager.store
    stored_columns = []

    def spy_on_store(manager, df):
        stored_columns.append(df.columns)
        return original_store(manager, df)

    monkeypatch.setattr(CheckpointManager, "store", spy_on_store)
    remove_repeated_phrases(
        make_documents_df(spark, [(1, "a b c"), (2, "x a b c")]), window=3
    )
    segment_columns = [columns for columns in stored_columns if "digest" in columns]
    assert not any("stop" in columns for columns in segment_columns)
    assert "offset" not in segment_columns[-1]


def test_preserves_null_texts_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, None),
        (None, "a b"),
        ("1", None),
        ("1", ""),
        ("1", "a b"),
        ("2", "a b c"),
        ("2", "a b c"),
    ]
    extra_columns = {"c0": lit(7), "odd, name": lit(None)}
    documents_df = spark.createDataFrame(
        rows, "doc_id string, text string"
    ).withColumns(extra_columns)
    result_df = remove_repeated_phrases(documents_df, window=2)
    assert result_df.dtypes[:4] == documents_df.dtypes
    assert result_df.columns[4:] == [
        "n_words",
        "removed_spans",
        "kept_text",
        "n_removed",
    ]
    expected_texts = ["", "a b", "", "", "a b", "c", "c"]
    assert collect_sorted_rows(result_df, *documents_df.columns, "kept_text") == [
        (*row, 7, None, text) for row, text in zip(rows, expected_texts, strict=True)
    ]


def test_search_block_matches_whole_words_across_documents():
    phrase = {"origin": 5, "start": 1, "length": 2, "text": b"to be"}
    texts = [b"to be", b"so to be or not to be", b"onto be to bed", b"to be"]
    block = pa.record_batch(
        {"doc_id": [4, 5, 6, 7], "text": texts, "phrases": [None, None, [phrase], None]}
    )
    assert search_block(block)["removed_spans"] == [[], [(5, 7)], [], [(0, 2)]]
