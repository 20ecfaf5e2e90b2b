"""Tests for decontamination against a brute-force phrase search. The benchmark items are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratemill.llm.decontamination import (
    ITEMS_PER_BLOCK,
    drop_contaminated,
    find_contamination,
    load_item_blocks,
)
from ratemill.llm.kernels.blocks import TextArray, TokenizedTexts
from ratemill.llm.kernels.suffix_search import SuffixArray
from tests.frames import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_benchmark_df,
    collect_by_id,
    make_documents_df,
    generate_text,
)

CONTAMINATION_COLUMNS = "n_words", "n_hit", "item_ids", "longest_match"


def make_words(texts):
    return TokenizedTexts.of(
        TextArray.of(pa.array([" ".join(text) for text in texts], pa.string()))
    )


@given(
    st.lists(st.text("ab", max_size=20), min_size=1, max_size=5),
    st.text("abc", max_size=10),
)
def test_suffix_search_finds_all_occurrences_of_query_substrings(texts, query):
    suffix_array = SuffixArray(make_words(texts))
    joined_text = "$".join(texts)
    actual = {
        (suffix, matches.length, position)
        for matches in suffix_array.search(make_words([query]))
        for suffix, low, high in zip(*matches[1:], strict=True)
        for position in suffix_array.positions[low:high]
    }
    assert actual == {
        (start, stop - start, position)
        for stop in range(len(query) + 1)
        for start in range(stop)
        for position in range(len(joined_text))
        if joined_text.startswith(query[start:stop], position)
    }


def test_matches_brute_force_on_edge_case_items_and_documents(spark, corpus):
    items = [
        (10, f"Question: {generate_text('licence', 14).upper()}?"),
        (9, generate_text("licence", 12).replace(" ", ", ")),
        (9, "One!"),
        (None, generate_text("original", 11)),
        (1, "na " * 12),
        (2, "istanbul strasse"),
        (3, "strasse 日本語のテキスト"),
        (4, None),
        (5, "?!"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, corpus), make_benchmark_df(spark, items)
    )
    assert collect_by_id(
        result_df, *CONTAMINATION_COLUMNS
    ) == brute_force.measure_contamination(corpus, items, 10)


@pytest.mark.parametrize("window", [1, 6])
def test_custom_window_sizes_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = list(
        enumerate(" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(112))
    )
    result_df = find_contamination(
        make_documents_df(spark, rows[12:]), make_benchmark_df(spark, rows[:12]), window
    )
    assert collect_by_id(
        result_df, *CONTAMINATION_COLUMNS
    ) == brute_force.measure_contamination(rows[12:], rows[:12], window)


def test_locates_matches_in_multi_block_benchmark_without_shuffle(spark, capsys):
    items = [
        (item_id, f"item {item_id} asks why {item_id}")
        for item_id in range(3 * ITEMS_PER_BLOCK)
    ]
    rows = [
        (1, "So item 7 asks why 7. And 6000 asks why?"),
        (2, "item 8"),
        (3, "asks why 8"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window=3
    )
    assert collect_by_id(result_df, "item_ids", "matches") == {
        1: (["6000", "7"], [{"start": 1, "length": 5}, {"start": 7, "length": 3}]),
        2: ([], []),
        3: (["8"], [{"start": 0, "length": 3}]),
    }
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_drop_contaminated_filters_rows_independently(spark):
    clean_rows = [(None, "clean"), (1, "clean"), (1, "clean"), (2, None)]
    documents_df = make_documents_df(
        spark, [*clean_rows, (1, "a secret"), (None, "Secret!")]
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(documents_df, make_benchmark_df(spark, [(1, "secret")]))
        )
        == clean_rows
    )
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 6


def test_benchmark_is_cached_below_size_limit_and_streamed_above_it(spark, tmp_path):
    def collect_blocks(blocks):
        return [
            (words.vocabulary.take(words.ids).to_pylist(), item_ids.tolist())
            for words, item_ids in blocks
        ]

    items_uri = (tmp_path / "items").as_uri()
    items_df = spark.range(5_000, numPartitions=2).selectExpr(
        "string(id) AS item_id", "binary('item ' || id) AS text"
    )
    items_df.write.parquet(items_uri)
    cached_blocks = load_item_blocks(items_uri)
    assert load_item_blocks(items_uri) is cached_blocks
    assert sum(len(item_ids) for _, item_ids in cached_blocks) == 5_000
    streamed_blocks = load_item_blocks(items_uri, max_kept_bytes=50_000)
    assert streamed_blocks is not load_item_blocks(items_uri, max_kept_bytes=50_000)
    assert collect_blocks(streamed_blocks) == collect_blocks(cached_blocks)
