"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import pytest

from ratemill.llm.components import find_connected_components
from ratemill.llm.kernels.minhash import SimilarityConfig
from ratemill.llm.near_dedup import (
    CELL_WEIGHT,
    NODE_WEIGHT,
    drop_near_duplicates,
    group_near_duplicates,
)
from ratemill.llm.steps import CheckpointManager
from tests.frames import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_borderline_corpus():
    """Build a dense cluster, a sparse one without its source text, boilerplate with short bodies, and a similarity chain."""
    dense_source = generate_text("tight", 150)
    sparse_source = generate_text("loose", 100)
    boilerplate = generate_text("boilerplate", 80)
    texts = [
        *(
            replace_random_words(dense_source, 1 + 7 * (i % 20 == 0), i)
            for i in range(100)
        ),
        *(replace_random_words(sparse_source, 3 + i % 3, i) for i in range(100)),
        *(f"{boilerplate} {generate_text(i, 5 + i % 60)}" for i in range(120)),
        *(
            make_numbered_words("chain", 12 * step, 12 * step + 100)
            for step in range(40)
        ),
    ]
    return list(
        zip(random.Random(0).sample(range(1_000), len(texts)), texts, strict=True)
    )


def test_clusters_match_brute_force_on_edge_case_corpus(spark, corpus):
    grouped_df = group_near_duplicates(make_documents_df(spark, corpus))
    assert collect_by_id(
        grouped_df, "n_shingles", "component_id"
    ) == brute_force.find_near_duplicates(corpus)
    assert grouped_df.filter("kept <> (doc_id = component_id)").isEmpty()


@pytest.mark.parametrize("cell_weight", [CELL_WEIGHT, 10 * NODE_WEIGHT])
def test_finds_matches_near_threshold_regardless_of_tiling(spark, cell_weight):
    rows = make_borderline_corpus()
    grouped_df = group_near_duplicates(
        make_documents_df(spark, rows), cell_weight=cell_weight
    )
    assert collect_by_id(
        grouped_df, "n_shingles", "component_id"
    ) == brute_force.find_near_duplicates(rows)


def test_matches_all_pairs_at_threshold_and_none_below(spark):
    lengths = (44, 34, 45, 34)
    rows = [
        (doc_id, make_numbered_words(f"pair{doc_id // 2}-", 0, lengths[doc_id % 4]))
        for doc_id in range(2_000)
    ]
    duplicates_df = group_near_duplicates(make_documents_df(spark, rows)).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "component_id") == [
        (doc_id, doc_id - 1) for doc_id in range(1, 2_000, 4)
    ]


def test_custom_similarity_config(spark):
    rows = make_borderline_corpus()[::4]
    grouped_df = group_near_duplicates(
        make_documents_df(spark, rows),
        SimilarityConfig(shingle_words=2, percent=90, coordinates=64),
    )
    assert collect_by_id(
        grouped_df, "n_shingles", "component_id"
    ) == brute_force.find_near_duplicates(rows, 2, 90)
    with pytest.raises(ValueError, match="cannot keep misses"):
        SimilarityConfig(percent=10, coordinates=8)


def test_treats_identical_rows_consistently_and_keeps_null_ids_and_blank_texts(spark):
    expected = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "other"),
        (3, None),
        (4, None),
        (5, " "),
        (6, "É"),
        (7, "é"),
    ]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(
                make_documents_df(
                    spark, [*expected, (2, "A\tB"), (8, "a b"), (8, "a b")]
                )
            )
        )
        == expected
    )


def test_connected_components_of_shuffled_path_graph(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (400, 401), (500, 500)], "one bigint, other bigint"
    )
    with CheckpointManager("test") as checkpoints:
        assert collect_sorted_rows(
            find_connected_components(checkpoints, edges_df)
        ) == [*((node, 0) for node in range(1, 300)), (401, 400)]
