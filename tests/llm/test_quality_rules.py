"""Test the quality rules on prose and synthetic low-quality text."""

import random
from base64 import b85encode

import pytest

from corpus_pipeline import filter_quality
from ratemill.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    fit_bands,
    fit_bands_to_corpus,
    judge_quality,
)
from ratemill.llm.queries import compression_quality
from ratemill.llm.tables import read_corpus_table
from tests.frames import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def generate_noise(n_words):
    rng = random.Random(n_words)
    return " ".join(b85encode(rng.randbytes(24)).decode() for _ in range(n_words))


def make_numbered_filler(n_words):
    return " ".join(f"placeholder-placeholder-{index:06d}" for index in range(n_words))


def get_reject_reasons(spark, texts, rules=QualityRules()):
    quality_df = judge_quality(make_documents_df(spark, enumerate(texts)), rules)
    assert quality_df.filter(
        "kept <> (reject_reason IS NULL) OR kept AND base_failed"
    ).isEmpty()
    return [
        reason
        for _, reason in collect_sorted_rows(quality_df, "doc_id", "reject_reason")
    ]


def test_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        "né\xa0e <b>\t#1\r\n": (3, 9, 3, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "one\n \n \ntwo\none\none\r\none": (5, 15, 0, 2, 0),
    }
    quality_df = judge_quality(make_documents_df(spark, enumerate(expected)))
    assert collect_by_id(quality_df, *COUNT_COLUMNS) == dict(
        enumerate(expected.values())
    )


def test_keeps_prose_of_varying_lengths(spark):
    assert (
        get_reject_reasons(
            spark,
            [
                generate_text(n_words, n_words)
                for n_words in (50, 80, 200, 400, 2_000, 20_000, 200_000)
            ],
        )
        == [None] * 7
    )


def test_assigns_expected_reject_reasons(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    expected = {
        None: "too_short",
        generate_text(0, 49): "too_short",
        half_repeated: None,
        half_repeated.replace(
            generate_text(2, 50), generate_text(2, 49)
        ): "repeated_words",
        make_numbered_filler(200): "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_noise(400)} {make_numbered_filler(400)}": "odd_chunks",
    }
    assert get_reject_reasons(spark, expected) == list(expected.values())


def test_selects_compression_band_by_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(0, 0.0, 1.0), CompressionBand(1_000, 0.9, 1.0)),
        chunk_bytes=10**6,
    )
    assert get_reject_reasons(
        spark, [generate_text(0, 60), generate_text(0, 600)], rules
    ) == [None, "repetitive"]
    with pytest.raises(ValueError, match="start at 0"):
        QualityRules(bands=(CompressionBand(1, 0.0, 1.0),))


def test_default_bands_keep_sample_documents_labelled_good(spark, large_sample_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    high_quality_df = (
        judge_quality(documents_df)
        .join(labels_df, "doc_id")
        .filter("quality = 1 AND NOT base_failed")
    )
    assert [
        kept for kept, _ in collect_sorted_rows(high_quality_df.groupBy("kept").count())
    ] == [True]


def test_fitted_bands_keep_held_out_positives_and_reject_most_negatives_missed_by_word_rules(
    spark, large_sample_dir
):
    documents_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    labelled_df = documents_df.join(labels_df, "doc_id")
    rules = fit_bands(labelled_df.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = judge_quality(labelled_df.filter("doc_id % 2 = 1"), rules).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        collect_sorted_rows(
            held_out_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.5


def test_fits_bands_only_for_length_bins_with_enough_trusted_documents(spark):
    texts = [None, "", generate_text(0, 200_000), *[generate_noise(200)] * 3]
    trusted_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "*", "'other' AS bin", "'other' AS count"
    )
    rules = fit_bands(trusted_df, QualityRules(chunk_bytes=10**7), min_documents=3)
    assert get_reject_reasons(
        spark, [generate_noise(200), generate_noise(100), generate_noise(400)], rules
    ) == [None, "incompressible", "incompressible"]
    assert fit_bands(trusted_df.limit(0)) == QualityRules()
    with pytest.raises(ValueError, match="tail"):
        fit_bands(trusted_df, tail=0.5)


def test_report_and_pipeline_reject_most_low_quality_text_missed_by_word_rules(
    spark, large_sample_dir
):
    documents_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    report_df = compression_quality(spark, large_sample_dir)
    base_passed_df = report_df.join(labels_df, "doc_id").filter("NOT base_failed")
    pass_rates = dict(
        collect_sorted_rows(
            base_passed_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.5
    assert collect_by_id(
        filter_quality(spark, documents_df, large_sample_dir)
    ) == collect_by_id(report_df.filter("kept"))


def test_corpus_bands_are_robust_to_duplicate_spam_and_rare_lengths(spark):
    clean_texts = [
        *(generate_text(seed, 400 + 3 * seed) for seed in range(200)),
        generate_text(0, 100_000),
    ]
    spam = generate_text("spam", 400).replace(" ", "$$$ ")
    texts = [
        None,
        "",
        *clean_texts,
        *[spam] * 300,
        *(replace_random_words(spam, 1, seed) for seed in range(300)),
    ]
    rules = fit_bands_to_corpus(make_documents_df(spark, enumerate(texts)))
    assert get_reject_reasons(spark, [spam]) == [None]
    assert get_reject_reasons(spark, [*clean_texts, spam], rules) == [None] * len(
        clean_texts
    ) + ["repetitive"]


@pytest.mark.parametrize("size", [0, 49])
def test_small_corpus_falls_back_to_default_bands(spark, size):
    assert (
        fit_bands_to_corpus(
            make_documents_df(spark, [(n, generate_text(n, 100)) for n in range(size)])
        )
        == QualityRules()
    )
