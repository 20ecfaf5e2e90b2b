"""Report queries that run the corpus operators on a directory of tables and return one summary row per document.

Texts and lists are reported as SHA-256 digests, so that runs or tools can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ratemill.llm.bpe import encode_documents
from ratemill.llm.decontamination import find_contamination
from ratemill.llm.line_dedup import remove_repeated_lines
from ratemill.llm.near_dedup import group_near_duplicates
from ratemill.llm.quality_classifier import fit_quality_model, score_quality
from ratemill.llm.quality_rules import fit_bands_to_corpus, judge_quality
from ratemill.llm.substring_dedup import remove_repeated_phrases
from ratemill.llm.suffix_array_dedup import remove_repeated_bytes
from ratemill.llm.tables import read_corpus_table

FOLDS = 5
MIN_GOOD_SCORE = 0.3


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        _sha256("kept_bytes", "kept"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratio and whether it passes rules fitted to the corpus."""
    documents = _read_documents(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return judge_quality(documents, fit_bands_to_corpus(documents)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "compression_ratio",
        "reject_reason",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document after removing three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        "kept_text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on the positive labels, holding out those of 20% of the ids."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = fit_quality_model(
        documents, labels.filter((col("quality") == 1) & ~held_out)
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        lit(model.prior).alias("prior"),
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words after removing 20-word phrases that occur earlier in the corpus."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_phrases(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(_read_documents(spark, data_dir), decode=True).select(
        "doc_id",
        "n_tokens",
        _sha256(joined_ids, "ids"),
        _sha256("decoded_text", "decoded"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items"),
        "contaminated",
        "longest_match",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array_column: str) -> Column:
    return size(array_column).cast("bigint")


def _sha256(column: Column | str, prefix: str) -> Column:
    return sha2(column, 256).alias(f"{prefix}_sha256")
