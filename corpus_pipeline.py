"""Pipeline that converts raw documents into training-ready token IDs.

Cheap filters run first to reduce the input to the cross-document stages. Each stage takes the Spark session, the
previous stage's output, and the input directory. All stages except the last preserve the input columns. Edge cases
are handled as documented by each operator; no stage raises an error on them.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.llm.bpe import encode_documents
from ratemill.llm.corpus import utf8_text
from ratemill.llm.decontamination import drop_contaminated
from ratemill.llm.line_dedup import drop_repeated_lines
from ratemill.llm.near_dedup import drop_near_duplicates
from ratemill.llm.quality_rules import drop_low_quality, fit_bands_to_corpus
from ratemill.llm.tables import read_corpus_table
from ratemill.session import build_session
from ratemill.sources.workspace import IntermediateResult


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or compression-ratio outliers."""
    return drop_low_quality(docs, fit_bands_to_corpus(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents with no remaining content."""
    return drop_repeated_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``decode_to_text`` round-trip check."""
    encoded_df = encode_documents(docs, decode=True)
    return encoded_df.withColumn(
        "decode_to_text", col("decoded_text") == utf8_text()
    ).drop("text", "decoded_text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IntermediateResult("corpus")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids that are ready for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
