"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.settings import SCAN_BYTES_PER_TASK, max_batch_bytes
from ratemill.sources.files import SharedPath
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.stored_table import COMMIT_FOLDER

SCHEMAS = {
    "ingest_requests": """request_id bigint, submitted_at timestamp, start_date string, end_date string,
        currencies string, max_days_per_call string, output_root string""",
    "provider_responses": """request_id bigint, chunk_start date, chunk_end date, attempt int,
        received_at timestamp, latency_ms int, http_status int, body string""",
    "raw_payloads": "source_file string, landed_at timestamp, value_json string, raw_data string",
    "quote_revisions": """base_currency string, end_date date, target_currency string, rate double,
        api_timestamp timestamp, received_at timestamp""",
    "staged_rates": """start_date date, end_date date, base_currency string,
        eur_rate double, gbp_rate double, inr_rate double, loaded_at timestamp""",
    "product_prices": """amount_id bigint, product_id bigint, amount_date date, amount double, currency string,
        recorded_at timestamp""",
    "job_polls": """run_id string, polled_at timestamp, job_name string, request_id bigint, run_state string,
        attempts int, started_on string, completed_on string, error_message string, script_path string,
        metadata struct<triggered_by: string, ticket: string>""",
    "job_events": "event_id bigint, published_at timestamp, event_json string",
    "object_versions": """version_id bigint, bucket_name string, object_key string, size_bytes bigint,
        etag string, modified_at timestamp, is_current boolean, noncurrent_since timestamp""",
}

# Tables whose rows are JSON documents, which take far longer to parse than to read.
DOCUMENT_TABLES = ("provider_responses", "raw_payloads", "job_events")
DOCUMENT_BYTES_PER_TASK = 128 * 1024
# Below this size, daily partitions would produce tiny files, and rewriting a whole month is cheap.
MIN_BYTES_FOR_DAY_GRAIN = 1024 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for batch processing.

    ``staged_rates`` may also be the staging table that the daily run maintains, at ``<data_dir>/staged_rates``.
    """
    if (
        name == "staged_rates"
        and SharedPath(spark, f"{data_dir}/{name}/{COMMIT_FOLDER}").exists()
    ):
        return StagingTable(spark, f"{data_dir}/{name}").read()
    df = scan_table(spark, data_dir, name)
    return (
        repartition_if_small(df, table_path(data_dir, name))
        if name in DOCUMENT_TABLES
        else df
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a document table too small to give every core an input split. Large tables are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    size_bytes = SharedPath(df.sparkSession, path).size()
    num_tasks = min(num_cores, size_bytes // DOCUMENT_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * SCAN_BYTES_PER_TASK
        else df
    )


def choose_partition_grain(spark: SparkSession, data_dir: str, name: str) -> str:
    """Choose monthly or daily partitions for a table derived from the named input. This affects only its layout."""
    path = SharedPath(spark, table_path(data_dir, name))
    return "month" if path.exists() and path.size() < MIN_BYTES_FOR_DAY_GRAIN else "day"


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of the named table."""
    max_bytes = bytes_per_batch or max_batch_bytes(spark)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(folder)
    )
