"""Archive tables for data that staging discards. Each job updates its table in one commit and returns its contents."""

from pyspark.sql import DataFrame

from ratemill.operators.payloads import flatten_quotes
from ratemill.operators.quotes import TIME_AND_FILE_PRECEDENCE, latest_quotes
from ratemill.operators.raw_audits import rejected_quotes
from ratemill.operators.revisions import rate_revision_history
from ratemill.operators.sketches import monthly_coverage_sketches
from ratemill.sources.stored_table import DatedTable, StoredTable


def compact_raw_zone(raw: DataFrame, location: str) -> DataFrame:
    """Upsert the latest quote per base, day and target into a compacted table partitioned by month.

    Stored quotes are deduplicated together with the raw ones, so they are retained after their source files expire.
    Months no longer covered by the raw files are not rewritten.
    """

    def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_quotes(stored.unionByName(incoming), TIME_AND_FILE_PRECEDENCE)

    quotes = latest_quotes(flatten_quotes(raw), TIME_AND_FILE_PRECEDENCE)
    table = DatedTable(raw.sparkSession, location, quotes.schema, "end_date", "month")
    if table.exists():
        table.commit(table.prepare_merge(quotes, merge_latest))
    else:
        table.overwrite(quotes)
    return table.read()


def quarantine_rejects(raw: DataFrame, location: str) -> DataFrame:
    """Store every rejected file, day and entry with its rejection reason and raw text."""
    return _store(rejected_quotes(raw), location)


def store_revision_history(quotes: DataFrame, location: str) -> DataFrame:
    """Store the validity periods of every daily rate, partitioned by rate month."""
    history = rate_revision_history(quotes)
    table = DatedTable(
        quotes.sparkSession, location, history.schema, "end_date", "month"
    )
    table.overwrite(history)
    return table.read()


def store_coverage_sketches(
    quotes: DataFrame, location: str, delivery: str = "all"
) -> DataFrame:
    """Store one row of compact, mergeable coverage sketches per delivery month.

    Sketches under other ``delivery`` names are preserved, so new quotes can be added without rereading old ones.
    """
    return _store(monthly_coverage_sketches(quotes), location, delivery)


def _store(df: DataFrame, location: str, partition: str = "all") -> DataFrame:
    table = StoredTable(df.sparkSession, location, df.schema)
    table.put(partition, df.hint("rebalance"))
    return table.read()
