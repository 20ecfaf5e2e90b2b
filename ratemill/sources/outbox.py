"""A directory of published job notifications in JSON Lines format."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object, sha2
from pyspark.sql.streaming import DataStreamReader

from ratemill.settings import max_batch_bytes
from ratemill.sources.files import SharedPath


class Outbox:
    """Stores at most one message per run, with or without an SNS envelope."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        """Read the messages as events for the notification handler.

        ``event_id`` is the message's run ID. Publishers always set it; if it is missing, a hash of the line is used.
        """
        return self._events(self.spark.read)

    def stream(self) -> DataFrame:
        """Return the same events as :meth:`read`, as a stream that picks up newly published messages."""
        return self._events(
            self.spark.readStream.option(
                "maxBytesPerTrigger", max_batch_bytes(self.spark)
            )
        )

    def publish(self, messages: DataFrame) -> None:
        """Write the ``message`` of each unpublished ``run_id``, so reruns are idempotent.

        Each call writes to a new directory. Appending to an existing one would also commit a killed job's leftovers.
        """
        published = self.read().select(col("event_id").alias("run_id"))
        messages.join(published, "run_id", "left_anti").select("message").write.text(
            f"{self.folder}/{uuid4().hex}"
        )

    def _events(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        SharedPath(self.spark, self.folder).make_folder()
        line = col("value")
        message = coalesce(get_json_object(line, "$.Records[0].Sns.Message"), line)
        event_id = coalesce(get_json_object(message, "$.RunId"), sha2(line, 256))
        lines = reader.text(self.folder, recursiveFileLookup=True)
        return lines.select(event_id.alias("event_id"), line.alias("event_json"))
